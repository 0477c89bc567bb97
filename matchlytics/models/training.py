"""Shared training utilities: date-based splits, feature vectors, model persistence and evaluation reports."""

import datetime
import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.operators.keyed import lookup_join
from matchlytics.operators.sequences import RunningAggregate, Sequences
from matchlytics.operators.versions import first_records
from matchlytics.sources.outputs import SnapshotTable, VersionedFolder

logger = logging.getLogger(__name__)

# Minimum predicted probability for any class.
PROBABILITY_FLOOR = 1e-6

# Convergence tolerance. Each iteration scans the training rows, so stop once the loss changes by less than this.
FIT_TOLERANCE = 1e-4


class ModelStore:
    """Versioned storage for fitted models and their reports under an output directory."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output

    def keep[M: Model](self, name: str, model: M) -> M:
        """Save a model as the next version of ``name`` and reload it, so that predictions use the persisted copy."""
        with VersionedFolder(
            self.spark, f"{self.output}/{name}"
        ).new_version() as folder:
            model.write().session(self.spark).save(folder)
        return self.load(name, type(model))

    def load[M: Model](self, name: str, model_type: type[M]) -> M | None:
        """Load the latest saved version of ``name``, or return None if there is none."""
        versions = VersionedFolder(self.spark, f"{self.output}/{name}")
        return (
            model_type.read().session(self.spark).load(versions.current_folder())
            if versions.exists()
            else None
        )

    def report(self, name: str, summary: DataFrame) -> None:
        """Publish and log a summary. It is collected to the driver, so it should be small."""
        for row in (
            SnapshotTable(self.spark, f"{self.output}/{name}")
            .publish(summary)
            .collect()
        ):
            logger.info("%s: %s", name, row.asDict())

    def read_report(self, name: str) -> DataFrame:
        """Read the latest version of a report."""
        return SnapshotTable(self.spark, f"{self.output}/{name}").read()


def with_split(df: DataFrame, train_before: datetime.date) -> DataFrame:
    """Add ``split``: ``train`` for a kickoff before the cutoff date, ``test`` on or after it, ``undated`` if null."""
    split_expr = f"IF(date(kickoff) < DATE '{train_before}', 'train', 'test')"
    return df.withColumn(
        "split", F.expr(f"IF(kickoff IS NULL, 'undated', {split_expr})")
    )


def split_by_kickoff(
    events: DataFrame, records: DataFrame, train_before: datetime.date
) -> DataFrame:
    """Add the match's ``split`` to each event. Events without a match record are kept as ``undated``."""
    kickoffs = first_records(records).select("match_id", "kickoff")
    return with_split(lookup_join(events, kickoffs, ["match_id"]), train_before)


def feature_array(features: Iterable[Column | str]) -> Column:
    """Build an array of doubles from columns or SQL expressions, replacing nulls with 0."""
    columns = (
        F.expr(feature) if isinstance(feature, str) else feature for feature in features
    )
    return F.array(
        *(F.coalesce(column.cast("DOUBLE"), F.lit(0.0)) for column in columns)
    )


def with_vector(examples: DataFrame) -> DataFrame:
    """Add the array column ``inputs`` as the ``features`` vector that MLlib expects."""
    return examples.withColumn("features", array_to_vector("inputs"))


def with_history(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Add each key's ``earlier_matches`` count and ``earlier_<measure>`` sums over strictly earlier kickoffs."""
    per_kickoff = df.groupBy(key, "kickoff").agg(
        F.expr("count(*) AS matches"),
        *(F.expr(f"sum({name}) AS {name}") for name in measures),
    )
    running_sums = {
        f"earlier_{name}": RunningAggregate("sum", name)
        for name in ("matches", *measures)
    }
    history = Sequences.of(per_kickoff, [key], ["kickoff"], census=df).with_running(
        **running_sums
    )
    return lookup_join(
        df, history.rows.select(key, "kickoff", *running_sums), [key, "kickoff"]
    )


def classify(
    examples: DataFrame,
    num_classes: int,
    store: ModelStore,
    name: str,
    penalty: float = 1e-4,
) -> DataFrame:
    """Fit a logistic regression on the train split and add class ``probabilities`` to every row.

    ``examples`` needs ``split``, an ``inputs`` array and a ``label`` from 0 to ``num_classes - 1``, and
    should be materialized, as it is read several times. The probabilities are null if any class has no
    training rows. Test log loss is reported against a baseline that predicts the training class frequencies.
    """
    train = examples.filter("split = 'train'")
    class_counts = dict(train.groupBy("label").count().collect())
    if len(class_counts) < num_classes:
        logger.warning(
            "%s: not fitted, since the train rows hold only %d of %d classes",
            name,
            len(class_counts),
            num_classes,
        )
        return with_probabilities(examples, None)
    predictions = with_probabilities(
        examples, fit_classifier(train, store, name, penalty)
    )
    store.report(
        f"{name}_evaluation",
        log_losses(predictions.filter("split = 'test'"), class_counts),
    )
    return predictions


def fit_classifier(
    train: DataFrame, store: ModelStore, name: str, penalty: float
) -> LogisticRegressionModel:
    """Fit a logistic regression on ``inputs`` and ``label``, save it and return the persisted model."""
    return store.keep(
        name,
        LogisticRegression(regParam=penalty, tol=FIT_TOLERANCE).fit(with_vector(train)),
    )


def with_probabilities(
    examples: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add the class ``probabilities`` predicted from each row's ``inputs``, or null if ``model`` is None."""
    if model is None:
        return examples.withColumn("probabilities", F.lit(None).cast("ARRAY<DOUBLE>"))
    smoothing_expr = f"transform(probabilities, p -> {PROBABILITY_FLOOR}D + p * {1 - model.numClasses * PROBABILITY_FLOOR}D)"
    return (
        model.transform(with_vector(examples))
        .withColumn("probabilities", vector_to_array("probability"))
        .withColumn("probabilities", F.expr(smoothing_expr))
        .select(*examples.columns, "probabilities")
    )


def log_losses(predictions: DataFrame, train_counts: Mapping[int, int]) -> DataFrame:
    """Return one row with the log loss of the model and of a baseline that predicts the training class frequencies."""
    class_priors = ", ".join(
        f"{count / sum(train_counts.values())}D"
        for _, count in sorted(train_counts.items())
    )
    return predictions.selectExpr(
        "count(*) AS test_rows",
        "-avg(ln(probabilities[label])) AS log_loss",
        f"-avg(ln(array({class_priors})[label])) AS baseline_log_loss",
    )
