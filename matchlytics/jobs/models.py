"""Job that fits a model on the input tables and publishes its predictions."""

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matchlytics.models.action_values import action_values
from matchlytics.models.chances import expected_goals, pass_success
from matchlytics.models.forecasts import match_outcomes, performance_forecasts
from matchlytics.models.training import ModelStore
from matchlytics.sources.outputs import SnapshotTable
from matchlytics.sources.tables import Tables

# Model name -> (fit function, input tables), for models trained up to a cutoff date.
MODELS: dict[str, tuple[Callable[..., DataFrame], list[str]]] = {
    "expected-goals": (expected_goals, ["match_events", "match_records"]),
    "pass-success": (pass_success, ["match_events", "match_records"]),
    "action-values": (action_values, ["match_events", "match_records"]),
    "match-outcomes": (match_outcomes, ["match_events", "match_records"]),
    "performance-forecasts": (
        performance_forecasts,
        ["match_events", "match_records", "players"],
    ),
}


def fit_model(
    spark: SparkSession, model: str, data: str, train_before: datetime.date, output: str
) -> DataFrame:
    """Fit a model on matches before a cutoff date, and write the model, predictions and holdout evaluation."""
    fit, table_names = MODELS[model]
    inputs = (Tables(spark, data).read(name) for name in table_names)
    return SnapshotTable(spark, f"{output}/predictions").publish(
        fit(*inputs, train_before, ModelStore(spark, output))
    )
