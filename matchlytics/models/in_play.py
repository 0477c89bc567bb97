"""In-play model that predicts the match outcome from the current score and the time remaining."""

import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.clock import exact_minute
from matchlytics.models.forecasts import OUTCOMES
from matchlytics.models.training import (
    ModelStore,
    feature_array,
    fit_classifier,
    log_losses,
    with_probabilities,
    with_split,
)
from matchlytics.operators.matches import fixtures, goals_for_sql
from matchlytics.operators.versions import current_events
from matchlytics.rules import MATCH_MINUTES
from matchlytics.sources.storage import materialize

MINUTES = (15, 30, 45, 60, 75)
TALLY_KEYS = ("match_id", "acting_team", "counts_from")
TALLY_COUNTS = ("events", "goals", "own_goals")

_MODEL = "in_play"
_TRAIN_COUNTS = "in_play_train_counts"
_STOPPAGE_MINUTES = 5
_DECISIVE_LEAD = 3


def build_event_tallies(flagged_events: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build one tally row per event. For goals, ``counts_from`` is the first of ``MINUTES`` at or after the goal."""
    when_clauses = " ".join(
        f"WHEN minute <= {minute} THEN {minute}" for minute in MINUTES
    )
    return flagged_events.withColumn(
        "minute", F.when(F.expr("scored OR own_goal"), exact_minute())
    ).selectExpr(
        *passthrough_cols,
        "match_id",
        "string(team_id) AS acting_team",
        f"CASE {when_clauses} END AS counts_from",
        "1L AS events",
        "bigint(scored) AS goals",
        "bigint(own_goal) AS own_goals",
    )


def aggregate_tallies(tallies: DataFrame) -> DataFrame:
    """Sum tallies by key, dropping groups whose events have all been retracted."""
    totals = tallies.groupBy(*TALLY_KEYS).agg(
        *(F.sum(name).alias(name) for name in TALLY_COUNTS)
    )
    return totals.filter("events > 0")


def build_in_play_states(tallies: DataFrame, records: DataFrame) -> DataFrame:
    """Return each fixture's score and model ``inputs`` per ``match_minute``, with the final outcome as ``label``."""
    home_goals = goals_for_sql("home_team", "away_team")
    away_goals = goals_for_sql("away_team", "home_team")
    states = (
        fixtures(records)
        .join(tallies, "match_id")
        .withColumn("match_minute", F.expr(f"explode(array{MINUTES})"))
        .groupBy("match_id", "kickoff", "match_minute")
        .agg(
            F.expr(
                f"sum(IF(counts_from <= match_minute, {home_goals}, 0)) AS home_goals"
            ),
            F.expr(
                f"sum(IF(counts_from <= match_minute, {away_goals}, 0)) AS away_goals"
            ),
            F.expr(f"int(1 - signum(sum({home_goals}) - sum({away_goals}))) AS label"),
        )
    )
    lead = (
        f"greatest(least(home_goals - away_goals, {_DECISIVE_LEAD}), -{_DECISIVE_LEAD})"
    )
    # Scale the lead by the square root of the time left, as the standard deviation of remaining goals grows with it.
    time_scale = (
        f"sqrt(({MATCH_MINUTES + _STOPPAGE_MINUTES} - match_minute) / {MATCH_MINUTES})"
    )
    features = [
        f"{lead} / {time_scale}",
        f"abs({lead}) / {time_scale}",
        f"ln({time_scale})",
    ]
    return states.withColumn("inputs", feature_array(features))


class InPlayModel:
    """In-play classifier backed by a model store. Predicts null probabilities if no model could be fitted."""

    def __init__(self, store: ModelStore):
        self.store = store
        self._model = store.load(_MODEL, LogisticRegressionModel)

    def fit_once(
        self, events: DataFrame, records: DataFrame, train_before: datetime.date
    ) -> None:
        """Train on archived matches before ``train_before``, unless the store already has a model."""
        if self._model is not None:
            return
        states = with_split(
            build_in_play_states(
                aggregate_tallies(build_event_tallies(current_events(events))), records
            ),
            train_before,
        )
        train = materialize(states.filter("split = 'train'"))
        self.store.report(_TRAIN_COUNTS, train.groupBy("label").count())
        if len(self._train_counts()) == len(OUTCOMES):
            self._model = fit_classifier(train, self.store, _MODEL, penalty=1e-3)

    def chances(self, states: DataFrame) -> DataFrame:
        """Return each in-play state with its actual ``outcome`` and the predicted probability of each outcome."""
        return with_probabilities(states, self._model).selectExpr(
            *("match_id", "match_minute", "home_goals", "away_goals"),
            f"array{OUTCOMES}[label] AS outcome",
            *(
                f"get(probabilities, {label}) AS p_{outcome}"
                for label, outcome in enumerate(OUTCOMES)
            ),
        )

    def report(self, predictions: DataFrame) -> None:
        """Publish the log loss of the predictions and of a baseline that predicts the training class frequencies."""
        if self._model is not None:
            label = F.expr(
                f"int(array_position(array{OUTCOMES}, outcome)) - 1 AS label"
            )
            labelled = predictions.select(
                label,
                F.array(*(f"p_{outcome}" for outcome in OUTCOMES)).alias(
                    "probabilities"
                ),
            )
            self.store.report(
                f"{_MODEL}_evaluation", log_losses(labelled, self._train_counts())
            )

    def _train_counts(self) -> dict[int, int]:
        return dict(self.store.read_report(_TRAIN_COUNTS).collect())
