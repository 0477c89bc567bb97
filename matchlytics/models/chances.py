"""Goal and pass-completion probability models, used to separate player skill from the difficulty of the action."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.codes import EventCode, SubEventCode
from matchlytics.functions.pitch import (
    END,
    START_POSITION,
    goal_angle,
    metres_between,
    metres_to_goal,
    is_on_pitch,
)
from matchlytics.models.training import (
    ModelStore,
    classify,
    feature_array,
    split_by_kickoff,
    with_split,
)
from matchlytics.operators.events import filter_known_players
from matchlytics.operators.matches import with_match_details
from matchlytics.operators.versions import filter_latest_events
from matchlytics.sources.storage import materialize

# Sub-event codes start at ten times their parent event code.
_PASS_SUB_TYPES = range(10 * EventCode.PASS, 10 * EventCode.PASS + 10)

_EXAMPLE_COLUMNS = ("seq", "match_id", "player_id", "split")


def predict_goal_probabilities(
    events: DataFrame,
    records: DataFrame,
    train_before: datetime.date,
    store: ModelStore,
) -> DataFrame:
    """Predict the goal probability of every shot, direct free kick and penalty from its position and type.

    Kickoffs are only used to split the data. Attempts without a valid position (not ``placed``) get a null probability.
    """
    is_penalty = f"is_free_kick AND sub_event_code = {SubEventCode.PENALTY}"
    is_direct = f"is_free_kick AND sub_event_code = {SubEventCode.FREE_KICK_SHOT}"
    attempts = filter_latest_events(
        events, f"is_shot OR ({is_penalty}) OR ({is_direct})"
    )
    attempts = split_by_kickoff(attempts, records, train_before)
    attempts = attempts.withColumn(
        "split",
        F.when(is_on_pitch(START_POSITION), F.col("split")).otherwise("unplaced"),
    )
    distance = metres_to_goal("place")
    features = [
        distance,
        F.log1p(distance),
        goal_angle("place"),
        "abs(place.y - 50)",
        is_penalty,
        is_direct,
    ]
    examples = _build_examples(
        attempts.withColumn(
            "place", F.when(is_on_pitch(START_POSITION), F.expr(START_POSITION))
        ),
        features,
        "scored",
    )
    return classify(examples, 2, store, "expected_goals").selectExpr(
        *_EXAMPLE_COLUMNS,
        "label = 1 AS is_goal",
        "IF(split = 'unplaced', NULL, get(probabilities, 1)) AS goal_probability",
        "split != 'unplaced' AS placed",
    )


def expected_goals(
    events: DataFrame,
    records: DataFrame,
    train_before: datetime.date,
    store: ModelStore,
) -> DataFrame:
    """Return the train and test rows of :func:`predict_goal_probabilities`: attempts with a position and a kickoff."""
    return (
        predict_goal_probabilities(events, records, train_before, store)
        .filter("split IN ('train', 'test')")
        .drop("placed")
    )


def finishing_stats(attempts: DataFrame) -> DataFrame:
    """Compare each player's actual and expected goals, including the z-score of the difference.

    ``attempts`` and ``goals`` include all attempts. Attempts without a position have no goal
    probability, so they are also counted separately and are excluded from the comparison.
    """
    return (
        filter_known_players(attempts)
        .groupBy("player_id")
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr("count_if(is_goal) AS goals"),
            F.expr("count_if(NOT placed) AS unplaced_attempts"),
            F.expr("count_if(is_goal AND NOT placed) AS unplaced_goals"),
            F.expr("sum(goal_probability) AS expected_goals"),
            F.expr("sum(goal_probability * (1 - goal_probability)) AS variance"),
        )
        .withColumn(
            "goals_above_expected", F.expr("goals - unplaced_goals - expected_goals")
        )
        .withColumn("z_score", F.expr("goals_above_expected / sqrt(variance)"))
        .drop("variance")
    )


def pass_success(
    events: DataFrame,
    records: DataFrame,
    train_before: datetime.date,
    store: ModelStore,
) -> DataFrame:
    """Predict the probability that each pass is accurate from its type, length, direction and position."""
    passes = filter_latest_events(events, "is_pass").filter(
        is_on_pitch(START_POSITION) & is_on_pitch(END)
    )
    passes = with_split(with_match_details(passes, records, "kickoff"), train_before)
    length = metres_between(START_POSITION, END)
    features = [
        length,
        F.log1p(length),
        f"{END}.x",
        f"{END}.x - {START_POSITION}.x",
        f"abs({END}.y - {START_POSITION}.y)",
        f"abs({END}.y - 50)",
        f"greatest({END}.x - 67, 0)",
        *(f"sub_event_code = {code}" for code in _PASS_SUB_TYPES),
    ]
    predictions = classify(
        _build_examples(passes, features, "accurate"), 2, store, "pass_success"
    )
    return predictions.selectExpr(
        *_EXAMPLE_COLUMNS,
        "label = 1 AS is_accurate",
        "get(probabilities, 1) AS success_probability",
    )


def _build_examples(
    events: DataFrame, features: list[Column | str], label_col: str
) -> DataFrame:
    examples = events.select(
        *_EXAMPLE_COLUMNS,
        feature_array(features).alias("inputs"),
        F.expr(f"int({label_col}) AS label"),
    )
    return materialize(examples)
