"""Learned action values, an alternative to the fixed weights of the contribution score.

The method follows Decroos et al., "Actions Speak Louder than Goals" (2019). Two models estimate the
probabilities that the acting team scores, or concedes, within the next few actions. An action's value
is the change in scoring probability minus the change in conceding probability from the previous game state.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.pitch import (
    END,
    START_POSITION,
    goal_angle,
    metres_to_goal,
    is_on_pitch,
)
from matchlytics.models.training import (
    ModelStore,
    classify,
    feature_array,
    split_by_kickoff,
)
from matchlytics.operators.events import filter_known_players
from matchlytics.operators.play import (
    PERIOD_KEYS,
    PLAY_ORDER_COLUMNS,
    build_event_sequences,
)
from matchlytics.operators.sequences import RunningAggregate, Sequences
from matchlytics.operators.versions import current_events
from matchlytics.sources.storage import materialize

HORIZON_ACTIONS = 10

# After a longer gap than this, the previous state is ignored and the action is valued against a zero baseline.
MAX_BREAK_SECONDS = 30

_KINDS = ("pass", "duel", "shot", "free_kick")
_KIND_FLAGS = tuple(f"is_{kind}" for kind in _KINDS)


def action_values(
    events: DataFrame,
    records: DataFrame,
    train_before: datetime.date,
    store: ModelStore,
) -> DataFrame:
    """Compute ``offensive_value`` and ``defensive_value``, in goals, for each pass, duel, shot and free kick.

    Kickoff times only select the training matches; matches without one are still valued. Actions that
    cannot be placed in play order have no previous state and are dropped. Values are null unless both
    models could be fitted.
    """
    states = materialize(game_states(events, records, train_before))
    # A goal determines its own label, so goals are excluded from both the training and test splits.
    states = states.withColumn("split", F.expr("IF(scored OR own_goal, 'goal', split)"))
    for outcome in ("scores", "concedes"):
        predictions = classify(
            states.withColumn("label", F.expr(f"int({outcome})")),
            2,
            store,
            f"team_{outcome}",
        )
        states = predictions.selectExpr(
            *states.columns, f"get(probabilities, 1) AS p_{outcome}"
        )
    both_fitted = F.expr("p_scores IS NOT NULL AND p_concedes IS NOT NULL")
    final_probabilities = {
        "p_scores": F.when(
            both_fitted, F.expr("IF(scored OR own_goal, double(scored), p_scores)")
        ),
        "p_concedes": F.when(
            both_fitted, F.expr("IF(scored OR own_goal, double(own_goal), p_concedes)")
        ),
    }
    sequences = Sequences.of(
        states.withColumns(final_probabilities), PERIOD_KEYS, PLAY_ORDER_COLUMNS
    )
    state = (
        "struct(team_id, event_sec, p_scores, p_concedes, scored OR own_goal AS goal)"
    )
    is_continuation = (
        f"NOT before.goal AND event_sec - before.event_sec <= {MAX_BREAK_SECONDS}"
    )

    def build_delta_expr(team_column: str, opponent_column: str) -> str:
        return f"{team_column} - IF({is_continuation}, IF(before.team_id = team_id, before.{team_column}, before.{opponent_column}), 0)"

    return (
        sequences.with_running(before=RunningAggregate("nearest", state))
        .rows.selectExpr(
            "seq",
            "match_id",
            "player_id",
            "split",
            *_KIND_FLAGS,
            f"{build_delta_expr('p_scores', 'p_concedes')} AS offensive_value",
            f"-({build_delta_expr('p_concedes', 'p_scores')}) AS defensive_value",
        )
        .filter(" OR ".join(_KIND_FLAGS))
    )


def player_action_values(valued_actions: DataFrame) -> DataFrame:
    """Aggregate action values per known player: in total, offensive and defensive, and by action type."""
    return (
        filter_known_players(valued_actions)
        .withColumn("value", F.expr("offensive_value + defensive_value"))
        .groupBy("player_id")
        .agg(
            F.expr("count(*) AS actions"),
            F.expr("sum(value) AS total_value"),
            F.expr("avg(value) AS value_per_action"),
            F.expr("sum(offensive_value) AS offensive_value"),
            F.expr("sum(defensive_value) AS defensive_value"),
            *(
                F.expr(f"sum(value * int(is_{kind})) AS {kind}_value")
                for kind in _KINDS
            ),
        )
    )


def game_states(
    events: DataFrame, records: DataFrame, train_before: datetime.date
) -> DataFrame:
    """Build the features and labels for the game state after each action.

    The labels indicate whether the acting team scores or concedes the next goal within the horizon.
    """
    ball_position = F.when(
        F.expr("is_pass OR is_free_kick") & is_on_pitch(END), F.expr(END)
    ).when(is_on_pitch(START_POSITION), F.expr(START_POSITION))
    actions = current_events(events).filter(" OR ".join([*_KIND_FLAGS, "own_goal"]))
    base_columns = (
        *PERIOD_KEYS,
        *PLAY_ORDER_COLUMNS,
        "team_id",
        "player_id",
        "split",
        *_KIND_FLAGS,
        "scored",
        "own_goal",
    )
    actions = split_by_kickoff(actions, records, train_before).select(
        *base_columns,
        ball_position.alias("ball"),
        F.expr("IF(is_duel, duel_won, accurate AND NOT is_shot) AS keeps_ball"),
    )
    with_next_goal = (
        build_event_sequences(actions, events)
        .with_running(action_no=RunningAggregate("sum", "1"))
        .with_columns(
            goal_here=F.expr(
                "IF(scored OR own_goal, struct(action_no, team_id, scored), NULL)"
            )
        )
        .with_running(
            goal_later=RunningAggregate("nearest", "goal_here", looking="ahead")
        )
        .with_columns(goal=F.expr("coalesce(goal_here, goal_later)"))
    )
    within_horizon = f"coalesce(goal.action_no - action_no < {HORIZON_ACTIONS}, false)"
    is_goal_for = "((goal.team_id = team_id) = goal.scored)"
    location_features = [
        metres_to_goal("ball"),
        goal_angle("ball"),
        F.expr("pow(ball.x - 50, 2)"),
    ]
    possession_interactions = [
        feature * F.expr("int(keeps_ball)") for feature in location_features
    ]
    features = [
        *_KIND_FLAGS[1:],
        "keeps_ball",
        "ball IS NULL",
        *location_features,
        *possession_interactions,
    ]
    return with_next_goal.rows.select(
        *base_columns,
        feature_array(features).alias("inputs"),
        F.expr(f"{within_horizon} AND {is_goal_for} AS scores"),
        F.expr(f"{within_horizon} AND NOT {is_goal_for} AS concedes"),
    )
