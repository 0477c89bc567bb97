"""Event sequence analysis: possession chains, passing networks and key pass conversion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.codes import UNKNOWN_PLAYER
from matchlytics.functions.clock import abs_diff_millis
from matchlytics.operators.events import filter_known_players, filter_orderable_events
from matchlytics.operators.sequences import RunningAggregate, Sequences
from matchlytics.operators.versions import current_events, filter_latest_events

PERIOD_KEYS = ("match_id", "match_period")
PLAY_ORDER_COLUMNS = ("event_sec", "seq")


def build_event_sequences(
    events: DataFrame, all_events: DataFrame, *extra_keys: str
) -> Sequences:
    """Build per-period sequences of ``events`` in play order, estimating sizes from the superset ``all_events``."""
    return Sequences.of(
        filter_orderable_events(events),
        (*PERIOD_KEYS, *extra_keys),
        PLAY_ORDER_COLUMNS,
        census=all_events,
    )


def possession_chains(events: DataFrame) -> DataFrame:
    """Aggregate consecutive passes, free kicks and shots by the same team into possession chains.

    A free kick starts a chain and a shot ends one. Other event types are ignored and do not break a chain.
    """
    actions = current_events(events).filter("is_pass OR is_free_kick OR is_shot")
    actions = actions.select(
        *PERIOD_KEYS,
        *PLAY_ORDER_COLUMNS,
        "team_id",
        "is_pass",
        "is_free_kick",
        "is_shot",
        "scored",
    )
    chains = build_event_sequences(actions, events).with_segments(
        "chain_no",
        ["team_id", "is_shot"],
        "is_free_kick OR previous.is_shot OR team_id != previous.team_id",
    )
    return (
        chains.rows.groupBy(*PERIOD_KEYS, "chain_no", "team_id")
        .agg(
            F.expr("min(event_sec) AS start_sec"),
            F.expr("max(event_sec) AS end_sec"),
            F.expr("count(*) AS actions"),
            F.expr("count_if(is_pass) AS passes"),
            F.expr("bool_or(is_shot) AS ends_in_shot"),
            F.expr("bool_or(scored) AS scored"),
        )
        .withColumn("chain_no", F.expr("int(chain_no)"))
    )


def pass_network(events: DataFrame) -> DataFrame:
    """Count completed passes per passer and receiver. The receiver is the next event's player, if a teammate."""
    actions = current_events(events).selectExpr(
        *PERIOD_KEYS,
        *PLAY_ORDER_COLUMNS,
        "team_id",
        "player_id",
        "key_pass",
        "is_pass AND accurate AS accurate_pass",
    )
    with_next_event = build_event_sequences(actions, events).with_running(
        next=RunningAggregate("nearest", "struct(team_id, player_id)", looking="ahead")
    )
    completed_passes = filter_known_players(with_next_event.rows).filter(
        f"accurate_pass AND next.team_id = team_id AND next.player_id NOT IN (player_id, {UNKNOWN_PLAYER})"
    )
    edge_keys = (
        "team_id",
        F.expr("player_id AS passer_id"),
        F.expr("next.player_id AS receiver_id"),
    )
    return completed_passes.groupBy(*edge_keys).agg(
        F.expr("count(*) AS passes"),
        F.expr("count_if(key_pass) AS key_passes"),
        F.expr("count(DISTINCT match_id) AS match_count"),
    )


def key_pass_conversion(events: DataFrame, window_seconds: int = 10) -> DataFrame:
    """Count each player's key passes followed by a team shot within ``window_seconds``, and how many led to a goal."""
    actions = filter_latest_events(events, "is_shot OR (is_pass AND key_pass)")
    actions = actions.select(
        *PERIOD_KEYS, *PLAY_ORDER_COLUMNS, "team_id", "player_id", "is_shot", "scored"
    )
    with_next_shot = build_event_sequences(actions, events, "team_id").with_running(
        shot=RunningAggregate(
            "nearest", "IF(is_shot, struct(event_sec, scored), NULL)", looking="ahead"
        )
    )
    return (
        filter_known_players(with_next_shot.rows)
        .filter("NOT is_shot")
        .withColumn(
            "in_time",
            abs_diff_millis(F.col("event_sec"), F.col("shot.event_sec"))
            <= window_seconds * 1000,
        )
        .groupBy("player_id")
        .agg(
            F.expr("count(*) AS key_passes"),
            F.expr("count_if(in_time) AS led_to_shot"),
            F.expr("count_if(in_time AND shot.scored) AS led_to_goal"),
        )
        .withColumn("shot_rate", F.expr("led_to_shot / key_passes"))
    )
