"""Pair the two sides of a duel, which the provider delivers as unrelated events.

Two duel events from different teams are paired if they are mutual nearest neighbours in time.
Neighbours are found with sorted windows, which avoids an all-pairs self-join.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchlytics.codes import UNKNOWN_PLAYER
from matchlytics.functions.clock import abs_diff_millis
from matchlytics.operators.events import filter_orderable_events
from matchlytics.operators.keyed import repartition_by_keys, apply_per_key
from matchlytics.operators.play import PERIOD_KEYS
from matchlytics.operators.versions import filter_latest_events

MAX_GAP_MILLIS = 1000

# Periods are split into time buckets, padded to include each duel's nearest neighbour and that neighbour's nearest.
_BUCKET_SECONDS = 60
_PADDING_SECONDS = 2 * (MAX_GAP_MILLIS + 1) / 1000
_BUCKET_KEYS = (*PERIOD_KEYS, "stretch")


def duel_pairs(events: DataFrame) -> DataFrame:
    """Return one row per paired duel between known players, lower id first, with each side's win flag."""
    duels = apply_per_key(
        filter_orderable_events(filter_latest_events(events, "is_duel")),
        PERIOD_KEYS,
        _deduplicate_by_instant,
        census=events,
    )
    first_bucket, last_bucket = (
        _time_bucket_expr(f"event_sec + {offset}D")
        for offset in (-_PADDING_SECONDS, _PADDING_SECONDS)
    )
    bucketed_duels = duels.withColumn(
        "stretch", F.expr(f"explode(sequence({first_bucket}, {last_bucket}))")
    )
    candidate_pairs = _with_nearest_duel(
        repartition_by_keys(bucketed_duels, _BUCKET_KEYS, events.count())
    )
    # Keep mutual matches only. Buckets overlap, so emit each pair from the bucket of its earlier event.
    return (
        candidate_pairs.filter(
            f"stretch = {_time_bucket_expr('least(event_sec, nearest.event_sec)')}"
        )
        .groupBy(
            *_BUCKET_KEYS,
            F.expr("least(seq, nearest.seq)"),
            F.expr("greatest(seq, nearest.seq)"),
        )
        .agg(
            F.expr(f"count_if(player_id != {UNKNOWN_PLAYER}) AS identified_sides"),
            F.expr("min(player_id) AS player_a"),
            F.expr("max(player_id) AS player_b"),
            F.expr("min_by(won, player_id) AS a_won"),
            F.expr("max_by(won, player_id) AS b_won"),
        )
        .filter("identified_sides = 2 AND player_a < player_b")
        .select(*PERIOD_KEYS, "player_a", "player_b", "a_won", "b_won")
    )


def head_to_head(events: DataFrame) -> DataFrame:
    """Aggregate duel results for each pair of players. A win counts only if exactly one side is flagged as the winner."""
    return (
        duel_pairs(events)
        .groupBy("player_a", "player_b")
        .agg(
            F.expr("count(*) AS duels"),
            F.expr("count_if(a_won AND NOT b_won) AS a_wins"),
            F.expr("count_if(b_won AND NOT a_won) AS b_wins"),
            F.expr("count_if(a_won = b_won) AS undecided"),
        )
    )


def _deduplicate_by_instant(duels: DataFrame) -> DataFrame:
    """Keep the duel with the lowest ``seq`` per team and timestamp, as the others can never be a nearest neighbour."""
    return duels.groupBy(*PERIOD_KEYS, "team_id", "event_sec").agg(
        F.expr("min(seq) AS seq"),
        F.expr("min_by(player_id, seq) AS player_id"),
        F.expr("min_by(duel_won, seq) AS won"),
    )


def _time_bucket_expr(seconds_expr: str) -> str:
    return f"floor(({seconds_expr}) / {_BUCKET_SECONDS})"


def _with_nearest_duel(duels: DataFrame) -> DataFrame:
    """Add the ``nearest`` duel of another team within ``MAX_GAP_MILLIS``, dropping duels that have none.

    Gaps are rounded to milliseconds and ties are broken by lowest ``seq``, so the candidates include the
    whole ``cluster`` of the closest duel in each direction: all duels within a millisecond of it.
    """
    bucket_window = Window.partitionBy(*_BUCKET_KEYS)
    cluster_window = bucket_window.orderBy("milli").rangeBetween(-1, 1)
    clustered = duels.withColumn(
        "milli", F.expr("double(floor(event_sec * 1000))")
    ).withColumn(
        "cluster",
        F.collect_list(F.struct("team_id", "event_sec", "seq")).over(cluster_window),
    )

    def find_opponent_cluster(window: WindowSpec) -> Column:
        team_changed = F.lag("team_id").over(window) != F.col("team_id")
        cluster_before_change = F.when(team_changed, F.lag("cluster").over(window))
        return F.coalesce(
            F.last(cluster_before_change, ignorenulls=True).over(window), F.array()
        )

    earlier_candidates = find_opponent_cluster(
        bucket_window.orderBy("event_sec", "seq")
    )
    later_candidates = find_opponent_cluster(
        bucket_window.orderBy(F.desc("event_sec"), F.desc("seq"))
    )

    def build_sort_key(candidate: Column) -> Column:
        gap_millis = abs_diff_millis(F.col("event_sec"), candidate["event_sec"])
        is_eligible = (candidate["team_id"] != F.col("team_id")) & (
            gap_millis <= MAX_GAP_MILLIS
        )
        return F.when(
            is_eligible,
            F.struct(
                gap_millis,
                candidate["seq"].alias("seq"),
                candidate["event_sec"].alias("event_sec"),
            ),
        )

    best_candidate = F.slice(
        F.sort_array(F.array_compact(F.transform("rivals", build_sort_key))), 1, 1
    )
    duels_with_candidates = clustered.withColumn(
        "rivals", F.concat(earlier_candidates, later_candidates)
    )
    return duels_with_candidates.select(
        *duels.columns, F.explode(best_candidate).alias("nearest")
    )
