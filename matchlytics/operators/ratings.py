"""Opponent-adjusted ratings, computed with iterative joins."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.operators.keyed import repartition_by_keys, lookup_join
from matchlytics.operators.matches import unpivot_team_results
from matchlytics.sources.outputs import create_empty_df
from matchlytics.sources.storage import exists, materialize, new_scratch_path, stored

STEPS_PER_CHECKPOINT = 5

ELO_INITIAL_RATING = 1500
ELO_K_FACTOR = 20
ELO_SCALE = 400

_DAILY_ELO_SCHEMA = "team_id STRING, match_day DATE, played BIGINT, rating_before DOUBLE, rating_after DOUBLE"


def compute_elo_ratings(results: DataFrame) -> DataFrame:
    """Compute each team's Elo rating before and after each of its match days.

    Days are processed sequentially because each depends on earlier ones; matches within a day are
    rated in parallel. Matches are partitioned by day and updated ratings by the team's next match
    day, so each iteration reads and shuffles only the teams playing that day.
    """
    spark = results.sparkSession
    scratch_dir = new_scratch_path(spark, "elo")
    schedule = _build_team_schedule(results)
    schedule.hint("rebalance", "match_day").write.parquet(
        f"{scratch_dir}/sides", partitionBy="match_day"
    )
    schedule = spark.read.schema(schedule.schema).parquet(f"{scratch_dir}/sides")

    def read_history(partition: str = "") -> DataFrame:
        path = f"{scratch_dir}/history/{partition}"
        return (
            spark.read.schema(_DAILY_ELO_SCHEMA).parquet(path)
            if exists(spark, path)
            else create_empty_df(spark, _DAILY_ELO_SCHEMA)
        )

    # Safe to collect: the size is bounded by the number of calendar days, not the number of matches.
    for day in sorted(
        row.match_day for row in schedule.select("match_day").distinct().collect()
    ):
        ratings = _update_daily_ratings(
            schedule.filter(f"match_day = DATE '{day}'"),
            read_history(f"next_day={day}"),
        )
        ratings.write.parquet(
            f"{scratch_dir}/history", mode="append", partitionBy="next_day"
        )
    return read_history().drop("next_day")


def _build_team_schedule(results: DataFrame) -> DataFrame:
    """Return each team's ``result`` and next match day (``next_day``) for every match with a kickoff time."""
    team_results = stored(
        unpivot_team_results(results.filter("kickoff IS NOT NULL")).selectExpr(
            "match_id",
            "team_id",
            "date(kickoff) AS match_day",
            "(signum(goals_for - goals_against) + 1) / 2 AS result",
        )
    )
    next_day = F.expr("lead(match_day) OVER (PARTITION BY team_id ORDER BY match_day)")
    match_days = (
        team_results.select("team_id", "match_day")
        .distinct()
        .withColumn("next_day", next_day)
    )
    return team_results.join(match_days, ["team_id", "match_day"])


def _update_daily_ratings(
    team_results: DataFrame, previous_ratings: DataFrame
) -> DataFrame:
    """Apply one day's results to the previous ratings. New teams start at the initial rating."""
    match_window = "PARTITION BY match_id ORDER BY team_id"
    opponent_rating = f"coalesce(lag(rating_before) OVER ({match_window}), lead(rating_before) OVER ({match_window}))"
    expected_score = (
        f"1 / (1 + pow(10, ({opponent_rating} - rating_before) / {ELO_SCALE}))"
    )
    return (
        team_results.join(
            previous_ratings.select("team_id", "rating_after"), "team_id", "left"
        )
        .withColumn(
            "rating_before", F.expr(f"coalesce(rating_after, {ELO_INITIAL_RATING})")
        )
        .withColumn("gain", F.expr(f"{ELO_K_FACTOR} * (result - {expected_score})"))
        .groupBy("team_id", "match_day", "next_day", "rating_before")
        .agg(
            F.expr("count(*) AS played"),
            F.expr("rating_before + sum(gain) AS rating_after"),
        )
    )


def fit_duel_strengths(head_to_head: DataFrame, iterations: int = 20) -> DataFrame:
    """Fit Bradley-Terry strengths to head-to-head duel records using the MM algorithm of Hunter (2004).

    Every player is credited with one win and one loss against an opponent of strength 1, which
    keeps the strength of an unbeaten or winless player finite and positive. Each iteration reads the
    previous strengths exactly once, so the query plan grows linearly between checkpoints.
    """
    points_sql = "stack(2, player_a, a_wins + undecided / 2, player_b, b_wins + undecided / 2) AS (player_id, duel_points)"
    duel_results = stored(
        head_to_head.selectExpr("player_a", "player_b", "duels", points_sql)
    )
    totals = duel_results.groupBy("player_id").agg(
        F.expr("sum(duels) AS duels"), F.expr("sum(duel_points) AS duel_points")
    )
    strengths = totals.selectExpr("player_id", "1D AS strength")
    row_count = duel_results.count()
    for batch in itertools.batched(range(iterations), STEPS_PER_CHECKPOINT):
        for _ in batch:
            strengths = _update_strengths(strengths, duel_results, row_count)
        strengths = materialize(strengths)
    return totals.join(strengths, "player_id")


def _update_strengths(
    strengths: DataFrame, duel_results: DataFrame, row_count: int
) -> DataFrame:
    return (
        repartition_by_keys(
            lookup_join(duel_results, strengths, ["player_id"], "inner"),
            ["player_a", "player_b"],
            row_count,
        )
        .withColumn(
            "exposure",
            F.expr("duels / sum(strength) OVER (PARTITION BY player_a, player_b)"),
        )
        .groupBy("player_id")
        .agg(
            F.expr(
                "(sum(duel_points) + 1) / (2 / (any_value(strength) + 1) + sum(exposure)) AS strength"
            )
        )
    )
