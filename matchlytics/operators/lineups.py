"""Lineup metrics: on-pitch goal difference, minutes shared by teammates and substitution impact.

Substitutions are recorded in whole minutes, so events are aggregated per minute before joining to rosters.
Each match then contributes about a hundred rows per team to the join, regardless of its event count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.clock import match_minute
from matchlytics.operators.counters import MATCH_PLAYER
from matchlytics.operators.events import filter_known_players
from matchlytics.operators.matches import fixtures, goal_tallies, goals_for_sql
from matchlytics.operators.rosters import (
    END_MINUTE_SQL,
    START_MINUTE_SQL,
    compute_player_minutes,
    substitutions,
)
from matchlytics.operators.versions import (
    current_events,
    filter_latest_events,
    first_records,
)


def on_pitch_goal_difference(events: DataFrame, records: DataFrame) -> DataFrame:
    """Count goals for and against each player's team while the player was on the pitch."""
    # Non-goal events get a null minute and aggregate into one row per team, which shows that the match was played.
    timed_events = current_events(events).withColumn(
        "minute", F.when(F.expr("scored OR own_goal"), match_minute())
    )
    spells = (
        compute_player_minutes(first_records(records))
        .join(fixtures(records), "match_id")
        .withColumn(
            "opponent_id", F.expr("IF(team_id = home_team, away_team, home_team)")
        )
    )
    is_on_pitch = "minute >= on_minute AND (off_minute IS NULL OR minute < off_minute)"
    return (
        spells.join(goal_tallies(timed_events, "minute"), "match_id")
        .groupBy("match_id", "team_id", "player_id", "minutes")
        .agg(
            F.expr(
                f"sum(IF({is_on_pitch}, {goals_for_sql('team_id', 'opponent_id')}, 0)) AS goals_for"
            ),
            F.expr(
                f"sum(IF({is_on_pitch}, {goals_for_sql('opponent_id', 'team_id')}, 0)) AS goals_against"
            ),
        )
        .withColumn("goal_difference", F.expr("goals_for - goals_against"))
    )


def teammate_minutes(scores: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the minutes each pair of teammates played together and their mean performance in those matches.

    Pairs are generated within a single lineup, so the number of pairs per match does not grow with the data.
    """
    spell_sql = f"struct(player_id, {START_MINUTE_SQL} AS start, {END_MINUTE_SQL} AS end, performance)"
    lineups = (
        filter_known_players(compute_player_minutes(first_records(records)))
        .filter("minutes > 0")
        .join(scores.select(*MATCH_PLAYER, "performance"), list(MATCH_PLAYER), "left")
        .groupBy("match_id", "team_id")
        .agg(F.expr(f"sort_array(collect_list({spell_sql})) AS spells"))
    )
    return (
        lineups.selectExpr("team_id", "spells", "posexplode(spells) AS (position, a)")
        .selectExpr(
            "team_id", "a", "explode(slice(spells, position + 2, size(spells))) AS b"
        )
        .withColumn(
            "overlap", F.expr("least(a.end, b.end) - greatest(a.start, b.start)")
        )
        .filter("overlap > 0")
        .groupBy(
            "team_id",
            F.expr("a.player_id AS player_a"),
            F.expr("b.player_id AS player_b"),
        )
        .agg(
            F.expr("count(*) AS matches_together"),
            F.expr("sum(overlap) AS minutes_together"),
            F.expr("avg((a.performance + b.performance) / 2) AS pair_performance"),
        )
    )


def substitution_impact(
    events: DataFrame, records: DataFrame, window_minutes: int = 15
) -> DataFrame:
    """Count shots for and against a team in the ``window_minutes`` before and after each of its substitutions."""
    shots = (
        filter_latest_events(events, "is_shot AND team_id IS NOT NULL")
        .groupBy(
            "match_id",
            F.expr("string(team_id) AS acting_team"),
            match_minute().alias("minute"),
        )
        .agg(F.expr("count(*) AS shots"))
    )
    side_filters = {"for": "acting_team = team_id", "against": "acting_team != team_id"}
    window_filters = {
        "before": f"minute >= bigint(sub_minute) - {window_minutes} AND minute < sub_minute",
        "after": f"minute >= sub_minute AND minute < bigint(sub_minute) + {window_minutes}",
    }
    count_exprs = (
        F.expr(
            f"sum(IF({side_filter} AND {window_filter}, shots, 0)) AS shots_{side}_{window}"
        )
        for side, side_filter in side_filters.items()
        for window, window_filter in window_filters.items()
    )
    subs = substitutions(first_records(records))
    return subs.join(shots, "match_id", "left").groupBy(*subs.columns).agg(*count_exprs)
