"""Player ratio metrics aggregated by team, competition and pitch zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.pitch import START_POSITION, grid_index, is_on_pitch
from matchlytics.operators.counters import count_columns, count_events, total_columns
from matchlytics.operators.events import with_event_flags
from matchlytics.operators.matches import with_match_details
from matchlytics.operators.scores import RATIOS, with_ratios

# Upper bound on event time that keeps the window start from overflowing a 64-bit integer.
MAX_EVENT_SECONDS = 9e18


def team_match_scores(events: DataFrame) -> DataFrame:
    """Compute ratios, discipline counts and pass share per team and match."""
    pass_share = (
        "try_divide(passes, sum(passes) OVER (PARTITION BY match_id)) AS pass_share"
    )
    return with_ratios(count_events(events, ["match_id", "team_id"])).selectExpr(
        "match_id",
        "team_id",
        "passes",
        "shots",
        "fouls",
        "own_goals",
        *RATIOS,
        pass_share,
    )


def ratio_rollup(events: DataFrame, records: DataFrame) -> DataFrame:
    """Compute ratios from summed counts at player, team, competition and overall grain.

    Events are pre-aggregated per match, so the join and rollup process counts instead of raw events.
    """
    rollup_cols = ("competition_id", "team_id", "player_id")
    counters = with_match_details(
        count_events(events, ["match_id", "team_id", "player_id"]),
        records,
        "competition_id",
    )
    grain = """CASE WHEN player_id IS NOT NULL THEN 'player' WHEN team_id IS NOT NULL THEN 'team'
                    WHEN competition_id IS NOT NULL THEN 'competition' ELSE 'all' END AS grain"""
    totals = counters.rollup(*rollup_cols).agg(*total_columns()).filter("events > 0")
    return with_ratios(totals).selectExpr(grain, *rollup_cols, "events", *RATIOS)


def pitch_zone_profile(events: DataFrame, grid_size: int = 5) -> DataFrame:
    """Compute each team's event share and pass, duel and shot ratios per zone of a square pitch grid."""
    keys = ("team_id", "zone_x", "zone_y")
    zoned_events = events.filter(is_on_pitch(START_POSITION)).withColumns(
        {
            f"zone_{axis}": grid_index(f"{START_POSITION}.{axis}", grid_size)
            for axis in "xy"
        }
    )
    return with_ratios(count_events(zoned_events, keys)).selectExpr(
        *keys,
        "events",
        "events / sum(events) OVER (PARTITION BY team_id) AS event_share",
        *RATIOS[:3],
    )


def team_momentum(
    events: DataFrame, length_sec: int = 900, slide_sec: int = 300
) -> DataFrame:
    """Aggregate team activity over sliding windows within each match period. Accepts batch or streaming events."""
    first_window = f"greatest(floor((event_sec - {length_sec}) / {slide_sec}) + 1, 0)"
    last_window = f"floor(event_sec / {slide_sec})"
    windowed = (
        with_event_flags(events)
        .filter(f"event_sec BETWEEN 0 AND {MAX_EVENT_SECONDS}")
        .withColumn(
            "window_no", F.expr(f"explode(sequence({first_window}, {last_window}))")
        )
        .withColumn("window_sec", F.expr(f"window_no * {slide_sec}"))
    )
    keys = ("match_id", "match_period", "team_id", "window_sec")
    accurate_passes = "accurate_normal_passes + accurate_key_passes AS accurate_passes"
    counters = windowed.dropna(subset=keys).groupBy(*keys).agg(*count_columns())
    return counters.selectExpr(
        *keys, "events", "passes", accurate_passes, "duels_won", "shots"
    )
