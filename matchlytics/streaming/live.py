"""Live views: running totals, leaderboards and momentum.

No watermark is used, because feeds resend lines a day late and those must still be counted. Only
per-player totals, whose state does not grow over time, use Spark's state store. Per-match counts
are stored in tables, so past matches add no processing cost until late data arrives for them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.functions.rounding import rounded_sort_key
from matchlytics.operators.counters import MATCH_PLAYER, add_events, count_columns
from matchlytics.operators.events import (
    FLAG_SOURCES,
    filter_known_players,
    with_event_flags,
)
from matchlytics.operators.keyed import top_per_key
from matchlytics.operators.records import extract_events
from matchlytics.operators.register import INITIAL_SCORE
from matchlytics.operators.scores import with_scores
from matchlytics.operators.teams import MAX_EVENT_SECONDS, team_momentum
from matchlytics.operators.versions import get_registered_players
from matchlytics.sources.lookups import KeyLookup
from matchlytics.sources.storage import cached
from matchlytics.streaming.job import FeedJob
from matchlytics.streaming.scoring import SCORED_COUNTERS_SCHEMA


class PlayerTotals(FeedJob):
    """Maintain each player's running score across the entire feed. Registered players start at 0."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str, players: DataFrame):
        super().__init__(spark, output)
        self.players = players
        schema = """player_id BIGINT, player_name STRING, events BIGINT, fouls BIGINT, own_goals BIGINT,
                    contribution DOUBLE, last_seen TIMESTAMP_NTZ"""
        self.totals = self.keyed_table("totals", schema, ["player_id"])

    def prepare(self) -> None:
        zero_counts = (f"0L AS {name}" for name in ("events", "fouls", "own_goals"))
        initial_exprs = (
            *zero_counts,
            f"{INITIAL_SCORE}D AS contribution",
            "CAST(NULL AS TIMESTAMP_NTZ) AS last_seen",
        )
        self.totals.seed(
            get_registered_players(self.players, "player_name").selectExpr(
                "*", *initial_exprs
            )
        )

    def plan(self, feed: DataFrame) -> DataFrame:
        events_by_player = with_event_flags(
            extract_events(feed, ["player_id", *FLAG_SOURCES])
        ).groupBy("player_id")
        totals = with_scores(
            events_by_player.agg(
                *count_columns(), F.expr("max(received_at) AS last_seen")
            )
        )
        return totals.select(
            "player_id", "events", "fouls", "own_goals", "contribution", "last_seen"
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        names = self.totals.read(
            before_batch=0, matching=batch_df.select("player_id")
        ).select("player_id", "player_name")
        self.totals.upsert(names.join(batch_df, "player_id", "right"), batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


class LiveLeaderboard(FeedJob):
    """Publish each feed's top single-match performances after every micro-batch.

    Scores can decrease, so the leaderboard is selected from a longer shortlist. The shortlist ends with a cutoff
    row (``is_bar``), a copy of the best entry ever evicted, and contains every entry ranked above it. Each batch
    merges its updated scores into the shortlist. A feed's history is rescanned only when ``reserve`` is exhausted.
    """

    def __init__(
        self, spark: SparkSession, output: str, places: int = 10, reserve: int = 500
    ):
        super().__init__(spark, output)
        self.places, self.reserve = places, reserve
        entry_ddl = "match_id BIGINT, player_id BIGINT, performance DOUBLE"
        scores_ddl = f"match_id BIGINT, feed_name STRING, player_id BIGINT, {SCORED_COUNTERS_SCHEMA}"
        self.scores = self.keyed_table(
            "scores", scores_ddl, ["match_id", "feed_name", "player_id"]
        )
        ranking_ddl = f"feed_name STRING, place INT, {entry_ddl}"
        self.shortlists = self.keyed_table(
            "shortlists", f"{ranking_ddl}, is_bar BOOLEAN", ["feed_name"]
        )
        self.boards = self.keyed_table("boards", ranking_ddl, ["feed_name"])

    def plan(self, feed: DataFrame) -> DataFrame:
        events = filter_known_players(
            extract_events(feed, ["player_id", *FLAG_SOURCES])
        )
        return events.select(*self.scores.keys, *FLAG_SOURCES)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = self.scores.keys
        existing_scores = self.scores.read(batch_id, matching=batch_df.select(*keys))
        self.scores.upsert(
            with_scores(add_events(existing_scores, batch_df, keys)), batch_id
        )

        updated_entries = self._entries(self.scores.changes(batch_id))
        existing_entries = self.shortlists.read(
            batch_id, matching=batch_df.select("feed_name")
        ).drop("place")
        merged = existing_entries.join(
            updated_entries, [*keys, "is_bar"], "left_anti"
        ).unionByName(updated_entries)
        with cached(self._shortlist(merged)) as shortlists:
            exhausted_feeds = KeyLookup(
                shortlists.filter(f"is_bar AND place <= {self.places}").select(
                    "feed_name"
                )
            )
            if exhausted_feeds.ranges:
                rebuilt = self._shortlist(
                    self._entries(
                        exhausted_feeds.select_from(self.scores.read(batch_id + 1))
                    )
                )
                shortlists = shortlists.join(
                    exhausted_feeds.rows, "feed_name", "left_anti"
                ).unionByName(rebuilt)
            self.shortlists.upsert(shortlists, batch_id)
        self.boards.upsert(
            self.shortlists.changes(batch_id).filter(f"place <= {self.places}"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.boards.read()

    def _entries(self, scores: DataFrame) -> DataFrame:
        return scores.selectExpr(*self.scores.keys, "performance", "false AS is_bar")

    def _shortlist(self, entries: DataFrame) -> DataFrame:
        """Rank each feed's entries up to the existing cutoff or the first overflow row, which becomes the cutoff."""
        order_by = [
            rounded_sort_key("performance", 8).desc(),
            *MATCH_PLAYER,
            F.desc("is_bar"),
        ]
        capacity = self.places + self.reserve
        return (
            top_per_key(entries, ["feed_name"], order_by, capacity + 1)
            .withColumn("is_bar", F.expr(f"is_bar OR place > {capacity}"))
            .withColumn(
                "bar_place",
                F.expr("min(IF(is_bar, place, NULL)) OVER (PARTITION BY feed_name)"),
            )
            .filter("bar_place IS NULL OR place <= bar_place")
            .drop("bar_place")
        )


class TeamMomentum(FeedJob):
    """Aggregate each team's activity over 15-minute sliding windows of match time.

    Events whose ``event_sec`` would overflow the window index are quarantined in ``beyond_clock``.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = """match_id BIGINT, match_period STRING, team_id BIGINT, window_sec BIGINT,
                    events BIGINT, passes BIGINT, accurate_passes BIGINT, duels_won BIGINT, shots BIGINT"""
        self.windows = self.keyed_table(
            "momentum", schema, ["match_id", "match_period", "team_id", "window_sec"]
        )
        self.beyond_clock = self.append_table(
            "beyond_clock", "line_no BIGINT, match_id BIGINT, event_sec DOUBLE"
        )

    def plan(self, feed: DataFrame) -> DataFrame:
        columns = ["team_id", "match_period", "event_sec", *FLAG_SOURCES]
        return extract_events(feed, columns).select("line_no", "match_id", *columns)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.beyond_clock.append(
            batch_df.filter(f"event_sec > {MAX_EVENT_SECONDS}"), batch_id
        )
        self.windows.add(team_momentum(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()
