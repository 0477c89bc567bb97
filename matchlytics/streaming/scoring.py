"""Streaming jobs that score players per two-second arrival window or per match.

Each job stores counters alongside the scores. A micro-batch adds its counts to the stored counters
and rescores only the affected rows. As a result, late data is never dropped, the output is
independent of batch boundaries, and streaming state does not grow with the feed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlytics.operators.counters import COUNTERS, MATCH_PLAYER, add_events
from matchlytics.operators.keyed import lookup_join
from matchlytics.operators.rosters import (
    explode_rosters,
    with_normalized_contribution,
    with_playing_time,
)
from matchlytics.operators.scores import RATIOS, with_scores
from matchlytics.rules import Profile
from matchlytics.sources import storage
from matchlytics.sources.roster_csv import read_rosters, write_roster_bundle
from matchlytics.sources.schemas import TEAMS_DATA_DDL
from matchlytics.streaming.job import (
    MixedBatch,
    MixedFeedJob,
    decode_matches,
    upsert_latest_records,
    print_batch,
    with_arrival_window,
)

SCORED_COUNTERS_SCHEMA = ", ".join(
    [
        *(f"{name} BIGINT" for name in COUNTERS),
        *(f"{name} DOUBLE" for name in (*RATIOS, "contribution", "performance")),
    ]
)
_WEIGHTED_SCHEMA = "weight DOUBLE, normalized_contribution DOUBLE"


class PerBatchScores(MixedFeedJob):
    """Score each player independently per two-second arrival window, across feeds and matches."""

    profile = Profile.INTENDED
    published: Sequence[str] = (
        *RATIOS,
        "fouls",
        "own_goals",
        "contribution",
        "performance",
    )
    prints_batches = False

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        # window_no is the leading key column because Spark cannot do data skipping on TIMESTAMP_NTZ.
        schema = f"window_no BIGINT, batch_start TIMESTAMP_NTZ, player_id BIGINT, {SCORED_COUNTERS_SCHEMA}"
        self.scores = self.keyed_table(
            "scores", schema, ["window_no", "batch_start", "player_id"]
        )

    def update(self, batch: MixedBatch, batch_id: int) -> None:
        keys = self.scores.keys
        events = with_arrival_window(batch.events)
        stored_scores = self.scores.read(batch_id, matching=events.select(*keys))
        self.scores.upsert(
            with_scores(add_events(stored_scores, events, keys), self.profile), batch_id
        )
        if self.prints_batches:
            print_batch(self._publish(self.scores.changes(batch_id)), batch_id)

    def result(self) -> DataFrame:
        return self._publish(self.scores.read())

    def _publish(self, scores: DataFrame) -> DataFrame:
        return scores.filter("contribution IS NOT NULL").select(
            "batch_start", "player_id", *self.published
        )


class ContributionAsWritten(PerBatchScores):
    """Score each two-second arrival window with the legacy formulas and print a few results per batch."""

    profile = Profile.AS_WRITTEN
    published = (*RATIOS[:3], "contribution")
    prints_batches = True


class NormalizedAsWritten(MixedFeedJob):
    """Normalize each window's legacy contributions by playing time, using the roster as of the window's end.

    Rosters are written to and read back from CSV files. Their weights are indexed by match on read,
    so later batches do not need to scan every file.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        base_schema = "match_id BIGINT, batch_start TIMESTAMP_NTZ, player_id BIGINT"
        self.scores = self.keyed_table(
            "scores",
            f"{base_schema}, {SCORED_COUNTERS_SCHEMA}, {_WEIGHTED_SCHEMA}",
            ["match_id", "batch_start", "player_id"],
        )
        self.weights = self.keyed_table(
            "weights",
            f"{base_schema}, line_no BIGINT, weight DOUBLE",
            ["match_id", "line_no"],
        )

    def update(self, batch: MixedBatch, batch_id: int) -> None:
        if batch.has_match_lines:
            self._keep_rosters(with_arrival_window(batch.match_lines), batch_id)
        else:
            self.weights.skip(batch_id)
        with storage.cached(self._running_totals(batch, batch_id)) as totals:
            weights = self.weights.read(batch_id + 1, matching=batch.matches)
            weighted = lookup_join(
                totals,
                _get_rosters_as_of_window(totals, weights),
                ["match_id", "batch_start"],
            ).join(
                weights.select("line_no", *MATCH_PLAYER, "weight"),
                ["line_no", *MATCH_PLAYER],
                "left",
            )
            self.scores.upsert(
                with_normalized_contribution(with_scores(weighted, Profile.AS_WRITTEN)),
                batch_id,
            )
        print_batch(self._publish(self.scores.changes(batch_id)), batch_id)

    def result(self) -> DataFrame:
        return self._publish(self.scores.read())

    def _running_totals(self, batch: MixedBatch, batch_id: int) -> DataFrame:
        """Return updated counters for the batch's event keys, or for its entire matches if it has match records."""
        keys = self.scores.keys
        events = with_arrival_window(batch.events)
        stored_scores = self.scores.read(batch_id, matching=batch.matches)
        if not batch.has_match_lines:
            stored_scores = stored_scores.join(events, keys, "left_semi")
        return add_events(stored_scores, events, keys)

    def _keep_rosters(self, match_lines: DataFrame, batch_id: int) -> None:
        roster_dir = f"{self.output}/rosters/batch-{batch_id:08d}"
        if not storage.exists(self.spark, roster_dir):
            entries = explode_rosters(
                decode_matches(match_lines), ["match_id", "line_no"]
            )
            with storage.staged(self.spark, roster_dir) as staging_dir:
                entries = entries.withColumnRenamed("weight_as_written", "contri")
                write_roster_bundle(entries, staging_dir, ["match_id", "line_no"])
        first_weights = (
            read_rosters(self.spark, roster_dir, "match_id BIGINT, line_no BIGINT")
            .groupBy("line_no", "player_id")
            .agg(F.expr("min_by(contri, roster_pos) AS weight"))
        )
        # A match record with an empty roster still needs a row because it supersedes the previous roster.
        self.weights.upsert(
            match_lines.join(first_weights, "line_no", "left"), batch_id
        )

    @staticmethod
    def _publish(scores: DataFrame) -> DataFrame:
        scored = scores.filter("contribution IS NOT NULL")
        return scored.select(
            "batch_start",
            *MATCH_PLAYER,
            "contribution",
            "weight",
            "normalized_contribution",
        )


class PerMatchScores(MixedFeedJob):
    """Maintain per-match player scores, weighted by the latest roster regardless of when it arrives."""

    published = (
        "fouls",
        "own_goals",
        "contribution",
        "weight",
        "normalized_contribution",
        "performance",
    )

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = f"match_id BIGINT, player_id BIGINT, team_id STRING, {SCORED_COUNTERS_SCHEMA}, {_WEIGHTED_SCHEMA}"
        self.scores = self.keyed_table("scores", schema, MATCH_PLAYER)
        self.rosters = self.keyed_table(
            "rosters",
            f"match_id BIGINT, line_no BIGINT, {TEAMS_DATA_DDL}",
            ["match_id"],
        )

    def update(self, batch: MixedBatch, batch_id: int) -> None:
        rosters = upsert_latest_records(self.rosters, batch, batch.matches, batch_id)
        totals = add_events(
            self.scores.read(batch_id, matching=batch.matches), batch.events
        )
        self.scores.upsert(with_playing_time(with_scores(totals), rosters), batch_id)

    def result(self) -> DataFrame:
        return self.scores.read().select(*MATCH_PLAYER, "team_id", *self.published)


def _get_rosters_as_of_window(totals: DataFrame, weights: DataFrame) -> DataFrame:
    """Return, per match and window, the ``line_no`` of the latest match record received in or before that window."""
    keys = ["match_id", "batch_start"]
    timeline = weights.select(*keys, "line_no").unionByName(
        totals.select(*keys), allowMissingColumns=True
    )
    cumulative_window = Window.partitionBy("match_id").orderBy("batch_start")
    latest_per_window = timeline.groupBy(*keys).agg(F.expr("max(line_no) AS line_no"))
    return latest_per_window.withColumn(
        "line_no", F.max("line_no").over(cumulative_window)
    )
