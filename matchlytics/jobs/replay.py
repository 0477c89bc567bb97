"""End-to-end replay from JSON archives through the interleaved feed to per-player match scores."""

from pyspark.sql import DataFrame, SparkSession

from matchlytics.jobs.archives import build_feed, load_archive
from matchlytics.operators.counters import MATCH_PLAYER
from matchlytics.sources.feed import stream_text_files
from matchlytics.sources.outputs import SnapshotTable, VersionedFolder
from matchlytics.streaming.capture import run_on_raw_lines
from matchlytics.streaming.scoring import PerMatchScores


def replay_archive(
    spark: SparkSession, archive: str, checkpoint: str, output: str
) -> DataFrame:
    """Load JSON archives, write them as an interleaved feed, score it as a stream and publish the scores.

    A replay is named after the last sequence number loaded, so a rerun resumes with the same feed
    and checkpoint, and starts a new replay only if more files have arrived.
    Events missing a match or player id are written to the replay's ``scoring/quarantine``.
    """
    tables = load_archive(spark, archive, output)
    replay_name = f"replay-{tables.last_seq():015d}"
    replay_path = f"{output}/{replay_name}"
    feed_versions = VersionedFolder(spark, f"{replay_path}/feed")
    if not feed_versions.exists():
        build_feed(
            spark,
            tables.location("events"),
            tables.location("matches"),
            replay_path,
            bundled=True,
        )

    job = PerMatchScores(spark, f"{replay_path}/scoring")
    lines = stream_text_files(spark, f"{feed_versions.current_folder()}/text")
    run_on_raw_lines(
        job,
        lines,
        f"{replay_path}/log",
        f"{checkpoint}/{replay_name}",
        until_caught_up=True,
    )
    scores = job.scores.read().select(
        *MATCH_PLAYER, "team_id", "events", *job.published
    )
    return SnapshotTable(spark, f"{output}/scores").publish(scores)
