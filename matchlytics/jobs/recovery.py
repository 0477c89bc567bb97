"""Recover records from quarantined feed lines, such as records concatenated without a newline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.functions.json_split import split_json
from matchlytics.functions.strict_json import allow_duplicate_keys
from matchlytics.operators.keyed import get_shuffle_partitions
from matchlytics.operators.records import (
    EVENT,
    INVALID,
    MATCH,
    extract_events,
    match_records,
    parse_feed,
)
from matchlytics.sources.outputs import RunTables
from matchlytics.sources.schemas import EVENT_FIELDS, MATCH_FIELDS, columns_ddl
from matchlytics.sources.storage import stored
from matchlytics.sources.tables import read_table

_LINEAGE_SCHEMA = "line_no BIGINT, feed_name STRING, received_at TIMESTAMP_NTZ"


class RecoveredRecords(RunTables):
    """Tables written under ``output`` by all runs of :func:`recover_quarantine`."""

    def __init__(self, spark: SparkSession, output: str):
        schemas = {
            "events": f"{_LINEAGE_SCHEMA}, piece_pos INT, {columns_ddl(EVENT_FIELDS)}",
            "matches": f"{_LINEAGE_SCHEMA}, piece_pos INT, {columns_ddl(MATCH_FIELDS)}",
            "lines": f"{_LINEAGE_SCHEMA}, line_text STRING, records BIGINT, wholly_recovered BOOLEAN",
        }
        super().__init__(spark, f"{output}/recoveries", schemas)

    def inventory(self) -> DataFrame:
        """Return the source line, position, kind and ids of each recovered record."""
        lineage_cols = ("line_no", "piece_pos")
        event_cols = ("match_id", "player_id", "event_uid", "event_code")
        events = self.read("events").selectExpr(
            *lineage_cols, f"'{EVENT}' AS kind", *event_cols
        )
        matches = self.read("matches").selectExpr(
            *lineage_cols, f"'{MATCH}' AS kind", "match_id"
        )
        return events.unionByName(matches, allowMissingColumns=True)

    def leftovers(self) -> DataFrame:
        """Return the lines that were not fully recovered, with their text and count of recovered ``records``."""
        return (
            self.read("lines").filter("NOT wholly_recovered").drop("wholly_recovered")
        )


def recover_quarantine(
    spark: SparkSession, quarantine: str, output: str
) -> RecoveredRecords:
    """Recover concatenated, array-wrapped or multiline records from invalid feed lines.

    ``quarantine`` is a streaming job's quarantine table or a full feed log. Each line is parsed from the
    start for as long as it contains complete JSON values, and each value is validated as a separate line.
    Lines processed by an earlier run are skipped.
    """
    allow_duplicate_keys(spark)
    recovered = RecoveredRecords(spark, output)
    lines = read_table(spark, "feed_lines", quarantine)
    invalid_lines = (
        parse_feed(lines).filter(f"kind = '{INVALID}'").select(*lines.columns)
    )
    pending = stored(
        invalid_lines.join(recovered.read("lines"), "line_no", "left_anti")
    )
    pieces = stored(
        split_json(pending, "line_text").repartition(
            get_shuffle_partitions(spark), "line_no", "piece_pos"
        )
    )
    # Replacing newlines is safe because in valid JSON they can only be whitespace.
    parsed = parse_feed(
        pieces.withColumn("line_text", F.expr(r"replace(piece, '\n', ' ')"))
    )
    recovery_stats = parsed.groupBy("line_no").agg(
        F.expr(f"count_if(kind != '{INVALID}') AS records"),
        F.expr(f"every(coalesce(complete, kind != '{INVALID}')) AS wholly_recovered"),
    )
    processed_lines = pending.join(recovery_stats, "line_no")
    recovered.add_run(
        events=extract_events(parsed),
        matches=match_records(parsed),
        lines=processed_lines,
    )
    return recovered
