"""Parse archive files, each of which contains a single JSON array of events or matches."""

from pyspark.sql import DataFrame

from matchlytics.functions.json_split import split_json
from matchlytics.operators.keyed import get_shuffle_partitions
from matchlytics.operators.records import (
    with_event_columns,
    with_match_columns,
    with_record,
)
from matchlytics.operators.rosters import SQUAD_SQL, flat_map_teams_sql
from matchlytics.operators.sequences import RunningAggregate, Sequences
from matchlytics.sources.schemas import EVENT_COLUMNS, MATCH_COLUMNS

EVENT_FILES, MATCH_FILES = "events", "matches"
ELEMENT_COLUMNS = ("seq", "archive_file", "element_pos")

_KNOWN_KIND = f"record_kind IN ('{EVENT_FILES}', '{MATCH_FILES}')"


def split_files(files: DataFrame) -> DataFrame:
    """Split valid files into one text row per element, and emit a trailer row for every file. See :func:`split_json`."""
    file_contents = files.selectExpr(
        "file_name", "record_kind", f"IF({_KNOWN_KIND}, file_text, '') AS file_text"
    )
    return split_json(file_contents, "file_text", one_array=True)


def build_file_manifest(fragments: DataFrame, first_seq: int) -> DataFrame:
    """Return one row per file with its ``problem`` (null if valid), number of ``elements`` and ``first_seq``.

    Sequence numbers are assigned consecutively from ``first_seq``, in file name order.
    """
    error_expr = f"IF(complete, NULL, IF({_KNOWN_KIND}, 'not one JSON array', 'unknown record kind'))"
    files = fragments.filter("complete IS NOT NULL").selectExpr(
        "file_name",
        f"{error_expr} AS problem",
        "piece_pos AS elements",
        f"{first_seq}L AS run_start",
    )
    offsets = Sequences.of(files, ["run_start"], ["file_name"]).with_running(
        earlier=RunningAggregate("sum", "elements")
    )
    return offsets.rows.selectExpr(
        "file_name", "problem", "elements", "run_start + earlier AS first_seq"
    )


def parse_archived_events(fragments: DataFrame, manifest: DataFrame) -> DataFrame:
    """Parse each JSON object in the valid event files into a typed row."""
    return with_event_columns(_parse_objects(fragments, manifest, EVENT_FILES)).select(
        *ELEMENT_COLUMNS, *EVENT_COLUMNS
    )


def parse_archived_matches(fragments: DataFrame, manifest: DataFrame) -> DataFrame:
    """Parse each JSON object in the valid match files into a typed row."""
    return with_match_columns(_parse_objects(fragments, manifest, MATCH_FILES)).select(
        *ELEMENT_COLUMNS, *MATCH_COLUMNS
    )


def list_elements(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per loaded element. ``entries`` counts an event's tags or a match's roster entries."""
    source_cols = ("archive_file AS file_name", "element_pos")
    id_cols = ("match_id", "event_uid", "player_id", "event_code", "sub_event_code")
    tag_count = "coalesce(array_size(tags), 0) AS entries"
    roster_size = f"size({flat_map_teams_sql(SQUAD_SQL)}) AS entries"
    return events.selectExpr(
        *source_cols, f"'{EVENT_FILES}' AS record_kind", *id_cols, tag_count
    ).unionByName(
        matches.selectExpr(
            *source_cols, f"'{MATCH_FILES}' AS record_kind", "match_id", roster_size
        ),
        allowMissingColumns=True,
    )


def _parse_objects(
    fragments: DataFrame, manifest: DataFrame, record_kind: str
) -> DataFrame:
    """Parse the elements that are JSON objects, repartitioning first to balance tasks regardless of source file."""
    objects = fragments.filter(
        f"record_kind = '{record_kind}' AND startswith(piece, '{{')"
    ).join(manifest, "file_name")
    raw_records = objects.selectExpr(
        "first_seq + piece_pos AS seq",
        "file_name AS archive_file",
        "piece_pos AS element_pos",
        "piece AS record_text",
    )
    return with_record(
        raw_records.repartition(get_shuffle_partitions(fragments.sparkSession), "seq")
    )
