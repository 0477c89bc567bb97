"""Decoding and encoding the provider's JSON records.

A feed mixes two kinds of record with no type discriminator. An object with exactly twelve keys is an
event and any other object is a match. Either is invalid without its required integer ids.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.functions import strict_json
from matchlytics.functions.pitch import END, START_POSITION
from matchlytics.functions.tags import tag_ids
from matchlytics.sources.schemas import (
    BIGINT,
    EVENT_COLUMNS,
    EVENT_FIELDS,
    KICKOFF_FORMAT,
    MATCH_FIELDS,
    WireField,
    wire_schema,
)

KINDS = EVENT, MATCH, INVALID = "event", "match", "invalid"

_PLAIN_EVENT_PATTERN = strict_json.strict_object_pattern(
    wire_schema(EVENT_FIELDS), required=["matchId", "playerId"]
)
_PARSED_COLUMNS = ("record_text", "is_plain", "record")


def parse_feed(lines: DataFrame) -> DataFrame:
    """Add each line's ``kind`` and ``match_id``, plus the intermediate columns used by the decoders.

    Text after the first newline is ignored. Nearly all lines are plain, well-typed events and take
    a regex fast path; only the rest are parsed into a ``record`` here. Supports both batch and
    streaming DataFrames.
    """
    text = F.col("record_text")
    is_plain = F.col("is_plain")
    record_lines = with_record_text(lines)
    parsed = with_record(
        record_lines.withColumn("is_plain", text.rlike(_PLAIN_EVENT_PATTERN)),
        unless="is_plain",
    )
    has_event_shape = F.expr(f"is_plain OR size(record) = {len(EVENT_FIELDS)}")
    match_id = (
        F.when(
            is_plain, F.regexp_extract(text, '"matchId": ?(-?[0-9]+)', 1).cast(BIGINT)
        )
        .when(
            has_event_shape,
            F.when(_decode_integer("playerId").isNotNull(), _decode_integer("matchId")),
        )
        .otherwise(_decode_integer("wyId"))
    )
    kind = (
        F.when(F.isnull("match_id"), INVALID)
        .when(has_event_shape, EVENT)
        .otherwise(MATCH)
    )
    result = _pushdown_barrier(
        F.struct(kind.alias("kind"), "match_id", "is_plain", "record")
    )
    return (
        parsed.withColumn("match_id", match_id)
        .withColumn("found", result)
        .select(*record_lines.columns, "found.*")
    )


def with_record_text(lines: DataFrame) -> DataFrame:
    """Add ``record_text``, the part of ``line_text`` before the first newline."""
    return lines.withColumn("record_text", F.substring_index("line_text", "\n", 1))


def with_record(df: DataFrame, unless: str = "false") -> DataFrame:
    """Parse ``record_text`` into a raw ``record`` map, or null if it is not a single JSON object."""
    text = strict_json.quote_numbers(
        F.expr(f"IF({unless}, NULL, record_text)"), "goals"
    )
    return strict_json.with_parsed_json(
        df.withColumn("_json", text), "record", "_json", strict_json.OBJECT
    ).drop("_json")


def decode_events(
    feed: DataFrame, columns: Collection[str] = EVENT_COLUMNS
) -> DataFrame:
    """Add the given event columns to a parsed feed. Their values are undefined for non-event lines."""
    fields = [
        field
        for field in EVENT_FIELDS
        if field.column in columns and field.column != "match_id"
    ]
    plain_event = F.from_json(
        F.expr("IF(is_plain, record_text, NULL)"), wire_schema(fields)
    )
    decoded = {
        f.column: F.when(F.col("is_plain"), F.col(f"plain.{f.key}")).otherwise(
            _decode_field(f)
        )
        for f in fields
    }
    return (
        feed.withColumn("plain", _pushdown_barrier(plain_event))
        .withColumns(decoded)
        .drop("plain", *_PARSED_COLUMNS)
    )


def extract_events(
    feed: DataFrame, columns: Collection[str] = EVENT_COLUMNS
) -> DataFrame:
    """Extract events from a parsed feed and decode the given columns of the event archive schema."""
    return decode_events(feed.filter(f"kind = '{EVENT}'"), columns)


def match_records(feed: DataFrame) -> DataFrame:
    """Extract match records from a parsed feed and decode the columns of the match archive schema."""
    return with_match_columns(feed.filter(f"kind = '{MATCH}'")).drop(*_PARSED_COLUMNS)


def build_rejection_report(feed: DataFrame) -> DataFrame:
    """Count invalid lines by feed and rejection reason, with the first and last line numbers.

    An object's key count determines its required ids. The reason is ``unusable_id`` if they are present but
    not integers, ``wrong_key_count`` if it has the other kind's ids instead, and ``missing_id`` otherwise.
    """
    has_event_shape = f"size(record) = {len(EVENT_FIELDS)}"
    has_event_ids = (
        "map_contains_key(record, 'matchId') AND map_contains_key(record, 'playerId')"
    )
    has_match_id = "map_contains_key(record, 'wyId')"
    reason = rf"""CASE
        WHEN record_text RLIKE r'\A\s*\z' THEN 'blank'
        WHEN record IS NULL THEN 'not_one_object'
        WHEN IF({has_event_shape}, {has_event_ids}, {has_match_id}) THEN 'unusable_id'
        WHEN IF({has_event_shape}, {has_match_id}, {has_event_ids}) THEN 'wrong_key_count'
        ELSE 'missing_id' END AS reason"""
    return (
        feed.filter(f"kind = '{INVALID}'")
        .groupBy("feed_name", F.expr(reason))
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("min(line_no) AS first_line"),
            F.expr("max(line_no) AS last_line"),
        )
    )


def kind_count_exprs() -> list[Column]:
    """Return aggregate expressions that count the lines of a parsed feed by kind."""
    return [F.expr(f"count_if(kind = '{kind}') AS {kind}_lines") for kind in KINDS]


def match_count(matches: DataFrame) -> DataFrame:
    """Return the number of match records as a single-row DataFrame."""
    return matches.agg(F.expr("count(*) AS matches"))


def with_event_columns(df: DataFrame) -> DataFrame:
    """Decode the raw ``record`` as an event. Fields with the wrong JSON type become null."""
    return df.withColumns(
        {field.column: _decode_field(field) for field in EVENT_FIELDS}
    )


def with_match_columns(df: DataFrame) -> DataFrame:
    """Decode the raw ``record`` as a match. Fields with the wrong JSON type become null.

    Parsing sorts object keys, but roster positions depend on the original team order, so that
    order is restored from ``record_text``.
    """
    columns = {
        field.column: _decode_field(field).cast(field.column_type)
        for field in MATCH_FIELDS
    }
    source_keys = "array_distinct(json_object_keys(from_json(record_text, 'teamsData STRING').teamsData))"
    reordered = f"map_from_entries(transform({source_keys}, team -> struct(team, teams_data[team])))"
    return df.withColumns(columns).withColumn(
        "teams_data", F.expr(f"IF(teams_data IS NULL, NULL, {reordered})")
    )


def flatten_events(events: DataFrame) -> DataFrame:
    """Flatten the nested tags and positions into ``tag_ids`` and four coordinate columns."""
    coordinates = {
        f"{name}_{axis}": F.expr(f"{position}.{axis}")
        for name, position in (("start", START_POSITION), ("end", END))
        for axis in "xy"
    }
    return events.withColumns({"tag_ids": tag_ids(), **coordinates}).drop(
        "tags", "positions"
    )


def encode_event_json() -> Column:
    """Serialize an archived event as one JSON line. Nulls are included so that all twelve keys are present."""
    return _encode_json(EVENT_FIELDS)


def encode_match_json() -> Column:
    """Serialize an archived match record as one JSON line."""
    return _encode_json(MATCH_FIELDS)


def _pushdown_barrier(column: Column) -> Column:
    """Wrap a column in a generator to block predicate pushdown, which would parse the line again."""
    return F.explode(F.array(column))


def _decode_field(field: WireField) -> Column:
    return strict_json.decode(
        f"record['{field.key}']", field.wire_type, numbers_as_text=["goals"]
    )


def _decode_integer(key: str) -> Column:
    return strict_json.decode(f"record['{key}']", BIGINT)


def _encode_json(fields: tuple[WireField, ...]) -> Column:
    fields_sql = ", ".join(
        f"CAST({f.column} AS {f.wire_type.simpleString()}) AS {f.key}" for f in fields
    )
    return F.to_json(
        F.expr(f"struct({fields_sql})"),
        {"ignoreNullFields": "false", "timestampNTZFormat": KICKOFF_FORMAT},
    )
