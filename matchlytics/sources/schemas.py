"""Table schemas and their mapping to the provider's JSON and CSV field names."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


class WireField(NamedTuple):
    """A mapping between a table column and its field in the provider's wire format."""

    column: str
    key: str
    wire_type: DataType
    stored_type: DataType | None = None

    @property
    def column_type(self) -> DataType:
        """The column's type in tables. It can differ from the wire type only in nested field names."""
        return self.stored_type or self.wire_type


def columns_ddl(fields: Iterable[WireField]) -> str:
    """Return the table columns for the given fields as a DDL string."""
    return ", ".join(
        f"{field.column} {field.column_type.simpleString()}" for field in fields
    )


def wire_schema(fields: Iterable[WireField]) -> StructType:
    """Return the wire-format schema of a record with the given fields."""
    return _build_struct(**{field.key: field.wire_type for field in fields})


def _build_struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _get_column_types(fields: tuple[WireField, ...]) -> dict[str, DataType]:
    return {field.column: field.column_type for field in fields}


def _build_teams_type(entry: StructType, substitution: StructType) -> MapType:
    formation = _build_struct(
        bench=ArrayType(entry),
        lineup=ArrayType(entry),
        substitutions=ArrayType(substitution),
    )
    return MapType(STRING, _build_struct(side=STRING, formation=formation))


EVENT_FIELDS = (
    WireField("event_uid", "id", BIGINT),
    WireField("match_id", "matchId", BIGINT),
    WireField("team_id", "teamId", BIGINT),
    WireField("player_id", "playerId", BIGINT),
    WireField("event_code", "eventId", INT),
    WireField("event_name", "eventName", STRING),
    WireField("sub_event_code", "subEventId", INT),
    WireField("sub_event_name", "subEventName", STRING),
    WireField("match_period", "matchPeriod", STRING),
    WireField("event_sec", "eventSec", DOUBLE),
    WireField("positions", "positions", ArrayType(_build_struct(x=INT, y=INT))),
    WireField("tags", "tags", ArrayType(_build_struct(id=INT))),
)

MATCH_FIELDS = (
    WireField("match_id", "wyId", BIGINT),
    WireField("competition_id", "competitionId", BIGINT),
    WireField("gameweek", "gameweek", INT),
    WireField("kickoff", "dateutc", TIMESTAMP),
    WireField("venue", "venue", STRING),
    WireField(
        "teams_data",
        "teamsData",
        _build_teams_type(
            _build_struct(playerId=BIGINT, goals=STRING),
            _build_struct(playerIn=BIGINT, playerOut=BIGINT, minute=INT),
        ),
        _build_teams_type(
            _build_struct(player_id=BIGINT, goals=STRING),
            _build_struct(player_in=BIGINT, player_out=BIGINT, minute=INT),
        ),
    ),
)

# Listed in the column order of the player register CSV files.
PLAYER_FIELDS = (
    WireField("player_name", "name", STRING),
    WireField("birth_area", "birthArea", STRING),
    WireField("birth_date", "birthDate", STRING),
    WireField("foot", "foot", STRING),
    WireField("player_role", "role", STRING),
    WireField("height_cm", "height", INT),
    WireField("passport_area", "passportArea", STRING),
    WireField("weight_kg", "weight", INT),
    WireField("player_id", "Id", BIGINT),
)

KICKOFF_FORMAT = "yyyy-MM-dd HH:mm:ss"

EVENT_COLUMNS = tuple(_get_column_types(EVENT_FIELDS))
MATCH_COLUMNS = tuple(_get_column_types(MATCH_FIELDS))
TEAMS_DATA_DDL = columns_ddl(
    field for field in MATCH_FIELDS if field.column == "teams_data"
)
PLAYER_ATTRIBUTES = tuple(
    column for column in _get_column_types(PLAYER_FIELDS) if column != "player_id"
)

TABLE_SCHEMAS = {
    "match_events": _build_struct(
        seq=BIGINT, archive_file=STRING, **_get_column_types(EVENT_FIELDS)
    ),
    "match_records": _build_struct(seq=BIGINT, **_get_column_types(MATCH_FIELDS)),
    "feed_lines": _build_struct(
        line_no=BIGINT, feed_name=STRING, received_at=TIMESTAMP, line_text=STRING
    ),
    "archive_files": _build_struct(
        file_name=STRING, record_kind=STRING, file_text=STRING
    ),
    "players": _build_struct(**_get_column_types(PLAYER_FIELDS)),
    "player_csv_lines": _build_struct(
        line_no=BIGINT, file_name=STRING, line_text=STRING
    ),
}

# Columns that identify and order rows. They are never null and are required by every job.
REQUIRED_COLUMNS = {
    "match_events": {"seq", "archive_file"},
    "match_records": {"seq"},
    "feed_lines": {"line_no", "feed_name", "received_at", "line_text"},
    "archive_files": {"file_name", "record_kind", "file_text"},
    "players": {"player_id"},
    "player_csv_lines": {"line_no", "file_name", "line_text"},
}
