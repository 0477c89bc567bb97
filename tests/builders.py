"""Builders for small synthetic test tables."""

import datetime
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from matchlytics.sources.schemas import EVENT_FIELDS, MATCH_FIELDS, TABLE_SCHEMAS

NOON = datetime.datetime(2024, 9, 1, 12)

_JSON_KEYS = {
    "player_id": "playerId",
    "player_in": "playerIn",
    "player_out": "playerOut",
}


def event(player_id=1, event_code=8, tags=(), **fields) -> dict:
    """Build an event row. ``tags`` is a sequence of tag ids."""
    defaults = {
        "event_uid": None,
        "match_id": 1,
        "team_id": 10,
        "event_name": "Action",
        "sub_event_code": 0,
        "sub_event_name": "",
        "match_period": "1H",
        "event_sec": 1.5,
        "positions": [{"x": 50, "y": 50}, {"x": 60, "y": 40}],
    }
    tag_list = None if tags is None else [{"id": tag} for tag in tags]
    return {
        **defaults,
        "player_id": player_id,
        "event_code": event_code,
        "tags": tag_list,
        **fields,
    }


def team(side="home", lineup=(), bench=(), substitutions=(), goals="0") -> dict:
    """Build a team roster. Each substitution is a (player in, player out, minute) tuple."""
    formation = {
        "bench": [{"player_id": player, "goals": goals} for player in bench],
        "lineup": [{"player_id": player, "goals": goals} for player in lineup],
        "substitutions": [
            {"player_in": in_id, "player_out": out_id, "minute": minute}
            for in_id, out_id, minute in substitutions
        ],
    }
    return {"side": side, "formation": formation}


def record(match_id=1, teams_data=None, **fields) -> dict:
    """Build a match record."""
    defaults = {
        "competition_id": 100,
        "gameweek": 1,
        "kickoff": NOON,
        "venue": "Ground",
    }
    return {**defaults, "match_id": match_id, "teams_data": teams_data, **fields}


def to_wire_format(row: dict) -> dict:
    """Convert an event or match record to a dict with the provider's JSON keys."""

    def convert_value(value):
        if isinstance(value, dict):
            return {
                _JSON_KEYS.get(key, key): convert_value(item)
                for key, item in value.items()
            }
        if isinstance(value, list):
            return [convert_value(item) for item in value]
        return str(value) if isinstance(value, datetime.datetime) else value

    return {
        field.key: convert_value(row[field.column])
        for field in (MATCH_FIELDS if "teams_data" in row else EVENT_FIELDS)
    }


def line(payload: dict | str, offset_seconds: float = 0, **fields) -> dict:
    """Build a feed line received ``offset_seconds`` after noon."""
    text = payload if isinstance(payload, str) else json.dumps(to_wire_format(payload))
    return {
        "feed_name": "feed",
        "received_at": NOON + datetime.timedelta(seconds=offset_seconds),
        "line_text": text,
        **fields,
    }


def build_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema. ``seq`` and ``line_no`` default to the 1-based row position."""
    numbered_rows = [
        {"seq": position, "line_no": position, **row}
        for position, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(
        numbered_rows, to_arrow_schema(TABLE_SCHEMAS[table_name])
    )


def frame(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with an input table's schema."""
    return spark.createDataFrame(
        build_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_table(path: Path, table_name: str, rows: list[dict]) -> str:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_arrow_table(table_name, rows), path)
    return str(path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder``. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)
