"""Test the feed parser against a pure Python reference parser. The malformed lines are synthetic."""

import json
from random import Random

import pytest

from matchlytics.functions.strict_json import DUPLICATE_KEYS_SETTING
from matchlytics.operators import records
from matchlytics.sources.schemas import EVENT_COLUMNS
from tests.builders import to_wire_format, event, frame, line, record, team
from tests.support import assert_same_rows

EVENT = to_wire_format(event(7, 8, [302, 1801], event_uid=3_000_000_001))
EVENT_TEXT = json.dumps(EVENT)
MATCH_TEXT = json.dumps(
    to_wire_format(record(5, {"20": team("home", [1]), "10": team("away", [2])}))
)

EDGE_CASE_VALUES = [
    *("null", "true", '""', '"null"', '"12"', '"NaN"', "[]", "{}", "[1,]"),
    *("NaN", "12", "-0", "012", "1.0", "1e2", "1."),
    *(str(number) for number in (2**31 - 1, 2**31, 2**63 - 1, 2**63, -(2**63))),
    *(r'"a\"bé\n"', '"tab\there"', "'single'", r'"\"matchId\": 99"', '"[{}],"'),
    *(
        '[5, {"id": 1801}]',
        '[{"id": "302"}, null, {"id": 703}]',
        '[{"id": 1, "id": 2}]',
        '{"id": 1801}',
        "[{}]",
    ),
    *(
        '[[{"id": 1}], {"ID": 2}]',
        '[{"x": 1.5, "y": 2}, "end"]',
        '[{"id": 1,}]',
        '[{"id": 1}{"id": 2}]',
    ),
]


def generate_edge_case_lines() -> list[str]:
    lines = [
        "",
        " ",
        "null",
        "{}",
        f"[{EVENT_TEXT}]",
        f"\n{EVENT_TEXT}",
        f"{EVENT_TEXT}\n{{cut",
    ]
    for text in (EVENT_TEXT, MATCH_TEXT):
        lines += [f" \t{text}\r", text + text, f"{text},{text}", f"{text} x"]
        lines += [f"{text}]", f"{text},0]", text[:-1] + ",}"]
    lines += [
        json.dumps(EVENT, separators=(",", ":")),
        json.dumps(dict(reversed(EVENT.items()))),
    ]
    lines += [
        json.dumps({"wyId": 5, **{f"note{n}": n for n in range(key_count - 1)}})
        for key_count in (11, 12, 13)
    ]
    for key in EVENT:
        without_key = json.dumps(
            {name: value for name, value in EVENT.items() if name != key}
        )
        lines += [
            without_key,
            f'{without_key[:-1]}, "teamId": 3}}',
            EVENT_TEXT.replace(f'"{key}"', f'"{key.upper()}"'),
        ]
        for value in EDGE_CASE_VALUES:
            lines += [
                f'{text[:-1]}, "{key}": {value}}}' for text in (without_key, EVENT_TEXT)
            ]
            lines += [f'{{"{key}": {value}, {EVENT_TEXT[1:]}', f'{{"wyId": {value}}}']
    rng = Random(3)
    for _ in range(3000):
        offset = rng.randrange(len(EVENT_TEXT))
        inserted_char = rng.choice(["", *' ",:{}[]-.0e\\'])
        lines.append(
            EVENT_TEXT[:offset]
            + inserted_char
            + EVENT_TEXT[offset + rng.randrange(2) :]
        )
    return lines


def load(text: str):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text.partition("\n")[0], parse_constant=reject_constant)
    except ValueError:
        return None


def int_or_none(value, bits=64):
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def expected_kind_and_match_id(payload):
    if not isinstance(payload, dict):
        return "invalid", None
    if len(payload) == 12:
        kind = "event"
        ids = [
            int_or_none(payload.get("matchId")),
            int_or_none(payload.get("playerId")),
        ]
    else:
        kind = "match"
        ids = [int_or_none(payload.get("wyId"))]
    return ("invalid", None) if None in ids else (kind, ids[0])


def expected_typed_event(payload: dict) -> dict:
    def parse_struct_array(key, fields):
        if not isinstance(payload.get(key), list):
            return None
        return [
            (
                {f: int_or_none(item.get(f), 32) for f in fields}
                if isinstance(item, dict)
                else None
            )
            for item in payload[key]
        ]

    id_fields = {
        "event_uid": "id",
        "match_id": "matchId",
        "team_id": "teamId",
        "player_id": "playerId",
    }
    string_fields = {
        "event_name": "eventName",
        "sub_event_name": "subEventName",
        "match_period": "matchPeriod",
    }
    return {
        **{column: int_or_none(payload.get(key)) for column, key in id_fields.items()},
        **{
            column: payload[key] if isinstance(payload.get(key), str) else None
            for column, key in string_fields.items()
        },
        "event_code": int_or_none(payload.get("eventId"), 32),
        "sub_event_code": int_or_none(payload.get("subEventId"), 32),
        "event_sec": (
            float(payload["eventSec"])
            if type(payload.get("eventSec")) in (int, float)
            else None
        ),
        "positions": parse_struct_array("positions", ["x", "y"]),
        "tags": parse_struct_array("tags", ["id"]),
    }


def parse_lines(spark, raw_lines):
    return records.parse_feed(
        frame(spark, "feed_lines", [line(text) for text in raw_lines]).repartition(2)
    )


def test_classifies_edge_case_lines(spark):
    for row in (
        parse_lines(spark, generate_edge_case_lines())
        .select("line_text", "kind", "match_id")
        .collect()
    ):
        assert (row.kind, row.match_id) == expected_kind_and_match_id(
            load(row.line_text)
        ), row.line_text


def test_type_mismatch_nulls_only_the_affected_field(spark):
    raw_lines = generate_edge_case_lines()
    event_lines = [
        text
        for text in raw_lines
        if expected_kind_and_match_id(load(text))[0] == "event"
    ]
    events_df = records.extract_events(parse_lines(spark, raw_lines)).select(
        "line_text", *EVENT_COLUMNS
    )
    assert_same_rows(
        events_df,
        [
            {"line_text": text, **expected_typed_event(load(text))}
            for text in event_lines
        ],
        tolerance=0,
    )


def test_standard_events_use_fast_path_regardless_of_tag_count(spark):
    many_tags_line = json.dumps(to_wire_format(event(tags=range(20_000))))
    raw_lines = [
        EVENT_TEXT,
        EVENT_TEXT + "\r",
        json.dumps(EVENT, separators=(",", ":"), sort_keys=True),
        many_tags_line,
    ]
    assert parse_lines(spark, raw_lines).filter("is_plain").count() == len(raw_lines)


def test_teams_preserve_source_order_and_duplicate_keys_use_last_value(spark):
    text = '{"wyId": 1, "teamsData": {"9": {"side": "x"}, "10": 5, "2": {"side": 3}, "9": {"side": "home"}}}'
    teams_df = records.match_records(parse_lines(spark, [text])).selectExpr(
        "inline(map_entries(teams_data))"
    )
    assert teams_df.select("key", "value.side").collect() == [
        ("9", "home"),
        ("10", None),
        ("2", None),
    ]


def test_goals_field_preserves_strings_and_numeric_literals(spark):
    numbers = ["2", "1.0", "1.50", "1e2", "-0", "-1.5E+3", "12345678901234567890"]
    cases = {
        '" 2 "': " 2 ",
        '"null"': "null",
        "true": None,
        "[1]": None,
        r'"\"goals\": 1"': '"goals": 1',
    }
    cases |= {number: number for number in numbers}
    raw_lines = [
        MATCH_TEXT.replace('"goals": "0"', f'"goals" : {literal}')
        for literal in [*cases, "01", "1.", "1x"]
    ]
    matches = (
        records.match_records(parse_lines(spark, raw_lines))
        .orderBy("line_no")
        .collect()
    )
    assert [match.teams_data["20"].formation.lineup for match in matches] == [
        [(1, goals)] for goals in cases.values()
    ]


def test_rejection_report_assigns_correct_reason_to_each_line(spark):
    event_without = {
        key: {name: value for name, value in EVENT.items() if name != key}
        for key in EVENT
    }
    reasons = {
        " \t": "blank",
        f"\n{EVENT_TEXT}": "blank",
        EVENT_TEXT[:-1]: "not_one_object",
        EVENT_TEXT * 2: "not_one_object",
        f"[{EVENT_TEXT}]": "not_one_object",
        json.dumps(event_without["tags"]): "wrong_key_count",
        json.dumps({**EVENT, "note": 1}): "wrong_key_count",
        json.dumps({"wyId": 5, **dict.fromkeys("abcdefghijk")}): "wrong_key_count",
        MATCH_TEXT.replace('"wyId": 5, ', ""): "missing_id",
        json.dumps({**event_without["playerId"], "note": 1}): "missing_id",
        "{}": "missing_id",
        MATCH_TEXT.replace('"wyId": 5', '"wyId": null'): "unusable_id",
        json.dumps({**EVENT, "playerId": "7"}): "unusable_id",
    }
    feed_df = frame(
        spark,
        "feed_lines",
        [
            line(text, feed_name=text)
            for text in [*reasons, EVENT_TEXT, MATCH_TEXT, "{}"]
        ],
    )
    report = {
        row[0]: row[1:]
        for row in records.build_rejection_report(records.parse_feed(feed_df)).collect()
    }
    assert {text: reason for text, (reason, *_) in report.items()} == reasons
    assert report["{}"] == ("missing_id", 2, 11, 16)


def test_parser_raises_instead_of_overriding_session_config(spark, configure):
    configure({DUPLICATE_KEYS_SETTING: "false"})
    with pytest.raises(RuntimeError, match=DUPLICATE_KEYS_SETTING):
        parse_lines(spark, [EVENT_TEXT])
