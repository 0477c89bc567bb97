"""Small random tables in which faults, ties and hot keys are the rule. All of it is made up for the tests."""

import datetime
import json
from random import Random

from tests import builders

PLAYERS = [0, 0, None, -4, 1, 1, 1, 2, 3, 4, 5, 6, 7, 2**40]
TEAMS = [10, 10, 10, 20, 20, 20, 30, None]
MATCHES = [1] * 12 + [2] * 6 + [3] * 3 + [None, 2**35, *range(4, 30)]
TAGS = [101, 102, 302, 701, 702, 703, 703, 1801, 1801, 1801, 1802, 5, None]

# Seconds after noon, chosen to fall on or near the boundaries of windows, inactivity gaps and the one-hour limit.
ARRIVAL_SECONDS = [
    0,
    0.5,
    1.999999,
    2,
    3,
    8,
    13.000001,
    14,
    25,
    3600,
    3602,
    3608.000001,
    7200,
    7208,
    100_000,
]

# Deliberately corrupted feed lines.
MALFORMED_LINES = [
    "",
    " ",
    "null",
    "[]",
    '{"wyId": "1"}',
    '{"wyId": 1.0}',
    '{"wyId": 1',
    '{"wyId": 1}{"wyId": 2}',
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all six input tables, keyed by table name."""
    rng = Random(seed)
    sequence_numbers = rng.sample(range(-200, 4000), 1500)
    return {
        "match_events": [
            {
                **_generate_event(rng, unusable_seconds=True),
                "seq": seq,
                "archive_file": rng.choice("aaab"),
            }
            for seq in sequence_numbers
        ],
        "match_records": [_generate_record(rng) for _ in range(150)],
        "feed_lines": [_generate_line(rng) for _ in range(900)],
        "archive_files": [_generate_archive_file(rng, i) for i in range(24)],
        "players": [
            _generate_player(player_id)
            for player_id in (-4, 0, 1, 1, 2, 3, 4, 4, 6, 99, 2**40)
        ],
        "player_csv_lines": [
            {"file_name": rng.choice("xy"), "line_text": _generate_csv_line(rng)}
            for _ in range(80)
        ],
    }


def _generate_event(rng: Random, unusable_seconds: bool = False) -> dict:
    seconds = [
        rng.randrange(55, 66) + rng.choice([0, 0, 0.0002, 0.0004, 0.001, 0.5]),
        rng.randrange(55, 66),
        rng.randrange(0, 3300, 300),
        rng.choice(
            [None, -1.5, *([float("nan"), float("inf")] if unusable_seconds else [])]
        ),
    ]
    positions = [
        {axis: rng.choice([0, 19, 20, 55, 99, 100, 101, None]) for axis in "xy"}
        for _ in range(2)
    ]
    event = builders.event(
        rng.choice(PLAYERS),
        rng.choice([1, 1, 1, 2, 3, 3, 7, 8, 8, 8, 10, 10, None]),
        rng.choices(TAGS, k=rng.randrange(5)),
        event_uid=rng.choice([None, 7, *(rng.randrange(2500) for _ in range(8))]),
        match_id=rng.choice(MATCHES),
        team_id=rng.choice(TEAMS),
        sub_event_code=rng.choice([31, 33, 35, 35, None]),
        match_period=rng.choice(
            ["1H", "1H", "1H", "1H", "2H", "2H", "E1", "E2", "1h", None]
        ),
        event_sec=rng.choice(seconds),
        positions=rng.choice(
            [
                positions,
                positions,
                positions,
                positions[:1],
                [None, positions[0]],
                [],
                None,
            ]
        ),
    )
    event["tags"] = rng.choice([event["tags"]] * 8 + [[None, *event["tags"]], None])
    return event


def _team(rng: Random, side: str) -> dict | None:
    def generate_squad() -> list:
        goals = [
            "0",
            "1",
            "2",
            "null",
            "n/a",
            "",
            " 1 ",
            'a "b", c',
            "1\n",
            "1234567890",
            None,
        ]
        return [
            {"player_id": player_id, "goals": rng.choice(goals)}
            for player_id in rng.choices(PLAYERS, k=4)
        ]

    minutes = [None, -2, 0, 1, 5, 45, 46, 60, 90, 93]
    substitutions = [
        (*rng.choices(PLAYERS, k=2), rng.choice(minutes))
        for _ in range(rng.randrange(5))
    ]
    base_formation = {
        **builders.team(substitutions=substitutions)["formation"],
        "bench": generate_squad(),
        "lineup": generate_squad(),
    }
    formation = {
        name: rng.choice([items] * 6 + [[None, *items], None])
        for name, items in base_formation.items()
    }
    base_team = {"side": side, "formation": formation}
    return rng.choice(
        [base_team] * 15
        + [{**base_team, "side": None}, {**base_team, "formation": None}, None]
    )


def _generate_record(rng: Random) -> dict:
    team_ids = rng.sample(["10", "20"], 2) + ["30"] * (rng.random() < 0.1)
    teams = {
        team_id: _team(rng, side)
        for team_id, side in zip(team_ids, ["home", "away", "away"], strict=False)
    }
    kickoff = datetime.datetime(
        2024, rng.choice([9, 10, 11]), rng.choice([1, 3, 30]), rng.choice([0, 23])
    )
    return builders.record(
        rng.choice(MATCHES),
        rng.choice([teams] * 14 + [{}, None]),
        competition_id=rng.choice([1, 1, 1, 100, 100, None]),
        kickoff=rng.choice([kickoff] * 12 + [None]),
    )


def _generate_line(rng: Random) -> dict:
    content = rng.choices(
        [_generate_event(rng), _generate_record(rng), rng.choice(MALFORMED_LINES)],
        [90, 7, 3],
    )[0]
    arrival = rng.choice(ARRIVAL_SECONDS[:4] if rng.random() < 0.6 else ARRIVAL_SECONDS)
    return builders.line(
        content, arrival, feed_name=rng.choice(["north", "north", "south"])
    )


def _generate_archive_file(rng: Random, file_index: int) -> dict:
    kind = rng.choice(["events", "events", "matches", "matches", "Events"])
    elements = [
        builders.to_wire_format(
            _generate_record(rng) if kind == "matches" else _generate_event(rng)
        )
        for _ in range(3)
    ]
    elements.insert(
        rng.randrange(4),
        rng.choice([5, None, [], {}, '{"wyId": 1}', {"tags": "null", "id": "7"}]),
    )
    text = json.dumps(elements, indent=rng.choice([None, 2]))
    # Deliberately mix corrupted files in with the valid ones.
    text = rng.choice(
        [text] * 8 + [text[:-3], text + "[]", "", "[]", '{"error": "timed out"}']
    )
    return {
        "file_name": f"{kind}_{file_index}.json",
        "record_kind": kind,
        "file_text": text,
    }


def _generate_player(player_id: int) -> dict:
    rng = Random(player_id)
    return {
        "player_id": player_id,
        "player_name": rng.choice(["Ann", "", " Bo ", None]),
        "birth_date": rng.choice(
            ["1990-05-01", "2001-02-28", "1996-11-30", "2001-02-30", "01/05/1990"]
        ),
        "player_role": rng.choice(["GK", "MD", "MD", "MD", "md", None]),
    }


def _generate_csv_line(rng: Random) -> str:
    texts = [
        "Ann",
        "",
        "",
        "null",
        " Bo ",
        '"a, b"',
        '"say ""hi"""',
        '""',
        'in"side',
        "Zoë",
    ]
    numbers = [
        "1",
        "2",
        "3",
        "+4",
        "-4",
        "0",
        "007",
        '"6"',
        " 5",
        "1.0",
        "tall",
        "",
        str(2**40),
        str(2**63),
    ]
    fields = [
        *rng.choices(texts, k=5),
        rng.choice(numbers),
        rng.choice(texts),
        *rng.choices(numbers, k=2),
    ]
    return ",".join(
        rng.choice(
            [fields] * 8 + [fields[1:], [*fields, ""], ['"open', *fields[1:]], []]
        )
    )
