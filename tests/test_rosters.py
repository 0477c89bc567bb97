"""Test roster ordering, playing-time weights, and JSON and CSV serialization."""

import json

import pytest

from matchlytics.operators import rosters
from matchlytics.sources.roster_csv import ROSTER_COLUMNS, read_rosters, write_rosters
from tests.builders import frame, record, team
from tests.support import assert_same_rows

TEAMS = {
    "20": team("home", lineup=[1, 2, 6], bench=[3, 4], substitutions=[(3, 2, 60)]),
    "10": team(
        "away",
        lineup=[5, 7],
        bench=[8, None, 9],
        substitutions=[(8, 5, 45), (9, 8, 93), (11, 7, None)],
    ),
}


@pytest.fixture(scope="module")
def records(spark):
    return frame(spark, "match_records", [record(1, TEAMS)])


def test_weights_in_roster_order(records):
    entries_df = (
        rosters.explode_rosters(records)
        .orderBy("roster_pos")
        .select("player_id", "weight", "weight_as_written")
    )
    assert entries_df.collect() == [
        (3, 30 / 90, 30 / 90),
        (4, 0, 0),
        (1, 1.05, 1.05),
        (2, 60 / 90, 60 / 90),
        (6, 1.05, 1.05),
        (8, 45 / 90, 93 / 90),
        (9, 0, -3 / 90),
        (5, 45 / 90, 45 / 90),
        (7, 1.05, 1.05),
    ]


def test_player_minutes_exclude_unused_substitutes(records):
    minutes = dict(
        rosters.compute_player_minutes(records).select("player_id", "minutes").collect()
    )
    assert minutes == {1: 90, 2: 60, 3: 30, 5: 45, 6: 90, 7: 90, 8: 45, 9: 0}


def test_substitution_with_null_minute_adds_player_ids_but_sets_no_weight(records):
    assert (
        rosters.build_roster_id_list(records).first().player_ids
        == "3,4,1,2,6,8,9,5,7,11"
    )
    lookup = rosters.build_roster_lookup(records).first().lookup
    assert (lookup[7], lookup[8], lookup.get(11)) == (
        (1.05, "10"),
        (93 / 90, "10"),
        None,
    )


def test_json_has_one_object_per_entry_and_round_trips(records):
    json_df = rosters.rosters_to_json(records)
    lines = json_df.first().roster_text.split("\n")
    assert (len(lines), json.loads(lines[0])) == (
        9,
        {"playerId": 3, "contri": 30 / 90, "teamId": "20"},
    )
    parsed_df = rosters.rosters_from_json(json_df)
    entries_df = rosters.explode_rosters(records).withColumnRenamed(
        "weight_as_written", "contri"
    )
    assert_same_rows(parsed_df, entries_df.select(*parsed_df.columns), tolerance=0)


def test_csv_round_trip_preserves_special_characters_and_nulls(spark, tmp_path):
    values = [
        " 1 ",
        "null",
        'a "b", c',
        "two\nlines",
        "cr\rhere",
        "crlf\r\nhere",
        "a\\b\\",
        "#1",
        '"',
        "é",
        None,
    ]
    teams = {
        f"team {index}": team(lineup=[index], goals=value)
        for index, value in enumerate(values)
    }
    entries_df = rosters.explode_rosters(
        frame(spark, "match_records", [record(2**40, {**teams, "": team(lineup=[1])})])
    )
    expected_df = entries_df.withColumnRenamed("weight_as_written", "contri").select(
        "match_id", *ROSTER_COLUMNS
    )
    write_rosters(expected_df, str(tmp_path / "rosters"))
    assert_same_rows(
        read_rosters(spark, str(tmp_path / "rosters")), expected_df, tolerance=0
    )


def test_empty_csv_position_field_defaults_to_zero(spark, tmp_path):
    (tmp_path / "match_id=7").mkdir()
    (tmp_path / "match_id=7" / "roster.csv").write_text("1,1.05,10,2,\n")
    assert read_rosters(spark, str(tmp_path)).collect() == [(1, 1.05, "10", "2", 0, 7)]
