"""Tests for batch job outputs and rerun behaviour."""

import gzip
import json

import pytest

from matchlytics.jobs.archives import build_feed, compact_archive, load_archive
from matchlytics.jobs.register import load_register, upsert_register
from matchlytics.jobs.scores import backfill_scores
from matchlytics.operators.keyed import TASK_ROWS_SETTING
from matchlytics.operators.sequences import MAX_GROUP_ROWS_SETTING
from matchlytics.sources.files import read_players
from matchlytics.sources.outputs import SnapshotTable
from matchlytics.sources.schemas import EVENT_COLUMNS, MATCH_COLUMNS
from matchlytics.sources.tables import Tables
from tests.builders import to_wire_format, event, record, team, write_table
from tests.support import (
    assert_same_rows,
    get_expected_rows,
    collect_rows,
    count_stage_input_rows,
)

HEADER = "name,birthArea,birthDate,foot,role,height,passportArea,weight,Id\n"

# Synthetic player records.
REGISTER_CSV = (
    HEADER
    + '"Doe, ""Jo""",Here,1999-01-31,left,MD,176,There,69,3000000000\nAl,,,,GK,,,,2\n'
)


def stored(spark, path):
    return SnapshotTable(spark, str(path)).read()


def read_feed_folders(spark, output):
    return dict(
        spark.read.parquet(f"{output}/feed/v000001/manifest")
        .select("archive_file", "folder")
        .collect()
    )


def test_archive_files_load_once_and_repaired_file_leaves_quarantine(spark, tmp_path):
    archive_dir = tmp_path / "archive"
    output_dir = str(tmp_path / "output")
    archive_dir.mkdir()
    events = [event(1, 8, [1801]), event(2, 1, None)]
    match = record(1, {"20": team(lineup=[1]), "10": team("away")})
    (archive_dir / "events_1.json").write_text(
        json.dumps([to_wire_format(events[0])], indent=2)
    )
    (archive_dir / "events_2.json").write_text(
        json.dumps([to_wire_format(events[1])])[:-1]
    )
    (archive_dir / "matches_1.json").write_text(json.dumps([to_wire_format(match)]))
    quarantined = (
        load_archive(spark, str(archive_dir), output_dir).quarantine().collect()
    )
    assert quarantined == [(f"file:{archive_dir}/events_2.json", "not one JSON array")]

    (archive_dir / "events_2.json").write_text(json.dumps([to_wire_format(events[1])]))
    archive = load_archive(spark, str(archive_dir), output_dir)
    assert archive.quarantine().isEmpty()
    assert_same_rows(archive.events().select(*EVENT_COLUMNS), events)
    assert_same_rows(archive.matches().select(*MATCH_COLUMNS), [match])
    assert archive.matches().selectExpr("map_keys(teams_data)").first()[0] == [
        "20",
        "10",
    ]


def test_build_feed_matches_expected_layout_and_writes_lines_in_order(
    spark, configure, messy_dir, tmp_path
):
    configure({MAX_GROUP_ROWS_SETTING: 400})
    location = Tables(spark, messy_dir).location
    lines_df = build_feed(
        spark, location("match_events"), location("match_records"), str(tmp_path)
    )
    assert_same_rows(
        lines_df.drop("line_text"), get_expected_rows("feed_layout", messy_dir)
    )

    part_files = sorted(
        tmp_path.glob(
            f"feed/v*/text/folder={read_feed_folders(spark, tmp_path)['a']}/*/*.txt"
        )
    )
    sorted_rows = lines_df.filter("archive_file = 'a'").orderBy("line_pos").collect()
    assert len(part_files) > 1
    assert "".join(part.read_text() for part in part_files).splitlines() == [
        row.line_text for row in sorted_rows
    ]


def test_build_feed_writes_one_part_file_for_sparse_seq_and_long_file_name(
    spark, tmp_path
):
    rows = [event(seq=number * 10**12, archive_file="a/" * 200) for number in range(50)]
    events = write_table(tmp_path / "events.parquet", "match_events", rows)
    build_feed(
        spark,
        events,
        write_table(tmp_path / "records.parquet", "match_records", [record(1)]),
        str(tmp_path),
    )
    (part_file,) = tmp_path.glob("feed/**/*.txt")
    assert len(part_file.read_text().splitlines()) == 51
    assert read_feed_folders(spark, tmp_path) == {
        "a/" * 200: part_file.parents[1].name.removeprefix("folder=")
    }


def test_gzip_feed_preserves_lines_and_reduces_size(spark, configure, tmp_path):
    configure({MAX_GROUP_ROWS_SETTING: 200})
    rows = [
        event(number, match_id=number // 70, archive_file="a") for number in range(600)
    ]
    events = write_table(tmp_path / "events.parquet", "match_events", rows)
    records = write_table(
        tmp_path / "records.parquet", "match_records", [record(1), record(5)]
    )
    uncompressed_df = build_feed(spark, events, records, f"{tmp_path}/plain")
    configure({TASK_ROWS_SETTING: 200})
    assert_same_rows(
        build_feed(spark, events, records, f"{tmp_path}/packed", compression="gzip"),
        uncompressed_df,
    )

    uncompressed = b"".join(
        part.read_bytes() for part in sorted(tmp_path.glob("plain/**/*.txt"))
    )
    compressed = b"".join(
        part.read_bytes() for part in sorted(tmp_path.glob("packed/**/*.txt.gz"))
    )
    assert len(uncompressed.splitlines()) == 602
    assert gzip.decompress(compressed) == uncompressed
    assert len(compressed) < len(uncompressed) / 5


def test_build_feed_scans_events_once_each_for_counting_run_detection_and_encoding(
    spark, tmp_path
):
    rows = [event(match_id=number // 100, archive_file="a") for number in range(500)]
    events = write_table(tmp_path / "events.parquet", "match_events", rows)
    records = write_table(tmp_path / "records.parquet", "match_records", [record(1)])
    assert (
        count_stage_input_rows(
            spark, lambda: build_feed(spark, events, records, str(tmp_path))
        ).count(len(rows))
        == 3
    )


@pytest.mark.parametrize("bundled", [False, True])
def test_feed_matches_manifest_with_null_keys_and_duplicate_rows(
    spark, configure, tmp_path, bundled
):
    configure({MAX_GROUP_ROWS_SETTING: 2})
    event_keys = [
        ("a", 1, 1),
        ("a", 2, 1),
        ("a", 2, 1),
        ("a", 3, None),
        ("a", 4, 2),
        ("a", 9, 1),
    ]
    event_keys += [(None, 5, 1), ("b", None, 1), ("b", 6, 1)]
    rows = [
        event(archive_file=file, seq=seq, match_id=match)
        for file, seq, match in event_keys
    ]
    events = write_table(tmp_path / "events.parquet", "match_events", rows)
    records = write_table(
        tmp_path / "records.parquet",
        "match_records",
        [record(None), record(1), record(1)],
    )
    lines_df = build_feed(spark, events, records, str(tmp_path), bundled=bundled)
    assert sorted(
        lines_df.select(
            "archive_file", "line_pos", "run_id", "kind", "source_seq"
        ).collect()
    ) == [
        ("a", 1, 1, "match", 2),
        ("a", 2, 1, "event", 1),
        ("a", 3, 1, "event", 2),
        ("a", 4, 1, "event", 2),
        ("a", 5, 2, "event", 3),
        ("a", 6, 3, "event", 4),
        ("a", 7, 4, "match", 2),
        ("a", 8, 4, "event", 9),
        ("b", 1, 1, "match", 2),
        ("b", 2, 1, "event", 6),
    ]
    manifest_df = spark.read.parquet(f"{tmp_path}/feed/v000001/manifest")
    assert dict(manifest_df.groupBy("archive_file").sum("lines").collect()) == {
        "a": 8,
        "b": 2,
    }


def test_empty_archives_produce_empty_feed_and_manifest(spark, empty_dir, tmp_path):
    location = Tables(spark, empty_dir).location
    assert build_feed(
        spark, location("match_events"), location("match_records"), str(tmp_path)
    ).isEmpty()
    assert read_feed_folders(spark, tmp_path) == {}


def test_feed_lines_deserialize_to_source_records(spark, sample_dir, tmp_path):
    tables = Tables(spark, sample_dir)
    source_records = {
        (kind, row["seq"]): to_wire_format(row)
        for kind, table in (("event", tables.events), ("match", tables.records))
        for row in collect_rows(table)
    }
    team_order = dict(
        tables.records.selectExpr("seq", "map_keys(teams_data)").collect()
    )
    lines_df = build_feed(
        spark,
        tables.location("match_events"),
        tables.location("match_records"),
        str(tmp_path),
    )
    for row in lines_df.collect():
        decoded = json.loads(row.line_text)
        assert decoded == source_records[row.kind, row.source_seq]
        if decoded.get("teamsData"):
            assert list(decoded["teamsData"]) == team_order[row.source_seq]


def test_compact_archive_is_idempotent(spark, messy_dir, tmp_path):
    tables = Tables(spark, messy_dir)
    first_run_df = compact_archive(
        spark, tables.location("match_events"), str(tmp_path)
    )
    second_run_df = compact_archive(
        spark,
        SnapshotTable(spark, f"{tmp_path}/events").current_folder(),
        str(tmp_path),
    )
    assert first_run_df.count() < tables.events.count()
    assert_same_rows(
        second_run_df.select(*tables.events.columns),
        first_run_df.select(*tables.events.columns),
    )


def test_backfill_rerun_overwrites_scores(spark, tmp_path):
    records = write_table(
        tmp_path / "records.parquet",
        "match_records",
        [record(1), record(2, competition_id=7)],
    )
    for run, match in enumerate((1, 2)):
        events = write_table(
            tmp_path / f"{run}.parquet",
            "match_events",
            [event(match_id=match), event(None)],
        )
        backfill_scores(spark, events, records, str(tmp_path))
    assert stored(spark, tmp_path / "scores").select(
        "match_id", "competition_id"
    ).collect() == [(2, 7)]
    assert stored(spark, tmp_path / "unscored_events").select("seq").collect() == [(2,)]
    assert list(tmp_path.glob("scores/v*2/competition_id=7/*.parquet"))


def test_load_register_creates_sql_view_and_initial_scores(spark, tmp_path):
    (tmp_path / "players.csv").write_text(REGISTER_CSV + "too,short\nAl,,,,GK,,,,2\n")
    load_register(spark, str(tmp_path / "players.csv"), str(tmp_path), view="squad")
    assert spark.sql(
        "SELECT player_name FROM squad WHERE height_cm = 176"
    ).collect() == [('Doe, "Jo"',)]
    assert sorted(stored(spark, tmp_path / "starting_scores").collect()) == [
        (2, 0),
        (3_000_000_000, 0),
    ]
    assert stored(spark, tmp_path / "quarantine").select(
        "line_no", "line_text"
    ).collect() == [(4, "too,short")]


def test_plain_csv_reader_matches_validating_reader_on_valid_files(spark, tmp_path):
    (tmp_path / "players.csv").write_text(REGISTER_CSV)
    validated_df = load_register(spark, str(tmp_path / "players.csv"), str(tmp_path))
    assert_same_rows(
        read_players(spark, str(tmp_path / "players.csv")),
        validated_df.drop("line_no", "score"),
    )


def test_upsert_register_is_idempotent(spark, messy_dir, tmp_path):
    location = Tables(spark, messy_dir).location
    first_run_df, second_run_df = (
        upsert_register(
            spark, location("players"), location("player_csv_lines"), str(tmp_path)
        )
        for _ in range(2)
    )
    assert_same_rows(second_run_df.drop("status"), first_run_df.drop("status"))
    assert {row.status for row in second_run_df.collect()} == {"kept", "unchanged"}
