"""Test JSON archive ingestion, feed replay and scoring end to end for data loss. The corrupt files are synthetic."""

import json
from pathlib import Path

import pytest

from matchlytics.functions.json_split import split_json
from matchlytics.jobs.archives import LoadedArchive, load_archive
from matchlytics.jobs.recovery import recover_quarantine
from matchlytics.jobs.replay import replay_archive
from matchlytics.jobs.scores import backfill_scores
from matchlytics.operators.keyed import get_shuffle_partitions
from matchlytics.sources.tables import Tables, read_table
from tests.builders import to_wire_format, event, line, record, team, write_table
from tests.support import assert_same_rows


def write_archive(path: Path, *rows: dict) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(json.dumps([to_wire_format(row) for row in rows]))


def test_split_json_stops_at_invalid_json(spark):
    cases = {
        ' [ 1.50 ,\n{"a": "],"}, [[]], "x" ]\r\n': (
            ["1.50", '{"a": "],"}', "[[]]", '"x"'],
            True,
        ),
        "[]": ([], True),
        f"[{'9' * 5000}]": (["9" * 5000], True),
        '{"a": "}{"}{} [2]': (['{"a": "}{"}', "{}", "2"], True),
        "[1][2]": (["1", "2"], True),
        "[1],[2]": (["1"], False),
        '{}{"cut": ': (["{}"], False),
        **dict.fromkeys(
            [
                "",
                "5",
                "[1",
                "[1,]",
                "[,1]",
                "[1 2]",
                "[NaN]",
                "[01]",
                '["\t"]',
                "['a']",
            ],
            ([], False),
        ),
    }
    texts_df = spark.createDataFrame(
        [(text, text) for text in cases], "name STRING, text STRING"
    ).coalesce(1)
    for require_single_array in (False, True):
        rows = split_json(texts_df, "text", require_single_array).collect()
        for text, (elements, is_complete) in cases.items():
            if require_single_array and text not in list(cases)[:3]:
                elements, is_complete = [], False
            expected = [(i, element, None) for i, element in enumerate(elements)] + [
                (len(elements), None, is_complete)
            ]
            assert [row[1:] for row in rows if row.name == text] == expected


def test_150_mb_file_is_fully_loaded_and_decoded_in_parallel(spark, tmp_path):
    events = [event(event_uid=i, event_name="x" * 4096) for i in range(36_000)]
    write_archive(tmp_path / "in" / "events.json", *events)
    assert (tmp_path / "in" / "events.json").stat().st_size > 150e6
    events_df = load_archive(spark, f"{tmp_path}/in", f"{tmp_path}/out").events()
    assert events_df.filter(
        "event_uid = element_pos AND length(event_name) = 4096"
    ).count() == len(events)
    assert len(events_df.inputFiles()) >= 8


def test_incremental_load_tracks_files_by_path_and_continues_sequence_numbers(
    spark, tmp_path
):
    output_dir = f"{tmp_path}/out"
    write_archive(tmp_path / "season 2" / "events_x.json", event(1), event(2))
    load_archive(spark, f"{tmp_path}/season*", output_dir)
    write_archive(tmp_path / "season 1" / "events_x.json", event(3))
    (tmp_path / "season 1" / "events_empty.json").touch()
    (tmp_path / "season 1" / "events_cut.json").write_text(
        json.dumps([to_wire_format(event(4))] * 2)[:-9]
    )
    (tmp_path / "season 1" / "notes.json").write_text("[{}]")

    archive = load_archive(spark, f"{tmp_path}/season*", output_dir)
    events_df = read_table(spark, "match_events", archive.location("events"))
    assert sorted(
        events_df.selectExpr(
            "seq", "player_id", "substring_index(archive_file, '/', -2)"
        ).collect()
    ) == [
        (1, 1, "season%202/events_x.json"),
        (2, 2, "season%202/events_x.json"),
        (3, 3, "season%201/events_x.json"),
    ]
    assert sorted(
        archive.quarantine()
        .selectExpr("substring_index(file_name, '/', -1)", "problem")
        .collect()
    ) == [
        ("events_cut.json", "not one JSON array"),
        ("events_empty.json", "not one JSON array"),
        ("notes.json", "unknown record kind"),
    ]


def test_read_table_raises_on_missing_required_columns(spark, sample_dir):
    with pytest.raises(ValueError, match="lacks archive_file$"):
        read_table(
            spark, "match_events", Tables(spark, sample_dir).location("match_records")
        )


def test_replay_matches_expected_scores_and_is_idempotent(spark, tmp_path):
    half_match = team(lineup=[1], substitutions=[(9, 1, 45)])
    full_match = team(lineup=[1])
    write_archive(
        tmp_path / "in" / "matches_B.json",
        record(1, {"10": half_match}),
        record(1, {"20": full_match}),
    )
    write_archive(tmp_path / "in" / "matches_a.json", record(1, {"30": full_match}))
    write_archive(
        tmp_path / "in" / "events_1.json",
        event(1, 8, [1801]),
        event(1, 8, [1802]),
        event(None),
    )
    write_archive(
        tmp_path / "in" / "events_2.json",
        event(1, 1, [703]),
        event(1, 2),
        event(5, 8, [1801], match_id=2),
    )
    # 50% pass accuracy and one duel won give (0.5 + 1) / 4; the foul reduces that score by 0.5%.
    expected = [
        (1, 1, "10", 4, 1, 0, 0.375, 0.5, 0.1875, 0.373125),
        (2, 5, None, 1, 0, 0, 0.25, None, 0.25, 0.25),
    ]
    for _ in range(2):
        scores_df = replay_archive(
            spark, f"{tmp_path}/in", f"{tmp_path}/checkpoint", f"{tmp_path}/out"
        )
        assert_same_rows(
            scores_df,
            [dict(zip(scores_df.columns, row, strict=True)) for row in expected],
        )
    (quarantine_dir,) = tmp_path.glob("out/replay-*/scoring/quarantine")
    assert spark.read.parquet(str(quarantine_dir)).count() == 1


def test_replay_compacts_small_files_and_preserves_line_order(spark, tmp_path):
    write_archive(
        tmp_path / "in" / "matches.json", *(record(match) for match in range(200))
    )
    for match in range(200):
        write_archive(
            tmp_path / "in" / f"events_{match}.json",
            *(event(player, match_id=match) for player in (2, 1)),
        )
    scores_df = replay_archive(
        spark, f"{tmp_path}/in", f"{tmp_path}/checkpoint", f"{tmp_path}/out"
    )
    expected = [(match, player, 1) for match in range(200) for player in (1, 2)]
    assert (
        sorted(scores_df.select("match_id", "player_id", "events").collect())
        == expected
    )

    (feed_dir,) = tmp_path.glob("out/replay-*/feed/v*")
    files = sorted(feed_dir.glob("text/**/*.txt"))
    assert len(files) <= get_shuffle_partitions(spark)
    lines_df = spark.read.parquet(f"{feed_dir}/lines").join(
        spark.read.parquet(f"{feed_dir}/manifest"), "archive_file"
    )
    ordered_rows = lines_df.orderBy("folder", "archive_file", "line_pos").collect()
    written_lines = [
        (file.parent.name, text)
        for file in files
        for text in file.read_text().splitlines()
    ]
    assert len(written_lines) == 600
    assert written_lines == [
        (f"folder={row.folder}", row.line_text) for row in ordered_rows
    ]


def test_replay_scores_match_batch_backfill(spark, league_dir, tmp_path):
    archive_path = Tables(spark, league_dir).location("archive_files")
    output_dir = f"{tmp_path}/out"
    replayed_df = replay_archive(
        spark, archive_path, f"{tmp_path}/checkpoint", output_dir
    )
    get_location = LoadedArchive(spark, output_dir).location
    backfilled_df = backfill_scores(
        spark, get_location("events"), get_location("matches"), f"{tmp_path}/batch"
    )
    common_columns = [
        column for column in backfilled_df.columns if column in replayed_df.columns
    ]
    assert replayed_df.filter("weight > 0").count() > 100
    assert_same_rows(
        replayed_df.select(common_columns), backfilled_df.select(common_columns)
    )


def test_recovers_records_from_quarantine_idempotently(spark, tmp_path):
    first_event, second_event = (
        json.dumps(to_wire_format(event(player, event_uid=player, event_name="}{")))
        for player in (1, 2)
    )
    match_json = json.dumps(
        to_wire_format(record(7, {"10": team(lineup=[1])})), indent=1
    )
    texts = [
        first_event + second_event,
        f"{first_event} {second_event[:-9]}",
        f"[{first_event}, {second_event}",
        f"[5, {{}}, {second_event}]\n{match_json}",
    ]
    texts += [first_event, ""]
    write_table(
        tmp_path / "in" / "micro_batch=0" / "lines.parquet",
        "feed_lines",
        [line(text) for text in texts],
    )
    for _ in range(2):
        recovered = recover_quarantine(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert sorted(recovered.inventory().collect()) == [
        (1, 0, "event", 1, 1, 1, 8),
        (1, 1, "event", 1, 2, 2, 8),
        (2, 0, "event", 1, 1, 1, 8),
        (4, 2, "event", 1, 2, 2, 8),
        (4, 3, "match", 7, None, None, None),
    ]
    assert recovered.read("matches").first().teams_data["10"].formation.lineup == [
        (1, "0")
    ]
    unresolved_rows = sorted(
        recovered.leftovers().select("line_no", "records", "line_text").collect()
    )
    assert unresolved_rows == [
        (2, 1, texts[1]),
        (3, 0, texts[2]),
        (4, 2, texts[3]),
        (6, 0, ""),
    ]
