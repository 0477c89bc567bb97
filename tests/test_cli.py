"""Tests for the command-line interface."""

import inspect

import pytest

from matchlytics import cli
from matchlytics.plans import catalog
from matchlytics.sources.outputs import SnapshotTable
from matchlytics.streaming.live import PlayerTotals
from tests.builders import event, line, write_table
from tests.support import assert_same_rows, get_expected_rows


def test_list_prints_all_query_names(capsys):
    cli.main(["list"])
    assert [row.split()[0] for row in capsys.readouterr().out.splitlines()] == list(
        catalog.queries()
    )


@pytest.mark.parametrize(
    ("job", "inputs"), [*cli.BATCH_JOBS.values(), *cli.FEED_JOBS.values()]
)
def test_subcommand_arguments_match_job_signature(job, inputs):
    inspect.signature(job).bind(
        "session", output="location", **dict.fromkeys(inputs, "location")
    )


def test_query_result_is_written_as_parquet(spark, sample_dir, tmp_path):
    cli.main(
        [
            "query",
            "player_discipline",
            "--data",
            sample_dir,
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"),
        get_expected_rows("player_discipline", sample_dir),
    )


def test_compact_archive_deduplicates_events(spark, tmp_path):
    events = write_table(
        tmp_path / "events.parquet",
        "match_events",
        [event(1, event_uid=5), event(2, event_uid=5)],
    )
    cli.main(["compact-archive", "--events", events, "--output", str(tmp_path)])
    compacted_df = SnapshotTable(spark, f"{tmp_path}/events").read()
    assert compacted_df.select("player_id", "versions", "corrected").collect() == [
        (2, 2, True)
    ]


def test_fit_model_saves_model_and_predictions(spark, sample_dir, tmp_path):
    cli.main(
        ["fit-model", "expected-goals", "--data", sample_dir, "--output", str(tmp_path)]
    )
    predictions = SnapshotTable(spark, f"{tmp_path}/predictions").read().collect()
    assert predictions
    assert all(
        row.split == "train" and 0 < row.goal_probability < 1 for row in predictions
    )
    assert (tmp_path / "expected_goals" / "v000001" / "metadata").is_dir()


def test_streaming_job_runs_on_raw_text_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    players_path = write_table(
        tmp_path / "players.parquet", "players", [{"player_id": 8}]
    )
    folders = {
        "text-files": "inbox",
        "feed": "log",
        "output": "out",
        "checkpoint": "checkpoint",
    }
    options = [f"--{option}={tmp_path / folder}" for option, folder in folders.items()]
    for name, tags in (("first", [1801]), ("second", [1802])):
        (tmp_path / "inbox" / name).write_text(line(event(7, 8, tags))["line_text"])
        cli.main(
            ["player-totals", "--players", players_path, "--until-caught-up", *options]
        )
    totals_df = PlayerTotals(
        spark, f"{tmp_path}/out", spark.read.parquet(players_path)
    ).result()
    assert dict(totals_df.select("player_id", "contribution").collect()) == {
        7: 0.125,
        8: 0.0,
    }
