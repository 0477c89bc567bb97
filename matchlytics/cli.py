"""Command-line interface with one subcommand per job, plus ``query`` for the predefined queries."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchlytics.jobs import archives, models, recovery, register, replay, scores
from matchlytics.plans import catalog
from matchlytics.session import build_session
from matchlytics.sources import feed
from matchlytics.sources.tables import read_table
from matchlytics.streaming import (
    chances,
    ingest,
    live,
    monitoring,
    rosters,
    scoring,
    upserts,
)
from matchlytics.streaming.capture import run_on_raw_lines, start_capture
from matchlytics.streaming.job import FeedJob

# Subcommand -> (batch job, input path arguments).
BATCH_JOBS = {
    "load-archive": (archives.load_archive, ["archive"]),
    "compact-archive": (archives.compact_archive, ["events"]),
    "build-feed": (archives.build_feed, ["events", "records"]),
    "replay-archive": (replay.replay_archive, ["archive", "checkpoint"]),
    "recover-quarantine": (recovery.recover_quarantine, ["quarantine"]),
    "backfill-scores": (scores.backfill_scores, ["events", "records"]),
    "publish-profiles": (scores.publish_profiles, ["events", "players"]),
    "publish-team-spells": (scores.publish_team_spells, ["events", "records"]),
    "load-register": (register.load_register, ["delivery"]),
    "upsert-register": (register.upsert_register, ["players", "delivery"]),
}

# Job-specific options and their allowed values. The first value is the default.
BATCH_OPTIONS = {"build-feed": {"compression": ["none", "gzip"]}}

# Subcommand -> (streaming job, static tables it reads in addition to the feed).
FEED_JOBS = {
    "feed-ingest": (ingest.FeedIngest, {}),
    "event-dedup": (ingest.EventDedup, {}),
    "per-batch-scores": (scoring.PerBatchScores, {}),
    "per-match-scores": (scoring.PerMatchScores, {}),
    "contribution-as-written": (scoring.ContributionAsWritten, {}),
    "normalized-as-written": (scoring.NormalizedAsWritten, {}),
    "roster-csv": (rosters.RosterCsv, {}),
    "roster-json": (rosters.RosterJson, {}),
    "event-roster-join": (rosters.EventRosterJoin, {}),
    "upsert-events": (upserts.FeedEventsUpsert, {"archive": "match_events"}),
    "refresh-scores": (upserts.IncrementalScoreRefresh, {"archive": "match_events"}),
    "player-totals": (live.PlayerTotals, {"players": "players"}),
    "live-leaderboard": (live.LiveLeaderboard, {}),
    "team-momentum": (live.TeamMomentum, {}),
    "win-probability": (
        chances.LiveWinProbability,
        {"archive": "match_events", "records": "match_records"},
    ),
    "feed-health": (monitoring.FeedHealth, {}),
    "match-bursts": (monitoring.MatchBursts, {}),
    "late-events": (monitoring.LateEvents, {}),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand named in ``argv``."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("matchlytics").setLevel(logging.INFO)
    arguments.run(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="matchlytics", description="Football match analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, run: Callable, doc_source: object, path_args: Sequence[str]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_summary(doc_source), description=inspect.getdoc(doc_source)
        )
        subparser.set_defaults(run=run)
        for path_arg in path_args:
            subparser.add_argument(f"--{path_arg}", required=True, metavar="LOCATION")
        return subparser

    add_command("list", _list_queries, _list_queries, [])
    query = add_command("query", _run_query, _run_query, ["data"])
    query.add_argument(
        "name",
        choices=catalog.queries(),
        metavar="NAME",
        help="one of the names that 'list' prints",
    )
    query.add_argument(
        "--output",
        metavar="LOCATION",
        help="a new folder for the whole result, as Parquet",
    )

    for name, (job, inputs) in BATCH_JOBS.items():
        options = BATCH_OPTIONS.get(name, {})
        batch = add_command(
            name,
            partial(_run_batch_job, job, [*inputs, *options]),
            job,
            [*inputs, "output"],
        )
        for option, choices in options.items():
            batch.add_argument(f"--{option}", choices=choices, default=choices[0])

    run_fit = partial(
        _run_batch_job, models.fit_model, ["model", "data", "train_before"]
    )
    fit = add_command("fit-model", run_fit, models.fit_model, ["data", "output"])
    fit.add_argument("model", choices=models.MODELS)
    fit.add_argument(
        "--train-before",
        type=datetime.date.fromisoformat,
        default=datetime.date.max,
        metavar="DATE",
    )

    _add_stream_options(
        add_command("capture", _run_capture, _run_capture, ["log", "checkpoint"]),
        needs_raw_source=True,
    )
    for name, (job, inputs) in FEED_JOBS.items():
        stream = add_command(
            name,
            partial(_run_feed_job, job, inputs),
            job,
            ["feed", *inputs, "output", "checkpoint"],
        )
        _add_stream_options(stream, needs_raw_source=False)
    return parser


def _add_stream_options(
    parser: argparse.ArgumentParser, needs_raw_source: bool
) -> None:
    parser.add_argument(
        "--until-caught-up",
        action="store_true",
        help="process what has arrived, then stop",
    )
    source = parser.add_mutually_exclusive_group(required=needs_raw_source)
    source.add_argument(
        "--socket",
        nargs="?",
        const=f"{feed.DEFAULT_HOST}:{feed.DEFAULT_PORT}",
        type=_parse_address,
        metavar="HOST:PORT",
        help="fill the feed log from this connection (default %(const)s)",
    )
    source.add_argument(
        "--text-files",
        metavar="LOCATION",
        help="fill the feed log from the text files in this folder",
    )
    if not needs_raw_source:
        source.add_argument(
            "--files-per-batch",
            type=int,
            metavar="N",
            help="take an existing log N files at a time",
        )


def _parse_address(text: str) -> tuple[str, int]:
    host, _, port = text.rpartition(":")
    return host or feed.DEFAULT_HOST, int(port)


def _summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _get_or_create_session(arguments: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        f"matchlytics {arguments.command}"
    )


def _list_queries(arguments: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in catalog.queries().items():
        print(f"{name:36}{_summary(query)}")


def _run_query(arguments: argparse.Namespace) -> None:
    """Run a predefined query on a directory of input tables, and preview or write the result."""
    result = catalog.queries()[arguments.name](
        _get_or_create_session(arguments), arguments.data
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _run_batch_job(
    job: Callable, inputs: Sequence[str], arguments: argparse.Namespace
) -> None:
    job(
        _get_or_create_session(arguments),
        output=arguments.output,
        **{name: getattr(arguments, name) for name in inputs},
    )


def _read_raw_stream(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if arguments.socket:
        return feed.stream_socket(spark, *arguments.socket)
    return feed.stream_text_files(spark, arguments.text_files)


def _run_capture(arguments: argparse.Namespace) -> None:
    """Capture raw lines from a TCP socket or a directory into the feed log that the streaming jobs consume."""
    lines = _read_raw_stream(_get_or_create_session(arguments), arguments)
    query = start_capture(
        lines,
        arguments.log,
        arguments.checkpoint,
        until_caught_up=arguments.until_caught_up,
    )
    query.awaitTermination()


def _run_feed_job(
    job_type: type[FeedJob], inputs: dict[str, str], arguments: argparse.Namespace
) -> None:
    spark = _get_or_create_session(arguments)
    tables = {
        name: read_table(spark, table, getattr(arguments, name))
        for name, table in inputs.items()
    }
    job = job_type(spark, arguments.output, **tables)
    log_path = arguments.feed
    checkpoint = arguments.checkpoint
    until_caught_up = arguments.until_caught_up
    if arguments.socket or arguments.text_files:
        run_on_raw_lines(
            job,
            _read_raw_stream(spark, arguments),
            log_path,
            checkpoint,
            until_caught_up=until_caught_up,
        )
    elif until_caught_up:
        job.catch_up(log_path, checkpoint, arguments.files_per_batch)
    else:
        job.start(
            log_path, checkpoint, files_per_batch=arguments.files_per_batch
        ).awaitTermination()
