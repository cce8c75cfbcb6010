"""The command line: one command per job. Run ``python -m tickboard --help`` for the list."""

from __future__ import annotations

import argparse
import json
import signal
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickboard.errors import ConstraintViolation
from tickboard.functions.clock import DAY_MS
from tickboard.jobs import applications, derived_tables, reports, tick_table
from tickboard.jobs.bar_restatement import BarRestatement
from tickboard.models import bad_ticks
from tickboard.models.linear import LinearModel
from tickboard.plans import discover_plans
from tickboard.schemas import LOOKUP, REVIEW, TICK
from tickboard.session import build_session
from tickboard.settings import EVERY_MINUTE, HOURLY, POLL_INTERVAL, ReportSpec
from tickboard.sources.boards import Board, read_board, read_database_board
from tickboard.sources.csv_lines import CsvFolder
from tickboard.sources.exports import CsvReport
from tickboard.sources.log import stream_parquet
from tickboard.sources.table import Table
from tickboard.sources.ticks import read_ticks, stream_ticks
from tickboard.sources.topics import open_topic
from tickboard.streaming.alerts import MoveAlerts
from tickboard.streaming.clean_quotes import CleanQuotes
from tickboard.streaming.ingest import TickIngestJob
from tickboard.streaming.live_view import LiveView
from tickboard.streaming.minute_bars import MinuteBars
from tickboard.streaming.next_quotes import NextQuotesJob, union_requests_and_ticks
from tickboard.streaming.publisher import BoardPublisher
from tickboard.streaming.refresh import ReportTarget, start_refresh
from tickboard.streaming.rolling_board import RollingBoard
from tickboard.streaming.runner import NO_DELAY_INTERVAL, await_any_termination, running
from tickboard.streaming.sessions import ActiveSessions
from tickboard.streaming.topic_health import TopicHealth

TICK_STREAMS = {
    "rolling-board": RollingBoard,
    "minute-bars": MinuteBars,
    "clean-quotes": CleanQuotes,
    "sessions": ActiveSessions,
}
TOPIC_STREAMS = {"alerts": MoveAlerts, "health": TopicHealth}
DERIVED_TABLES = {
    "closes": derived_tables.write_closes,
    "hourly-reports": derived_tables.write_hourly_reports,
    "board-history": derived_tables.write_board_history,
    "bars": derived_tables.write_bars,
    "summaries": derived_tables.write_daily_summaries,
}

_LOCATION_HELP = {
    "inbox": "folder of delivered CSV files",
    "ticks": "tick table, or Parquet files of ticks",
    "quarantine": "table for rejected lines",
    "lookups": "Parquet files of conversion requests",
    "reviews": "Parquet files of verdicts on ticks",
    "model": "JSON file of the trained model",
    "board": "folder of a board; where it is only read, also Parquet files or a JDBC URL",
    "topic": "kafka://host:port/name, or a folder that stands in for it",
    "output": "folder for the results and the job's state",
    "data_dir": "dataset folder with ticks.parquet and the other tables",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``. An interrupt or a termination signal stops its streams."""
    args = build_parser().parse_args(argv)
    spark = build_session(f"tickboard {args.command}")
    for stop in (signal.SIGINT, signal.SIGTERM):
        signal.signal(stop, signal.default_int_handler)
    try:
        args.run(spark, args)
    except ConstraintViolation as violation:
        raise SystemExit(f"refused: {violation}") from violation
    except KeyboardInterrupt:
        raise SystemExit("stopped") from None
    finally:
        spark.stop()


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. A command is named after its function and shows its docstring."""
    parser = argparse.ArgumentParser(
        prog="tickboard", description="Exchange-rate jobs on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add(run: Callable, locations: str, *options: argparse.ArgumentParser):
        name = run.__name__.strip("_").replace("_", "-")
        about = run.__doc__
        added = commands.add_parser(
            name, help=about, description=about, parents=options
        )
        for location in locations.split():
            added.add_argument(location, help=_LOCATION_HELP[location])
        added.set_defaults(run=run)
        return added

    spec = _spec_options()
    database = _database_options()
    strict = _option_parser(
        "--strict", action="store_true", help="fail instead of setting rows aside"
    )
    rolling = _option_parser(
        "--rolling", action="store_true", help="use the latest weekday's close"
    )
    newest = _option_parser(
        "--from-newest", action="store_true", help="skip the backlog on first start"
    )
    hourly = _trigger_options(HOURLY.interval)
    minutely = _trigger_options(EVERY_MINUTE.interval)
    polling = _trigger_options(POLL_INTERVAL)
    eager = _trigger_options(NO_DELAY_INTERVAL)

    add(_load, "inbox ticks quarantine", strict)
    add(_ingest, "inbox output", eager)
    add(_merge, "inbox ticks quarantine")
    add(_restate_bars, "inbox ticks output")
    thin = add(_thin, "ticks")
    thin.add_argument(
        "--target", help="write another table instead of thinning in place"
    )
    thin.add_argument(
        "--keep-days", type=int, default=7, help="days kept whole (default: 7)"
    )
    add(_hourly_csv, "ticks output", spec, rolling, hourly)
    add(_minute_csv, "ticks output", spec, minutely)
    add(_hourly_board, "ticks board", spec, rolling, hourly, strict)
    add(_minute_board, "ticks board", spec, minutely, strict)
    add(_show_board, "board", database)
    add(_publish, "board topic", database, polling)
    add(_consume, "topic output", newest, eager)
    add(_live_board, "board topic output", database, newest, polling)
    add(_batch, "inbox output", spec, strict)
    add(_files_to_view, "inbox output", spec, strict)
    service = add(_service, "ticks output", spec)
    service.add_argument("--topic", help=_LOCATION_HELP["topic"])
    service.add_argument(
        "--refresh-every", default=EVERY_MINUTE.interval, metavar="INTERVAL"
    )
    service.add_argument("--poll-every", default=POLL_INTERVAL, metavar="INTERVAL")
    add(_track, "ticks output", _option_parser("what", choices=TICK_STREAMS), eager)
    add(
        _monitor,
        "topic output",
        _option_parser("what", choices=TOPIC_STREAMS),
        newest,
        eager,
    )
    add(_price_requests, "lookups ticks output", eager)
    add(_derive, "ticks output", _option_parser("what", choices=DERIVED_TABLES))
    add(_train_screen, "ticks reviews model")
    add(_score_ticks, "ticks model output")
    plan = _option_parser(
        "name",
        choices=sorted(discover_plans()),
        metavar="name",
        help="one of %(choices)s",
    )
    add(_query, "data_dir", plan).add_argument(
        "--output", help="new folder for Parquet files"
    )
    return parser


def _option_parser(name: str, **details) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(name, **details)
    return parser


def _trigger_options(default: str) -> argparse.ArgumentParser:
    parser = _option_parser(
        "--every", default=default, metavar="INTERVAL", help="default: %(default)s"
    )
    parser.add_argument(
        "--once",
        dest="every",
        action="store_const",
        const=None,
        help="run once and exit",
    )
    return parser


def _spec_options() -> argparse.ArgumentParser:
    spec, shown = ReportSpec(), "default: %(default)s"
    parser = _option_parser(
        "--close", type=datetime.fromisoformat, default=spec.close, help=shown
    )
    parser.add_argument("--zone", default=spec.zone, help=shown)
    parser.add_argument("--active-ms", type=int, default=spec.active_ms, help=shown)
    parser.add_argument("--lookback-ms", type=int, default=spec.lookback_ms, help=shown)
    return parser


def _database_options() -> argparse.ArgumentParser:
    shown = "table to read if the board is a JDBC URL (default: %(default)s)"
    parser = _option_parser("--table", default=EVERY_MINUTE.board_name, help=shown)
    login = "JSON file of JDBC options, such as user and password"
    parser.add_argument("--database-options", type=Path, metavar="FILE", help=login)
    return parser


def _build_report_spec(args: Namespace) -> ReportSpec:
    return ReportSpec(args.close, args.zone, args.active_ms, args.lookback_ms)


def _board_reader(spark: SparkSession, args: Namespace) -> Callable[[], DataFrame]:
    if args.board.startswith("jdbc:"):
        options = (
            json.loads(args.database_options.read_text())
            if args.database_options
            else {}
        )
        as_text = {name: str(value) for name, value in options.items()}
        return partial(read_database_board, spark, args.board, args.table, **as_text)
    return partial(read_board, spark, args.board)


def _await_query(query: StreamingQuery) -> None:
    with running(query):
        await_any_termination([query])


def _report_from_table(
    spark: SparkSession, args: Namespace, target: ReportTarget
) -> None:
    job = spark, args.ticks, target, _build_report_spec(args), args.rolling
    if args.every is None:
        reports.deliver_report(*job)
    else:
        _await_query(reports.start_scheduled_report(*job, every=args.every))


def _report_from_stream(
    spark: SparkSession, args: Namespace, target: ReportTarget, folder: str
) -> None:
    ticks = stream_ticks(spark, args.ticks)
    _await_query(
        start_refresh(
            ticks, target, f"{folder}/state", _build_report_spec(args), args.every
        )
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of CSV files as the tick table."""
    tick_table.load_ticks(spark, args.inbox, args.ticks, args.quarantine, args.strict)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Add CSV files to OUTPUT/ticks as they arrive, and keep a ledger."""
    inbox = CsvFolder(spark, args.inbox)
    _await_query(
        TickIngestJob(spark, args.output, inbox).start(inbox.watch(), args.every)
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge CSV files of new and corrected ticks into the tick table."""
    inbox = CsvFolder(spark, args.inbox)
    lines = inbox.numbered(inbox.scan())
    outcomes = tick_table.merge_corrections(lines, args.ticks, args.quarantine)
    outcomes.groupBy("outcome").count().show()


def _restate_bars(spark: SparkSession, args: Namespace) -> None:
    """Merge CSV files of corrections, restate the minute bars in OUTPUT, and list the changes."""
    restated = BarRestatement(spark, args.ticks, args.output).run(args.inbox)
    restated.groupBy("outcome").count().show()


def _thin(spark: SparkSession, args: Namespace) -> None:
    """Thin old ticks to one per pair and minute, and print the folders that can now be deleted."""
    tick_table.thin_ticks(spark, args.ticks, args.target, args.keep_days * DAY_MS)
    for folder in Table(spark, args.target or args.ticks, TICK).superseded_folders():
        print(folder)


def _hourly_csv(spark: SparkSession, args: Namespace) -> None:
    """Write the report from stored ticks as the hourly CSV file."""
    _report_from_table(spark, args, CsvReport(spark, args.output, HOURLY))


def _minute_csv(spark: SparkSession, args: Namespace) -> None:
    """Keep the per-minute CSV file up to date from arriving ticks."""
    _report_from_stream(
        spark, args, CsvReport(spark, args.output, EVERY_MINUTE), args.output
    )


def _hourly_board(spark: SparkSession, args: Namespace) -> None:
    """Upsert the report from stored ticks into a board."""
    _report_from_table(spark, args, Board(spark, args.board, args.strict))


def _minute_board(spark: SparkSession, args: Namespace) -> None:
    """Keep a board up to date from arriving ticks."""
    _report_from_stream(spark, args, Board(spark, args.board, args.strict), args.board)


def _show_board(spark: SparkSession, args: Namespace) -> None:
    """Print a whole board."""
    board = _board_reader(spark, args)()
    board.orderBy("ccy_couple").show(board.count(), truncate=False)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Poll a board and publish all its rows to a topic."""
    publisher = BoardPublisher(
        spark, _board_reader(spark, args), open_topic(spark, args.topic)
    )
    if args.every is None:
        publisher.poll()
    else:
        _await_query(publisher.start(args.every))


def _consume(spark: SparkSession, args: Namespace) -> None:
    """Fold a topic into the live view and export it as OUTPUT/live_view.json."""
    topic = open_topic(spark, args.topic)
    records = topic.subscribe(args.output, args.from_newest)
    _await_query(LiveView(spark, args.output, topic.order).start(records, args.every))


def _live_board(spark: SparkSession, args: Namespace) -> None:
    """Run the publisher and the consumer together."""
    topic = open_topic(spark, args.topic)
    view = LiveView(spark, args.output, topic.order)
    application = applications.LiveBoard(
        _board_reader(spark, args), topic, view, args.from_newest
    )
    with application.running(args.every) as queries:
        if args.every is None:
            application.catch_up()
        else:
            await_any_termination(queries)


def _batch(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files, then deliver both CSV reports and both boards."""
    workspace = applications.Workspace(spark, args.output)
    applications.run_batch(args.inbox, workspace, _build_report_spec(args), args.strict)


def _files_to_view(spark: SparkSession, args: Namespace) -> None:
    """Take CSV files through tick table, board and topic to the exported live view."""
    workspace = applications.Workspace(spark, args.output)
    applications.run_files_to_view(
        args.inbox, workspace, _build_report_spec(args), args.strict
    )


def _service(spark: SparkSession, args: Namespace) -> None:
    """Run board refreshes, polls and the consumer side by side until stopped."""
    workspace = applications.Workspace(spark, args.output)
    topic = open_topic(spark, args.topic) if args.topic else None
    ticks = stream_ticks(spark, args.ticks)
    service = applications.LiveService(
        ticks, workspace, _build_report_spec(args), topic
    )
    with service.running(args.refresh_every, args.poll_every) as queries:
        await_any_termination(queries)


def _track(spark: SparkSession, args: Namespace) -> None:
    """Keep a table up to date from arriving ticks."""
    job = TICK_STREAMS[args.what](spark, args.output)
    _await_query(job.start(stream_ticks(spark, args.ticks), args.every))


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Keep alerts or health windows up to date from a topic."""
    records = open_topic(spark, args.topic).subscribe(args.output, args.from_newest)
    _await_query(
        TOPIC_STREAMS[args.what](spark, args.output).start(records, args.every)
    )


def _price_requests(spark: SparkSession, args: Namespace) -> None:
    """Price arriving requests at the first quote that follows each."""
    lookups = stream_parquet(spark, args.lookups, LOOKUP)
    source = union_requests_and_ticks(lookups, stream_ticks(spark, args.ticks))
    _await_query(NextQuotesJob(spark, args.output).start(source, args.every))


def _derive(spark: SparkSession, args: Namespace) -> None:
    """Write or update a table derived from stored ticks."""
    DERIVED_TABLES[args.what](read_ticks(spark, args.ticks), args.output)


def _train_screen(spark: SparkSession, args: Namespace) -> None:
    """Learn from reviewed ticks what a wrong price looks like, and save the model."""
    features = bad_ticks.build_tick_features(read_ticks(spark, args.ticks))
    reviews = spark.read.schema(REVIEW).parquet(args.reviews)
    bad_ticks.train(features, reviews).save(spark, args.model)


def _score_ticks(spark: SparkSession, args: Namespace) -> None:
    """Score ticks as wrong prices with a saved model, into a new folder of Parquet files."""
    features = bad_ticks.build_tick_features(read_ticks(spark, args.ticks))
    bad_ticks.score(features, LinearModel.load(spark, args.model)).write.parquet(
        args.output
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a dataset, and store its result or print the first rows."""
    result = discover_plans()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
