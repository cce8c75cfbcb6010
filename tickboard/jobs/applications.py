"""End-to-end applications composed of individual jobs. Each uses a single output directory."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickboard.jobs.reports import deliver_report
from tickboard.jobs.tick_table import load_ticks
from tickboard.operators.report import rate_change_report
from tickboard.session import reliable_checkpoint
from tickboard.settings import (
    EVERY_MINUTE,
    HOURLY,
    POLL_INTERVAL,
    TOPIC_NAME,
    ReportSchedule,
    ReportSpec,
)
from tickboard.sources.boards import Board, read_board
from tickboard.sources.exports import CsvReport
from tickboard.sources.ticks import read_ticks
from tickboard.sources.topics import ORDER_BY_OFFSET, FolderTopic, Topic
from tickboard.streaming.live_view import LiveView
from tickboard.streaming.publisher import BoardPublisher
from tickboard.streaming.refresh import start_refresh
from tickboard.streaming.runner import await_caught_up, running


@dataclass(frozen=True)
class Workspace:
    """Directory layout for an application's tables, reports, topic and view."""

    spark: SparkSession
    folder: str

    @property
    def ticks_path(self) -> str:
        """Path to the tick table."""
        return f"{self.folder}/ticks"

    @property
    def quarantine_path(self) -> str:
        """Path to the table of rejected CSV lines."""
        return f"{self.folder}/quarantine"

    def report(self, schedule: ReportSchedule) -> CsvReport:
        """Return the CSV report sink for ``schedule``."""
        return CsvReport(self.spark, f"{self.folder}/reports", schedule)

    def board(self, schedule: ReportSchedule, strict: bool = False) -> Board:
        """Open the current version of the board for ``schedule``."""
        return Board(self.spark, f"{self.folder}/{schedule.board_name}", strict)

    def topic(self) -> FolderTopic:
        """Open the file-backed topic used in place of a message broker."""
        return FolderTopic(self.spark, f"{self.folder}/{TOPIC_NAME}")

    def view(self, order_by: Sequence[str] = ORDER_BY_OFFSET) -> LiveView:
        """Open the live view job with its current state."""
        return LiveView(self.spark, f"{self.folder}/live_view", order_by)


def run_batch(
    input_dir: str,
    workspace: Workspace,
    spec: ReportSpec = ReportSpec(),
    strict: bool = False,
) -> None:
    """Load the CSV files in ``input_dir`` and write one report to both CSV sinks and boards."""
    spark = workspace.spark
    load_ticks(
        spark, input_dir, workspace.ticks_path, workspace.quarantine_path, strict
    )
    report = reliable_checkpoint(
        rate_change_report(read_ticks(spark, workspace.ticks_path, spec), spec)
    )
    for schedule in (HOURLY, EVERY_MINUTE):
        workspace.board(schedule, strict).deliver(report)
        workspace.report(schedule).deliver(report)


def run_files_to_view(
    input_dir: str,
    workspace: Workspace,
    spec: ReportSpec = ReportSpec(),
    strict: bool = False,
) -> DataFrame:
    """Process CSV files through the tick table, board and topic, and return the live view.

    The board is published before and after the upsert to mimic a polling producer. A rerun only
    adds snapshots that the view ignores.
    """
    spark = workspace.spark
    topic = workspace.topic()
    view = workspace.view()
    board = workspace.board(EVERY_MINUTE, strict)
    publisher = BoardPublisher(spark, board.read, topic)
    load_ticks(
        spark, input_dir, workspace.ticks_path, workspace.quarantine_path, strict
    )
    publisher.poll()
    deliver_report(spark, workspace.ticks_path, board, spec)
    publisher.poll()
    return view.drain(topic.subscribe(view.folder))


class LiveBoard:
    """Publishes a board to a topic and concurrently consumes it into the live view."""

    def __init__(
        self,
        board_reader: Callable[[], DataFrame],
        topic: Topic,
        view: LiveView,
        from_newest: bool = False,
    ):
        self.view = view
        self._publisher = BoardPublisher(view.spark, board_reader, topic)
        self._records = topic.subscribe(view.folder, from_newest)
        self._consumer: StreamingQuery | None = None

    @contextmanager
    def running(
        self, poll_every: str | None = POLL_INTERVAL
    ) -> Iterator[list[StreamingQuery]]:
        """Run the queries until the context exits. If ``poll_every`` is None, polling is manual."""
        with running(self.view.start(self._records)) as self._consumer:
            if poll_every is None:
                yield [self._consumer]
                return
            with running(self._publisher.start(poll_every)) as producer:
                yield [producer, self._consumer]

    def catch_up(self, num_polls: int = 1) -> DataFrame:
        """Poll now, wait for the consumer and return the view. Call inside :meth:`running`."""
        for _ in range(num_polls):
            self._publisher.poll()
        await_caught_up(self._consumer)
        return self.view.read()


class LiveService:
    """Production service that runs board refresh, publisher and consumer on separate triggers."""

    def __init__(
        self,
        ticks: DataFrame,
        workspace: Workspace,
        spec: ReportSpec = ReportSpec(),
        topic: Topic | None = None,
    ):
        board = workspace.board(EVERY_MINUTE)
        board_reader = partial(read_board, workspace.spark, board.path)
        self._start_refresh = partial(
            start_refresh, ticks, board, f"{workspace.folder}/refresh_state", spec
        )
        topic = topic or workspace.topic()
        self._live_board = LiveBoard(board_reader, topic, workspace.view(topic.order))
        self._refresher: StreamingQuery | None = None

    @contextmanager
    def running(
        self,
        refresh_every: str = EVERY_MINUTE.interval,
        poll_every: str = POLL_INTERVAL,
    ) -> Iterator[list[StreamingQuery]]:
        """Run all three streaming queries until the context exits."""
        with running(self._start_refresh(refresh_every)) as self._refresher:
            with self._live_board.running(poll_every) as queries:
                yield [self._refresher, *queries]

    def catch_up(self) -> DataFrame:
        """Return the view once all available ticks are processed. Call inside :meth:`running`."""
        await_caught_up(self._refresher)
        return self._live_board.catch_up()
