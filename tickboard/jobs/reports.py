"""Generate the rate-change report from stored ticks, once or on a schedule."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickboard.operators.report import with_latest_close, rate_change_report
from tickboard.settings import HOURLY, ReportSpec
from tickboard.sources.ticks import read_ticks
from tickboard.streaming.refresh import ReportTarget
from tickboard.streaming.runner import start_periodic_action


def deliver_report(
    spark: SparkSession,
    ticks_path: str,
    target: ReportTarget,
    spec: ReportSpec = ReportSpec(),
    rolling: bool = False,
) -> None:
    """Compute the report from the currently stored ticks and write it to a CSV file or board.

    If ``rolling``, use the most recent weekday close at the configured time of day.
    """
    if rolling:
        spec = with_latest_close(read_ticks(spark, ticks_path, spec), spec)
    target.deliver(rate_change_report(read_ticks(spark, ticks_path, spec), spec))


def start_scheduled_report(
    spark: SparkSession,
    ticks_path: str,
    target: ReportTarget,
    spec: ReportSpec = ReportSpec(),
    rolling: bool = False,
    every: str = HOURLY.interval,
) -> StreamingQuery:
    """Write the report on startup and then at the interval given by ``every``.

    Each run reopens the table, so it picks up corrections that a streaming read would miss.
    """
    run_report = partial(deliver_report, spark, ticks_path, target, spec, rolling)
    return start_periodic_action(spark, run_report, every)
