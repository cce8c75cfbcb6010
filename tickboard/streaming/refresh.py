"""Incremental refresh of the rate-change report as ticks arrive."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickboard.operators.report import summarize_pairs, build_report_from_summaries
from tickboard.settings import EVERY_MINUTE, ReportSpec
from tickboard.sources.table import Table
from tickboard.streaming.runner import start_stream

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class ReportTarget(Protocol):
    """Destination for reports, such as a CSV file or a board."""

    @property
    def exists(self) -> bool:
        """Whether the sink has any output available to readers."""

    def deliver(self, report: DataFrame) -> None:
        """Write a report to the sink. Must be idempotent."""


def start_refresh(
    ticks: DataFrame,
    target: ReportTarget,
    state_folder: str,
    spec: ReportSpec = ReportSpec(),
    every: str | None = EVERY_MINUTE.interval,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Write the report over all ticks received, on startup and then at the interval ``every``.

    Each refresh reads only new ticks. State holds one row per pair and includes arbitrarily late
    ticks. It depends on the close, so a new close creates new state and reprocesses the stream.
    ``state_partitions`` is fixed when the state is created and defaults to at most one per core.
    """
    spark = ticks.sparkSession
    summaries = summarize_pairs(ticks, spec)
    window_start, window_end = spec.close_window
    folder = f"{state_folder}/close-{window_start}-{window_end}"
    summary_table = Table(spark, f"{folder}/marks", summaries.schema)

    def write_report() -> None:
        target.deliver(build_report_from_summaries(summary_table.read(), spec))

    def refresh(batch: DataFrame, _batch_id: int) -> None:
        summary_table.replace(batch)
        write_report()

    # No micro-batch runs until a tick arrives, so write the initial report from the saved summaries.
    if summary_table.exists or not target.exists:
        write_report()
    with _override_shuffle_partitions(spark, state_partitions):
        return start_stream(
            summaries, refresh, f"{folder}/checkpoint", every, "complete"
        )


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, num_partitions: int | None
) -> Iterator[None]:
    """Override the shuffle partition count, since even tiny state partitions write files every batch.

    A streaming query copies the session config on startup, so the override is only needed until then.
    """
    original_value = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    num_cores = spark.sparkContext.defaultParallelism
    spark.conf.set(
        _SHUFFLE_PARTITIONS_KEY, num_partitions or min(int(original_value), num_cores)
    )
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_value)
