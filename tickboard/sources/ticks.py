"""Batch and streaming readers for tick data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.functions import clock
from tickboard.schemas import TICK
from tickboard.settings import ReportSpec
from tickboard.sources.log import stream_parquet
from tickboard.sources.spans import TimeRanges, day_start
from tickboard.sources.table import REWRITTEN_FILE_PATTERN, Table


def open_tick_table(spark: SparkSession, path: str) -> Table:
    """Open the tick table at ``path``, partitioned by UTC date and sorted by time within files."""
    return Table(spark, path, TICK, time_column="event_time", id_column="event_id")


def read_ticks(
    spark: SparkSession, path: str, spec: ReportSpec | None = None
) -> DataFrame:
    """Read ticks from a tick table or from plain Parquet files.

    Given a ``spec``, a tick table is pruned to roughly the report's close and active windows.
    Other partitions are not listed, so the cost of a refresh does not grow with the history.
    """
    table = open_tick_table(spark, path)
    if not table.exists:
        return spark.read.schema(TICK).parquet(path).select(*TICK.names)
    dates = table.partitions - {None}
    if spec is None or not dates:
        return table.read()
    estimated_active_window = (
        _estimate_latest_event_time(table, max(dates)) - spec.active_ms,
        clock.LATEST_MS,
    )
    return table.read_around(TimeRanges((spec.close_window, estimated_active_window)))


def _estimate_latest_event_time(table: Table, day: date) -> int:
    """Return the maximum event time in the last file of the ``day`` partition.

    This is a lower bound on the report's anchor time, and usually equals it.
    """
    start_ms = day_start(day)
    ticks_df = table.read(TimeRanges(((start_ms, start_ms),)))
    last_file = max(ticks_df.inputFiles()).rpartition("/")[2]
    last_file_df = ticks_df.filter(F.col("_metadata.file_name") == last_file)
    return last_file_df.agg(F.max("event_time")).first()[0]


def stream_ticks(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ticks from Parquet files or from an append-only tick table.

    If the table is rewritten while the stream runs, the stream fails rather than emit duplicates.
    """
    error_message = (
        f"{path} has been rewritten, so a stream would get replaced ticks too"
    )
    if not open_tick_table(spark, path).is_append_only:
        raise ValueError(error_message)
    is_original = ~F.col("_metadata.file_path").rlike(REWRITTEN_FILE_PATTERN)
    ticks_df = stream_parquet(spark, path, TICK, files_per_batch)
    return ticks_df.filter(F.assert_true(is_original, error_message).isNull())
