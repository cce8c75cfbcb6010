"""Utilities for starting streaming queries and running them concurrently."""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickboard.session import scratch_folder

# Trigger interval that starts each micro-batch as soon as the previous one finishes.
NO_DELAY_INTERVAL = "0 seconds"


def start_stream(
    source: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass micro-batches to ``batch_handler``, on startup and then at the interval ``every``.

    Without an interval, the query processes all available data and terminates. A batch interrupted
    by stopping the query is not treated as a failure and is replayed on restart.
    """
    query: StreamingQuery | None = None

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            batch_handler(batch, batch_id)
        except Exception:
            if query is None or query.isActive:
                raise
            raise _build_interruption_error(source.sparkSession) from None

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        source.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    query = writer.start(checkpointLocation=checkpoint_path)
    return query


def _build_interruption_error(spark: SparkSession) -> Py4JJavaError:
    """Build the error that Spark treats as an interrupted batch rather than a failure.

    Spark matches the error message with a regex that overflows the stack on a full Java stack trace.
    """
    java_lang = spark._jvm.java.lang
    cause = java_lang.InterruptedException("the stream was stopped")
    cause.setStackTrace(
        spark.sparkContext._gateway.new_array(java_lang.StackTraceElement, 0)
    )
    return Py4JJavaError("An error occurred while calling absorb", cause)


def start_periodic_action(
    spark: SparkSession, action: Callable[[], object], every: str
) -> StreamingQuery:
    """Call ``action`` on startup and then at the interval ``every``, until the query is stopped."""
    timer_stream = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return start_stream(
        timer_stream, lambda *_: action(), scratch_folder(spark, "clock"), every
    )


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield ``query`` and stop it when the context exits."""
    try:
        yield query
    finally:
        query.stop()


def await_any_termination(queries: Sequence[StreamingQuery]) -> None:
    """Block until any of ``queries`` terminates, and raise its exception if it failed."""
    # Wait in Python rather than in the JVM so that interrupts are handled cleanly.
    while not any(query.awaitTermination(0.001) for query in queries):
        time.sleep(0.25)


def await_caught_up(query: StreamingQuery) -> None:
    """Block until ``query`` has processed all currently available data. Assumes no batch size limit.

    Returns once the query is idle or has completed a batch that started after this call. The second
    check is needed because a query that is slower than its source never becomes idle.
    """
    called_at = (
        datetime.now(timezone.utc)
        .isoformat(timespec="milliseconds")
        .replace("+00:00", "Z")
    )
    thread_pool = ThreadPoolExecutor(1)
    idle_future = thread_pool.submit(query.processAllAvailable)
    thread_pool.shutdown(wait=False)
    while wait([idle_future], timeout=0.1).not_done:
        if (progress := query.lastProgress) and progress["timestamp"] > called_at:
            return
    idle_future.result()


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. The same batch may be replayed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the currently stored result."""

    def start(
        self, source: DataFrame, every: str | None = NO_DELAY_INTERVAL
    ) -> StreamingQuery:
        """Start processing ``source``, resuming from this folder's checkpoint if one exists."""
        return start_stream(source, self.absorb, f"{self.folder}/checkpoint", every)

    def drain(self, source: DataFrame) -> DataFrame:
        """Process all data currently available in ``source`` and return the stored result."""
        with running(self.start(source, every=None)) as query:
            query.awaitTermination()
        return self.read()
