"""Streaming forward as-of join that prices each request at the next quote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.operators.lookups import next_quotes
from tickboard.operators.ticks import filter_usable
from tickboard.schemas import TICK
from tickboard.session import reliable_checkpoint
from tickboard.settings import ACTIVE_MS
from tickboard.sources.spans import TimeRanges
from tickboard.sources.table import Table
from tickboard.sources.ticks import open_tick_table
from tickboard.streaming.runner import StreamJob

_REQUEST_COLUMNS = ["lookup_id", "lookup_time", "currency_pair"]
_MATCH_COLUMNS = ["event_time", "event_id", "rate", "wait_ms"]
_RESULT_SCHEMA = (
    "lookup_id bigint, lookup_time bigint, currency_pair string,"
    " event_id bigint, event_time bigint, rate decimal(20,10), wait_ms bigint"
)


def union_requests_and_ticks(requests: DataFrame, ticks: DataFrame) -> DataFrame:
    """Union both streams into one source for :class:`NextQuotesJob`, so they share a checkpoint."""
    return requests.select(*_REQUEST_COLUMNS).unionByName(
        filter_usable(ticks), allowMissingColumns=True
    )


class NextQuotesJob(StreamJob):
    """Maintains one result per request, updating it when an earlier quote arrives late.

    A stream-stream join would match each request with every quote in its window and, without a
    watermark, could never emit unmatched requests.
    """

    def __init__(self, spark: SparkSession, folder: str, tolerance_ms: int = ACTIVE_MS):
        super().__init__(spark, folder)
        self._tolerance_ms = tolerance_ms
        self._quotes = open_tick_table(spark, f"{folder}/quotes")
        self._results = Table(
            spark, f"{folder}/results", _RESULT_SCHEMA, "lookup_time", "lookup_id"
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Match new requests against all quotes, and existing requests against new quotes.

        The results table is append-only and receives only new or improved matches. Matching is
        idempotent, so only the final write, to the quotes table, records the batch ID.
        """
        if self._quotes.has_batch(batch_id):
            return
        requests = reliable_checkpoint(
            batch.filter(F.col("lookup_id").isNotNull()).select(*_REQUEST_COLUMNS)
        )
        quotes = batch.filter(F.col("event_id").isNotNull()).select(*TICK.names)

        tolerance_ms = self._tolerance_ms
        request_ranges = TimeRanges.of(requests, "lookup_time")
        result_ranges = request_ranges | self._results.touched_by(
            quotes, "event_time"
        ).widened(before_ms=tolerance_ms)
        existing_results = _select_earliest_matches(
            self._results.read_around(result_ranges)
        )
        existing_results = (
            reliable_checkpoint(existing_results)
            if self._results.exists
            else existing_results
        )
        # An existing request's match is already the best of its past quotes, so the rest need not be read.
        existing_quotes = self._quotes.read_around(
            request_ranges.widened(after_ms=tolerance_ms)
        )
        existing_quotes = existing_quotes.union(
            existing_results.select(*TICK.names)
        ).distinct()
        candidates = existing_quotes.join(quotes, "event_id", "left_anti").unionByName(
            quotes
        )

        matches = next_quotes(
            existing_results.select(*_REQUEST_COLUMNS).union(requests),
            candidates,
            tolerance_ms,
        )
        join_key = F.struct("lookup_id", "event_id").alias("outcome")
        updates = matches.select("*", join_key).join(
            existing_results.select(join_key), "outcome", "left_anti"
        )
        if not (updates := reliable_checkpoint(updates)).isEmpty():
            self._results.append(updates)
        self._quotes.append(quotes, batch_id=batch_id)

    def read(self) -> DataFrame:
        """Return the current best match for each request, with nulls for unmatched requests."""
        return _select_earliest_matches(self._results.read()).select(
            "lookup_id", "event_id", "rate", "wait_ms"
        )


def _select_earliest_matches(results: DataFrame) -> DataFrame:
    """Return the result with the earliest quote for each request."""
    match = F.when(F.col("event_id").isNotNull(), F.struct(*_MATCH_COLUMNS))
    return (
        results.groupBy(*_REQUEST_COLUMNS)
        .agg(F.min(match).alias("best"))
        .select(*_REQUEST_COLUMNS, "best.*")
    )
