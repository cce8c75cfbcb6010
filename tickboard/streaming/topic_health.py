"""Sliding-window topic metrics: throughput, invalid messages and pair coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.functions import clock
from tickboard.operators.messages import decode
from tickboard.session import reliable_checkpoint
from tickboard.sources.spans import TimeRanges
from tickboard.sources.table import Table
from tickboard.streaming.runner import StreamJob

_SEEN_RECORD_SCHEMA = (
    "msg_offset bigint, minute bigint, ccy_couple string, payload_bytes bigint"
)
_WINDOW_SCHEMA = "window_start bigint, n_messages bigint, n_invalid bigint, n_pairs bigint, payload_bytes bigint"


class TopicHealth(StreamJob):
    """Aggregates a stream of topic records into sliding windows with a one-minute slide interval."""

    def __init__(self, spark: SparkSession, folder: str, window_minutes: int = 5):
        super().__init__(spark, folder)
        self._reach_ms = (window_minutes - 1) * clock.MINUTE_MS
        self._seen = Table(
            spark, f"{folder}/seen", _SEEN_RECORD_SCHEMA, "minute", "msg_offset"
        )
        self._windows = Table(
            spark, f"{folder}/windows", _WINDOW_SCHEMA, time_column="window_start"
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Store records with unseen offsets, then recompute the windows affected by the batch.

        Distinct pair counts are not additive, so windows are recomputed. This also makes replays idempotent.
        """
        minute = clock.floor_to(F.unix_millis("sent_at"), clock.MINUTE_MS).alias(
            "minute"
        )
        payload_bytes = F.zeroifnull(F.octet_length("payload")).alias("payload_bytes")
        batch_records = reliable_checkpoint(
            decode(batch).select("msg_offset", minute, "ccy_couple", payload_bytes)
        )
        batch_ranges = TimeRanges.of(batch_records, "minute")
        self._seen.append(
            batch_records.join(
                self._seen.read_around(batch_ranges), "msg_offset", "left_anti"
            )
        )

        window_records = self._seen.read_around(
            batch_ranges.widened(self._reach_ms, self._reach_ms)
        )
        affected_windows = (
            batch_records.select("minute").distinct().select(self._window_starts())
        )
        window_metrics = self._count(window_records).join(
            affected_windows, "window_start", "left_semi"
        )
        self._windows.upsert(window_metrics, ["window_start"])

    def read(self) -> DataFrame:
        """Return metrics for all non-empty windows."""
        return self._windows.read()

    def _window_starts(self) -> Column:
        window_starts = F.sequence(
            F.col("minute") - self._reach_ms, "minute", F.lit(clock.MINUTE_MS)
        )
        return F.explode(window_starts).alias("window_start")

    def _count(self, records: DataFrame) -> DataFrame:
        return (
            records.groupBy("minute", "ccy_couple")
            .agg(F.count("*").alias("n"), F.sum("payload_bytes").alias("payload_bytes"))
            .select("*", self._window_starts())
            .groupBy("window_start")
            .agg(
                F.sum("n").alias("n_messages"),
                F.sum(F.when(F.isnull("ccy_couple"), F.col("n")).otherwise(0)).alias(
                    "n_invalid"
                ),
                F.count_distinct("ccy_couple").alias("n_pairs"),
                F.sum("payload_bytes").alias("payload_bytes"),
            )
        )
