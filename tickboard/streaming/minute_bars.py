"""One-minute OHLC bars that are updated when late ticks arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickboard.functions import clock
from tickboard.operators.bars import bar_output_columns, build_bars, merge_bars
from tickboard.schemas import QUOTE
from tickboard.sources.table import Table
from tickboard.streaming.runner import StreamJob

_SCHEMA = (
    f"bar_start bigint, currency_pair string, first_tick {QUOTE}, high_rate decimal(20,10),"
    f" low_rate decimal(20,10), last_tick {QUOTE}, n_ticks bigint"
)


class MinuteBars(StreamJob):
    """Aggregates a tick stream into one bar per pair and UTC minute."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._bars = Table(spark, f"{folder}/bars", _SCHEMA, time_column="bar_start")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the batch's bars into the affected daily partitions, skipping committed batches."""
        if self._bars.has_batch(batch_id):
            return
        minute = clock.floor_to("event_time", clock.MINUTE_MS)
        batch_bars = build_bars(batch, minute.alias("bar_start"))
        affected_ranges = self._bars.touched_by(batch, "event_time")
        merged_bars = merge_bars(
            self._bars.read(affected_ranges).unionByName(batch_bars), "bar_start"
        )
        self._bars.replace(merged_bars, affected_ranges, batch_id=batch_id)

    def read(self) -> DataFrame:
        """Return all bars, including partial bars for the current minute."""
        return self._bars.read().select(
            "currency_pair", "bar_start", *bar_output_columns()
        )
