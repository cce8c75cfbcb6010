"""Filter out unusable ticks and deduplicate quotes that were resent with a new event ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.operators.ticks import filter_usable
from tickboard.sources.ticks import open_tick_table
from tickboard.streaming.runner import StreamJob

_QUOTE_COLUMNS = ["currency_pair", "event_time", "rate"]


class CleanQuotes(StreamJob):
    """Appends deduplicated quotes from a tick stream to the tick table ``<folder>/quotes``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._quotes = open_tick_table(spark, f"{folder}/quotes")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Append new quotes. Duplicates share an event time, so only the batch's time ranges are read."""
        batch_quotes = (
            filter_usable(batch)
            .groupBy(*_QUOTE_COLUMNS)
            .agg(F.min("event_id").alias("event_id"))
        )
        existing_quotes = self._quotes.read_around(
            self._quotes.touched_by(filter_usable(batch), "event_time")
        )
        self._quotes.append(
            batch_quotes.join(existing_quotes, _QUOTE_COLUMNS, "left_anti")
        )

    def read(self) -> DataFrame:
        """Return the quotes, each with its lowest event ID from the first batch that contained it."""
        return self._quotes.read().select(*_QUOTE_COLUMNS, "event_id")
