"""Incremental ingestion of CSV files into the tick table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickboard.operators import deliveries
from tickboard.sources.csv_lines import CsvFolder
from tickboard.sources.log import SegmentLog
from tickboard.sources.ticks import open_tick_table
from tickboard.streaming.runner import StreamJob


class TickIngestJob(StreamJob):
    """Appends the first valid line per event ID to ``<folder>/ticks`` and tracks the rest for auditing.

    Use ``inbox.watch()`` as the streaming source.
    """

    def __init__(self, spark: SparkSession, folder: str, inbox: CsvFolder):
        super().__init__(spark, folder)
        self._inbox = inbox
        self.ticks = open_tick_table(spark, f"{folder}/ticks")
        self.quarantine = SegmentLog(
            spark, f"{folder}/quarantine", deliveries.REJECTED_SCHEMA
        )
        self._ledger = SegmentLog(
            spark, f"{folder}/ledger", deliveries.LOAD_SUMMARY_SCHEMA
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Load a batch of files. Ticks are committed last because they affect deduplication on retry."""
        if self.ticks.has_batch(batch_id):
            return
        existing_ticks = self.ticks.read() if self.ticks.exists else None
        parsed_lines = self._inbox.numbered(deliveries.parse_lines(batch))
        classified_lines = deliveries.mark_duplicates(parsed_lines, existing_ticks)
        self.quarantine.append(
            deliveries.get_rejected_lines(classified_lines), batch_id
        )
        self._ledger.append(deliveries.build_load_summary(classified_lines), batch_id)
        self.ticks.append(
            deliveries.get_accepted_ticks(classified_lines), batch_id=batch_id
        )

    def read(self) -> DataFrame:
        """Return the load summary, with one row per file."""
        return self._ledger.read()
