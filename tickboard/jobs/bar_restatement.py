"""Merge corrections into the tick table and restate the affected minute bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.jobs.tick_table import merge_corrections
from tickboard.operators import bars
from tickboard.session import sortable_splits
from tickboard.sources.csv_lines import CsvFolder
from tickboard.sources.log import SegmentLog
from tickboard.sources.spans import TimeRanges
from tickboard.sources.table import Table
from tickboard.sources.ticks import open_tick_table


class BarRestatement:
    """Maintains a tick table's minute bars in ``<output_dir>/bars`` and logs every restatement.

    The bars table records the tick table version it was built from. If a run is interrupted after
    the merge, the next run completes it. Files that change no ticks leave the bars unchanged.
    """

    def __init__(self, spark: SparkSession, ticks_path: str, output_dir: str):
        self._spark = spark
        self._ticks_path = ticks_path
        self._folder = output_dir
        empty_bars = bars.minute_bars(
            open_tick_table(spark, ticks_path).read(TimeRanges())
        )
        self.bars = Table(
            spark, f"{output_dir}/bars", empty_bars.schema, time_column="bar_start"
        )
        self._list = SegmentLog(
            spark,
            f"{output_dir}/restated",
            bars.find_restated_bars(empty_bars, empty_bars).schema,
        )

    def run(self, input_dir: str) -> DataFrame:
        """Merge the CSV files in ``input_dir``, restate bars and return the full restatement log.

        The first run writes baseline bars before merging. Invalid lines are written to
        ``<output_dir>/quarantine``.
        """
        csv_source = CsvFolder(self._spark, input_dir)
        with sortable_splits(self._spark):
            self._catch_up()
            lines = csv_source.numbered(csv_source.scan())
            merge_corrections(lines, self._ticks_path, f"{self._folder}/quarantine")
            self._catch_up()
        return self._list.read()

    def _catch_up(self) -> None:
        """Incrementally rebuild bars for the days whose ticks changed since the last build.

        Only changed bars are written to the restatement log, which then determines the bars to
        insert, update and delete. Unaffected bars are copied from the existing files.
        """
        tick_table = open_tick_table(self._spark, self._ticks_path)
        processed_version = self.bars.notes.get("shows")
        if processed_version is None:
            self.bars.replace(
                bars.minute_bars(tick_table.read()), shows=tick_table.version
            )
        elif processed_version != tick_table.version:
            removed_partitions = self.bars.partitions - tick_table.partitions
            affected_ranges = TimeRanges.touching(
                tick_table.partitions_written_after(processed_version)
                | removed_partitions
            )
            existing_bars = self.bars.read(affected_ranges)
            rebuilt_bars = bars.minute_bars(tick_table.read(affected_ranges))
            self._list.append(
                bars.find_restated_bars(existing_bars, rebuilt_bars), tick_table.version
            )
            restatements = self._list.read(tick_table.version)
            upserts = restatements.filter("outcome != 'removed'")
            unaffected_bars = bars.filter_unaffected_bars(existing_bars, restatements)
            self.bars.replace(
                upserts,
                affected_ranges,
                copied=unaffected_bars,
                shows=tick_table.version,
            )
