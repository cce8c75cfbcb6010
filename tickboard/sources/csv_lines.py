"""Read incoming CSV files as numbered lines. Large files are split into blocks read in parallel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickboard.operators.joins import lookup_join
from tickboard.session import reliable_checkpoint
from tickboard.sources.files import HadoopPath

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_BLOCK_COLUMNS = ["file_path", "file_block_start"]


class CsvFolder:
    """A directory of CSV files with LF line endings. Files are identified by relative path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def scan(self) -> DataFrame:
        """Read all files as ``line_text`` rows with their source file path and block offset."""
        return _select_lines_with_block_metadata(
            self._spark.read.options(**_TEXT_OPTIONS).text(self._path)
        )

    def watch(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the same rows as :meth:`scan`. Files must arrive atomically, e.g. by rename."""
        reader = self._spark.readStream.options(**_TEXT_OPTIONS)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return _select_lines_with_block_metadata(reader.text(self._path))

    def numbered(self, lines_df: DataFrame) -> DataFrame:
        """Checkpoint a scan or micro-batch and add ``file_name`` and ``line_no`` columns.

        Each block is read sequentially by one task, so its lines get consecutive row ids. A running
        total of block line counts per file converts these to line numbers without shuffling lines.
        ``lines_df`` may therefore have extra columns, but must not have been filtered or shuffled.
        """
        indexed_df = reliable_checkpoint(
            lines_df.withColumn("row_id", F.monotonically_increasing_id())
        )
        cumulative_window = Window.partitionBy("file_path").orderBy("file_block_start")
        block_offsets_df = (
            indexed_df.groupBy(*_BLOCK_COLUMNS)
            .agg(F.count("*").alias("n_lines"), F.max("row_id").alias("last_id"))
            .select(
                *_BLOCK_COLUMNS,
                self._relative_name().alias("file_name"),
                (F.sum("n_lines").over(cumulative_window) - F.col("last_id")).alias(
                    "shift"
                ),
            )
        )
        joined_df = lookup_join(
            indexed_df, reliable_checkpoint(block_offsets_df), _BLOCK_COLUMNS, "inner"
        )
        line_no = (F.col("row_id") + F.col("shift")).alias("line_no")
        return joined_df.select(
            "file_name", line_no, *lines_df.drop(*_BLOCK_COLUMNS).columns
        )

    def _relative_name(self) -> Column:
        encoded_path = F.parse_url("file_path", F.lit("PATH"))
        parts = F.split(
            F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))), "/"
        )
        start_index = F.least(
            F.lit(HadoopPath(self._spark, self._path).depth + 2), F.size(parts)
        )
        return F.array_join(F.slice(parts, start_index, F.size(parts)), "/")


def _select_lines_with_block_metadata(df: DataFrame) -> DataFrame:
    return df.select(
        *[f"_metadata.{name}" for name in _BLOCK_COLUMNS],
        F.col("value").alias("line_text"),
    )
