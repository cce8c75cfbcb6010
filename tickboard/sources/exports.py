"""Single-file exports for consumers outside Spark: the CSV report and the live view's JSON.

Both contain one line per currency pair, regardless of input size. A single task streams the lines
to a staging file, which then atomically replaces the previous export.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.schemas import RATE_MESSAGE, REPORT
from tickboard.settings import ReportSchedule
from tickboard.sources.files import HadoopPath
from tickboard.sources.topics import ORDER_BY_OFFSET


def format_report_lines(
    report_df: DataFrame, pair_header: str = "ccy_couple"
) -> DataFrame:
    """Format a report as CSV ``line_text`` rows, plus a header row flagged by ``is_header``.

    Values are not trimmed. A pair is quoted only if it contains a comma, a quote or a line break.
    """
    pair = F.col("ccy_couple")
    quoted_pair = F.concat(
        F.lit('"'), F.replace(pair, F.lit('"'), F.lit('""')), F.lit('"')
    )
    pair_field = F.when(pair.rlike('[,"\r\n]'), quoted_pair).otherwise(pair)
    line = F.concat_ws(",", pair_field, F.col("rate").cast("string"), "change")
    header_df = report_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(f"{pair_header},rate,change").alias("line_text"),
        F.lit(True).alias("is_header"),
    )
    return header_df.union(report_df.select(line, F.lit(False)))


class CsvReport:
    """The CSV report file for a schedule, stored in ``output_dir``."""

    def __init__(self, spark: SparkSession, output_dir: str, schedule: ReportSchedule):
        self._spark = spark
        self._pair_header = schedule.pair_header
        self.path = f"{output_dir}/{schedule.report_file}"

    @property
    def exists(self) -> bool:
        """Whether the report file exists."""
        return HadoopPath(self._spark, self.path).exists()

    def deliver(self, report_df: DataFrame) -> None:
        """Write the report with a header row, overwriting the previous file."""
        lines_df = format_report_lines(report_df, self._pair_header).repartition(1)
        sorted_df = lines_df.sortWithinPartitions(F.desc("is_header"), "line_text")
        _write_single_file(sorted_df.select("line_text"), self.path)

    def read(self) -> DataFrame:
        """Read the CSV file with the report schema."""
        options = {"header": True, "multiLine": True, "escape": '"', "lineSep": "\n"}
        report_df = self._spark.read.schema(REPORT).options(**options).csv(self.path)
        return report_df.fillna({"ccy_couple": ""})

    def read_lines(self) -> DataFrame:
        """Read the file's raw lines in the format returned by :func:`format_report_lines`."""
        line = F.col("value")
        is_header = line == f"{self._pair_header},rate,change"
        lines_df = self._spark.read.text(self.path, lineSep="\n")
        return lines_df.select(line.alias("line_text"), is_header.alias("is_header"))


def export_view(
    view_df: DataFrame, path: str, order_by: Sequence[str] = ORDER_BY_OFFSET
) -> None:
    """Write the live view as one JSON array of messages, least recently updated first."""
    message_json = F.to_json(F.struct(*RATE_MESSAGE.names)).alias("text")
    entries_df = view_df.select(
        F.lit(1).alias("part"), F.struct(*order_by).alias("place"), message_json
    )
    brackets_df = view_df.sparkSession.sql("VALUES (0, NULL, '['), (2, NULL, ']')")
    sorted_df = (
        entries_df.union(brackets_df)
        .repartition(1)
        .sortWithinPartitions("part", "place")
    )
    needs_comma = (F.col("part") == 1) & (F.col("line") > 1)
    lines_df = sorted_df.withColumn("line", F.monotonically_increasing_id()).select(
        F.concat(F.when(needs_comma, ",").otherwise(""), "text")
    )
    _write_single_file(lines_df, path)


def read_exported_view(spark: SparkSession, path: str) -> DataFrame:
    """Read the messages from a file written by :func:`export_view`."""
    return spark.read.schema(RATE_MESSAGE).json(path, multiLine=True, mode="FAILFAST")


def _write_single_file(lines_df: DataFrame, path: str) -> None:
    target = HadoopPath(lines_df.sparkSession, path)
    with target.parent.staging() as staging_dir:
        lines_df.write.text(str(staging_dir), compression="none", lineSep="\n")
        (part_file,) = staging_dir.names("part-")
        (staging_dir / part_file).rename(target, overwrite=True)
