"""Plans for the rate-change report, its variants and its CSV exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.jobs.reports import deliver_report
from tickboard.operators import report, ticks
from tickboard.session import scratch_folder
from tickboard.settings import EVERY_MINUTE, HOURLY, ReportSpec
from tickboard.sources.dataset import read_table, stream_table, get_table_path
from tickboard.sources.exports import CsvReport
from tickboard.streaming.refresh import start_refresh


def rate_change_report(
    spark: SparkSession, data_dir: str, spec: ReportSpec = ReportSpec()
) -> DataFrame:
    """Return each active pair's latest rate and percentage change since the close."""
    return report.rate_change_report(read_table(spark, data_dir, "ticks"), spec)


def rate_change_report_na(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report for all active pairs, with N/A for those without a closing rate."""
    return report.build_all_active_report(read_table(spark, data_dir, "ticks"))


def rolling_close_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report using the latest New York weekday close as the baseline."""
    return report.build_rolling_report(read_table(spark, data_dir, "ticks"))


def multi_market_close_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each active pair's rate with the latest New York, London and Tokyo closes."""
    reports = report.build_latest_close_reports(read_table(spark, data_dir, "ticks"))
    return reports.select("market", "ccy_couple", "rate", "change", "close_time")


def multi_horizon_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each active pair's rate change over the last minute, hour, day and week."""
    return report.compute_horizon_changes(read_table(spark, data_dir, "ticks"))


def staged_rate_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the report's ranked input ticks as two SQL views and return their union."""
    view_names = report.register_staged_views(read_table(spark, data_dir, "ticks"))
    views = [
        spark.table(name).select(F.lit(name).alias("view_name"), "*")
        for name in view_names
    ]
    return reduce(DataFrame.union, views)


def recency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all ticks within each pair from newest to oldest."""
    return ticks.with_recency_rank(read_table(spark, data_dir, "ticks"))


def latest_rate_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's latest rate, with its age and active status."""
    return ticks.get_latest_rates(read_table(spark, data_dir, "ticks"))


def market_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick's New York local time and trading day."""
    return ticks.to_market_time(read_table(spark, data_dir, "ticks"))


def hourly_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job once and return the lines of its CSV output."""
    target = CsvReport(spark, scratch_folder(spark, "hourly-csv"), HOURLY)
    deliver_report(spark, get_table_path(data_dir, "ticks"), target)
    return target.read_lines()


def minute_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ticks and return the lines of the final per-minute CSV file."""
    work_dir = scratch_folder(spark, "minute-csv")
    target = CsvReport(spark, work_dir, EVERY_MINUTE)
    tick_stream = stream_table(spark, data_dir, "ticks")
    start_refresh(
        tick_stream, target, f"{work_dir}/state", every=None
    ).awaitTermination()
    return target.read_lines()
