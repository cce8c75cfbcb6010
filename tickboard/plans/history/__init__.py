"""Plans for closing rates, report backfills and as-of rate lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickboard.jobs import derived_tables
from tickboard.operators import closes, lookups
from tickboard.session import scratch_folder
from tickboard.sources.dataset import read_table


def daily_close_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each pair's New York closing rates with close-to-close changes."""
    ticks = read_table(spark, data_dir, "ticks")
    return derived_tables.write_closes(ticks, scratch_folder(spark, "closes"))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's top ten gainers and losers by close-to-close change."""
    ticks = closes.prefilter_close_windows(read_table(spark, data_dir, "ticks"))
    return closes.find_top_movers(closes.get_close_rates(ticks))


def close_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes restated by late-arriving ticks, so downstream reports can be corrected."""
    return closes.find_restatements(read_table(spark, data_dir, "ticks"))


def tick_change_since_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each usable tick's percentage change since its pair's last close."""
    return closes.compute_change_since_close(read_table(spark, data_dir, "ticks"))


def hourly_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the reports for all past hours and return the resulting table."""
    ticks = read_table(spark, data_dir, "ticks")
    return derived_tables.write_hourly_reports(
        ticks, scratch_folder(spark, "hourly-reports")
    )


def minute_board_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the full version history of the per-minute board's rows."""
    ticks = read_table(spark, data_dir, "ticks")
    return derived_tables.write_board_history(
        ticks, scratch_folder(spark, "board-history")
    )


def rate_lookup_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each requested amount using the rate as of its lookup time."""
    requests = read_table(spark, data_dir, "rate_lookups")
    return lookups.convert_amounts(requests, read_table(spark, data_dir, "ticks"))
