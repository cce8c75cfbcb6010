"""Plans for OHLC bars, resampling, risk metrics and summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickboard.jobs import derived_tables
from tickboard.operators import deadband, resample, returns, sketches
from tickboard.session import scratch_folder
from tickboard.sources.dataset import read_table


def rate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of hourly and trading-day OHLC bars."""
    ticks = read_table(spark, data_dir, "ticks")
    return derived_tables.write_bars(ticks, scratch_folder(spark, "bars"))


def time_weighted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's hourly time-weighted average rate and how long it had a live price."""
    return resample.time_weighted_rates(read_table(spark, data_dir, "ticks"))


def minute_rate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample rates to one-minute intervals, forward-filling for up to five minutes."""
    return resample.build_rate_grid(read_table(spark, data_dir, "ticks"))


def trailing_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's trailing 30-second count, range and mean at every tick."""
    return resample.compute_trailing_stats(read_table(spark, data_dir, "ticks"))


def smoothed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's exponential moving average (30-second half-life) at every tick."""
    return resample.smooth_rates(read_table(spark, data_dir, "ticks"))


def deadband_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks that differ by at least 0.01% from their pair's last emitted rate."""
    return deadband.apply_deadband(read_table(spark, data_dir, "ticks"))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility per pair and day."""
    return returns.compute_realized_volatility(read_table(spark, data_dir, "ticks"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's maximum drawdown and run-up over its full history."""
    return returns.compute_drawdowns(read_table(spark, data_dir, "ticks"))


def pair_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of hourly returns across pairs."""
    return returns.compute_return_correlations(read_table(spark, data_dir, "ticks"))


def approx_quote_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each pair's time between quotes."""
    return sketches.estimate_gap_quantiles(read_table(spark, data_dir, "ticks"))


def approx_rate_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rate quantile bands per pair and date, as bounds for validating new quotes."""
    return sketches.estimate_rate_bands(read_table(spark, data_dir, "ticks"))


def approx_distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct quotes and price levels per day, week and overall from stored sketches."""
    ticks = read_table(spark, data_dir, "ticks")
    summaries = derived_tables.write_daily_summaries(
        ticks, scratch_folder(spark, "summaries")
    )
    return sketches.estimate_distinct_counts(summaries)


def approx_frequent_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that account for at least 0.1% of usable ticks."""
    return sketches.find_frequent_prices(read_table(spark, data_dir, "ticks"))
