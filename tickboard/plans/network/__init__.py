"""Plans for cross rates and consistency checks on the currency graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickboard.operators import network
from tickboard.sources.dataset import read_table


def triangle_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quoted cross rates with the rates implied through a third currency."""
    return network.check_triangles(read_table(spark, data_dir, "ticks"))


def cross_rate_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly price of every reachable currency in the home currency."""
    return network.compute_cross_rates(read_table(spark, data_dir, "ticks"))


def currency_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the currency graph for each hour."""
    return network.find_connected_components(read_table(spark, data_dir, "ticks"))


def currency_value_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one value per currency and hour, from which consistent cross rates can be derived."""
    return network.fit_currency_values(read_table(spark, data_dir, "ticks"))


def round_trip_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in which the currency graph contains an arbitrage cycle."""
    return network.find_arbitrage_cycles(read_table(spark, data_dir, "ticks"))
