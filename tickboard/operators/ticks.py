"""Operators for filtering, ranking and downsampling ticks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickboard.functions import clock
from tickboard.functions.rates import (
    has_price,
    has_time_and_pair,
    is_usable,
    quote_struct,
)
from tickboard.operators.series import Series
from tickboard.schemas import TICK
from tickboard.settings import ACTIVE_MS, NEW_YORK, Market, ReportSpec


def priced(ticks: DataFrame) -> DataFrame:
    """Return ticks whose rate is neither null nor zero."""
    return ticks.filter(has_price())


def filter_usable(ticks: DataFrame) -> DataFrame:
    """Return ticks that have a non-zero rate, an event time and a currency pair."""
    return ticks.filter(is_usable())


def filter_positive(ticks: DataFrame) -> DataFrame:
    """Return usable ticks with a positive rate, as required for averages, ratios and logarithms."""
    return ticks.filter(has_time_and_pair() & (F.col("rate") > 0))


def series_by_pair(ticks: DataFrame) -> Series:
    """Return a series partitioned by pair and ordered by event time, then event ID."""
    return Series(ticks, ["currency_pair"], ["event_time", "event_id"])


def get_anchor_time(ticks: DataFrame) -> DataFrame:
    """Return one row with ``anchor_time``, the maximum event time of all ticks, usable or not.

    Reports use it as the current time so that results on stored ticks are reproducible.
    """
    return ticks.agg(F.max("event_time").alias("anchor_time"))


def anchor_time(ticks: DataFrame) -> Column:
    """Return the anchor time as a literal, which allows predicate pushdown, unlike a subquery."""
    return F.lit(get_anchor_time(ticks).first()[0]).cast("long")


def is_active(
    now: Column, active_ms: int = ACTIVE_MS, time_col: str = "event_time"
) -> Column:
    """Check whether ``time_col`` is at most ``active_ms`` before ``now``."""
    return F.col(time_col) >= clock.shift_ms(now, -active_ms)


def filter_active_window(ticks: DataFrame, active_ms: int = ACTIVE_MS) -> DataFrame:
    """Return ticks at most ``active_ms`` older than the anchor time."""
    return ticks.filter(is_active(anchor_time(ticks), active_ms))


def close_window(ticks: DataFrame, spec: ReportSpec = ReportSpec()) -> DataFrame:
    """Return ticks in the close's lookback window. The bounds are converted, not the column."""
    return ticks.filter(F.col("event_time").between(*spec.close_window))


def get_latest_per_pair(ticks: DataFrame, **periods: Column) -> DataFrame:
    """Return the latest tick per pair, also grouping by any named ``periods`` columns.

    Uses an aggregate instead of a ranking window, so each task shuffles one tick per group.
    """
    grouped = ticks.withColumns(periods).groupBy(*periods, "currency_pair")
    return grouped.agg(F.max(quote_struct()).alias("newest")).select(
        "currency_pair", *periods, "newest.*"
    )


def with_recency_rank(ticks: DataFrame) -> DataFrame:
    """Add ``rn``, the row number within each pair by descending event time, nulls last."""
    return series_by_pair(ticks).numbered("rn", descending=True)


def get_latest_rates(ticks: DataFrame, active_ms: int = ACTIVE_MS) -> DataFrame:
    """Return each pair's latest rate, with its age and active status as of the anchor time."""
    now = anchor_time(ticks)
    return get_latest_per_pair(filter_usable(ticks)).select(
        "currency_pair",
        "event_id",
        "event_time",
        "rate",
        now.alias("anchor_time"),
        clock.elapsed_ms("event_time", now).alias("age_ms"),
        is_active(now, active_ms).alias("is_active"),
    )


def to_market_time(ticks: DataFrame, market: Market = NEW_YORK) -> DataFrame:
    """Return each tick's timestamp, market-local time, trading day and close-window flag."""
    return ticks.select(
        "event_id",
        clock.to_instant("event_time").alias("event_ts"),
        clock.market_time("event_time", market).alias("market_ts"),
        clock.trading_day("event_time", market).alias("trading_day"),
        clock.in_close_window("event_time", market).alias("in_close_window"),
    )


def downsample_before(ticks: DataFrame, cutoff_ms: int) -> DataFrame:
    """Downsample ticks before ``cutoff_ms`` to the latest usable tick per pair and minute.

    Minute buckets are end-inclusive, like close windows, so closing rates are preserved.
    """
    is_old = F.col("event_time") < cutoff_ms
    minute_end = clock.ceil_to("event_time", clock.MINUTE_MS)
    downsampled = get_latest_per_pair(
        filter_usable(ticks).filter(is_old), minute=minute_end
    )
    recent = ticks.filter(~is_old | F.col("event_time").isNull())
    return recent.select(*TICK.names).unionByName(downsampled.select(*TICK.names))
