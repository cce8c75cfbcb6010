"""Open, high, low and close (OHLC) bars.

A bar stores its full first and last ticks, not only their rates. Bars can therefore be merged in
any order, to roll them up to a longer period or to incorporate late ticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickboard.functions import clock
from tickboard.functions.rates import quote_struct
from tickboard.operators.joins import sparse_join
from tickboard.operators.ticks import filter_usable
from tickboard.settings import NEW_YORK, Market


def build_bars(ticks: DataFrame, period: Column) -> DataFrame:
    """Build one mergeable bar per pair and value of the named ``period`` column."""
    return (
        filter_usable(ticks)
        .groupBy(period, "currency_pair")
        .agg(
            F.min(quote_struct()).alias("first_tick"),
            F.max("rate").alias("high_rate"),
            F.min("rate").alias("low_rate"),
            F.max(quote_struct()).alias("last_tick"),
            F.count("*").alias("n_ticks"),
        )
    )


def merge_bars(bars: DataFrame, *period_cols: str) -> DataFrame:
    """Merge bars with the same pair and ``period_cols`` values."""
    return bars.groupBy(*period_cols, "currency_pair").agg(
        F.min("first_tick").alias("first_tick"),
        F.max("high_rate").alias("high_rate"),
        F.min("low_rate").alias("low_rate"),
        F.max("last_tick").alias("last_tick"),
        F.sum("n_ticks").alias("n_ticks"),
    )


def bar_output_columns() -> list[Column]:
    """Return the output columns of a mergeable bar: OHLC rates and tick count."""
    return [
        F.col("first_tick.rate").alias("open_rate"),
        F.col("high_rate"),
        F.col("low_rate"),
        F.col("last_tick.rate").alias("close_rate"),
        F.col("n_ticks"),
    ]


def minute_bars(ticks: DataFrame) -> DataFrame:
    """Build one bar per pair and UTC minute, starting at ``bar_start``."""
    minute = clock.floor_to("event_time", clock.MINUTE_MS).alias("bar_start")
    return build_bars(ticks, minute).select(
        "currency_pair", "bar_start", *bar_output_columns()
    )


def find_restated_bars(before: DataFrame, after: DataFrame) -> DataFrame:
    """Find minute bars that were ``added``, ``changed`` or ``removed``, with their new values."""
    keys = ["currency_pair", "bar_start"]
    values = F.struct(*after.drop(*keys).columns)
    old = before.select(*keys, values.alias("old"))
    new = after.select(*keys, values.alias("new"))
    outcome = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    diff = old.join(new, keys, "full").filter(~F.col("old").eqNullSafe(F.col("new")))
    return diff.select(
        *keys,
        outcome.alias("outcome"),
        "new.*",
        F.col("old.close_rate").alias("old_close_rate"),
        F.col("old.n_ticks").alias("old_n_ticks"),
    )


def filter_unaffected_bars(before: DataFrame, restated: DataFrame) -> DataFrame:
    """Return the minute bars that are not in ``restated``. Both inputs must be cheap to re-read."""
    join_key = F.struct("currency_pair", "bar_start").alias("bar")
    unaffected = sparse_join(
        before.select("*", join_key), restated.select(join_key), "bar", "left_anti"
    )
    return unaffected.drop("bar")


def build_hourly_and_daily_bars(
    ticks: DataFrame, market: Market = NEW_YORK
) -> DataFrame:
    """Build bars with a ``grain`` of ``hour`` or ``day`` and an inclusive ``bar_end``.

    Daily bars are rolled up from hourly bars so that the ticks are read only once. Days end at the
    market close, which must therefore fall on a whole UTC hour. A bar is dropped only if its end
    overflows a bigint.
    """
    hourly_bars = build_bars(
        ticks, clock.ceil_to("event_time", clock.HOUR_MS).alias("hour_end")
    )
    day_end = clock.next_close("hour_end", market)
    end_by_grain = F.create_map(F.lit("hour"), F.col("hour_end"), F.lit("day"), day_end)
    exploded = hourly_bars.select(
        "*", F.explode(end_by_grain).alias("grain", "bar_end")
    )
    return merge_bars(
        exploded.filter(F.col("bar_end").isNotNull()), "bar_end", "grain"
    ).select("grain", "currency_pair", "bar_end", *bar_output_columns())
