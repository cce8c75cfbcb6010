"""Daily closing rates and derived metrics.

Window functions here run over one row per pair and date, so their size depends on the number of
dates and not on the number of ticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickboard.functions import clock
from tickboard.functions.rates import (
    format_change,
    percent_change,
    percent_change_double,
    quote_struct,
)
from tickboard.operators.joins import lookup_join
from tickboard.operators.ticks import get_latest_per_pair, filter_usable
from tickboard.session import reliable_checkpoint
from tickboard.settings import NEW_YORK, Market
from tickboard.sources.spans import UNDATED_TIME_RANGES, TimeRanges, partition_date


def prefilter_close_windows(ticks: DataFrame, market: Market = NEW_YORK) -> DataFrame:
    """Return a superset of the ticks in all close windows, using pushed-down time bounds.

    A filter on each tick's local time cannot skip any data in the file scan. Instead, this reads
    only the time column to find the dates that have ticks, and converts their closes to bounds.
    """
    days = ticks.select(partition_date("event_time").alias("day")).distinct().dropna()
    candidate_days = days.select(
        F.explode(F.array(*(F.date_add("day", n) for n in range(-1, 3))))
    )
    closes = {
        row[0]
        for row in candidate_days.select(clock.close_time("col", market)).collect()
    }
    windows = TimeRanges(tuple((close - market.lookback_ms, close) for close in closes))
    return (windows | UNDATED_TIME_RANGES).rows_within(ticks, "event_time")


def _filter_closing_ticks(ticks: DataFrame, market: Market) -> DataFrame:
    closing_ticks = filter_usable(ticks).filter(
        clock.in_close_window("event_time", market)
    )
    return closing_ticks.withColumn(
        "close_date", clock.trading_day("event_time", market)
    )


def _trading_day_or_max(market: Market) -> Column:
    """Return a tick's trading day, or the max date on overflow so it sorts after every close."""
    max_date = F.when(F.col("event_time") > 0, F.expr("DATE '9999-12-31'"))
    return F.coalesce(clock.trading_day("event_time", market), max_date)


def _close_date_window() -> WindowSpec:
    return Window.partitionBy("currency_pair").orderBy("close_date")


def get_close_rates(ticks: DataFrame, market: Market = NEW_YORK) -> DataFrame:
    """Return each pair's ``close_rate`` and source tick id for each ``close_date`` with a close."""
    latest_ticks = get_latest_per_pair(
        _filter_closing_ticks(ticks, market), close_date=F.col("close_date")
    )
    return latest_ticks.select(
        "currency_pair", "close_date", F.col("rate").alias("close_rate"), "event_id"
    )


def get_close_dates(ticks: DataFrame, market: Market = NEW_YORK) -> DataFrame:
    """Return the dates whose close window contains at least one tick, usable or not."""
    closing_ticks = ticks.filter(clock.in_close_window("event_time", market))
    return closing_ticks.select(
        clock.trading_day("event_time", market).alias("close_date")
    ).distinct()


def with_previous_close(closes: DataFrame) -> DataFrame:
    """Add ``previous_date``, the pair's previous close date, and ``change_pct`` since then."""
    return closes.withColumns(
        {
            "previous_date": F.lag("close_date").over(_close_date_window()),
            "change_pct": percent_change_double(
                F.col("close_rate"), F.lag("close_rate").over(_close_date_window())
            ),
        }
    )


def find_top_movers(closes: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each date's top gainers (side ``up``) and losers (``down``) by close-to-close change."""
    change = F.col("change_pct")
    rank_window = Window.partitionBy("close_date", "side").orderBy(
        F.abs(change).desc(), "currency_pair"
    )
    return (
        closes.withColumn("previous", F.lag("close_rate").over(_close_date_window()))
        .withColumn(
            "change_pct", percent_change(F.col("close_rate"), F.col("previous"))
        )
        .filter(change != 0)
        .withColumn("side", F.when(change > 0, "up").otherwise("down"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("close_date", "side", "place", "currency_pair", "change_pct")
    )


def compute_change_since_close(
    ticks: DataFrame, market: Market = NEW_YORK
) -> DataFrame:
    """Compute each usable tick's change since the pair's last close, regardless of its age.

    All ticks of a pair's trading day share one baseline, so this is a lookup and not a range join.
    """
    dated_ticks = filter_usable(ticks).withColumn("day", _trading_day_or_max(market))
    earlier_days = (
        Window.partitionBy("currency_pair")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    closes = get_close_rates(ticks, market).withColumn("day", F.col("close_date"))
    baselines = (
        dated_ticks.select("currency_pair", "day")
        .distinct()
        .join(closes, ["currency_pair", "day"], "left")
        .select(
            "currency_pair",
            "day",
            F.last("close_date", ignorenulls=True)
            .over(earlier_days)
            .alias("close_date"),
            F.last("close_rate", ignorenulls=True)
            .over(earlier_days)
            .alias("close_rate"),
        )
    )
    return lookup_join(
        dated_ticks, reliable_checkpoint(baselines), ["currency_pair", "day"]
    ).select(
        "event_id",
        "currency_pair",
        "close_date",
        "close_rate",
        format_change(F.col("rate"), F.col("close_rate")).alias("change"),
    )


def find_restatements(ticks: DataFrame, market: Market = NEW_YORK) -> DataFrame:
    """Find closes that late ticks created or changed after the feed had moved past the close.

    Ticks arrive in ``event_id`` order. A date's cutoff is the first tick of any later trading day.
    ``first_rate`` is the close as of the cutoff and ``final_rate`` includes the late ticks.
    """
    day = _trading_day_or_max(market).alias("close_date")
    # This unpartitioned window holds only one row per date.
    later_days = Window.orderBy(F.desc("close_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cutoffs = (
        ticks.groupBy(day)
        .agg(F.min("event_id").alias("first_id"))
        .select("close_date", F.min("first_id").over(later_days).alias("cut"))
    )
    is_on_time = F.col("cut").isNull() | (F.col("event_id") < F.col("cut"))
    return (
        lookup_join(
            _filter_closing_ticks(ticks, market),
            reliable_checkpoint(cutoffs),
            ["close_date"],
        )
        .groupBy("currency_pair", "close_date")
        .agg(
            F.max(F.when(is_on_time, quote_struct()))["rate"].alias("first_rate"),
            F.max(quote_struct())["rate"].alias("final_rate"),
            F.max(quote_struct())["event_id"].alias("event_id"),
        )
        .filter(~F.col("first_rate").eqNullSafe(F.col("final_rate")))
    )
