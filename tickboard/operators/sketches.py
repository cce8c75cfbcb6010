"""Single-pass feed statistics computed with mergeable sketches and aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickboard.functions import clock
from tickboard.operators.ticks import series_by_pair, filter_positive, filter_usable
from tickboard.schemas import TICK
from tickboard.settings import ACTIVE_MS

# Accuracy for percentile_approx: the rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000

# 2**14 HyperLogLog registers keep the standard error of distinct counts below 1%.
_HLL_BITS = 14

# Rates below this value round-trip through a double without loss at ten decimal places.
_LOSSLESS_RATE = 100_000


def estimate_gap_quantiles(
    ticks: DataFrame,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    limit_ms: int = ACTIVE_MS,
) -> DataFrame:
    """Estimate quantiles of each pair's gaps between quotes and count gaps over ``limit_ms``."""
    gap_ms = clock.elapsed_ms("previous_time", "event_time")
    return (
        series_by_pair(filter_usable(ticks))
        .with_previous(previous_time="event_time")
        .groupBy("currency_pair")
        .agg(
            F.count(gap_ms).alias("n_gaps"),
            F.count_if(gap_ms > limit_ms).alias("n_over_limit"),
            F.percentile_approx(gap_ms, list(quantiles), QUANTILE_ACCURACY).alias(
                "gap_ms"
            ),
        )
        .withColumn("q", F.lit(list(quantiles)).cast("array<decimal(3,2)>"))
        .select(
            "currency_pair",
            "n_gaps",
            "n_over_limit",
            F.inline(F.arrays_zip("q", "gap_ms")),
        )
        .select("currency_pair", "q", "n_gaps", "n_over_limit", "gap_ms")
    )


def estimate_rate_bands(ticks: DataFrame, tail: float = 0.01) -> DataFrame:
    """Estimate the median, ``tail`` and ``1 - tail`` rate quantiles per pair and UTC date.

    Every result is an actual quoted rate. The sketch stores doubles, so values too large for a
    lossless cast to decimal are recovered by joining back to the ticks.
    """
    group_cols = ["currency_pair", "event_date"]
    band_cols = ["low_rate", "median_rate", "high_rate"]
    rates = filter_positive(ticks).withColumns(
        {
            "event_date": clock.utc_date("event_time"),
            "value": F.col("rate").cast("double"),
        }
    )
    quantiles = F.percentile_approx("value", [tail, 0.5, 1 - tail], QUANTILE_ACCURACY)
    large_rates = (
        rates.filter(F.col("rate") >= _LOSSLESS_RATE)
        .groupBy(*group_cols, "value")
        .agg(F.min("rate").alias("quoted"))
    )
    rate = F.coalesce("quoted", F.col("value").try_cast(TICK["rate"].dataType))
    return (
        rates.groupBy(*group_cols)
        .agg(F.count("*").alias("n_ticks"), quantiles.alias("found"))
        .select(*group_cols, "n_ticks", F.posexplode("found").alias("place", "value"))
        .join(large_rates, [*group_cols, "value"], "left")
        .groupBy(*group_cols, "n_ticks")
        .agg(
            *[
                F.max(F.when(F.col("place") == i, rate)).alias(c)
                for i, c in enumerate(band_cols)
            ]
        )
    )


def build_daily_summaries(ticks: DataFrame) -> DataFrame:
    """Count usable ticks and build HyperLogLog sketches of quotes and price levels per UTC date."""
    level_cols = ["currency_pair", "rate"]
    return (
        filter_usable(ticks)
        .groupBy(clock.utc_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("n_ticks"),
            F.hll_sketch_agg(F.xxhash64("event_time", *level_cols), _HLL_BITS).alias(
                "quotes"
            ),
            F.hll_sketch_agg(F.xxhash64(*level_cols), _HLL_BITS).alias("levels"),
        )
    )


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct quotes and levels per day, week and overall."""
    date = F.col("event_date")
    periods = F.map_from_arrays(
        F.lit(["day", "week", "all"]),
        F.array(date, F.date_sub(date, F.weekday(date)), F.lit(None)),
    )
    return (
        summaries.select("*", F.explode(periods).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min(date)).alias("period_start"),
            F.sum("n_ticks").alias("n_ticks"),
            F.hll_sketch_estimate(F.hll_union_agg("quotes")).alias("n_quotes"),
            F.hll_sketch_estimate(F.hll_union_agg("levels")).alias("n_levels"),
        )
        .drop("period")
    )


def find_frequent_prices(ticks: DataFrame, one_in_n: int = 1_000) -> DataFrame:
    """Find pegged or stuck prices that account for at least ``1 / one_in_n`` of usable ticks.

    Prices move in fixed increments, so partial aggregation leaves few rows to shuffle.
    This is cheaper than a heavy-hitter sketch and makes ``estimated_ticks`` exact.
    """
    total_ticks = filter_usable(ticks).count()
    return (
        filter_usable(ticks)
        .groupBy("currency_pair", "rate")
        .agg(F.count("*").alias("estimated_ticks"))
        .filter(F.col("estimated_ticks") * one_in_n >= total_ticks)
        .withColumn("total_ticks", F.lit(total_ticks).cast("long"))
    )
