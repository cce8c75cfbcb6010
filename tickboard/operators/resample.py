"""Resampling, rolling statistics and smoothing for irregularly spaced quotes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickboard.functions import clock
from tickboard.operators.series import SLICE_COLUMN, Series
from tickboard.operators.ticks import (
    anchor_time,
    series_by_pair,
    get_latest_per_pair,
    filter_positive,
    filter_usable,
)
from tickboard.settings import ACTIVE_MS

# After this many half-lives the decay factor is far below double precision, while its inverse
# is still small enough not to overflow.
_HALF_LIVES_PER_ERA = 240

# A trailing window holds two copies of a tick in each of two sorts.
_COPIES_WHILE_SLIDING = 4
_MAX_EVENT_ID = 2**63 - 1


def resample_to_grid(ticks: DataFrame, step_ms: int, max_fill_ms: int) -> DataFrame:
    """Return each pair's latest tick as of each ``grid_time``, if at most ``max_fill_ms`` old."""
    grid_time = clock.ceil_to("event_time", step_ms)
    eligible_ticks = ticks.filter(
        clock.elapsed_ms("event_time", grid_time) <= max_fill_ms
    )
    latest_ticks = get_latest_per_pair(eligible_ticks, grid_time=grid_time)
    if max_fill_ms < step_ms:
        return latest_ticks
    fill_times = F.sequence(
        "grid_time", clock.shift_ms("event_time", max_fill_ms), F.lit(step_ms)
    )
    forward_filled = latest_ticks.withColumn("grid_time", F.explode(fill_times))
    return get_latest_per_pair(forward_filled, grid_time=F.col("grid_time"))


def build_rate_grid(
    ticks: DataFrame,
    step_ms: int = clock.MINUTE_MS,
    max_fill_ms: int = 5 * clock.MINUTE_MS,
    active_ms: int = ACTIVE_MS,
) -> DataFrame:
    """Resample rates up to the anchor time, forward-filling for at most ``max_fill_ms``."""
    age = clock.elapsed_ms("event_time", "grid_time")
    return (
        resample_to_grid(filter_usable(ticks), step_ms, max_fill_ms)
        .filter(F.col("grid_time") <= anchor_time(ticks))
        .withColumns({"age_ms": age, "is_active": age <= active_ms})
        .select("currency_pair", "grid_time", "rate", "age_ms", "is_active")
    )


def time_weighted_rates(ticks: DataFrame, max_age_ms: int = ACTIVE_MS) -> DataFrame:
    """Compute each pair's time-weighted average rate per hour.

    A quote is valid until the next one, for at most ``max_age_ms``. ``covered_ms`` is the time
    within the hour that had a valid quote.
    """
    start = F.col("event_time")
    end = F.col("end_time")
    hour = F.col("hour_start")
    hours = F.sequence(
        clock.floor_to(start, clock.HOUR_MS), end - 1, F.lit(clock.HOUR_MS)
    )
    weight = F.least(end, clock.shift_ms(hour, clock.HOUR_MS)) - F.greatest(start, hour)
    return (
        series_by_pair(
            filter_positive(ticks).withColumn("rate", F.col("rate").cast("double"))
        )
        .with_next(next_time="event_time")
        .withColumn("end_time", F.least("next_time", clock.shift_ms(start, max_age_ms)))
        .filter(end > start)
        .withColumn("hour_start", F.explode(hours))
        .groupBy("currency_pair", "hour_start")
        .agg(
            F.sum(weight).alias("covered_ms"),
            (F.sum(weight * F.col("rate")) / F.sum(weight)).alias("mean_rate"),
        )
    )


def compute_trailing_stats(ticks: DataFrame, span_ms: int = ACTIVE_MS) -> DataFrame:
    """For each tick, compute its pair's tick count and min, max and mean rate over the last ``span_ms``.

    Each tick is shuffled once, into a slice of bounded size. Data needed from other slices is
    pre-aggregated per millisecond, so its size is also bounded regardless of tick density.
    """
    order_cols = ["event_time", "event_id"]
    long_order_cols = [F.col(name).cast("long") for name in order_cols]
    positive_ticks = filter_positive(ticks).select(
        "currency_pair", *long_order_cols, "rate"
    )
    series = Series(
        positive_ticks, ["currency_pair"], order_cols, weight=_COPIES_WHILE_SLIDING
    )
    combined = series.rows.unionByName(
        _aggregate_shared_instants(series, span_ms), allowMissingColumns=True
    )
    timestamp_window = Window.partitionBy(
        "event_time", "currency_pair", SLICE_COLUMN
    ).orderBy("event_id")
    full_frame = timestamp_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    # Every slice sums the same terms, so ticks with the same timestamp get bit-identical means.
    def aggregate_once_per_timestamp(name: str, local_agg: Column) -> Column:
        value = F.coalesce(
            F.max(f"shared.{name}").over(full_frame), local_agg.over(full_frame)
        )
        return F.when(F.row_number().over(timestamp_window) == 1, value).alias(name)

    partial_stats = series.distribute(combined).select(
        SLICE_COLUMN,
        "currency_pair",
        *order_cols,
        F.isnull("shared").alias("is_tick"),
        aggregate_once_per_timestamp("n", F.count("*")),
        F.coalesce("shared.low", "rate").alias("low"),
        F.coalesce("shared.high", "rate").alias("high"),
        aggregate_once_per_timestamp("total", F.sum(F.col("rate").cast("double"))),
    )
    mean_rate = (F.col("total") / F.col("n_ticks")).alias("mean_rate")
    return (
        _aggregate_sliding_window(partial_stats, span_ms)
        .filter("is_tick")
        .select(
            "event_id", "currency_pair", "n_ticks", "low_rate", "high_rate", mean_rate
        )
    )


def _aggregate_shared_instants(series: Series, span_ms: int) -> DataFrame:
    """Aggregate each millisecond needed by multiple slices and replicate it to each as ``shared``."""
    event_time = F.col("event_time")
    last_time = F.coalesce(clock.shift_ms(event_time, span_ms), F.lit(clock.LATEST_MS))
    start = [event_time, F.lit(None).cast("long")]
    end = [last_time, F.lit(_MAX_EVENT_ID)]
    stats = F.struct(
        F.count("*").alias("n"),
        F.min("rate").alias("low"),
        F.max("rate").alias("high"),
        F.sum(F.col("rate").cast("double")).alias("total"),
    )
    return (
        series.reaching_out("reach", start, end)
        .groupBy("currency_pair", "event_time", "reach")
        .agg(stats.alias("shared"))
        .withColumn(SLICE_COLUMN, F.explode(F.sequence("reach.first", "reach.last")))
        .drop("reach")
    )


def _aggregate_sliding_window(partial_stats: DataFrame, span_ms: int) -> DataFrame:
    """Aggregate each row's inclusive trailing ``span_ms`` window within its slice, in linear time.

    A sliding frame would recompute the whole window for every row. Instead, time is split into
    blocks of the window's length. Each window is then a prefix of one block plus a suffix of the
    previous block, and both are running aggregates.
    """
    # Replicate each row into its own block and, shifted by one span, the next block.
    replicated = partial_stats.withColumn(
        "shift", F.explode(F.lit([0, span_ms]))
    ).withColumns(
        {
            "block": F.try_add(clock.floor_to("event_time", span_ms), "shift"),
            "offset": F.pmod("event_time", F.lit(span_ms)),
        }
    )
    block_window = Window.partitionBy("block", "currency_pair", SLICE_COLUMN)
    is_original = F.col("shift") == 0

    def aggregate_prefix_and_suffix(agg_func, name: str) -> tuple[Column, Column]:
        return (
            agg_func(F.when(is_original, F.col(name))).over(
                block_window.orderBy("offset")
            ),
            agg_func(F.when(~is_original, F.col(name))).over(
                block_window.orderBy(F.desc("offset"))
            ),
        )

    def window_sum(name: str) -> Column:
        prefix_sum, suffix_sum = aggregate_prefix_and_suffix(F.sum, name)
        return prefix_sum + F.coalesce(suffix_sum, F.lit(0))

    return replicated.select(
        "event_id",
        "currency_pair",
        "is_tick",
        "shift",
        window_sum("n").alias("n_ticks"),
        F.least(*aggregate_prefix_and_suffix(F.min, "low")).alias("low_rate"),
        F.greatest(*aggregate_prefix_and_suffix(F.max, "high")).alias("high_rate"),
        window_sum("total").alias("total"),
    ).filter(is_original)


def smooth_rates(ticks: DataFrame, half_life_ms: int = ACTIVE_MS) -> DataFrame:
    """Compute each pair's exponential moving average (EMA) with a half-life of ``half_life_ms``.

    The recurrence expands to a sum of weighted rates that decay over time. Each slice computes
    this sum over its own ticks, then adds the carry-over from earlier slices, which is the same
    decayed sum over their final values.
    """
    event_time = F.col("event_time")
    era = clock.floor_to(event_time, _HALF_LIVES_PER_ERA * half_life_ms)
    positive_ticks = filter_positive(ticks).withColumns(
        {"era": era, "rate": F.col("rate").cast("double")}
    )
    series = Series(
        positive_ticks, ["currency_pair"], ["era", "event_time", "event_id"]
    )

    gap_ms = clock.elapsed_ms(F.lag(event_time).over(series.window()), event_time)
    alpha = F.coalesce(-F.expm1(gap_ms * (-math.log(2) / half_life_ms)), F.lit(1.0))
    weighted_rates = series.with_neighbours({"value": alpha * F.col("rate")}, before=1)
    local_sums = _compute_decayed_sum(
        weighted_rates, ["currency_pair", SLICE_COLUMN], "event_id", half_life_ms
    )

    slice_totals = local_sums.groupBy(SLICE_COLUMN, "currency_pair").agg(
        F.max(event_time).alias("event_time"),
        F.max_by("value", event_time).alias("value"),
    )
    cross_slice_window = Window.partitionBy("currency_pair").orderBy(SLICE_COLUMN)
    running_totals = _compute_decayed_sum(
        slice_totals.withColumn("era", era),
        ["currency_pair"],
        SLICE_COLUMN,
        half_life_ms,
    )
    carry_over = running_totals.select(
        SLICE_COLUMN,
        "currency_pair",
        F.lag(F.struct(event_time, "value")).over(cross_slice_window).alias("carried"),
    )
    decayed_carry_over = F.col("carried.value") * _decay_factor(
        clock.elapsed_ms("carried.event_time", event_time), half_life_ms
    )
    smoothed = F.col("value") + F.coalesce(decayed_carry_over, F.lit(0.0))
    return series.hand_over(carry_over, to=local_sums).select(
        "event_id", "currency_pair", smoothed.alias("smoothed_rate")
    )


def _decay_factor(elapsed_ms: Column, half_life_ms: int) -> Column:
    return F.exp(elapsed_ms * (-math.log(2) / half_life_ms))


def _compute_decayed_sum(
    df: DataFrame, keys: list[str], tiebreaker: str, half_life_ms: int
) -> DataFrame:
    """Replace ``value`` with its exponentially decayed running sum per key.

    Values are scaled to the start of their ``era`` (a fixed time bucket), which makes this a plain
    running sum. Only the preceding era is carried over, as older contributions are negligible.
    """
    era_window = Window.partitionBy(*keys, "era").orderBy("event_time", tiebreaker)
    era_window = era_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    key_window = Window.partitionBy(*keys).orderBy("era", "event_time", tiebreaker)
    decay_since_era_start = _decay_factor(
        clock.elapsed_ms("era", "event_time"), half_life_ms
    )
    decay_between_eras = _decay_factor(
        clock.elapsed_ms(F.lag("era").over(key_window), "era"), half_life_ms
    )
    carry_over = F.coalesce(F.first("handed_on").over(era_window), F.lit(0.0))
    return (
        df.withColumn(
            "scaled", F.sum(F.col("value") / decay_since_era_start).over(era_window)
        )
        .withColumn("handed_on", F.lag("scaled").over(key_window) * decay_between_eras)
        .withColumn("value", (F.col("scaled") + carry_over) * decay_since_era_start)
        .drop("scaled", "handed_on")
    )
