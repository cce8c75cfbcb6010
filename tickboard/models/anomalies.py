"""Hourly anomaly scores for each pair's feed, relative to a time-of-week baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickboard.functions import clock
from tickboard.functions.rates import has_time_and_pair
from tickboard.operators.ticks import anchor_time, series_by_pair

# Prior weight, in hours of data, given to a coarser baseline when estimating a finer one.
_PRIOR_HOURS = 2

# Floor on each signal's z-score scale, to avoid false positives for pairs with very low variance.
_MIN_SCALE_BY_SIGNAL = {"volume": 0.5, "zeros": 0.5, "pause": 0.05}


def _pair_window(*extra_keys: str) -> WindowSpec:
    """Partition by pair and ``extra_keys``, isolating mistimed hours to keep baselines unbiased."""
    return Window.partitionBy("currency_pair", "is_mistimed", *extra_keys)


def _aggregate_quoted_hours(ticks: DataFrame) -> DataFrame:
    hour = F.col("hour_start")
    gap_ms = clock.elapsed_ms(F.greatest("previous_time", hour), "event_time")
    trailing_gap_ms = clock.elapsed_ms(
        F.max("event_time"), clock.shift_ms(hour, clock.HOUR_MS)
    )
    return (
        series_by_pair(ticks.filter(has_time_and_pair()))
        .with_previous(previous_time="event_time")
        .withColumn("hour_start", clock.floor_to("event_time", clock.HOUR_MS))
        .groupBy("currency_pair", "hour_start")
        .agg(
            F.count("*").alias("n_ticks"),
            F.count_if(F.col("rate") == 0).alias("n_zeros"),
            F.greatest(F.max(gap_ms), trailing_gap_ms).alias("longest_pause_ms"),
        )
    )


def compute_hourly_activity(ticks: DataFrame) -> DataFrame:
    """Compute each pair's ``n_ticks``, ``n_zeros`` and ``longest_pause_ms`` within each hour.

    Gaps of any length are filled, so a pair has a row for every hour from its first through the
    feed's latest. Ticks with timestamps in the wrong unit get rows flagged ``is_mistimed``, which
    are not gap-filled.
    """
    hour = F.col("hour_start")
    step = F.lit(clock.HOUR_MS)
    latest_time = anchor_time(ticks.filter(clock.is_plausible_timestamp("event_time")))
    fill_end = F.coalesce(
        F.lead(hour).over(_pair_window().orderBy(hour)) - step, latest_time
    )
    fill_duration_ms = F.when(F.col("is_mistimed"), 0).otherwise(fill_end - hour)
    fill_values = {"n_ticks": 0, "n_zeros": 0, "longest_pause_ms": clock.HOUR_MS}
    # The data is small but the next steps are expensive, so partition by core count, not by size.
    return (
        _aggregate_quoted_hours(ticks)
        .repartition(
            ticks.sparkSession.sparkContext.defaultParallelism, "currency_pair"
        )
        .withColumn("is_mistimed", ~clock.is_plausible_timestamp(hour).eqNullSafe(True))
        .withColumn("silence", fill_duration_ms)
        .withColumn("later", F.explode(F.sequence(F.lit(0), "silence", step)))
        .select(
            "currency_pair",
            (hour + F.col("later")).alias("hour_start"),
            *[
                F.when(F.col("later") == 0, F.col(name)).otherwise(value).alias(name)
                for name, value in fill_values.items()
            ],
            "is_mistimed",
        )
    )


def _seasonal_baseline(value: Column, weight: Column) -> Column:
    """Estimate the expected ``value`` per unit of ``weight`` from the pair's other hours.

    With few weeks of data, the time-of-week estimate shrinks towards the time-of-day estimate,
    which in turn shrinks towards the overall mean. The windows hold one row per pair and hour.
    """
    pair_window = _pair_window()
    time_of_day_window = _pair_window("is_weekend", "hour_of_day")
    time_of_week_window = _pair_window("is_weekend", "hour_of_day", "weekday")

    def leave_one_out_sum(column: Column, window: WindowSpec) -> Column:
        return F.sum(column).over(window) - column

    expected = F.try_divide(
        leave_one_out_sum(value, pair_window), leave_one_out_sum(weight, pair_window)
    )
    prior = F.avg(weight).over(pair_window) * _PRIOR_HOURS
    for window in (time_of_day_window, time_of_week_window):
        expected = (leave_one_out_sum(value, window) + expected * prior) / (
            leave_one_out_sum(weight, window) + prior
        )
    return F.coalesce(expected, F.try_divide(value, weight))


def _with_seasonal_baselines(hourly_activity: DataFrame) -> DataFrame:
    weekday = F.weekday(clock.trading_day(clock.shift_ms("hour_start", 1)))
    calendar_cols = {
        "weekday": weekday,
        "is_weekend": weekday >= 5,
        "hour_of_day": F.hour(clock.market_time("hour_start")),
    }
    baselines = {
        "expected_ticks": _seasonal_baseline(F.sqrt("n_ticks"), F.lit(1)) ** 2,
        "expected_zero_share": _seasonal_baseline(F.col("n_zeros"), F.col("n_ticks")),
        "expected_pause_ms": _seasonal_baseline(F.col("longest_pause_ms"), F.lit(1)),
    }
    return (
        hourly_activity.withColumns(calendar_cols)
        .withColumns(baselines)
        .drop(*calendar_cols)
    )


def score_hours(ticks: DataFrame) -> DataFrame:
    """Return each pair's hourly activity with expected values and z-scores.

    ``score`` is the largest z-score and ``signal`` names its source. Volume is scored two-sided,
    while zeros and pauses are anomalous only when above their baselines.
    """
    n_ticks = F.col("n_ticks")
    pair_window = _pair_window()
    # The square-root transform stabilizes the variance of counts across quiet and busy hours.
    residuals = {
        "volume": F.sqrt(n_ticks) - F.sqrt("expected_ticks"),
        "zeros": F.sqrt("n_zeros") - F.sqrt(F.col("expected_zero_share") * n_ticks),
        "pause": (F.col("longest_pause_ms") - F.col("expected_pause_ms"))
        / clock.HOUR_MS,
    }
    z_scores = {
        f"{name}_z": residual
        / F.greatest(
            F.sqrt(F.avg(residual**2).over(pair_window)),
            F.lit(_MIN_SCALE_BY_SIGNAL[name]),
        )
        for name, residual in residuals.items()
    }
    signal_scores = {
        "volume": F.abs("volume_z"),
        "zeros": F.col("zeros_z"),
        "pause": F.col("pause_z"),
    }
    top_signal = F.greatest(
        *[
            F.struct(z.alias("score"), F.lit(name).alias("signal"))
            for name, z in signal_scores.items()
        ]
    )
    hourly_activity = compute_hourly_activity(ticks).withColumn(
        "zero_share", F.try_divide("n_zeros", n_ticks)
    )
    return (
        _with_seasonal_baselines(hourly_activity)
        .withColumns(z_scores)
        .withColumns({"score": top_signal["score"], "signal": top_signal["signal"]})
        .drop("n_zeros")
    )
