"""Forecasting which active pairs will be stale at the next minute's refresh."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickboard.functions import clock
from tickboard.models.linear import fit_classifier
from tickboard.operators.ticks import anchor_time, is_active, filter_usable
from tickboard.session import reliable_checkpoint
from tickboard.settings import ACTIVE_MS

_NON_FEATURE_COLUMNS = ["currency_pair", "grid_time", "dropped"]
_LOOKBACK_MINUTES = (1, 5, 60, 1_440)


def build_minute_features(ticks: DataFrame, active_ms: int = ACTIVE_MS) -> DataFrame:
    """Build features for each pair at every minute boundary where it is active.

    The ``dropped`` label is true if the pair is inactive at the next minute. No feature uses ticks
    later than ``grid_time``. The windows hold one row per pair and minute.
    """
    grid_time = F.col("grid_time")
    minute_stats = (
        filter_usable(ticks)
        .withColumn("grid_time", clock.ceil_to("event_time", clock.MINUTE_MS))
        .groupBy("grid_time", "currency_pair")
        .agg(
            F.count("*").alias("n_ticks"),
            F.count_if(is_active(grid_time, active_ms)).alias("n_current"),
            F.max("event_time").alias("last_time"),
        )
    )
    pair_window = Window.partitionBy("currency_pair").orderBy(
        clock.bucket_index(grid_time, clock.MINUTE_MS)
    )
    is_active_now = F.col("n_current") > 0
    next_minute = clock.shift_ms(grid_time, clock.MINUTE_MS)

    def count_active_minutes(lag_minutes: int) -> Column:
        frame = pair_window.rangeBetween(Window.unboundedPreceding, -lag_minutes)
        return F.count_if(is_active_now).over(frame)

    features = {
        "current_ticks": F.log("n_current"),
        "earlier_ticks": F.log1p(F.col("n_ticks") - F.col("n_current")),
        "age": clock.elapsed_ms("last_time", grid_time) / clock.MINUTE_MS,
        **{
            f"active_in_last_{lookback}": F.log1p(
                count_active_minutes(1) - count_active_minutes(lookback + 1)
            )
            for lookback in _LOOKBACK_MINUTES
        },
    }
    # Quote volume spikes around the top of the hour and the market close.
    for name, timestamp in {"now": grid_time, "next": next_minute}.items():
        features[f"{name}_is_hour"] = _indicator(
            clock.floor_to(timestamp, clock.HOUR_MS) == timestamp
        )
        features[f"{name}_is_close"] = _indicator(clock.in_close_window(timestamp))

    is_active_next = (
        F.lead(F.when(is_active_now, grid_time))
        .over(pair_window)
        .eqNullSafe(next_minute)
    )
    labelled = minute_stats.withColumns({"dropped": ~is_active_next, **features})
    return labelled.filter(is_active_now).select(*_NON_FEATURE_COLUMNS, *features)


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1.0).otherwise(0.0)


def forecast_dropouts(
    ticks: DataFrame, split_ms: int, active_ms: int = ACTIVE_MS
) -> DataFrame:
    """Train on ticks before ``split_ms`` and score every later minute whose outcome is known."""
    dataset = reliable_checkpoint(build_minute_features(ticks, active_ms))
    outcome_time = clock.shift_ms("grid_time", clock.MINUTE_MS)
    feature_cols = [
        name for name in dataset.columns if name not in _NON_FEATURE_COLUMNS
    ]
    model = fit_classifier(
        dataset.filter(outcome_time < split_ms), feature_cols, "dropped"
    )
    holdout = dataset.filter(
        (F.col("grid_time") >= split_ms) & (outcome_time <= anchor_time(ticks))
    )
    return holdout.select(*_NON_FEATURE_COLUMNS, model.probability().alias("score"))
