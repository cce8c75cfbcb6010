"""Forecasts of each pair's move (absolute log return) in the next hour.

Volatility varies by pair, clusters in time and has intraday seasonality. The model regresses the
logarithm of a move on the pair's short, medium and long-run averages and the time of day.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickboard.functions import clock
from tickboard.models.linear import fit_regression
from tickboard.operators.returns import compute_hourly_returns
from tickboard.session import reliable_checkpoint

_NON_FEATURE_COLUMNS = ["currency_pair", "hour_start", "actual_move"]

# Moves are divided by this and transformed with log1p, so that a zero move maps to 0.
_SMALL_MOVE = 1e-4


def build_hourly_features(ticks: DataFrame) -> DataFrame:
    """Return each pair's hourly moves, their ``size``, and features from earlier hours only."""
    pair_window = Window.partitionBy("currency_pair").orderBy("hour_start")

    def smoothed_mean_size(frame_start: int) -> Column:
        # A pseudo-observation of size 1 stabilizes the mean for pairs with little history.
        frame = pair_window.rowsBetween(frame_start, -1)
        return (F.zeroifnull(F.sum("size").over(frame)) + 1) / (
            F.count("size").over(frame) + 1
        )

    angle = clock.utc_hour_of_day("hour_start") * (math.tau / 24)
    features = {
        "short_run": smoothed_mean_size(-3),
        "medium_run": smoothed_mean_size(-24),
        "long_run": smoothed_mean_size(Window.unboundedPreceding),
        "thinness": 1 / F.sqrt("ticks_before"),
        **{f"sine_{n}": F.sin(angle * n) for n in (1, 2)},
        **{f"cosine_{n}": F.cos(angle * n) for n in (1, 2)},
    }
    return (
        compute_hourly_returns(ticks)
        .withColumn("actual_move", F.abs("log_return"))
        .withColumn("size", F.log1p(F.col("actual_move") / _SMALL_MOVE))
        .withColumns(features)
        .select(*_NON_FEATURE_COLUMNS, "size", *features)
    )


def forecast_moves(ticks: DataFrame, split_ms: int) -> DataFrame:
    """Train on the hours that end by ``split_ms`` and predict ``forecast_move`` for later ones."""
    dataset = reliable_checkpoint(build_hourly_features(ticks))
    features = [
        name for name in dataset.columns if name not in (*_NON_FEATURE_COLUMNS, "size")
    ]
    training_data = dataset.filter(F.col("hour_start") <= split_ms - clock.HOUR_MS)
    predicted_size = F.greatest(
        fit_regression(training_data, features, "size").prediction(), F.lit(0.0)
    )
    return dataset.filter(F.col("hour_start") >= split_ms).select(
        *_NON_FEATURE_COLUMNS,
        (F.expm1(predicted_size) * _SMALL_MOVE).alias("forecast_move"),
    )
