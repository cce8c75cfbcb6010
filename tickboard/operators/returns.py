"""Risk measures based on price levels: per-period median rates, which are robust to outliers."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickboard.functions import clock
from tickboard.operators.series import compute_lower_medians
from tickboard.operators.ticks import filter_positive
from tickboard.session import reliable_checkpoint

_PAIRS_PER_BLOCK = 64


def levels(ticks: DataFrame, period_ms: int) -> DataFrame:
    """Compute the lower median rate (``level``) and ``n_ticks`` per pair and ``period_start``."""
    rates = filter_positive(ticks).select(
        clock.floor_to("event_time", period_ms).alias("period_start"),
        "currency_pair",
        F.col("rate").cast("double").alias("level"),
    )
    medians = compute_lower_medians(rates, ["period_start", "currency_pair"], "level")
    return medians.withColumnRenamed("n", "n_ticks")


def compute_hourly_returns(ticks: DataFrame) -> DataFrame:
    """Compute ``log_return`` per pair and ``hour_start`` where consecutive hours have levels.

    ``ticks_before`` is the previous hour's tick count.
    """
    pair_window = Window.partitionBy("currency_pair").orderBy("period_start")
    return (
        levels(ticks, clock.HOUR_MS)
        .withColumn(
            "before",
            F.lag(F.struct("period_start", "level", "n_ticks")).over(pair_window),
        )
        .where(clock.elapsed_ms("before.period_start", "period_start") == clock.HOUR_MS)
        .select(
            "currency_pair",
            F.col("period_start").alias("hour_start"),
            F.log(F.col("level") / F.col("before.level")).alias("log_return"),
            F.col("before.n_ticks").alias("ticks_before"),
        )
    )


def compute_realized_volatility(ticks: DataFrame) -> DataFrame:
    """Compute the root sum of squares of minute-level log returns per pair and UTC date."""
    intraday_window = Window.partitionBy("event_date", "currency_pair").orderBy(
        "period_start"
    )
    abs_return = F.col("move")
    return (
        levels(ticks, clock.MINUTE_MS)
        .withColumn("event_date", clock.utc_date("period_start"))
        .withColumn(
            "move", F.abs(F.log(F.col("level") / F.lag("level").over(intraday_window)))
        )
        .where(abs_return.isNotNull())
        .groupBy("currency_pair", "event_date")
        .agg(
            F.count("*").alias("n_returns"),
            F.sqrt(F.sum(abs_return * abs_return)).alias("volatility"),
            F.max(abs_return).alias("largest_move"),
        )
    )


def compute_drawdowns(ticks: DataFrame) -> DataFrame:
    """Compute each pair's maximum drawdown and maximum run-up as percentages.

    A drawdown is either intraday or runs from an earlier day's high to the current day's low, so
    one window covers the minutes of each day and another covers the days of each pair.
    """

    def build_drawdown_and_runup(peak: str, low: str, trough: str, high: str) -> dict:
        return {
            "fall": 100 * (F.col(peak) - F.col(low)) / F.col(peak),
            "rise": 100 * (F.col(high) - F.col(trough)) / F.col(trough),
        }

    intraday_window = Window.partitionBy("day", "currency_pair").orderBy("period_start")
    intraday_changes = build_drawdown_and_runup("peak", "level", "trough", "level")
    daily_stats = (
        levels(ticks, clock.MINUTE_MS)
        .withColumn("day", clock.floor_to("period_start", clock.DAY_MS))
        .withColumns(
            {
                "peak": F.max("level").over(intraday_window),
                "trough": F.min("level").over(intraday_window),
            }
        )
        .groupBy("day", "currency_pair")
        .agg(
            F.count("*").alias("n_minutes"),
            F.max("level").alias("high"),
            F.min("level").alias("low"),
            *[F.max(change).alias(name) for name, change in intraday_changes.items()],
        )
    )
    prior_days_window = Window.partitionBy("currency_pair").orderBy("day")
    prior_days_window = prior_days_window.rowsBetween(Window.unboundedPreceding, -1)
    multiday_changes = build_drawdown_and_runup("peak", "low", "trough", "high")
    return (
        daily_stats.withColumn("peak", F.max("high").over(prior_days_window))
        .withColumn("trough", F.min("low").over(prior_days_window))
        .groupBy("currency_pair")
        .agg(
            F.sum("n_minutes").alias("n_minutes"),
            F.max(F.greatest("fall", multiday_changes["fall"])).alias("drawdown_pct"),
            F.max(F.greatest("rise", multiday_changes["rise"])).alias("runup_pct"),
        )
    )


def compute_return_correlations(ticks: DataFrame, min_hours: int = 3) -> DataFrame:
    """Compute pairwise Pearson correlations of hourly returns over overlapping hours.

    The correlation matrix is computed in tiles: currency pairs are hashed into blocks and each
    task computes the tile for two blocks. A self-join on the hour would instead shuffle one row
    per hour for every combination of two pairs.
    """
    returns = reliable_checkpoint(compute_hourly_returns(ticks).drop("ticks_before"))
    n_pairs = returns.select("currency_pair").distinct().count()
    n_blocks = max(1, math.ceil(n_pairs / _PAIRS_PER_BLOCK))
    return (
        returns.withColumn("block", F.pmod(F.hash("currency_pair"), F.lit(n_blocks)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .withColumn("tile_row", F.least("block", "partner"))
        .withColumn("tile_column", F.greatest("block", "partner"))
        .repartition(n_blocks**2, "tile_row", "tile_column")
        .groupBy("tile_row", "tile_column")
        .applyInPandas(
            lambda tile_key, pdf: _correlate_tile(tile_key, pdf, min_hours),
            "pair_a string, pair_b string, n_hours bigint, correlation double",
        )
        .withColumn("correlation", F.round("correlation", 9))
    )


def _correlate_tile(
    tile_key: tuple[int, int], pdf: pd.DataFrame, min_hours: int
) -> pd.DataFrame:
    matrix = pdf.pivot(
        index=["block", "currency_pair"], columns="hour_start", values="log_return"
    )
    block_ids, pairs = (
        matrix.index.get_level_values(level).to_numpy() for level in (0, 1)
    )
    values, results = matrix.to_numpy(), []
    for pair_index in np.flatnonzero(block_ids == tile_key[0]):
        other_indices = np.flatnonzero(block_ids == tile_key[1])
        if tile_key[0] == tile_key[1]:
            other_indices = other_indices[other_indices > pair_index]
        has_return = ~np.isnan(values[pair_index])
        counts, correlations = _correlate(
            values[pair_index, has_return], values[np.ix_(other_indices, has_return)]
        )
        results += [
            (*sorted([pairs[pair_index], other_pair]), count, correlation)
            for other_pair, count, correlation in zip(
                pairs[other_indices], counts, correlations
            )
            if count >= min_hours
        ]
    return pd.DataFrame(results, columns=["pair_a", "pair_b", "n_hours", "correlation"])


def _correlate(
    reference: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Correlate ``reference`` with each row of ``others``, skipping that row's NaNs.

    Returns the observation counts and the correlations, which are NaN if either series is constant.
    """
    is_valid = ~np.isnan(others)
    counts = is_valid.sum(axis=1)
    first_valid_index = is_valid.argmax(axis=1)[:, None]

    def demean(values: np.ndarray) -> np.ndarray:
        # Subtract one observation first so that a constant series becomes exactly zero.
        shifted = np.where(
            is_valid,
            values - np.take_along_axis(values, first_valid_index, axis=1),
            0.0,
        )
        return np.where(
            is_valid, shifted - (shifted.sum(axis=1) / counts)[:, None], 0.0
        )

    with np.errstate(invalid="ignore"):
        x = demean(np.broadcast_to(reference, others.shape))
        y = demean(others)
        return counts, (x * y).sum(axis=1) / np.sqrt(
            (x * x).sum(axis=1) * (y * y).sum(axis=1)
        )
