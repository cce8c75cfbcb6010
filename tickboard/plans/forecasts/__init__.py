"""Plans for modelling the feed. Predictive models use a time-based train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickboard.models import activity, anomalies, bad_ticks, dropouts, factors, moves
from tickboard.models.linear import LinearModel
from tickboard.session import reliable_checkpoint, scratch_folder
from tickboard.sources.dataset import read_table

# 2024-03-05 00:00 UTC.
DEFAULT_SPLIT_MS = 1_709_596_800_000


def bad_tick_classifier(
    spark: SparkSession, data_dir: str, split_ms: int = DEFAULT_SPLIT_MS
) -> DataFrame:
    """Train and save a bad-tick classifier on reviews before the split, then score later ticks."""
    features = reliable_checkpoint(
        bad_ticks.build_tick_features(read_table(spark, data_dir, "ticks"))
    )
    reviews = read_table(spark, data_dir, "tick_reviews")
    model_path = f"{scratch_folder(spark, 'bad-ticks')}/model.json"
    bad_ticks.train(features, reviews, split_ms).save(spark, model_path)
    return bad_ticks.score(features, LinearModel.load(spark, model_path), split_ms)


def pair_dropout_forecast(
    spark: SparkSession, data_dir: str, split_ms: int = DEFAULT_SPLIT_MS
) -> DataFrame:
    """Return each active pair's probability of being stale a minute later, and the outcome."""
    return dropouts.forecast_dropouts(read_table(spark, data_dir, "ticks"), split_ms)


def hourly_move_forecast(
    spark: SparkSession, data_dir: str, split_ms: int = DEFAULT_SPLIT_MS
) -> DataFrame:
    """Return predicted and actual rate moves per pair and hour."""
    return moves.forecast_moves(read_table(spark, data_dir, "ticks"), split_ms)


def pair_activity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pairs into three clusters by their hour-of-day quote activity."""
    return activity.cluster_pairs(read_table(spark, data_dir, "ticks"))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three common factors that explain the most variance in hourly returns."""
    return factors.compute_return_factors(read_table(spark, data_dir, "ticks"))


def feed_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores per pair and hour from volume, zero-rate share and quote gaps."""
    return anomalies.score_hours(read_table(spark, data_dir, "ticks"))
