"""Bad tick detection, trained on manual reviews of earlier quotes.

A bad price deviates from the quotes both before and after it by more than they differ from each
other. A genuine price jump deviates from one side only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickboard.functions.clock import EARLIEST_MS, LATEST_MS
from tickboard.models.linear import LinearModel, fit_classifier
from tickboard.operators.screening import neighbour_quantile, with_neighbour_rates
from tickboard.operators.ticks import filter_usable

FEATURES = (
    "off_median",
    "far_off_median",
    "off_adjacent",
    "off_nearest",
    "spread",
    "is_negative",
)
_NEIGHBOURS_PER_SIDE = 5


def build_tick_features(ticks: DataFrame) -> DataFrame:
    """Compute the ``FEATURES`` columns for every usable tick."""
    rate = F.col("rate")
    neighbours = F.col("neighbours")

    def relative_diff(left: Column, right: Column) -> Column:
        return F.abs(left - right) / F.greatest(F.abs(left), F.abs(right))

    def clipped_log10(
        ratio: Column, lower: float = 1e-4, upper: float = 3e-2
    ) -> Column:
        return F.log10(F.least(F.greatest(ratio, F.lit(lower)), F.lit(upper)))

    quartiles = neighbour_quantile(0.25), neighbour_quantile(0.75)
    adjacent_diff = F.least(
        *[
            relative_diff(rate, F.get(neighbours, i))
            for i in (_NEIGHBOURS_PER_SIDE - 1, _NEIGHBOURS_PER_SIDE)
        ]
    )
    nearest_diff = F.least(
        *[
            relative_diff(rate, F.get(neighbours, i))
            for i in range(2 * _NEIGHBOURS_PER_SIDE)
        ]
    )
    return (
        with_neighbour_rates(
            filter_usable(ticks).withColumn("rate", rate.cast("double")),
            _NEIGHBOURS_PER_SIDE,
        )
        .withColumn("deviation", relative_diff(rate, neighbour_quantile(0.5)))
        .select(
            "event_id",
            "event_time",
            "currency_pair",
            clipped_log10(F.col("deviation")).alias("off_median"),
            clipped_log10(F.col("deviation"), 1e-3, 1e-2).alias("far_off_median"),
            clipped_log10(adjacent_diff).alias("off_adjacent"),
            clipped_log10(nearest_diff).alias("off_nearest"),
            clipped_log10(relative_diff(*quartiles)).alias("spread"),
            (rate < 0).cast("double").alias("is_negative"),
        )
    )


def build_labels(reviews: DataFrame) -> DataFrame:
    """Return one label per reviewed tick, ignoring nulls. A tick is bad if any review flags it."""
    valid_reviews = reviews.filter(F.col("is_bad").isNotNull())
    return valid_reviews.groupBy("event_id").agg(F.max("is_bad").alias("is_bad"))


def train(
    features: DataFrame, reviews: DataFrame, before_ms: int = LATEST_MS
) -> LinearModel:
    """Fit the model on reviewed ticks with an event time before ``before_ms``."""
    labelled = features.filter(F.col("event_time") < before_ms).join(
        build_labels(reviews), "event_id"
    )
    return fit_classifier(labelled, FEATURES, "is_bad")


def score(
    features: DataFrame, model: LinearModel, from_ms: int = EARLIEST_MS
) -> DataFrame:
    """Return the bad-price probability as ``score`` for each tick at or after ``from_ms``."""
    return features.filter(F.col("event_time") >= from_ms).select(
        "event_id", "currency_pair", model.probability().alias("score")
    )
