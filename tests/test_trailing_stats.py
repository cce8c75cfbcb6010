"""Trailing statistics must match a standard range window regardless of slice boundaries."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    create_df,
    measure_single_shuffle_bytes,
    measure_shuffle_bytes,
    generate_uniform_ticks,
    tick,
)
from tickboard.operators import series
from tickboard.operators.resample import compute_trailing_stats

TICK_SCENARIOS = {
    "one instant": [tick(n, 0, "A", 1 + n % 7) for n in range(300)],
    "one window": [tick(n, n // 3 * 100, "A", 1 + n * n % 31) for n in range(300)],
    "on the edges": [
        tick(n, n // 9 * 30_000 + n % 3 - 1, "AB"[n % 2], n + 1) for n in range(300)
    ],
    "extremes": [
        tick(n, n * 7_000, "A", "1e-10" if n % 9 else "9e9") for n in range(300)
    ],
    "odd ids": [tick(n % 5 or None, n // 40 * 15_000, "A", n + 1) for n in range(300)],
}


@pytest.mark.parametrize("shape", TICK_SCENARIOS)
def test_windows_span_any_number_of_slices(spark, monkeypatch, shape):
    monkeypatch.setattr(series, "_ROWS_PER_SLICE", 50)
    ticks_df = create_df(spark, TICK_SCENARIOS[shape])
    trailing_window = (
        Window.partitionBy("currency_pair")
        .orderBy("event_time")
        .rangeBetween(-30_000, 0)
    )
    aggregates = (
        F.count("*"),
        F.min("rate"),
        F.max("rate"),
        F.avg(F.col("rate").cast("double")),
    )
    expected_df = ticks_df.select(
        "event_id", "currency_pair", *[agg.over(trailing_window) for agg in aggregates]
    )
    assert_same_rows(compute_trailing_stats(ticks_df), expected_df)


def test_ticks_with_same_timestamp_get_identical_stats(spark):
    ticks_df = create_df(
        spark, [tick(n, n // 150, "A", (1 + n * n % 97) / 100) for n in range(300)]
    )
    assert compute_trailing_stats(ticks_df).drop("event_id").distinct().count() == 2


def test_ticks_are_shuffled_once(spark):
    ticks_df = generate_uniform_ticks(spark)
    assert measure_shuffle_bytes(
        spark, compute_trailing_stats(ticks_df).toArrow
    ) < 1.5 * measure_single_shuffle_bytes(ticks_df)


def test_skewed_timestamp_is_balanced_across_partitions(spark):
    ticks_df = generate_uniform_ticks(spark, 80_000).withColumn(
        "event_time", F.expr("event_id div 80000")
    )
    by_partition = compute_trailing_stats(ticks_df).groupBy(F.spark_partition_id())
    partition_sizes = [
        size
        for _, size in by_partition.agg(
            F.count_if(F.col("n_ticks") == 80_000)
        ).collect()
    ]
    assert sum(partition_sizes) == 80_000
    assert max(partition_sizes) < 1.3 * 80_000 / spark.sparkContext.defaultParallelism
