"""Compare sliced windows and skew-resistant joins with their built-in Spark equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan
from tickboard.operators import joins, series
from tickboard.operators.joins import lookup_join, sparse_join
from tickboard.operators.series import SLICE_COLUMN, Series
from tickboard.operators.ticks import series_by_pair
from tickboard.sources.dataset import read_table


@pytest.fixture(params=["a slice per core", "a slice per few rows", "sparse sample"])
def ticks(request, spark, odd_dir, monkeypatch):
    df = read_table(spark, odd_dir, "ticks")
    if request.param == "a slice per few rows":
        monkeypatch.setattr(series, "_ROWS_PER_SLICE", 2)
        return spark.createDataFrame(df.toArrow()[:150])
    if request.param == "sparse sample":
        monkeypatch.setattr(series, "_SAMPLES_PER_SLICE", 1)
    return df


def pair_window(direction=F.asc):
    return Window.partitionBy("currency_pair").orderBy(
        *map(direction, ["event_time", "event_id"])
    )


@pytest.mark.parametrize("direction", [F.asc, F.desc])
def test_running_aggregates_match_unsliced_window(ticks, direction):
    rate = F.col("rate")
    window = pair_window(direction)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    sliced_df = series_by_pair(ticks).aggregate(
        descending=direction is F.desc,
        rows=series.sum_before(F.lit(1)),
        high=series.max_before(rate),
        low=series.min_before(rate),
        total=series.sum_overall(rate),
    )
    expected_df = ticks.select(
        "*",
        F.row_number().over(window) - 1,
        F.max(rate).over(preceding_window),
        F.min(rate).over(preceding_window),
        F.sum(rate).over(Window.partitionBy("currency_pair")),
    )
    assert_same_rows(sliced_df, expected_df)


def test_lag_and_lead_span_multiple_slice_boundaries(ticks):
    def build_lag_lead(window):
        return {
            "back": F.lag("event_id", 5).over(window),
            "on": F.lead("event_id", 3).over(window),
        }

    history = series_by_pair(ticks)
    sliced_df = history.with_neighbours(
        build_lag_lead(history.window()), before=5, after=3
    ).drop(SLICE_COLUMN)
    assert_same_rows(sliced_df, ticks.withColumns(build_lag_lead(pair_window())))


def test_series_without_keys_assigns_global_row_numbers(ticks):
    numbered_df = Series(ticks.select("event_id"), [], ["event_id"]).numbered("n")
    ids = sorted(row.event_id for row in ticks.collect())
    assert_same_rows(
        numbered_df, [(event_id, n) for n, event_id in enumerate(ids, start=1)]
    )


def test_hot_key_with_single_timestamp_is_balanced_across_partitions(spark):
    is_hot = F.col("id") < 180_000
    ticks = spark.range(200_000).select(
        F.col("id").alias("event_id"),
        F.when(is_hot, 0).otherwise(F.col("id")).alias("event_time"),
        F.when(is_hot, "HOT").otherwise("COLD").alias("currency_pair"),
    )
    by_partition = (
        series_by_pair(ticks)
        .with_previous(previous="event_id")
        .groupBy(F.spark_partition_id())
    )
    sizes = [size for _, size in by_partition.agg(F.count("previous")).collect()]
    assert sum(sizes) == 200_000 - 2
    assert max(sizes) < 1.3 * 200_000 / spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_is_salted_above_broadcast_threshold(
    spark, odd_dir, capsys, monkeypatch, how
):
    ticks_df = read_table(spark, odd_dir, "ticks")
    board_df = read_table(spark, odd_dir, "minute_board").toDF(
        "currency_pair", "shown", "change"
    )
    broadcast_df = lookup_join(ticks_df, board_df, ["currency_pair"], how)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    salted_df = lookup_join(ticks_df, board_df, ["currency_pair"], how)
    assert "_salt" in get_physical_plan(salted_df, capsys)
    assert "_salt" not in get_physical_plan(broadcast_df, capsys)
    for joined_df in (broadcast_df, salted_df):
        assert_same_rows(joined_df, ticks_df.join(board_df, "currency_pair", how))


@pytest.mark.parametrize("filter_bytes", [1, 20_000], ids=["crowded", "roomy"])
@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_sparse_join_is_exact_despite_filter_false_positives(
    spark, monkeypatch, how, filter_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", filter_bytes)
    df = spark.range(6_000).selectExpr(
        "id AS place", "nullif(id % 5000 - 99, 7) AS key"
    )
    lookup_df = spark.range(-7, 7_000, 7).selectExpr(
        "nullif(id, 14) AS key", "id * 2 AS found"
    )
    joined_df = sparse_join(df, lookup_df, "key", how)
    expected_df = df.join(lookup_df, "key", how)
    assert joined_df.dtypes == expected_df.dtypes
    assert_same_rows(joined_df, expected_df)
