import pytest
from pyspark.sql import functions as F

from tests.support import CLOSE, DAY, HOUR, assert_same_rows, create_df, tick
from tickboard.jobs import derived_tables
from tickboard.operators.sketches import estimate_distinct_counts
from tickboard.sources.dataset import read_table


@pytest.mark.parametrize(
    ("write", "cut"),
    [
        (derived_tables.write_closes, CLOSE + DAY),
        (derived_tables.write_bars, CLOSE + DAY),
        (derived_tables.write_hourly_reports, CLOSE + 10 * DAY),
    ],
)
def test_incremental_build_matches_full_build(spark, odd_dir, tmp_path, write, cut):
    ticks_df = read_table(spark, odd_dir, "ticks")
    path = str(tmp_path / "parts")
    earlier_df, later_df = (
        ticks_df.filter(f"event_time {op} {cut}") for op in ("<=", ">")
    )
    for batch_df in (later_df, earlier_df, later_df):
        incremental_df = write(batch_df, path)
    assert_same_rows(incremental_df, write(ticks_df, str(tmp_path / "whole")))


def test_daily_summaries_merge_across_runs(spark, odd_dir, tmp_path):
    ticks_df = read_table(spark, odd_dir, "ticks")
    path = str(tmp_path)
    expected = estimate_distinct_counts(
        derived_tables.write_daily_summaries(ticks_df, path)
    ).collect()
    later_df = ticks_df.filter(F.col("event_time") >= CLOSE + 2 * HOUR)
    rerun_df = estimate_distinct_counts(
        derived_tables.write_daily_summaries(later_df, path)
    )
    assert_same_rows(
        rerun_df.select("grain", "period_start", "n_ticks"),
        [row[:3] for row in expected],
    )


@pytest.mark.parametrize(
    "write", [derived_tables.write_closes, derived_tables.write_hourly_reports]
)
def test_rerun_clears_period_with_no_remaining_rows(spark, tmp_path, write):
    ticks_df = create_df(spark, [tick(1, 0, "A", 1), tick(2, HOUR, "A", 2)])
    assert write(ticks_df, str(tmp_path)).count() == 1
    assert (
        write(ticks_df.withColumn("rate", F.col("rate") * 0), str(tmp_path)).count()
        == 0
    )
