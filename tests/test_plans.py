"""Compare each plan with its reference SQL on typical, edge-case and empty datasets."""

import pytest

from tests.support import CLOSE, assert_same_rows, run_sql, tick, write_dataset
from tickboard.functions.clock import EARLIEST_MS, LATEST_MS
from tickboard.plans import discover_plans, load_plan_sql

PLANS = discover_plans()
PLANS_WITH_SQL = sorted(name for name, plan in PLANS.items() if load_plan_sql(plan))


@pytest.mark.parametrize("dataset", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(spark, request, name, dataset):
    data_dir = request.getfixturevalue(dataset)
    result = PLANS[name](spark, data_dir)
    expected = run_sql(data_dir, load_plan_sql(PLANS[name]))
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "name",
    [
        "multi_market_close_report",
        "hourly_report_backfill",
        "rate_bars",
        "time_weighted_rates",
        "feed_outages",
        "stream_active_sessions",
        "pair_dropout_forecast",
        "feed_anomaly_scores",
    ],
)
def test_plan_handles_boundary_timestamps(spark, tmp_path, name):
    times = [
        EARLIEST_MS,
        EARLIEST_MS + 4_000_000,
        CLOSE,
        LATEST_MS - 4_000_000,
        LATEST_MS,
    ]
    ticks = [tick(n, time - CLOSE, "AAABBB", n + 1) for n, time in enumerate(times)]
    assert (
        PLANS[name](spark, write_dataset(tmp_path, ticks=ticks)).toArrow().num_columns
        > 0
    )
