import random
from datetime import datetime, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support import (
    CLOSE,
    DAY,
    assert_same_rows,
    create_df,
    get_physical_plan,
    tick,
)
from tickboard import ReportSpec
from tickboard.functions.rates import format_change
from tickboard.operators import history, report
from tickboard.plans import reports
from tickboard.sources.ticks import read_ticks, open_tick_table

TICKS_AROUND_CLOSE = [
    tick(1, -9_999, "AUDUSD", "0.65491"),
    tick(2, -3_078, "GBPUSD", "1.26230"),
    tick(3, -2_123, "GBPUSD", 0),
    tick(4, -898, "NZDUSD", "0.61637"),
    tick(5, -432, "EURUSD", "1.08077"),
    tick(6, -315, "EURGBP", "0.85615"),
    tick(7, 3, "AUDUSD", 0),
    tick(8, 429, "EURUSD", "1.08065"),
    tick(9, 529, "EURUSD", 0),
    tick(10, 543, "NZDUSD", "0.61621"),
    tick(11, 996, "EURGBP", "0.85614"),
    tick(12, 1_141, "NZDUSD", "0.61616"),
    tick(13, 1_241, "NZDUSD", 0),
    tick(14, 1_710, "EURGBP", "0.85619"),
]

# The zero-rate tick at 100,000 ms sets the anchor time, so the active window starts at 70,000 ms.
BOUNDARY_TICKS = [
    tick(1, -30_000, "LOWEDG", 1),
    tick(2, 70_000, "LOWEDG", "1.1"),
    tick(3, 0, "TOPEDG", 2),
    tick(4, 1, "TOPEDG", 4),
    tick(5, 80_000, "TOPEDG", 1),
    tick(6, -1_000, "STALE", 1),
    tick(7, 69_999, "STALE", "1.2"),
    tick(8, -30_001, "NOBASE", 1),
    tick(9, 80_000, "NOBASE", "1.3"),
    tick(10, -1_000, "ZERO", 1),
    tick(11, -500, "ZERO", 0),
    tick(12, 80_000, "ZERO", "1.000005"),
    tick(13, 100_000, "ZERO", 0),
    tick(14, -1_000, "TIE", 1),
    tick(15, 80_000, "TIE", 3),
    tick(16, 80_000, "TIE", "0.999999"),
    tick(17, -1_000, "NEG", 2),
    tick(18, 80_000, "NEG", -1),
    tick(19, 90_000, "NEG", None),
    tick(20, -1_000, None, 1),
    tick(21, 80_000, None, 2),
    tick(22, None, "NEG", 9),
]
EXPECTED_BOUNDARY_REPORT = [
    ("LOWEDG", Decimal("1.10000"), "10.000%"),
    ("NEG", Decimal("-1.00000"), "-150.000%"),
    ("TIE", Decimal("1.00000"), "0.000%"),
    ("TOPEDG", Decimal("1.00000"), "-50.000%"),
    ("ZERO", Decimal("1.00001"), "0.001%"),
]


def test_ticks_after_close_update_current_rate_but_not_baseline(spark):
    assert_same_rows(
        report.rate_change_report(create_df(spark, TICKS_AROUND_CLOSE)),
        [
            ("AUDUSD", Decimal("0.65491"), "0.000%"),
            ("EURGBP", Decimal("0.85619"), "0.005%"),
            ("EURUSD", Decimal("1.08065"), "-0.011%"),
            ("GBPUSD", Decimal("1.26230"), "0.000%"),
            ("NZDUSD", Decimal("0.61616"), "-0.034%"),
        ],
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_report_handles_window_boundaries_zeros_ties_and_nulls(spark, partitions):
    shuffled = random.Random(partitions).sample(BOUNDARY_TICKS, len(BOUNDARY_TICKS))
    ticks = create_df(spark, shuffled).repartition(partitions)
    assert_same_rows(report.rate_change_report(ticks), EXPECTED_BOUNDARY_REPORT)


def test_active_pairs_without_a_baseline_show_na(spark):
    report_df = report.build_all_active_report(create_df(spark, BOUNDARY_TICKS))
    expected = [*EXPECTED_BOUNDARY_REPORT, ("NOBASE", Decimal("1.3"), "N/A")]
    assert_same_rows(report_df.select("ccy_couple", "rate", "change"), expected)


def test_close_time_zone_and_windows_are_configurable(spark):
    spec = ReportSpec(
        datetime(2024, 2, 21, 7), "Asia/Tokyo", active_ms=30_001, lookback_ms=30_001
    )
    extra_rows = [
        ("STALE", Decimal("1.2"), "20.000%"),
        ("NOBASE", Decimal("1.3"), "30.000%"),
    ]
    ticks = create_df(spark, BOUNDARY_TICKS)
    assert_same_rows(
        report.rate_change_report(ticks, spec), EXPECTED_BOUNDARY_REPORT + extra_rows
    )


def test_timezone_aware_close_ignores_configured_zone():
    spec = ReportSpec(datetime(2024, 2, 20, 22, tzinfo=timezone.utc), "Asia/Tokyo")
    assert spec.close_window == ReportSpec().close_window == (CLOSE - 30_000, CLOSE)


def test_negative_window_raises_value_error():
    with pytest.raises(ValueError):
        ReportSpec(active_ms=-1)


def test_format_change_is_exact_near_rounding_boundaries(spark):
    rng, limit = random.Random(0), 10**20 - 1
    unscaled = [(limit, 1), (-limit, 1), (limit, -limit), (1, limit)]
    for _ in range(1_000):
        base = rng.choice([1, -1]) * rng.randint(1, 10 ** rng.randint(1, 19))
        midpoint = base + base * (2 * rng.randint(-99_999, 99_999) + 1) // 200_000
        unscaled += [(midpoint + offset, base) for offset in (-1, 0, 1)]

    def format_exact(current, base):
        change = Fraction(100_000 * (current - base), base)
        magnitude = int(abs(change) + Fraction(1, 2))
        return f"{'-' if change < 0 and magnitude else ''}{magnitude // 1000}.{magnitude % 1000:03d}%"

    cases = [
        (Decimal(c).scaleb(-10), Decimal(b).scaleb(-10), format_exact(c, b))
        for c, b in unscaled
    ]
    df = spark.createDataFrame(
        cases, "c decimal(20,10), b decimal(20,10), exact string"
    )
    assert (
        df.filter(format_change(F.col("c"), F.col("b")) != F.col("exact")).collect()
        == []
    )


def test_board_history_handles_close_window_spanning_two_runs(spark):
    spec = ReportSpec(datetime(2024, 2, 20, 17, 0, 10))
    ticks = [tick(1, -5_000, "A", 1), tick(2, 5_000, "A", 2), tick(3, 50_000, "A", 3)]
    assert_same_rows(
        history.build_board_history(create_df(spark, ticks), spec),
        [
            ("A", CLOSE, CLOSE + 60_000, Decimal(1), "0.000%"),
            ("A", CLOSE + 60_000, None, Decimal(3), "50.000%"),
        ],
    )


def test_staged_views_can_be_queried_by_name(spark):
    report.register_staged_views(create_df(spark, BOUNDARY_TICKS))
    pairs_df = spark.sql(
        "SELECT currency_pair FROM recent_rates r JOIN yesterday_rates y USING (currency_pair)"
        " WHERE r.rn = 1 AND y.rn = 1"
    )
    assert_same_rows(pairs_df, [row[:1] for row in EXPECTED_BOUNDARY_REPORT])


@pytest.mark.parametrize(
    "plan", [reports.rate_change_report, reports.multi_market_close_report]
)
def test_reports_push_down_time_filters_to_single_scan(spark, small_dir, capsys, plan):
    plan_text = get_physical_plan(plan(spark, small_dir), capsys)
    (pushed_filters,) = [
        line for line in plan_text.splitlines() if line.startswith("PushedFilters")
    ]
    assert "Or(GreaterThanOrEqual(event_time," in pushed_filters
    assert "LessThanOrEqual(event_time," in pushed_filters
    assert plan_text.count(") Exchange") == 1
    assert "Join" not in plan_text and "Python" not in plan_text


def test_read_ticks_prunes_days_outside_report_windows(spark, tmp_path):
    ticks = [tick(day, day * DAY, "A", day + 1) for day in range(10)]
    open_tick_table(spark, str(tmp_path)).replace(create_df(spark, ticks))
    pruned_df = read_ticks(spark, str(tmp_path), ReportSpec())
    assert len(pruned_df.inputFiles()) == 2
    assert_same_rows(
        report.rate_change_report(pruned_df), [("A", Decimal(10), "900.000%")]
    )


def test_pruning_is_correct_when_last_file_has_only_late_ticks(spark, tmp_path):
    table = open_tick_table(spark, str(tmp_path))
    table.append(create_df(spark, BOUNDARY_TICKS))
    table.append(create_df(spark, [tick(23, -600_000, "LATE", 1)]))
    pruned_df = read_ticks(spark, str(tmp_path), ReportSpec())
    assert_same_rows(report.rate_change_report(pruned_df), EXPECTED_BOUNDARY_REPORT)
