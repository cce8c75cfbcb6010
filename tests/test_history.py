"""Tests for closes, bars and outages with event times that are sparse, late or in the wrong unit."""

from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from tests.support import (
    CLOSE,
    DAY,
    HOUR,
    MINUTE,
    assert_same_rows,
    create_df,
    get_physical_plan,
    tick,
    write_dataset,
)
from tickboard.operators import closes
from tickboard.operators.history import select_report_ticks
from tickboard.plans import analytics, history, quality
from tickboard.sources.dataset import read_table

IN_SECONDS = CLOSE // 1000 - CLOSE
IN_MICROSECONDS = CLOSE * 1000 - CLOSE


def test_tick_with_microsecond_timestamp_gets_daily_bar(spark, tmp_path):
    # Shift by a whole number of 400-year calendar cycles so the close keeps the same UTC time.
    offset_ms = 135 * 146_097 * DAY
    ticks = [tick(1, offset_ms - 5 * HOUR - 1, "A", 1), tick(2, offset_ms + 1, "A", 1)]
    bars_df = analytics.rate_bars(spark, write_dataset(tmp_path, ticks=ticks))
    bar_ends = [("hour", -5 * HOUR), ("day", 0), ("hour", HOUR), ("day", DAY)]
    expected = [(grain, CLOSE + offset_ms + end, 1) for grain, end in bar_ends]
    assert_same_rows(bars_df.select("grain", "bar_end", "n_ticks"), expected)


def test_tick_with_microsecond_timestamp_is_compared_with_last_close(spark):
    ticks_df = create_df(spark, [tick(1, 0, "A", 1), tick(2, IN_MICROSECONDS, "A", 2)])
    changes_df = closes.compute_change_since_close(ticks_df).select(
        "event_id", "change"
    )
    assert_same_rows(changes_df, [(1, "N/A"), (2, "100.000%")])


def test_outage_detection_ignores_wrong_time_units_and_late_ticks(spark, tmp_path):
    offsets_ms = [
        IN_SECONDS,
        MINUTE,
        IN_MICROSECONDS,
        9 * MINUTE,
        5 * MINUTE,
        10 * MINUTE,
    ]
    ticks = [tick(n, offset_ms, "A", 1) for n, offset_ms in enumerate(offsets_ms)]
    outages_df = quality.feed_outages(spark, write_dataset(tmp_path, ticks=ticks))
    assert_same_rows(
        outages_df, [(CLOSE + MINUTE, CLOSE + 9 * MINUTE, 8 * MINUTE, False)]
    )


def test_close_window_filters_are_pushed_down_for_many_dates(spark, tmp_path, capsys):
    first_close = datetime(2024, 2, 1, 17, tzinfo=ZoneInfo("America/New_York"))
    days = [first_close + timedelta(n) for n in range(150)]
    days += [first_close.replace(year=year) for year in (1950, 1970, 2200)]
    times = [
        int(day.timestamp()) * 1000 + ms
        for day in days
        for ms in (-30_001, -30_000, 0, 1)
    ]
    ticks = [tick(n, time - CLOSE, f"P{n % 4}", 1) for n, time in enumerate(times)]
    data_dir = write_dataset(tmp_path, ticks=ticks)
    closes_df = history.daily_close_rates(spark, data_dir).select(
        "currency_pair", "close_date"
    )
    assert_same_rows(
        closes_df, [(pair, day.date()) for day in days for pair in ("P1", "P2")]
    )

    plan = get_physical_plan(history.daily_top_movers(spark, data_dir), capsys)
    pushed_filters = "".join(
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    assert all(
        f"GreaterThanOrEqual(event_time,{window_start})" in pushed_filters
        for window_start in times[1:600:4]
    )


def test_hourly_reports_scan_ticks_once(spark, small_dir, capsys):
    report_ticks_df = select_report_ticks(read_table(spark, small_dir, "ticks"))
    assert get_physical_plan(report_ticks_df, capsys).count("ReadSchema") == 1
