from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tickboard import LONDON, TOKYO
from tickboard.functions import clock

# 17:00 in New York on the day before and the day of each 2024 DST transition.
CLOSES = {
    date(2024, 3, 9): 1_710_021_600_000,
    date(2024, 3, 10): 1_710_104_400_000,
    date(2024, 11, 2): 1_730_581_200_000,
    date(2024, 11, 3): 1_730_671_200_000,
}


def at(epoch_ms):
    return F.lit(epoch_ms).cast("long")


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


@pytest.mark.parametrize(("day", "close"), CLOSES.items())
def test_trading_day_ends_at_close_inclusive(spark, day, close):
    close_ms, trading_day, next_trading_day = evaluate(
        spark,
        clock.close_time(F.lit(day)),
        clock.trading_day(at(close)),
        clock.trading_day(at(close + 1)),
    )
    assert (close_ms, trading_day, (next_trading_day - trading_day).days) == (
        close,
        day,
        1,
    )
    in_window_flags = [
        clock.in_close_window(at(close + ms)) for ms in (-30_001, -30_000, 0, 1)
    ]
    assert evaluate(spark, *in_window_flags) == [False, True, True, False]


def test_local_time_preserves_milliseconds_during_dst_overlap(spark):
    first_ms = 1_730_611_800_123
    local_times = evaluate(
        spark,
        clock.market_time(at(first_ms)),
        clock.market_time(at(first_ms + 3_600_000)),
    )
    assert local_times == [datetime(2024, 11, 3, 1, 30, 0, 123_000)] * 2


def test_last_weekday_close_is_strictly_earlier_and_skips_weekends(spark):
    monday_close = CLOSES[date(2024, 3, 10)] + clock.DAY_MS
    assert evaluate(
        spark,
        clock.last_weekday_close(at(monday_close)),
        clock.last_weekday_close(at(monday_close + 1)),
        clock.last_weekday_close(at(monday_close - 6 * clock.HOUR_MS), LONDON),
        clock.last_weekday_close(at(monday_close - 6 * clock.HOUR_MS), TOKYO),
    ) == [date(2024, 3, 8), date(2024, 3, 11), date(2024, 3, 8), date(2024, 3, 11)]


def test_time_bucketing_handles_pre_epoch_timestamps(spark):
    actual = evaluate(
        spark,
        clock.floor_to(at(-1), 60),
        clock.ceil_to(at(-61), 60),
        clock.utc_date(at(-1)),
    )
    assert actual == [-60, -60, date(1969, 12, 31)]


@pytest.mark.parametrize(
    "ms",
    [None, clock.EARLIEST_MS, -2_208_988_800_001, 253_370_764_800_000, clock.LATEST_MS],
)
def test_null_and_out_of_range_timestamps_return_null(spark, ms):
    time_functions = (
        clock.to_instant,
        clock.market_time,
        clock.trading_day,
        clock.in_close_window,
    )
    assert evaluate(spark, *[func(at(ms)) for func in time_functions]) == [None] * 4
