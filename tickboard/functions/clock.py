"""Time arithmetic on epoch milliseconds: UTC buckets and a market's local calendar.

All expressions are independent of the session time zone. Out-of-range timestamps return null
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickboard.settings import NEW_YORK, Market

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# The range of a bigint.
EARLIEST_MS = -(2**63)
LATEST_MS = 2**63 - 1

# The market calendar covers the UTC years 1900 to 9998.
_CALENDAR_START_MS = -2_208_988_800_000
_CALENDAR_END_MS = 253_370_764_799_999

# Gregorian dates and weekdays repeat every 400 years.
_CYCLE_MS = 146_097 * DAY_MS

# 1973 through 2099. For those years, epoch seconds fall below this range and microseconds above.
_PLAUSIBLE_MS = (10**11, 4_102_444_799_999)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def floor_to(ms: Column | str, step_ms: int) -> Column:
    """Round ``ms`` down to a multiple of ``step_ms``."""
    return F.try_subtract(ms, F.pmod(ms, F.lit(step_ms)))


def ceil_to(ms: Column | str, step_ms: int) -> Column:
    """Round ``ms`` up to a multiple of ``step_ms``."""
    return F.try_add(ms, F.pmod(-F.pmod(ms, F.lit(step_ms)), F.lit(step_ms)))


def shift_ms(ms: Column | str, offset_ms: int) -> Column:
    """Shift ``ms`` by ``offset_ms``, which may be negative."""
    return F.try_add(ms, F.lit(offset_ms))


def elapsed_ms(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds elapsed from ``start`` to ``end``."""
    return F.try_subtract(end, start)


def bucket_index(ms: Column | str, step_ms: int) -> Column:
    """Return the index of the time bucket containing ``ms``. Bucket 0 starts at the epoch."""
    return F.call_function("div", floor_to(ms, step_ms), F.lit(step_ms))


def utc_date(ms: Column | str) -> Column:
    """Return the UTC date of ``ms``."""
    return F.date_from_unix_date(bucket_index(ms, DAY_MS).try_cast("int"))


def utc_hour_of_day(ms: Column | str) -> Column:
    """Return the UTC hour of ``ms``, from 0 to 23."""
    return (F.pmod(ms, F.lit(DAY_MS)) / HOUR_MS).cast("int")


def to_instant(ms: Column | str) -> Column:
    """Convert ``ms`` to a millisecond-precision timestamp, or null outside the calendar range."""
    ms = _to_column(ms)
    return F.timestamp_millis(
        F.when(ms.between(_CALENDAR_START_MS, _CALENDAR_END_MS), ms)
    )


def _wall_clock_ms(ms: Column | str, market: Market) -> Column:
    return F.unix_millis(F.from_utc_timestamp(to_instant(ms), market.zone))


def market_time(ms: Column | str, market: Market = NEW_YORK) -> Column:
    """Convert ``ms`` to the market's local time as a ``TIMESTAMP_NTZ``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + _wall_clock_ms(ms, market) * F.expr("INTERVAL '0.001' SECOND")


def trading_day(ms: Column | str, market: Market = NEW_YORK) -> Column:
    """Return the date of the first daily close at or after ``ms``, including weekends."""
    return utc_date(
        ceil_to(_wall_clock_ms(ms, market) - market.close_ms_of_day, DAY_MS)
    )


def in_close_window(ms: Column | str, market: Market = NEW_YORK) -> Column:
    """Check whether ``ms`` is in the lookback window of a daily close, bounds inclusive."""
    ms_until_close = F.pmod(
        market.close_ms_of_day - _wall_clock_ms(ms, market), F.lit(DAY_MS)
    )
    return ms_until_close <= market.lookback_ms


def close_time(date: Column | str, market: Market = NEW_YORK) -> Column:
    """Return the market's close time on ``date`` in epoch milliseconds."""
    local_close_ms = F.unix_date(date).cast("long") * DAY_MS + market.close_ms_of_day
    return F.unix_millis(
        F.to_utc_timestamp(F.timestamp_millis(local_close_ms), market.zone)
    )


def next_close(ms: Column | str, market: Market = NEW_YORK) -> Column:
    """Return the first close at or after ``ms`` in epoch milliseconds.

    Timestamps after the calendar range are mapped into it using the 400-year Gregorian cycle.
    Timestamps before it use the UTC offset in effect at the start of the range.
    """
    ms = _to_column(ms)
    reference_day_ms = _CALENDAR_START_MS + 2 * DAY_MS
    normalized_ms = (
        F.when(ms > _CALENDAR_END_MS, _CYCLE_MS + F.pmod(ms, F.lit(_CYCLE_MS)))
        .when(ms < _CALENDAR_START_MS, reference_day_ms + F.pmod(ms, F.lit(DAY_MS)))
        .otherwise(ms)
    )
    return F.try_add(
        ms, close_time(trading_day(normalized_ms, market), market) - normalized_ms
    )


def is_plausible_timestamp(ms: Column | str) -> Column:
    """Check that ``ms`` is a plausible quote time, to catch timestamps in the wrong unit."""
    return _to_column(ms).between(*_PLAUSIBLE_MS)


def last_weekday_close(ms: Column | str, market: Market = NEW_YORK) -> Column:
    """Return the date of the latest Monday-to-Friday close strictly before ``ms``."""
    previous_close_date = F.date_sub(trading_day(ms, market), 1)
    days_past_friday = F.greatest(F.weekday(previous_close_date) - 4, F.lit(0))
    return F.date_sub(previous_close_date, days_past_friday)
