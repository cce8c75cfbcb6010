"""Tick validity checks, quote ordering and exact rate arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"
RATE_PLACES = 5


def has_price() -> Column:
    """Check for a nonzero rate. Zero marks a missing price; negative rates are valid."""
    return F.col("rate") != 0


def has_time_and_pair() -> Column:
    """Check that the event time and currency pair are both non-null."""
    return F.col("event_time").isNotNull() & F.col("currency_pair").isNotNull()


def is_usable() -> Column:
    """Check that the tick has an event time, a currency pair and a price."""
    return has_time_and_pair() & has_price()


def quote_struct() -> Column:
    """Build a quote struct that sorts by event time, with the event id as tiebreaker."""
    return F.struct("event_time", "event_id", "rate")


def round_rate(rate: Column | str, scale: int = RATE_PLACES) -> Column:
    """Round a rate for display, half away from zero."""
    return F.round(rate, scale)


def percent_change(current: Column, base: Column) -> Column:
    """Compute ``100 * (current - base) / base`` as ``decimal(26,3)``, rounding half away from zero.

    Decimal division is limited to 13 places, so dividing first could cause a double-rounding error
    just below a midpoint. Subtracting the remainder before dividing keeps every step exact.
    """
    divisor = F.abs(base) * 2
    dividend = F.abs(current - base) * 200_000 + F.abs(base)
    thousandths = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor)
    magnitude = thousandths.cast("decimal(26,0)") * F.lit(Decimal("0.001"))
    return (
        F.when((current < base) != (base < 0), -magnitude)
        .otherwise(magnitude)
        .cast("decimal(26,3)")
    )


def percent_change_double(current: Column, base: Column) -> Column:
    """Compute ``100 * (current - base) / base`` in double precision."""
    return F.try_divide((current - base).cast("double") * 100, base.cast("double"))


def format_percent(percent: Column) -> Column:
    """Format a percentage like ``-0.250%``, with no plus sign, digit grouping or negative zero."""
    return F.concat(percent.cast("string"), F.lit("%"))


def change_or_na(label: Column) -> Column:
    """Return the change label, or ``N/A`` if it is null."""
    return F.coalesce(label, F.lit(NOT_AVAILABLE))


def format_change(current: Column, base: Column) -> Column:
    """Format the percent change from ``base`` to ``current`` for a report."""
    return change_or_na(format_percent(percent_change(current, base)))


def parse_percent(label: Column) -> Column:
    """Parse a change label as a double. Return null for ``N/A`` or malformed text."""
    return F.regexp_extract(label, r"\A(-?[0-9]+\.[0-9]{3})%\z", 1).try_cast("double")
