"""Market definitions, report parameters, and delivery schedules and destinations."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

# How long a quote stays active, and how far before the close to look for a closing rate.
ACTIVE_MS = 30_000
LOOKBACK_MS = 30_000

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Market:
    """A trading centre and the local time of its daily close."""

    name: str
    zone: str
    close: time
    lookback_ms: int = LOOKBACK_MS

    @property
    def close_ms_of_day(self) -> int:
        """Milliseconds from local midnight to the close."""
        seconds = (self.close.hour * 60 + self.close.minute) * 60 + self.close.second
        return seconds * 1000 + self.close.microsecond // 1000


NEW_YORK = Market("new_york", "America/New_York", time(17))
LONDON = Market("london", "Europe/London", time(16))
TOKYO = Market("tokyo", "Asia/Tokyo", time(15))


@dataclass(frozen=True)
class ReportSpec:
    """Parameters of the rate-change report.

    Attributes:
        close: The market close that rates are compared with. A naive datetime is interpreted as
            local time in ``zone``.
        zone: IANA name of the market's time zone.
        active_ms: Maximum age of an active quote, relative to the latest tick.
        lookback_ms: Maximum age of a quote used as the closing rate, relative to the close.
    """

    close: datetime = datetime(2024, 2, 20, 17)
    zone: str = NEW_YORK.zone
    active_ms: int = ACTIVE_MS
    lookback_ms: int = LOOKBACK_MS

    def __post_init__(self) -> None:
        if self.active_ms < 0 or self.lookback_ms < 0:
            raise ValueError("window lengths must not be negative")

    @property
    def local_close(self) -> datetime:
        """The close in the market's time zone."""
        zone = ZoneInfo(self.zone)
        return (
            self.close.astimezone(zone)
            if self.close.tzinfo
            else self.close.replace(tzinfo=zone)
        )

    @property
    def close_window(self) -> tuple[int, int]:
        """Inclusive bounds of the closing-rate lookback window, in epoch milliseconds."""
        end_ms = (self.local_close - _EPOCH) // timedelta(milliseconds=1)
        return end_ms - self.lookback_ms, end_ms


@dataclass(frozen=True)
class ReportSchedule:
    """A report's refresh interval and the output names that its consumers use."""

    interval: str
    report_file: str
    pair_header: str
    board_name: str


# Intervals, file names, CSV headers, table names and the topic that consumers rely on.
HOURLY = ReportSchedule(
    "1 hour", "currency_rates.csv", "ccy_couple", "currency_rate_changes"
)
EVERY_MINUTE = ReportSchedule(
    "1 minute", "300_currency_couples.csv", "currency_pair", "currency_rate_changes_opt"
)
TOPIC_NAME = "current_rates"
POLL_INTERVAL = "5 seconds"
