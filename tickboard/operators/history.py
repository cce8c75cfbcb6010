"""Backfill historical reports and board contents for all runs in one batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickboard.functions import clock
from tickboard.functions.rates import is_usable
from tickboard.operators.closes import get_close_rates
from tickboard.operators.report import get_baseline_rates, report_columns
from tickboard.operators.ticks import is_active, get_latest_per_pair, filter_usable
from tickboard.schemas import TICK
from tickboard.settings import ACTIVE_MS, NEW_YORK, Market, ReportSpec


def _run_time(period_ms: int) -> Column:
    return clock.ceil_to("event_time", period_ms)


def get_periodic_runs(ticks: DataFrame, period_ms: int) -> DataFrame:
    """Return the ``run_time`` and ``anchor_time`` of every periodic run that has new ticks."""
    timestamped = ticks.filter(F.col("event_time").isNotNull())
    return timestamped.groupBy(_run_time(period_ms).alias("run_time")).agg(
        F.max("event_time").alias("anchor_time")
    )


def select_report_ticks(ticks: DataFrame, market: Market = NEW_YORK) -> DataFrame:
    """Select the subset of ticks needed to compute all hourly reports, in a single scan.

    For each pair and hour, keeps the latest usable tick, the latest in a close window, and the
    latest unusable one, which may still determine the hour's anchor time.
    """
    in_close_window = clock.in_close_window("event_time", market)
    latest_ticks = get_latest_per_pair(
        ticks,
        run_time=_run_time(clock.HOUR_MS),
        is_usable=is_usable(),
        close_date=F.when(in_close_window, clock.trading_day("event_time", market)),
    )
    return latest_ticks.select(*TICK.names)


def hourly_reports(
    ticks: DataFrame, market: Market = NEW_YORK, active_ms: int = ACTIVE_MS
) -> DataFrame:
    """Compute each historical hourly report against the latest weekday close as of that run."""
    latest_per_hour = get_latest_per_pair(
        filter_usable(ticks), run_time=_run_time(clock.HOUR_MS)
    )
    # When a run's anchor falls early in its hour, a tick from before that hour can still be active.
    last_run_time = clock.ceil_to(
        clock.shift_ms("event_time", active_ms), clock.HOUR_MS
    )
    candidates = (
        latest_per_hour.withColumn(
            "run_time",
            F.explode(F.sequence("run_time", last_run_time, F.lit(clock.HOUR_MS))),
        )
        .join(get_periodic_runs(ticks, clock.HOUR_MS), "run_time")
        .filter(is_active(F.col("anchor_time"), active_ms))
    )
    current_rates = get_latest_per_pair(
        candidates,
        run_time=F.col("run_time"),
        close_date=clock.last_weekday_close("anchor_time", market),
    )
    return current_rates.join(
        get_close_rates(ticks, market), ["currency_pair", "close_date"]
    ).select("run_time", *report_columns("rate", "close_rate"), "close_date")


def build_board_history(
    ticks: DataFrame, spec: ReportSpec = ReportSpec(), period_ms: int = clock.MINUTE_MS
) -> DataFrame:
    """Build the SCD Type 2 history of the board under periodic upserts.

    Only the first run to read a tick can add it to the board: later runs either write the same
    values or find it stale. The windows therefore hold at most one row per pair and run.
    """
    close_start, close_end = spec.close_window
    event_time = F.col("event_time")
    # Until the close window ends, a pair's latest tick is its own baseline.
    baseline = F.when(event_time > close_end, F.col("yesterday_rate")).otherwise(
        F.col("rate")
    )
    ticks_since_close = ticks.filter(event_time >= close_start)
    upserts = (
        get_latest_per_pair(
            filter_usable(ticks_since_close), run_time=_run_time(period_ms)
        )
        .join(get_periodic_runs(ticks_since_close, period_ms), "run_time")
        .filter(is_active(F.col("anchor_time"), spec.active_ms))
        .join(get_baseline_rates(ticks, spec), "currency_pair")
        .withColumn("baseline", baseline)
        .select(
            F.col("run_time").alias("valid_from"), *report_columns("rate", "baseline")
        )
    )
    pair_window = Window.partitionBy("ccy_couple").orderBy("valid_from")
    tracked_values = F.struct("rate", "change")
    return (
        upserts.withColumn(
            "is_repeat",
            tracked_values.eqNullSafe(F.lag(tracked_values).over(pair_window)),
        )
        .filter(~F.col("is_repeat"))
        .withColumn("valid_to", F.lead("valid_from").over(pair_window))
        .select("ccy_couple", "valid_from", "valid_to", "rate", "change")
    )
