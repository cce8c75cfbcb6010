"""The rate-change report: each active pair's latest rate and its change since a market close.

A pair is *active* if it has a usable tick shortly before the anchor time; the latest such tick
gives its *current* rate. Its *baseline* is its latest usable rate shortly before the close.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickboard.functions import clock
from tickboard.functions.rates import (
    format_change,
    is_usable,
    percent_change_double,
    quote_struct,
    round_rate,
)
from tickboard.operators.ticks import (
    filter_active_window,
    get_anchor_time,
    anchor_time,
    close_window,
    is_active,
    get_latest_per_pair,
    priced,
    with_recency_rank,
    filter_usable,
)
from tickboard.settings import ACTIVE_MS, LONDON, NEW_YORK, TOKYO, Market, ReportSpec

HORIZONS_MS = (clock.MINUTE_MS, clock.HOUR_MS, clock.DAY_MS, clock.WEEK_MS)


def report_columns(
    current_col: str = "current_rate", baseline_col: str = "yesterday_rate"
) -> list[Column]:
    """Build the ``ccy_couple``, ``rate`` and ``change`` columns from the two unrounded rates."""
    return [
        F.col("currency_pair").alias("ccy_couple"),
        round_rate(current_col).alias("rate"),
        format_change(F.col(current_col), F.col(baseline_col)).alias("change"),
    ]


def summarize_pairs(ticks: DataFrame, spec: ReportSpec) -> DataFrame:
    """Aggregate batch or streaming ``ticks`` into one row of report inputs per pair.

    ``event_time`` is the maximum over all the pair's ticks, which preserves the anchor time.
    ``latest`` is its latest usable tick and ``baseline`` is the latest one in the close window.
    """
    in_close_window = F.col("event_time").between(*spec.close_window)
    return ticks.groupBy("currency_pair").agg(
        F.max("event_time").alias("event_time"),
        F.max(F.when(is_usable(), quote_struct())).alias("latest"),
        F.max(F.when(is_usable() & in_close_window, quote_struct())).alias("baseline"),
    )


def _active_rates_from_summaries(
    summaries: DataFrame, anchor: Column, spec: ReportSpec
) -> DataFrame:
    return summaries.filter(
        is_active(anchor, spec.active_ms, "latest.event_time")
    ).select(
        "currency_pair",
        F.col("latest.rate").alias("current_rate"),
        F.col("baseline.rate").alias("yesterday_rate"),
    )


def get_active_rates(ticks: DataFrame, spec: ReportSpec = ReportSpec()) -> DataFrame:
    """Return ``current_rate`` and a nullable ``yesterday_rate`` for each active pair.

    Both time filters are pushed down into one scan followed by one aggregation, so no join is
    needed and each task shuffles one row per pair.
    """
    anchor = anchor_time(ticks)
    in_report_windows = is_active(anchor, spec.active_ms) | F.col("event_time").between(
        *spec.close_window
    )
    return _active_rates_from_summaries(
        summarize_pairs(filter_usable(ticks).filter(in_report_windows), spec),
        anchor,
        spec,
    )


def to_report(rates: DataFrame) -> DataFrame:
    """Format ``rates`` as report rows, dropping pairs without a baseline."""
    return rates.filter(F.col("yesterday_rate").isNotNull()).select(*report_columns())


def rate_change_report(ticks: DataFrame, spec: ReportSpec = ReportSpec()) -> DataFrame:
    """Return ``ccy_couple``, ``rate`` and ``change`` for each active pair with a baseline."""
    return to_report(get_active_rates(ticks, spec))


def build_report_from_summaries(summaries: DataFrame, spec: ReportSpec) -> DataFrame:
    """Build the report from :func:`summarize_pairs` output, which a stream can keep up to date."""
    return to_report(
        _active_rates_from_summaries(summaries, anchor_time(summaries), spec)
    )


def build_all_active_report(
    ticks: DataFrame, spec: ReportSpec = ReportSpec()
) -> DataFrame:
    """Build the report with both unrounded rates, using ``N/A`` for pairs without a baseline."""
    return get_active_rates(ticks, spec).select(
        *report_columns(), "current_rate", "yesterday_rate"
    )


def current_rates(ticks: DataFrame, active_ms: int = ACTIVE_MS) -> DataFrame:
    """Return each active pair's ``current_rate``."""
    latest_ticks = get_latest_per_pair(
        filter_usable(filter_active_window(ticks, active_ms))
    )
    return latest_ticks.select("currency_pair", F.col("rate").alias("current_rate"))


def get_baseline_rates(ticks: DataFrame, spec: ReportSpec = ReportSpec()) -> DataFrame:
    """Return each pair's rate at the close as ``yesterday_rate``."""
    latest_ticks = get_latest_per_pair(filter_usable(close_window(ticks, spec)))
    return latest_ticks.select("currency_pair", F.col("rate").alias("yesterday_rate"))


def with_baselines(
    current: DataFrame, baselines: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join current rates to baselines from any source, such as a stored table of closing rates."""
    return current.join(baselines, "currency_pair", how)


def filter_report_windows(
    ticks: DataFrame, spec: ReportSpec = ReportSpec()
) -> DataFrame:
    """Return usable ticks in the active and close windows; ``is_current`` flags the former."""
    active_ticks = filter_active_window(ticks, spec.active_ms).withColumn(
        "is_current", F.lit(True)
    )
    return filter_usable(
        active_ticks.union(
            close_window(ticks, spec).withColumn("is_current", F.lit(False))
        )
    )


def register_staged_views(
    ticks: DataFrame, spec: ReportSpec = ReportSpec()
) -> list[str]:
    """Register each window's ranked ticks as a temporary view and return the view names.

    The report is based on the rows with ``rn = 1`` in ``recent_rates`` and ``yesterday_rates``.
    """
    views = {
        "recent_rates": filter_active_window(ticks, spec.active_ms),
        "yesterday_rates": close_window(ticks, spec),
    }
    for name, df in views.items():
        with_recency_rank(priced(df)).createOrReplaceTempView(name)
    return list(views)


def build_latest_close_reports(
    ticks: DataFrame,
    markets: Sequence[Market] = (NEW_YORK, LONDON, TOKYO),
    active_ms: int = ACTIVE_MS,
) -> DataFrame:
    """Compare every active pair with each market's latest weekday close before the anchor time.

    Adds ``market``, ``close_date``, ``close_time`` and ``has_baseline`` to the report's columns.
    Close times are constant-folded, so the scan reads only the close windows and the active window.
    """
    anchor = anchor_time(ticks)
    window_filters = [is_active(anchor, active_ms)]
    close_structs = []
    for market in markets:
        close_date = clock.last_weekday_close(anchor, market)
        close_time = clock.close_time(close_date, market)
        in_close_window = F.col("event_time").between(
            close_time - market.lookback_ms, close_time
        )
        window_filters.append(in_close_window)
        close_structs.append(
            F.struct(
                F.lit(market.name).alias("market"),
                close_date.alias("close_date"),
                close_time.alias("close_time"),
                F.max(F.when(in_close_window, quote_struct())).alias("baseline"),
            )
        )
    return (
        filter_usable(ticks)
        .filter(reduce(operator.or_, window_filters))
        .groupBy("currency_pair")
        .agg(
            F.max(quote_struct()).alias("latest"),
            F.array(*close_structs).alias("closes"),
        )
        .filter(is_active(anchor, active_ms, "latest.event_time"))
        .select("currency_pair", "latest", F.inline("closes"))
        .select(
            "market",
            *report_columns("latest.rate", "baseline.rate"),
            "close_date",
            "close_time",
            F.col("baseline").isNotNull().alias("has_baseline"),
        )
    )


def build_rolling_report(
    ticks: DataFrame, market: Market = NEW_YORK, active_ms: int = ACTIVE_MS
) -> DataFrame:
    """Build the report against the latest weekday close, adding ``close_date``."""
    reports = build_latest_close_reports(ticks, [market], active_ms)
    return reports.filter("has_baseline").select(
        "ccy_couple", "rate", "change", "close_date"
    )


def with_latest_close(ticks: DataFrame, spec: ReportSpec) -> ReportSpec:
    """Return ``spec`` with its close set to the latest weekday close before the anchor time."""
    market = Market("report", spec.zone, spec.local_close.time())
    close_date = (
        get_anchor_time(ticks)
        .select(clock.last_weekday_close("anchor_time", market))
        .first()[0]
    )
    return (
        replace(spec, close=datetime.combine(close_date, market.close))
        if close_date
        else spec
    )


def compute_horizon_changes(
    ticks: DataFrame,
    horizons_ms: Sequence[int] = HORIZONS_MS,
    active_ms: int = ACTIVE_MS,
) -> DataFrame:
    """Compute each active pair's percent change from its last known rate at each horizon.

    The horizons divide time into buckets. Only a pair's latest tick in each bucket is needed, so
    the ticks are aggregated once, regardless of the number of horizons.
    """
    anchor = anchor_time(ticks)
    horizon_filters = {
        ms: F.col("event_time") <= clock.shift_ms(anchor, -ms) for ms in horizons_ms
    }
    bucket = sum(condition.cast("int") for condition in horizon_filters.values())
    horizon_structs = [
        F.struct(
            F.lit(ms).cast("long").alias("horizon_ms"),
            F.max(F.when(condition, quote_struct())).alias("past"),
        )
        for ms, condition in horizon_filters.items()
    ]
    return (
        get_latest_per_pair(filter_usable(ticks), band=bucket)
        .groupBy("currency_pair")
        .agg(
            F.max(quote_struct()).alias("latest"),
            F.array(*horizon_structs).alias("pasts"),
        )
        .filter(is_active(anchor, active_ms, "latest.event_time"))
        .select("currency_pair", "latest", F.inline("pasts"))
        .select(
            "currency_pair",
            "horizon_ms",
            F.col("latest.rate").alias("current_rate"),
            F.col("past.rate").alias("past_rate"),
            F.col("past.event_time").alias("past_time"),
            percent_change_double(F.col("latest.rate"), F.col("past.rate")).alias(
                "change_pct"
            ),
        )
    )
