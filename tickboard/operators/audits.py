"""Data quality checks for missing, late, duplicate and conflicting feed data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickboard.functions import clock
from tickboard.functions.rates import has_price, has_time_and_pair, quote_struct
from tickboard.operators.series import Series, max_before
from tickboard.operators.ticks import (
    anchor_time,
    series_by_pair,
    is_active,
    filter_usable,
)
from tickboard.settings import ACTIVE_MS, NEW_YORK, Market, ReportSpec


def audit_report_coverage(
    ticks: DataFrame, board: DataFrame, spec: ReportSpec = ReportSpec()
) -> DataFrame:
    """Explain why each known pair is included in or excluded from the report.

    The current and baseline windows are each classified as ``priced``, ``unpriced`` (only zero or
    null rates) or ``silent`` (no ticks).
    """
    windows = {
        "current": is_active(anchor_time(ticks), spec.active_ms),
        "baseline": F.col("event_time").between(*spec.close_window),
    }
    is_priced = F.coalesce(has_price(), F.lit(False))
    coverage = (
        ticks.filter(F.col("currency_pair").isNotNull())
        .groupBy(F.col("currency_pair").alias("ccy_couple"))
        .agg(
            *[
                F.max(F.when(in_window, is_priced)).alias(name)
                for name, in_window in windows.items()
            ],
            F.max(F.when(is_priced, F.col("event_time"))).alias("last_priced_time"),
        )
    )

    def classify_window(name: str) -> Column:
        state = F.when(F.col(name), "priced").when(~F.col(name), "unpriced")
        return state.otherwise("silent").alias(f"{name}_state")

    board_pairs = board.select("ccy_couple", F.lit(True).alias("is_listed"))
    return coverage.join(board_pairs, "ccy_couple", "full").select(
        "ccy_couple",
        *map(classify_window, windows),
        F.coalesce(F.col("current") & F.col("baseline"), F.lit(False)).alias(
            "in_report"
        ),
        F.col("is_listed").isNotNull().alias("on_board"),
        "last_priced_time",
    )


def compute_daily_quality(ticks: DataFrame) -> DataFrame:
    """Count ticks, unusable rates and duplicates and find the longest gap per pair and UTC date."""
    rate = F.col("rate")
    dated_ticks = ticks.withColumns(
        {"event_date": clock.utc_date("event_time"), "priced": has_price()}
    )
    # In this order a duplicate follows its original, and a priced tick the previous priced tick.
    series = Series(
        dated_ticks,
        ["currency_pair", "event_date", "priced"],
        ["event_time", "rate", "event_id"],
    )
    dedup_key = F.struct("event_time", "rate")
    gap = F.when(F.col("priced"), clock.elapsed_ms("previous.event_time", "event_time"))
    return (
        series.with_previous(previous=dedup_key)
        .groupBy("currency_pair", "event_date")
        .agg(
            F.count("*").alias("n_ticks"),
            F.count_if(rate.isNull()).alias("null_rates"),
            F.count_if(rate == 0).alias("zero_rates"),
            F.count_if(rate < 0).alias("negative_rates"),
            F.count_if(dedup_key.eqNullSafe(F.col("previous"))).alias("resent"),
            F.max(gap).alias("longest_gap_ms"),
        )
    )


def find_zero_runs(ticks: DataFrame) -> DataFrame:
    """Find each run of consecutive zero rates, with its fallback rate and recovery time.

    The zeros in a run and the tick that ends it share the same preceding priced tick, which serves
    as the run's grouping key.
    """
    is_zero = ~has_price()
    sort_key = F.struct("event_time", "event_id")
    with_fallback = series_by_pair(
        ticks.filter(has_time_and_pair() & F.col("rate").isNotNull())
    ).aggregate(
        fallback=max_before(F.when(has_price(), quote_struct())),
        last_zero=max_before(F.when(is_zero, sort_key)),
    )
    last_priced = F.struct("fallback.event_time", "fallback.event_id")
    return (
        with_fallback.filter(is_zero | (F.col("last_zero") > last_priced))
        .groupBy(
            "currency_pair",
            "fallback.event_id",
            F.col("fallback.rate").alias("stand_in"),
        )
        .agg(
            F.min(sort_key).alias("first"),
            F.max(F.when(is_zero, F.col("event_time"))).alias("end_time"),
            F.count_if(is_zero).alias("n_ticks"),
            F.max(F.when(has_price(), F.col("event_time"))).alias("recovered_time"),
        )
        .select(
            F.col("first.event_id").alias("first_event_id"),
            "currency_pair",
            F.col("first.event_time").alias("start_time"),
            "end_time",
            "n_ticks",
            F.col("stand_in").alias("fallback_rate"),
            "recovered_time",
        )
    )


def find_late_ticks(ticks: DataFrame, active_ms: int = ACTIVE_MS) -> DataFrame:
    """Find ticks that were already stale on arrival, taking ``event_id`` as the arrival order."""
    timestamped = ticks.filter(F.col("event_time").isNotNull())
    arrivals = Series(
        timestamped.select("event_id", "currency_pair", "event_time"), [], ["event_id"]
    )
    return (
        arrivals.aggregate(anchor_time=max_before(F.col("event_time")))
        .withColumn("late_ms", clock.elapsed_ms("event_time", "anchor_time"))
        .filter(~is_active(F.col("anchor_time"), active_ms))
    )


def find_conflicting_quotes(ticks: DataFrame) -> DataFrame:
    """Find timestamps where a pair has multiple distinct rates, and the tick that wins the tie."""
    return (
        filter_usable(ticks)
        .groupBy("currency_pair", "event_time", "rate")
        .agg(F.count("*").alias("copies"), F.max("event_id").alias("last_id"))
        .groupBy("currency_pair", "event_time")
        .agg(
            F.sum("copies").alias("n_ticks"),
            F.count("*").alias("n_rates"),
            F.min("rate").alias("low_rate"),
            F.max("rate").alias("high_rate"),
            F.max("last_id").alias("winner_id"),
            F.max_by("rate", "last_id").alias("winner_rate"),
        )
        .filter("n_rates > 1")
    )


def feed_outages(
    ticks: DataFrame, limit_ms: int = 5 * clock.MINUTE_MS, market: Market = NEW_YORK
) -> DataFrame:
    """Find feed-wide gaps longer than ``limit_ms``, each with a ``misses_close`` flag.

    Reports cannot reveal outages: without new ticks the anchor time does not advance, so active
    pairs stay active. A gap covering a weekday's close window leaves every pair without a baseline.

    A gap is a jump in the anchor time as ticks arrive in ``event_id`` order, so a late tick neither
    ends nor splits one. Timestamps in the wrong unit are excluded, as they say nothing about feed
    availability.
    """
    timestamped = ticks.filter(clock.is_plausible_timestamp("event_time")).select(
        "event_id", "event_time"
    )
    close = clock.close_time(clock.last_weekday_close("end_time", market), market)
    return (
        Series(timestamped, [], ["event_id"])
        .aggregate(start_time=max_before(F.col("event_time")))
        .select("start_time", F.col("event_time").alias("end_time"))
        .withColumn("silent_ms", clock.elapsed_ms("start_time", "end_time"))
        .filter(F.col("silent_ms") > limit_ms)
        .withColumn("misses_close", F.col("start_time") < close - market.lookback_ms)
    )


def audit_topic_deliveries(records: DataFrame) -> DataFrame:
    """Summarize messages, redeliveries, publisher clock jumps and the longest gap per UTC hour.

    A clock jump is a message with an earlier send time than the previous message in the log.
    """
    deliveries = records.select(
        "msg_offset", F.unix_millis("sent_at").alias("sent_time")
    )
    deduplicated = deliveries.groupBy(*deliveries.columns).agg(
        F.count("*").alias("deliveries")
    )
    gap_ms = clock.elapsed_ms("previous_time", "sent_time")
    return (
        Series(deduplicated, [], ["msg_offset"], source=deliveries)
        .with_previous(previous_time="sent_time")
        .groupBy(clock.floor_to("sent_time", clock.HOUR_MS).alias("hour_start"))
        .agg(
            F.count("*").alias("n_messages"),
            F.sum(F.col("deliveries") - 1).alias("n_redeliveries"),
            F.count_if(gap_ms < 0).alias("n_clock_jumps"),
            F.max(gap_ms).alias("longest_wait_ms"),
        )
    )
