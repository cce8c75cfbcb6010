"""Sessionization: group each pair's ticks into sessions separated by an inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickboard.functions import clock
from tickboard.operators.ticks import filter_usable
from tickboard.settings import ACTIVE_MS

SESSION_SCHEMA = (
    "currency_pair string, start_time bigint, end_time bigint, n_ticks bigint"
)


def build_session_fragments(ticks: DataFrame, gap_ms: int = ACTIVE_MS) -> DataFrame:
    """Pre-aggregate usable ticks into one session fragment per pair and ``gap_ms`` time bucket.

    A pair's ticks in the same bucket always belong to the same session.
    """
    return (
        filter_usable(ticks)
        .groupBy(clock.floor_to("event_time", gap_ms).alias("step"), "currency_pair")
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            F.count("*").alias("n_ticks"),
        )
        .drop("step")
    )


def merge_sessions(intervals: DataFrame, gap_ms: int = ACTIVE_MS) -> DataFrame:
    """Merge fragments and sessions that overlap or are at most ``gap_ms`` apart.

    A pair has at most one interval of either kind per ``gap_ms``, regardless of its tick count.
    """
    pair_window = Window.partitionBy("currency_pair").orderBy("start_time")
    max_previous_end = F.max("end_time").over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.coalesce(
        clock.elapsed_ms(max_previous_end, "start_time") <= gap_ms, F.lit(False)
    )
    return (
        intervals.withColumn("opens", F.when(~is_same_session, F.col("start_time")))
        .withColumn("start_time", F.max("opens").over(pair_window))
        .groupBy("currency_pair", "start_time")
        .agg(F.max("end_time").alias("end_time"), F.sum("n_ticks").alias("n_ticks"))
    )
