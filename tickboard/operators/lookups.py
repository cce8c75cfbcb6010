"""Point-in-time rate lookups for conversion requests and published messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickboard.functions import clock
from tickboard.operators.joins import asof_join, lookup_join
from tickboard.operators.ticks import get_latest_per_pair, filter_usable
from tickboard.session import reliable_checkpoint
from tickboard.settings import ACTIVE_MS


def convert_amounts(
    lookups: DataFrame, ticks: DataFrame, tolerance_ms: int = ACTIVE_MS
) -> DataFrame:
    """Convert each request's amount at the rate as of its lookup time, deduplicating retries."""
    requests = reliable_checkpoint(lookups.distinct())
    priced = asof_join(requests, ticks, "lookup_id", "lookup_time", tolerance_ms)
    return priced.select(
        "lookup_id",
        "event_id",
        "rate",
        F.col("distance_ms").alias("age_ms"),
        (F.col("amount") * F.col("rate")).cast("decimal(26,2)").alias("converted"),
    )


def next_quotes(
    lookups: DataFrame, ticks: DataFrame, tolerance_ms: int = ACTIVE_MS
) -> DataFrame:
    """Match each request to the first quote at or after it, with the delay in ``wait_ms``."""
    requests = reliable_checkpoint(
        lookups.select("lookup_id", "lookup_time", "currency_pair").distinct()
    )
    priced = asof_join(
        requests, ticks, "lookup_id", "lookup_time", tolerance_ms, forward=True
    )
    return priced.withColumnRenamed("distance_ms", "wait_ms")


def audit_published(
    messages: DataFrame, ticks: DataFrame, active_ms: int = ACTIVE_MS
) -> DataFrame:
    """Join each valid message to the latest stored quote as of the time it was sent."""
    published = messages.select(
        "msg_offset",
        F.col("ccy_couple").alias("currency_pair"),
        F.col("rate").alias("published_rate"),
        F.unix_millis("sent_at").alias("sent_time"),
    )
    candidates = reliable_checkpoint(_prune_asof_candidates(ticks, published))
    return asof_join(published, candidates, "msg_offset", "sent_time").select(
        "msg_offset",
        F.col("currency_pair").alias("ccy_couple"),
        "published_rate",
        "event_id",
        F.col("rate").alias("tick_rate"),
        F.col("distance_ms").alias("age_ms"),
        F.coalesce(F.col("distance_ms") > active_ms, F.lit(True)).alias("is_stale"),
    )


def _prune_asof_candidates(ticks: DataFrame, published: DataFrame) -> DataFrame:
    """Prune ticks before the shuffle without dropping any message's as-of match.

    In a minute with no message for its pair, only the latest tick can match. In any other minute,
    only the latest tick of each millisecond can.
    """

    def with_minute(df: DataFrame, time_column: str) -> DataFrame:
        return df.withColumn("minute", clock.floor_to(time_column, clock.MINUTE_MS))

    join_keys = ["currency_pair", "minute"]
    message_minutes = with_minute(published, "sent_time").select(
        *join_keys, F.lit(True).alias("has_message")
    )
    quotes = with_minute(filter_usable(ticks), "event_time")
    flagged = lookup_join(
        quotes, reliable_checkpoint(message_minutes.distinct()), join_keys
    )
    time_bucket = F.when(F.col("has_message"), F.col("event_time")).otherwise(
        F.col("minute")
    )
    return get_latest_per_pair(flagged, step=time_bucket).drop("step")
