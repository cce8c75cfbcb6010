"""Plans that run streaming jobs until the whole dataset has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickboard.session import scratch_folder
from tickboard.sources.dataset import stream_table
from tickboard.streaming.alerts import MoveAlerts
from tickboard.streaming.clean_quotes import CleanQuotes
from tickboard.streaming.minute_bars import MinuteBars
from tickboard.streaming.next_quotes import NextQuotesJob, union_requests_and_ticks
from tickboard.streaming.rolling_board import RollingBoard
from tickboard.streaming.sessions import ActiveSessions
from tickboard.streaming.topic_health import TopicHealth


def stream_rolling_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a board across days, using each pair's latest close as its baseline."""
    job = RollingBoard(spark, scratch_folder(spark, "rolling-board"))
    return job.drain(stream_table(spark, data_dir, "ticks"))


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute bars, updating them when late ticks arrive."""
    job = MinuteBars(spark, scratch_folder(spark, "minute-bars"))
    return job.drain(stream_table(spark, data_dir, "ticks"))


def stream_quote_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop unusable ticks and deduplicate quotes."""
    job = CleanQuotes(spark, scratch_folder(spark, "clean-quotes"))
    return job.drain(stream_table(spark, data_dir, "ticks"))


def stream_active_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each pair's ticks into periods of continuous activity."""
    job = ActiveSessions(spark, scratch_folder(spark, "sessions"))
    return job.drain(stream_table(spark, data_dir, "ticks"))


def stream_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a pair's change since the close enters or leaves the 0.5% band."""
    job = MoveAlerts(spark, scratch_folder(spark, "alerts"))
    return job.drain(stream_table(spark, data_dir, "rate_messages"))


def stream_lookup_next_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each request at the first quote within the following 30 seconds."""
    lookups = stream_table(spark, data_dir, "rate_lookups")
    job = NextQuotesJob(spark, scratch_folder(spark, "next-quotes"))
    return job.drain(
        union_requests_and_ticks(lookups, stream_table(spark, data_dir, "ticks"))
    )


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize topic traffic, rejected messages and pairs over five-minute sliding windows."""
    job = TopicHealth(spark, scratch_folder(spark, "topic-health"))
    return job.drain(stream_table(spark, data_dir, "rate_messages"))
