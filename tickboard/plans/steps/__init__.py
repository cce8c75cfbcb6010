"""Plans that expose each pipeline step from ticks to the live view, for debugging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.functions import clock, rates
from tickboard.operators import board, gate, messages, report, ticks
from tickboard.schemas import RATE_MESSAGE, TOPIC_RECORD
from tickboard.session import reliable_checkpoint, scratch_folder
from tickboard.settings import HOURLY
from tickboard.sources import exports
from tickboard.sources.boards import Board, read_board
from tickboard.sources.dataset import read_table, stream_table
from tickboard.sources.log import SegmentLog
from tickboard.sources.topics import FolderTopic
from tickboard.streaming.publisher import BoardPublisher
from tickboard.streaming.refresh import start_refresh
from tickboard.streaming.runner import start_stream


def _build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.rate_change_report(read_table(spark, data_dir, "ticks"))


def _copy_minute_board(spark: SparkSession, data_dir: str) -> Board:
    board_copy = Board(spark, scratch_folder(spark, "board"))
    return board_copy.seed(read_table(spark, data_dir, "minute_board"))


def max_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anchor time: the maximum event time, which reports use as the current time."""
    return ticks.get_anchor_time(read_table(spark, data_dir, "ticks"))


def epoch_ms_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each tick's event time from epoch milliseconds to a timestamp."""
    event_ts = clock.to_instant("event_time").alias("event_ts")
    return read_table(spark, data_dir, "ticks").select("event_id", event_ts)


def nonzero_rate_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks whose rate is neither null nor zero."""
    return ticks.priced(read_table(spark, data_dir, "ticks"))


def active_window_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks in the 30-second window ending at the anchor time."""
    return ticks.filter_active_window(read_table(spark, data_dir, "ticks"))


def close_window_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks in the 30-second window ending at the close."""
    return ticks.close_window(read_table(spark, data_dir, "ticks"))


def close_rate_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's rate as of the close."""
    return report.get_baseline_rates(read_table(spark, data_dir, "ticks"))


def current_baseline_join(
    spark: SparkSession, data_dir: str, how: str = "inner"
) -> DataFrame:
    """Join each pair's current rate to its closing rate."""
    current_rates = report.current_rates(read_table(spark, data_dir, "ticks"))
    return report.with_baselines(current_rates, close_rate_asof(spark, data_dir), how)


def round_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each tick's rate to the report's display precision."""
    rounded_rate = rates.round_rate("rate").alias("rate")
    return read_table(spark, data_dir, "ticks").select("event_id", rounded_rate)


def percent_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each active pair's percentage change since the close, or null if it has no close."""
    change = rates.percent_change(F.col("current_rate"), F.col("yesterday_rate"))
    joined_rates = current_baseline_join(spark, data_dir, "left")
    return joined_rates.select("currency_pair", change.alias("change_pct"))


def percent_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each active pair's percentage change, or return null if it has no closing rate."""
    label = rates.format_percent(F.col("change_pct")).alias("change")
    return percent_change(spark, data_dir).select("currency_pair", label)


def change_or_na(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each active pair's percentage change, or return N/A if it has no closing rate."""
    return percent_label(spark, data_dir).withColumn(
        "change", rates.change_or_na(F.col("change"))
    )


def report_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the joined rates onto the report schema."""
    return report.to_report(current_baseline_join(spark, data_dir))


def header_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the report and its header as lines of text."""
    return exports.format_report_lines(_build_report(spark, data_dir))


def csv_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report to CSV and read it back."""
    target = exports.CsvReport(spark, scratch_folder(spark, "report"), HOURLY)
    target.deliver(_build_report(spark, data_dir))
    return target.read()


def periodic_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming refresh and return its final report, which must match the batch report."""
    work_dir = scratch_folder(spark, "refresh")
    target = exports.CsvReport(spark, work_dir, HOURLY)
    tick_stream = stream_table(spark, data_dir, "ticks")
    start_refresh(
        tick_stream, target, f"{work_dir}/state", every=None
    ).awaitTermination()
    return target.read()


def board_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the report into the per-minute board without writing the result."""
    return board.upsert(
        read_table(spark, data_dir, "minute_board"), _build_report(spark, data_dir)
    )


def board_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the per-minute board and return the snapshot visible to other readers."""
    board_copy = _copy_minute_board(spark, data_dir)
    board_copy.deliver(_build_report(spark, data_dir))
    return read_board(spark, board_copy.path)


def decimals_to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast tick rates from decimal to double, the type used in messages."""
    return messages.decimals_to_doubles(read_table(spark, data_dir, "ticks"))


def json_encode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each refreshed board row as a message and return its key and decoded fields."""
    encoded = messages.encode(board_upsert(spark, data_dir), key="ccy_couple")
    return messages.decode_trusted(encoded, RATE_MESSAGE).drop("payload")


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report directly to a topic, then read back and decode the messages."""
    topic = FolderTopic(spark, scratch_folder(spark, "topic"))
    topic.publish(messages.encode(_build_report(spark, data_dir), key="ccy_couple"))
    return messages.decode_trusted(topic.read(), RATE_MESSAGE).select(
        *RATE_MESSAGE.names
    )


def snapshot_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll the per-minute board before and after a refresh and return the published messages."""
    board_copy = _copy_minute_board(spark, data_dir)
    topic = FolderTopic(spark, scratch_folder(spark, "topic"))
    publisher = BoardPublisher(spark, board_copy.read, topic)
    publisher.poll()
    board_copy.deliver(_build_report(spark, data_dir))
    publisher.poll()
    return messages.decode_trusted(topic.read(), RATE_MESSAGE).select(
        F.col("segment").alias("poll_no"), *RATE_MESSAGE.names
    )


def topic_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the whole topic and count deliveries by offset and payload size."""
    work_dir = scratch_folder(spark, "subscription")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    topic.mirror(read_table(spark, data_dir, "rate_messages"))
    sink = SegmentLog(spark, f"{work_dir}/received", TOPIC_RECORD)
    subscription = topic.subscribe(work_dir)
    start_stream(
        subscription, sink.append, f"{work_dir}/checkpoint", None
    ).awaitTermination()
    payload_bytes = (
        F.zeroifnull(F.octet_length("payload")).cast("long").alias("payload_bytes")
    )
    return (
        sink.read()
        .groupBy("msg_offset", payload_bytes)
        .agg(F.count("*").alias("deliveries"))
    )


def change_gated_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole topic in batch and return the consumer's final state."""
    valid_messages = messages.decode_valid(read_table(spark, data_dir, "rate_messages"))
    return gate.apply_messages_to_view(valid_messages).drop("sent_at")


def board_update_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replayed view with each row's display position."""
    return gate.with_view_position(
        reliable_checkpoint(change_gated_state(spark, data_dir))
    )


def board_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the replayed view to JSON and read it back."""
    path = f"{scratch_folder(spark, 'export')}/live_view.json"
    exports.export_view(change_gated_state(spark, data_dir), path)
    return exports.read_exported_view(spark, path)
