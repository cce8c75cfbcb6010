"""Plans for publishing, consuming and auditing topic messages."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.jobs.applications import LiveBoard, Workspace
from tickboard.jobs.derived_tables import write_decoded_topic
from tickboard.operators import gate, lookups, messages
from tickboard.schemas import RATE_MESSAGE, TICK_MESSAGE
from tickboard.session import scratch_folder
from tickboard.sources.dataset import read_table, stream_table
from tickboard.sources.topics import FolderTopic
from tickboard.streaming.live_view import LiveView
from tickboard.streaming.publisher import BoardPublisher


def _read_valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_valid(read_table(spark, data_dir, "rate_messages"))


def board_publish_job(
    spark: SparkSession, data_dir: str, num_polls: int = 3
) -> DataFrame:
    """Poll the per-minute board ``num_polls`` times and return the published messages."""
    topic = Workspace(spark, scratch_folder(spark, "publish")).topic()
    publisher = BoardPublisher(
        spark, partial(read_table, spark, data_dir, "minute_board"), topic
    )
    for _ in range(num_polls):
        publisher.poll()
    return messages.decode_trusted(topic.read(), RATE_MESSAGE).select(
        F.col("segment").alias("poll_no"), *RATE_MESSAGE.names, "payload"
    )


def live_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic and return the live view with each row's display position."""
    job = LiveView(spark, scratch_folder(spark, "live-view"))
    return gate.with_view_position(
        job.drain(stream_table(spark, data_dir, "rate_messages"))
    )


def live_board_job(spark: SparkSession, data_dir: str, num_polls: int = 2) -> DataFrame:
    """Run the producer and consumer together on a copy of the existing topic; return the view."""
    workspace = Workspace(spark, scratch_folder(spark, "live-board"))
    backlog = read_table(spark, data_dir, "rate_messages")
    topic = workspace.topic()
    topic.mirror(backlog)
    read_board = partial(read_table, spark, data_dir, "minute_board")
    application = LiveBoard(read_board, topic, workspace.view())
    with application.running(poll_every=None):
        view = application.catch_up(num_polls)
    max_backlog_offset = backlog.agg(F.max("msg_offset")).scalar()
    is_from_board = F.coalesce(F.col("msg_offset") > max_backlog_offset, F.lit(True))
    return view.select(*RATE_MESSAGE.names, is_from_board.alias("from_board"))


def topic_subscribe_latest(
    spark: SparkSession,
    data_dir: str,
    subscribe_at: datetime = datetime(2024, 3, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Return the view of a consumer that starts from the latest offset as of ``subscribe_at``."""
    workspace = Workspace(spark, scratch_folder(spark, "late-consumer"))
    records = read_table(spark, data_dir, "rate_messages")
    offset = F.col("msg_offset")
    latest_offset = (
        records.filter(F.col("sent_at") < subscribe_at).agg(F.max(offset)).first()[0]
    )
    is_backlog = F.lit(False) if latest_offset is None else offset <= latest_offset

    topic = workspace.topic()
    view_job = workspace.view()
    topic.mirror(records.filter(is_backlog))
    subscription = topic.subscribe(view_job.folder, from_newest=True)
    topic.mirror(records.filter(~is_backlog))
    return view_job.drain(subscription).select(
        "ccy_couple", "first_offset", "updates", "rate", "change"
    )


def json_encode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every tick to a topic as JSON, then read back and decode the messages."""
    topic = FolderTopic(spark, scratch_folder(spark, "tick-topic"))
    topic.publish(messages.encode(read_table(spark, data_dir, "ticks"), key="event_id"))
    decoded = messages.decode_trusted(topic.read(), TICK_MESSAGE)
    return decoded.select(*TICK_MESSAGE.names, "payload")


def json_decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all topic messages into typed rows, each with its validation status."""
    records = read_table(spark, data_dir, "rate_messages")
    return write_decoded_topic(records, scratch_folder(spark, "decoded-topic"))


def change_gated_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the messages that changed the live view."""
    return gate.build_accepted_log(_read_valid_messages(spark, data_dir))


def live_view_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each pair's redundant message traffic and the drift of its displayed rate."""
    return gate.compute_view_drift(_read_valid_messages(spark, data_dir))


def published_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each published rate with the latest stored quote as of its publish time."""
    ticks = read_table(spark, data_dir, "ticks")
    return lookups.audit_published(_read_valid_messages(spark, data_dir), ticks)
