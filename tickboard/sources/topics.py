"""Message topics backed by Kafka, or by a folder when no broker is available.

Both accept messages with ``key`` and ``payload`` columns and return records with ``msg_offset``,
``sent_at`` and ``payload`` columns. Per-key ordering is preserved across publish calls.
"""

from __future__ import annotations

from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.schemas import TOPIC_RECORD
from tickboard.settings import TOPIC_NAME
from tickboard.sources.files import HadoopPath
from tickboard.sources.log import SegmentLog

# Offsets only order records within a partition. Ordering across partitions requires timestamps.
ORDER_BY_OFFSET = ("msg_offset",)
ORDER_BY_TIME = ("sent_at", "msg_offset")


class Topic(Protocol):
    """Transport interface for publishers and consumers.

    Attributes:
        order: Columns that sort records from oldest to newest across keys.
    """

    order: tuple[str, ...]

    def publish(self, messages: DataFrame) -> None:
        """Append messages to the end of the topic."""

    def subscribe(self, state_folder: str, from_newest: bool = False) -> DataFrame:
        """Stream the topic from the beginning, or only new records if ``from_newest`` is set.

        A consumer restarted with the same ``state_folder`` resumes where it stopped.
        """


class FolderTopic:
    """A single-publisher topic stored as Parquet files, with one segment per publish call."""

    order = ORDER_BY_OFFSET

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._log = SegmentLog(spark, path, TOPIC_RECORD)

    def publish(self, messages: DataFrame) -> None:
        """Append messages. Offsets are assigned per task, so they increase but may have gaps."""
        latest_offset = self.newest_offset()
        offset = F.monotonically_increasing_id() + (
            0 if latest_offset is None else latest_offset + 1
        )
        self.mirror(
            messages.withColumns(
                {"msg_offset": offset, "sent_at": F.current_timestamp()}
            )
        )

    def mirror(self, records: DataFrame) -> None:
        """Append the next records from a replica of the log, preserving offsets and timestamps."""
        self._log.extend(records)

    def subscribe(self, state_folder: str, from_newest: bool = False) -> DataFrame:
        """See :meth:`Topic.subscribe`. The starting offset is persisted on the first call."""
        offset_file = HadoopPath(self._spark, state_folder) / "subscribed_after"
        if not offset_file.exists():
            latest_offset = self.newest_offset() if from_newest else None
            offset_file.write_text("" if latest_offset is None else str(latest_offset))
        start_after = offset_file.read_text()
        records = self._log.stream()
        return (
            records.filter(F.col("msg_offset") > int(start_after))
            if start_after
            else records
        )

    def read(self) -> DataFrame:
        """Return all records, each with the 1-based ``segment`` it was published in."""
        return self._log.read_numbered()

    def newest_offset(self) -> int | None:
        """Return the latest offset, or ``None`` if the log is empty."""
        for segment in range(self._log.last_segment(), 0, -1):
            latest_offset = self._log.read(segment).agg(F.max("msg_offset")).first()[0]
            if latest_offset is not None:
                return latest_offset
        return None


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Args:
        partitions: Upper bound on the topic's partition count over its lifetime. Partition offsets
            are interleaved into one ``msg_offset``, which equals the Kafka offset when this is 1.
        options: Additional connector options, such as ``kafka.security.protocol``.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str = TOPIC_NAME,
        partitions: int = 1,
        options: dict[str, str] | None = None,
    ):
        self._spark = spark
        self._name = name
        self._partitions = partitions
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }
        self.order = ORDER_BY_OFFSET if partitions == 1 else ORDER_BY_TIME

    def publish(self, messages: DataFrame) -> None:
        """Publish keyed messages, so that messages with the same key go to the same partition."""
        records = messages.select("key", F.col("payload").alias("value"))
        records.write.format("kafka").options(**self._options, topic=self._name).save()

    def subscribe(self, state_folder: str, from_newest: bool = False) -> DataFrame:
        """See :meth:`Topic.subscribe`. Spark tracks offsets in the consumer's checkpoint."""
        starting_offsets = "latest" if from_newest else "earliest"
        reader = self._spark.readStream.format("kafka").options(**self._options)
        return self.as_records(
            reader.load(subscribe=self._name, startingOffsets=starting_offsets)
        )

    def as_records(self, kafka_rows: DataFrame) -> DataFrame:
        """Convert rows from the Kafka connector's schema to topic records."""
        partition = F.col("partition")
        validated_partition = F.when(partition < self._partitions, partition).otherwise(
            F.raise_error(
                f"topic {self._name} has more than {self._partitions} partitions"
            )
        )
        return kafka_rows.select(
            (F.col("offset") * self._partitions + validated_partition).alias(
                "msg_offset"
            ),
            F.col("timestamp").alias("sent_at"),
            F.col("value").alias("payload"),
        )


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open a topic from a ``kafka://host:port,.../name?option=value&...`` URL or a folder path."""
    url = urlsplit(location)
    if url.scheme != "kafka":
        return FolderTopic(spark, location)
    options = dict(parse_qsl(url.query))
    partitions = int(options.pop("partitions", 1))
    name = url.path.strip("/") or TOPIC_NAME
    return KafkaTopic(spark, url.netloc, name, partitions, options)
