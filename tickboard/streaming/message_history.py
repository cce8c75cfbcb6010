"""Message history for processing each pair's messages in offset order, regardless of arrival order."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.operators.joins import lookup_join
from tickboard.operators.messages import VALID_SCHEMA
from tickboard.session import reliable_checkpoint
from tickboard.sources.log import SegmentLog
from tickboard.sources.table import Table


class MessageBatch(NamedTuple):
    """Messages to process, and any pairs whose full history is included for replay."""

    messages: DataFrame
    reopened: DataFrame | None = None

    def still_valid(self, state: DataFrame) -> DataFrame:
        """Return the consumer's ``state``, excluding pairs that are being replayed."""
        if self.reopened is None:
            return state
        return state.join(self.reopened, "ccy_couple", "left_anti")


class MessageHistory:
    """Stores the valid messages from every batch and tracks the highest offset per pair.

    In-order batches never read the history. A pair is replayed from its first message only when
    an unseen offset arrives below that pair's highest offset.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._log = SegmentLog(spark, f"{folder}/messages", VALID_SCHEMA)
        self._highest = Table(
            spark, f"{folder}/offsets", "ccy_couple string, highest bigint"
        )

    @contextmanager
    def taking(
        self, valid_messages: DataFrame, batch_id: int
    ) -> Iterator[MessageBatch]:
        """Store a batch and yield the messages to process. Offsets are committed on successful exit."""
        self._log.append(valid_messages, batch_id)
        batch = self._log.read(batch_id)
        yield (
            self._arrival(batch, batch_id)
            if self._highest.exists
            else MessageBatch(batch)
        )
        offsets = self._highest.read().union(batch.select("ccy_couple", "msg_offset"))
        self._highest.replace(
            offsets.groupBy("ccy_couple").agg(F.max("highest").alias("highest"))
        )

    def _arrival(self, batch: DataFrame, batch_id: int) -> MessageBatch:
        offset = F.col("msg_offset")
        with_highest_offset = lookup_join(batch, self._highest.read(), ["ccy_couple"])
        is_out_of_order = F.coalesce(offset <= F.col("highest"), F.lit(False))
        min_offset, max_offset = (
            with_highest_offset.filter(is_out_of_order)
            .agg(F.min(offset), F.max(offset))
            .first()
        )
        if min_offset is None:
            return MessageBatch(batch)
        history = (
            self._log.read_numbered()
            .filter(F.col("segment") < batch_id)
            .drop("segment")
        )
        unseen = reliable_checkpoint(
            with_highest_offset.join(
                history.filter(offset.between(min_offset, max_offset)),
                "msg_offset",
                "left_anti",
            )
        )
        late_messages = unseen.filter(is_out_of_order)
        new_messages = unseen.select(*batch.columns)
        if late_messages.isEmpty():
            return MessageBatch(new_messages)
        replay_pairs = late_messages.select("ccy_couple").distinct()
        replay_messages = history.join(
            replay_pairs, "ccy_couple", "left_semi"
        ).distinct()
        return MessageBatch(
            reliable_checkpoint(new_messages.unionByName(replay_messages)), replay_pairs
        )
