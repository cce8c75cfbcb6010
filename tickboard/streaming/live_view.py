"""Consumer that materializes a topic into one row per pair and exports it as JSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickboard.operators import gate, messages
from tickboard.session import reliable_checkpoint
from tickboard.sources.exports import export_view
from tickboard.sources.log import SegmentLog
from tickboard.sources.table import Table
from tickboard.sources.topics import ORDER_BY_OFFSET
from tickboard.streaming.message_history import MessageHistory
from tickboard.streaming.runner import NO_DELAY_INTERVAL, StreamJob


class LiveView(StreamJob):
    """Maintains a materialized view of topic records and rewrites ``export_path`` after each batch.

    Handles out-of-order and duplicate messages. Invalid records are quarantined and
    do not stop the stream.

    Args:
        sort_columns: Columns to sort the export by. Pass the topic's ``order``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sort_columns: Sequence[str] = ORDER_BY_OFFSET,
    ):
        super().__init__(spark, folder)
        self.export_path = f"{folder}/live_view.json"
        self._order = sort_columns
        self._history = MessageHistory(spark, folder)
        self._view = Table(spark, f"{folder}/view", gate.VIEW_SCHEMA)
        self._quarantine = SegmentLog(
            spark, f"{folder}/quarantine", messages.INVALID_SCHEMA
        )

    def start(
        self, source: DataFrame, every: str | None = NO_DELAY_INTERVAL
    ) -> StreamingQuery:
        """Export the current view so it is available before any message arrives, then start the query."""
        export_view(self.read(), self.export_path, self._order)
        return super().start(source, every)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Apply the batch to the view. The view records the batch ID, so replays are idempotent."""
        decoded = reliable_checkpoint(messages.decode(batch))
        if not messages.invalid(decoded).isEmpty():
            self._quarantine.append(messages.invalid(decoded), batch_id)
        with self._history.taking(
            messages.filter_valid_messages(decoded), batch_id
        ) as message_batch:
            if not self._view.has_batch(batch_id):
                view = gate.apply_messages_to_view(
                    message_batch.messages, message_batch.still_valid(self.read())
                )
                self._view.replace(view, batch_id=batch_id)
        export_view(self.read(), self.export_path, self._order)

    def read(self) -> DataFrame:
        """Return each pair's latest accepted message, ``first_offset`` and ``updates`` count."""
        return self._view.read()

    def quarantined(self) -> DataFrame:
        """Return the distinct records that failed validation."""
        return self._quarantine.read().distinct()
