"""Alerts for when a pair's change since the close crosses a threshold in either direction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.operators import gate, messages
from tickboard.session import reliable_checkpoint
from tickboard.sources.log import SegmentLog
from tickboard.sources.table import Table
from tickboard.streaming.message_history import MessageBatch, MessageHistory
from tickboard.streaming.runner import StreamJob

_ALERT_SCHEMA = (
    "msg_offset bigint, ccy_couple string, change string, band string, previous_band string,"
    " is_withdrawn boolean"
)
_BAND_SCHEMA = "ccy_couple string, msg_offset bigint, band string"


class MoveAlerts(StreamJob):
    """Appends each band change in a stream of topic records to ``<folder>/alerts`` exactly once.

    A late message can invalidate an earlier alert. Consumers may already have acted on it, so it
    is not deleted: a retraction flagged ``is_withdrawn`` is appended along with any replacement.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limit_percent: float = gate.ALERT_PERCENT,
    ):
        super().__init__(spark, folder)
        self._limit_percent = limit_percent
        self._history = MessageHistory(spark, folder)
        self._alerts = SegmentLog(spark, f"{folder}/alerts", _ALERT_SCHEMA)
        self._bands = Table(spark, f"{folder}/bands", _BAND_SCHEMA)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Write the batch's alerts, then update each pair's band from its latest alert."""
        with self._history.taking(
            messages.filter_valid_messages(messages.decode(batch)), batch_id
        ) as message_batch:
            if not self._bands.has_batch(batch_id):
                self._fold(message_batch, batch_id)

    def read(self) -> DataFrame:
        """Return all alerts that are not currently withdrawn."""
        entries = self._alerts.read()
        net_count = F.sum(F.when(F.col("is_withdrawn"), -1).otherwise(1)).alias(
            "balance"
        )
        alerts = entries.groupBy(*entries.drop("is_withdrawn").columns).agg(net_count)
        return alerts.filter("balance > 0").drop("balance")

    def _fold(self, message_batch: MessageBatch, batch_id: int) -> None:
        bands = message_batch.still_valid(self._bands.read())
        alerts = reliable_checkpoint(
            gate.find_band_alerts(message_batch.messages, bands, self._limit_percent)
        )
        entries = _with_withdrawn_flag(alerts, False)
        if message_batch.reopened is not None:
            existing_alerts = (
                self.read()
                .join(message_batch.reopened, "ccy_couple")
                .select(*alerts.columns)
            )
            new_alerts = alerts.subtract(existing_alerts)
            withdrawn_alerts = existing_alerts.subtract(alerts)
            entries = _with_withdrawn_flag(new_alerts, False).union(
                _with_withdrawn_flag(withdrawn_alerts, True)
            )
        self._alerts.append(entries, batch_id)

        bands_by_pair = bands.union(alerts.select(*bands.columns)).groupBy("ccy_couple")
        latest_bands = bands_by_pair.agg(
            F.max(F.struct("msg_offset", "band")).alias("last")
        )
        self._bands.replace(
            latest_bands.select("ccy_couple", "last.*"), batch_id=batch_id
        )


def _with_withdrawn_flag(alerts: DataFrame, is_withdrawn: bool) -> DataFrame:
    return alerts.withColumn("is_withdrawn", F.lit(is_withdrawn))
