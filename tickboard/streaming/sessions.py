"""Sessionization of ticks to track when each pair is active or stale."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.operators.sessions import (
    SESSION_SCHEMA,
    build_session_fragments,
    merge_sessions,
)
from tickboard.operators.ticks import is_active
from tickboard.settings import ACTIVE_MS
from tickboard.sources.spans import TimeRanges
from tickboard.sources.table import Table
from tickboard.streaming.runner import StreamJob


class ActiveSessions(StreamJob):
    """Sessionizes a tick stream. A late tick can extend a session or merge two sessions."""

    def __init__(self, spark: SparkSession, folder: str, gap_ms: int = ACTIVE_MS):
        super().__init__(spark, folder)
        self._gap_ms = gap_ms
        self._sessions = Table(
            spark, f"{folder}/sessions", SESSION_SCHEMA, time_column="end_time"
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the batch with existing sessions within the session gap, skipping committed batches."""
        table, gap_ms = self._sessions, self._gap_ms
        if table.has_batch(batch_id):
            return
        batch_ranges = TimeRanges.of(batch, "event_time")
        search_ranges = batch_ranges.widened(gap_ms, gap_ms)
        # Sessions are partitioned by end time, which can be arbitrarily later than a tick they contain.
        candidates = table.read(search_ranges.widened(after_ms=math.inf))
        merge_ranges = table.touched_by(
            candidates.filter(search_ranges.may_hold("start_time", "end_time")),
            "end_time",
        )
        sessions = merge_sessions(
            table.read(merge_ranges).unionByName(
                build_session_fragments(batch, gap_ms)
            ),
            gap_ms,
        )

        event_times = [
            table.notes.get("anchor_time"),
            *(end for _, end in batch_ranges.ranges),
        ]
        max_event_time = max(
            (time for time in event_times if time is not None), default=None
        )
        table.replace(
            sessions, merge_ranges, batch_id=batch_id, anchor_time=max_event_time
        )

    def read(self) -> DataFrame:
        """Return the sessions, with ``is_stale`` evaluated at the latest event time across all pairs."""
        max_event_time = F.lit(self._sessions.notes.get("anchor_time")).cast("long")
        is_stale = ~is_active(max_event_time, self._gap_ms, "end_time")
        return self._sessions.read().withColumn("is_stale", is_stale)
