"""Producer that publishes a board's rows as messages to a topic."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickboard.operators.messages import encode
from tickboard.settings import POLL_INTERVAL
from tickboard.sources.topics import Topic
from tickboard.streaming.runner import start_periodic_action

log = logging.getLogger(__name__)


class BoardPublisher:
    """Publishes a full board snapshot on every poll, so new consumers quickly receive all pairs.

    Args:
        read_board: Callable that returns the current board snapshot.
    """

    def __init__(
        self, spark: SparkSession, read_board: Callable[[], DataFrame], topic: Topic
    ):
        self._spark = spark
        self._read_board = read_board
        self._topic = topic
        self._polling = threading.Lock()
        self._clock: StreamingQuery | None = None

    def poll(self) -> None:
        """Publish the board once."""
        with self._polling:
            self._topic.publish(encode(self._read_board(), key="ccy_couple"))

    def start(self, every: str = POLL_INTERVAL) -> StreamingQuery:
        """Poll until stopped. Failures are only logged, since the next poll sends a full snapshot."""
        self._clock = start_periodic_action(self._spark, self._poll_or_log, every)
        return self._clock

    def _poll_or_log(self) -> None:
        try:
            self.poll()
        except Exception:
            # Stopping the timer query interrupts any in-flight poll; don't log that as a failure.
            if self._clock is None or self._clock.isActive:
                log.exception("poll failed; trying again at the next interval")
