"""A board whose baselines roll forward at each market close without a restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.functions import clock
from tickboard.functions.rates import quote_struct
from tickboard.operators.report import report_columns
from tickboard.operators.ticks import get_latest_per_pair, filter_usable
from tickboard.schemas import QUOTE
from tickboard.session import reliable_checkpoint
from tickboard.settings import NEW_YORK, Market
from tickboard.sources.table import Table
from tickboard.streaming.runner import StreamJob

_SCHEMA = (
    "ccy_couple string, rate decimal(16,5), change string, event_time bigint, close_date date,"
    f" latest {QUOTE}, baseline {QUOTE}"
)


class RollingBoard(StreamJob):
    """Compares each pair's latest rate in a tick stream with its most recent preceding close.

    Each row stores only its latest and baseline ticks. No other past tick can affect future results:
    it is older than the baseline, superseded within its close window, or outside any close window.
    """

    def __init__(self, spark: SparkSession, folder: str, market: Market = NEW_YORK):
        super().__init__(spark, folder)
        self._market = market
        self._board = Table(spark, f"{folder}/board", _SCHEMA)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Recompute and upsert rows for the pairs in the batch. Duplicate ticks have no effect."""
        trading_day = clock.trading_day("event_time", self._market)
        close_date = F.when(
            clock.in_close_window("event_time", self._market), trading_day
        )
        batch_ticks = reliable_checkpoint(
            get_latest_per_pair(filter_usable(batch), close_date=close_date)
        )
        existing_ticks = (
            self._board.read()
            .select(
                F.col("ccy_couple").alias("currency_pair"),
                F.inline(F.array_compact(F.array("latest", "baseline"))),
            )
            .join(batch_ticks, "currency_pair", "left_semi")
            .withColumn("close_date", close_date)
        )
        self._board.upsert(
            self._rows(batch_ticks.unionByName(existing_ticks)), ["ccy_couple"]
        )

    def read(self) -> DataFrame:
        """Return the board, including each rate's event time and baseline close date."""
        return self._board.read().drop("latest", "baseline")

    def _rows(self, candidates: DataFrame) -> DataFrame:
        latest_quotes = candidates.groupBy("currency_pair").agg(
            F.max(quote_struct()).alias("latest")
        )
        has_closed = clock.close_time("close_date", self._market) < F.col(
            "latest.event_time"
        )
        return (
            candidates.join(latest_quotes, "currency_pair")
            .groupBy("currency_pair", "latest")
            .agg(F.max(F.when(has_closed, quote_struct())).alias("baseline"))
            .select(
                *report_columns("latest.rate", "baseline.rate"),
                "latest.event_time",
                clock.trading_day("baseline.event_time", self._market).alias(
                    "close_date"
                ),
                "latest",
                "baseline",
            )
        )
