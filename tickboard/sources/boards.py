"""Board tables stored in files or in a database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickboard.errors import ConstraintViolation
from tickboard.operators import board
from tickboard.schemas import BOARD, conform_to_schema
from tickboard.session import reliable_checkpoint
from tickboard.sources.log import SegmentLog
from tickboard.sources.table import Table

_REJECTED_SCHEMA = (
    "ccy_couple string, rule_name string, rate decimal(16,5), change string"
)


class Board:
    """A board table written by this job. The first refresh creates it if it does not exist.

    Args:
        strict: Fail the refresh if any row violates a constraint, instead of quarantining the row.
    """

    def __init__(self, spark: SparkSession, path: str, strict: bool = False):
        self.path, self._strict = path, strict
        self._rows = Table(spark, path, BOARD)
        self._refused = SegmentLog(spark, f"{path}/refused", _REJECTED_SCHEMA)

    @property
    def exists(self) -> bool:
        """Whether the board has been created."""
        return self._rows.exists

    def read(self) -> DataFrame:
        """Read the board as of the last committed refresh."""
        return self._rows.read()

    def refused(self) -> DataFrame:
        """Return all distinct rejected report rows, each with the ``rule_name`` it violated."""
        return self._refused.read().distinct()

    def seed(self, df: DataFrame) -> Board:
        """Initialize the board from ``df``. Does nothing if the board already exists."""
        if not self.exists:
            self._rows.replace(df)
        return self

    def deliver(self, report_df: DataFrame) -> None:
        """Upsert a report into the board. The upsert is atomic and idempotent."""
        report_df = reliable_checkpoint(report_df)
        violations_df = board.find_violations(report_df)
        violation = violations_df.first()
        if violation and self._strict:
            raise ConstraintViolation(
                f"{violation.ccy_couple!r} breaks rule {violation.rule_name}"
            )
        if (
            violation
            and not (new_violations_df := self._unrecorded(violations_df)).isEmpty()
        ):
            self._refused.extend(new_violations_df)
        self._rows.replace(board.upsert(self.read(), report_df))

    def _unrecorded(self, violations_df: DataFrame) -> DataFrame:
        return conform_to_schema(violations_df, self._refused.schema).subtract(
            self._refused.read()
        )


def read_board(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a :class:`Board`, or plain Parquet files with its schema."""
    table = Table(spark, path, BOARD)
    return table.read() if table.exists else spark.read.schema(BOARD).parquet(path)


def read_database_board(
    spark: SparkSession, url: str, table: str, **options: str
) -> DataFrame:
    """Read a board from a database table. ``options`` are passed to Spark's JDBC source."""
    return conform_to_schema(spark.read.jdbc(url, table, properties=options), BOARD)
