"""Read a feed's dataset directory, which has one Parquet file or directory named for each table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickboard import schemas
from tickboard.sources.log import stream_parquet

TABLE_SCHEMAS = {
    "ticks": schemas.TICK,
    "tick_lines": schemas.CSV_LINE,
    "hourly_board": schemas.BOARD,
    "minute_board": schemas.BOARD,
    "rate_messages": schemas.TOPIC_RECORD,
    "rate_lookups": schemas.LOOKUP,
    "tick_reviews": schemas.REVIEW,
}


def get_table_path(dataset_dir: str, name: str) -> str:
    """Return the path of table ``name`` within a dataset."""
    return f"{dataset_dir}/{name}.parquet"


def read_table(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``TABLE_SCHEMAS`` with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return (
        spark.read.schema(schema)
        .parquet(get_table_path(dataset_dir, name))
        .select(*schema.names)
    )


def stream_table(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``TABLE_SCHEMAS`` as a stream."""
    return stream_parquet(spark, get_table_path(dataset_dir, name), TABLE_SCHEMAS[name])
