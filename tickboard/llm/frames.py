"""DataFrame helpers shared by all corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.llm.arrays import MAX_CHUNK_BYTES, byte_lengths, parts
from tickboard.session import scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SMALL_BYTES_PER_CORE = 16 * 1024 * 1024


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD in a text column."""
    return F.coalesce(F.make_valid_utf8(col_name), F.lit("")).alias(col_name)


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long from any integer type."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_struct() -> Column:
    """Nest all columns in a ``document`` struct to avoid column name collisions."""
    return F.struct("*").alias("document")


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if present."""
    updated = documents.withColumn("text", text)
    if "n_chars" not in updated.columns:
        return updated
    return updated.withColumn(
        "n_chars", F.length("text").cast(updated.schema["n_chars"].dataType)
    )


def make_batch_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = MAX_CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``func`` on about ``chunk_bytes`` of whole values at a time."""

    def apply_in_chunks(values: pa.Array) -> pa.Array:
        chunks = list(parts(byte_lengths(values), chunk_bytes)) or [slice(0, 0)]
        return pa.concat_arrays([func(values[chunk]) for chunk in chunks])

    return F.arrow_udf(apply_in_chunks, return_type)


def broadcast_to_workers(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model or vocabulary. Each Python worker reuses its copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it reads a few small files; otherwise return it as is."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    needs_repartition = (
        size_bytes < cores * _SMALL_BYTES_PER_CORE and 0 < len(df.inputFiles()) < cores
    )
    return df.repartition(cores) if needs_repartition else df


def materialize(
    df: DataFrame, label: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Compute ``rows`` once, into a Parquet table under ``spark.checkpoint.dir``.

    The table outlives any executor. Unlike a checkpoint it is compressed and read by column, and
    the shuffle files that led to it are given back at once.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, label)
    with _enable_shuffle_cleanup(spark):
        df.write.options(**{"compression": "zstd", **(options or {})}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class _PickleByValue:
    """Unpickles as the wrapped value, even where this package is not installed."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return cloudpickle.loads, (self._pickled,)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
