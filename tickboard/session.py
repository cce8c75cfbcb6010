"""Spark session setup, shared scratch storage and checkpointing helpers."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Streaming jobs checkpoint intermediate results in every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Micro-batches are small and similar: spread them over all cores and reuse generated code.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_FILE_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": 16 * 1024 * 1024,
    # Keep the open cost low so that a smaller split can still pack many small files.
    "spark.sql.files.openCostInBytes": 1024 * 1024,
}


def build_session(
    app_name: str = "tickboard", master: str | None = None, conf: dict | None = None
) -> SparkSession:
    """Get or create a session with project defaults. Size it via ``spark-submit`` or ``conf``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the file split size so that each task can sort its split in memory.

    Ticks are over ten times larger in memory than in Parquet, so a split of Spark's default size
    would spill. Settings already below the cap are left unchanged.
    """
    original_conf = {key: spark.conf.get(key) for key in _FILE_SPLIT_CONF}
    try:
        for key, max_bytes in _FILE_SPLIT_CONF.items():
            spark.conf.set(key, min(_parse_byte_size(original_conf[key]), max_bytes))
        yield
    finally:
        for key, size in original_conf.items():
            spark.conf.set(key, size)


def _parse_byte_size(size: str) -> int:
    number, unit = re.search(r"(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def get_checkpoint_root(spark: SparkSession) -> str:
    """This application's part of the shared folder named by ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tickboard-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in shared storage."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)
