"""Materialize a corpus as blocks of a few megabytes, for jobs that scan its bytes repeatedly.

A block is one row holding a compressed batch of documents. A block id and an offset into its text
address any byte of the corpus, regardless of document ids. Blocks are similar in size, so joins on
the block id have no hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickboard.llm.arrays import byte_lengths, split_batches_by_text_size
from tickboard.llm.frames import materialize

_BITS_WITHIN_TASK = 20

# The rows are large and already compressed, so flush each row group after only a few rows.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


def materialize_blocks(df: DataFrame, block_bytes: int) -> DataFrame:
    """Pack rows with a ``text`` column into a table of ``block``, ``n_bytes`` and ``rows``."""

    def serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        base_id = TaskContext.get().partitionId() << _BITS_WITHIN_TASK
        for block_id, batch in enumerate(
            split_batches_by_text_size(batches, block_bytes), base_id
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            n_bytes = int(byte_lengths(batch["text"]).sum())
            payload = sink.getvalue().to_pybytes()
            yield pa.record_batch(
                {"block": [block_id], "n_bytes": [n_bytes], "rows": [payload]}
            )

    blocks = df.mapInArrow(serialize_blocks, "block long, n_bytes long, rows binary")
    return materialize(blocks, "text-blocks", _PARQUET_OPTIONS)


def map_blocks(
    blocks: DataFrame,
    func: Callable[[int, pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block's id and deserialized rows."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, payload in zip(batch["block"].to_pylist(), batch["rows"]):
                yield func(block_id, _deserialize_batch(payload))

    return blocks.mapInArrow(process_batches, schema)


def cogroup_blocks(
    blocks: DataFrame,
    metadata: DataFrame,
    func: Callable[[int, pa.RecordBatch, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup on ``block`` and apply ``func`` to each block's id, rows and ``metadata`` rows."""

    def process_block(block: pa.Table, block_metadata: pa.Table) -> pa.Table:
        return func(
            block["number"][0].as_py(),
            _deserialize_batch(block["packed"][0]),
            block_metadata,
        )

    # The metadata is derived from the blocks, so alias the columns to avoid ambiguous references.
    renamed = blocks.select(
        F.col("block").alias("number"), F.col("rows").alias("packed")
    )
    return (
        renamed.groupBy("number")
        .cogroup(metadata.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _deserialize_batch(payload: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_buffer(), options=options).read_next_batch()
