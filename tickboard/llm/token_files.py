"""Read and write a tokenized corpus as flat token id arrays with Elias-Fano document offsets.

A folder holds shards in ascending ``doc_id`` order. Each shard consists of two files:

* ``NAME.tokens``: the concatenated token ids of its documents, little-endian, in 16 bits if the
  vocabulary allows and otherwise in 32. It has no header, so a trainer can memory-map it.
* ``NAME.index``: a header followed by two Elias-Fano sequences, the document offsets and the
  document ids. This takes about two bytes per document, compared with sixteen uncompressed.

The Parquet manifest ``shards`` lists the shards and their start offsets in the corpus. It is
written last, so a folder without it is incomplete.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickboard.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    parts,
    split_batches_by_text_size,
)
from tickboard.llm.elias_fano import EliasFano
from tickboard.llm.frames import doc_id, broadcast_to_workers, sanitize_text
from tickboard.llm.task_files import (
    create_output_folder,
    open_stream,
    publishing,
    read_range,
)
from tickboard.llm.tokenization import DocumentEncoder
from tickboard.sources.files import HadoopPath

SHARD_TOKENS = 256 * 1024 * 1024

_MAGIC = b"TOKENEF1"
# Magic, bytes per token id, number of null doc ids (sorted first), and the minimum doc id.
_HEADER_FORMAT = "<8sBIq"
_MANIFEST_SCHEMA = (
    "shard string, n_documents long, n_tokens long, first_doc_id long, last_doc_id long"
)
_TOKENS_PER_BATCH = 2 * 1024 * 1024


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize all documents, append ``end_id`` to each, and write them to a new ``folder``.

    Each task streams one range partition of document ids and rolls over to a new shard once it
    reaches ``shard_tokens``. Documents are never split or truncated.

    Null or empty text is encoded as just ``end_id``. Duplicate rows are preserved. Null ids sort
    first, and rows with the same id are ordered by a hash of their text. Other columns are ignored,
    and empty input produces a folder with no shards.
    """
    spark = documents.sparkSession
    encoder = broadcast_to_workers(spark, DocumentEncoder(tokenizer_path, end_id))
    folder = create_output_folder(spark, folder)

    def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = split_batches_by_text_size(batches)
        for shard_idx, first_batch in enumerate(pending):
            name = f"shard-{TaskContext.get().partitionId():07d}-{shard_idx:05d}"
            shard_batches = chain([first_batch], pending)
            stats = _write_shard(
                f"{folder}/{name}", shard_batches, encoder.value, shard_tokens
            )
            yield pa.record_batch({"shard": [name], **stats})

    sort_keys = [F.col("doc_id"), F.col("tie")]
    texts = documents.select(doc_id(), sanitize_text()).withColumn(
        "tie", F.xxhash64("text")
    )
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    manifest = sorted_texts.mapInArrow(write_shards, _MANIFEST_SCHEMA)
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    manifest.withColumn("start", start).write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``ids``."""
    folder = HadoopPath(spark, folder).qualified

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from TokenShard(f"{folder}/{entry['shard']}").documents(
                    entry["start"]
                )

    manifest = spark.read.parquet(f"{folder}/shards").select("shard", "start")
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenShard:
    """Random-access reader for one shard, given its absolute path or URI without the extension."""

    def __init__(self, path: str):
        self._tokens = f"{path}.tokens"
        with open_stream(f"{path}.index") as index_file:
            header = index_file.read(struct.calcsize(_HEADER_FORMAT))
            magic, width, self._n_unnamed, self._first_id = struct.unpack(
                _HEADER_FORMAT, header
            )
            if magic != _MAGIC:
                raise ValueError(f"{path}.index is not a token index")
            self._bounds = EliasFano.read(index_file)
            self._doc_ids = EliasFano.read(index_file)
        self._dtype = np.dtype(f"<u{width}")

    def __len__(self) -> int:
        return self._bounds.count - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index`` in this shard."""
        return self._read(*self._bounds.at([index, index + 1]))

    def documents(self, shard_start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in batches of a few million tokens."""
        offsets = self._bounds.at(np.arange(len(self) + 1)).astype(np.int64)
        non_null_ids = (
            self._doc_ids.at(np.arange(self._doc_ids.count)).view(np.int64)
            + self._first_id
        )
        doc_ids = pa.concat_arrays(
            [pa.nulls(self._n_unnamed, pa.int64()), pa.array(non_null_ids)]
        )
        for batch_slice in parts(np.diff(offsets), _TOKENS_PER_BATCH):
            batch_offsets = offsets[batch_slice.start : batch_slice.stop + 1]
            token_ids = self._read(batch_offsets[0], batch_offsets[-1]).astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[batch_slice],
                    "start": shard_start + batch_offsets[:-1],
                    "n_tokens": np.diff(batch_offsets),
                    "ids": to_binary_array(token_ids, batch_offsets - batch_offsets[0]),
                }
            )

    def _read(self, start: int, end: int) -> np.ndarray:
        count = int(end - start)
        width = self._dtype.itemsize
        data = read_range(self._tokens, int(start) * width, count * width)
        if len(data) != count * width:
            raise ValueError(f"{self._tokens} is shorter than its index says")
        return np.frombuffer(data, self._dtype)


def _write_shard(
    path: str,
    batches: Iterator[pa.RecordBatch],
    encoder: DocumentEncoder,
    shard_tokens: int,
) -> dict[str, pa.Array]:
    """Write batches until the shard is full and return its statistics for the manifest."""
    doc_ids, sizes, n_tokens = [], [], 0
    with publishing(f"{path}.tokens") as token_file:
        for batch in batches:
            token_ids, offsets = encoder.encode(batch["text"])
            token_file.write(token_ids)
            doc_ids += batch["doc_id"].to_pylist()
            sizes.append(np.diff(offsets))
            n_tokens += len(token_ids)
            if n_tokens >= shard_tokens:
                break
    n_null_ids = doc_ids.count(None)
    non_null_ids = np.array(doc_ids[n_null_ids:], np.int64)
    first_id = non_null_ids[0] if len(non_null_ids) else 0
    with publishing(f"{path}.index") as index_file:
        index_file.write(
            struct.pack(
                _HEADER_FORMAT, _MAGIC, encoder.dtype.itemsize, n_null_ids, first_id
            )
        )
        index_file.write(
            EliasFano.of(sizes_to_offsets(np.concatenate(sizes))).to_bytes()
        )
        index_file.write(
            EliasFano.of((non_null_ids - first_id).view(np.uint64)).to_bytes()
        )
    stats = {
        "n_documents": len(doc_ids),
        "n_tokens": n_tokens,
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
    }
    return {name: pa.array([value], pa.int64()) for name, value in stats.items()}
