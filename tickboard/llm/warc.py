"""Reading and writing web archives in the ``.warc.zst`` format."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickboard.llm.arrays import MAX_CHUNK_BYTES, byte_lengths, parts
from tickboard.llm.frames import materialize, sanitize_text
from tickboard.llm.task_files import create_output_folder, open_stream, publishing
from tickboard.llm.warc_format import (
    WarcError,
    build_dictionary_frame,
    read_records,
    serialize_record,
)
from tickboard.operators.joins import salted_join

ARCHIVE_BYTES = 256 * 1024 * 1024
MAX_RECORD_BYTES = 1024 * 1024 * 1024

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_DICTIONARY_SAMPLE_BYTES = 1024 * 1024
_SAMPLE_BYTES_PER_DICTIONARY_BYTE = 32
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "frame_bytes": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_warc(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the ``*.warc.zst`` files at ``path``, one row per record. Each task streams its files.

    The columns are ``path``, the frame's ``offset`` and ``frame_bytes``, ``headers`` (a map with
    lowercase keys), ``http_head`` (null unless the record contains an HTTP message), ``payload``
    and ``error``. Frame checksums, the version, required headers, Content-Length and digests are
    validated. An invalid record fails the job if ``strict``, and otherwise becomes a row with
    ``error`` set. Records larger than ``max_record_bytes`` are treated as invalid, which guards
    against decompression bombs. Empty files and folders produce no rows.
    """

    def read_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path in batch["path"].to_pylist():
                yield from _read_archive(file_path, strict, max_record_bytes)

    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst")
    files = reader.option("recursiveFileLookup", True).load(path).select("path")
    return files.repartition(max(files.count(), 1)).mapInArrow(
        read_archives, from_arrow_schema(_RECORD_SCHEMA)
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a new ``folder``, one record per row.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    stored as a response record, and its duplicates as revisit records. Each file gets a compression
    dictionary trained on its first records, and rolls over at about ``archive_bytes``.
    ``captured_at`` defaults to the current time.

    Null html is written as empty, and long html is not truncated. A null or empty url becomes
    ``about:blank``; spaces and control characters in urls are percent-encoded. Rows that tie for
    the smallest id, and rows with a null id, are all stored as responses. Other columns are
    ignored, and empty input gives an empty folder.
    """
    folder = create_output_folder(pages.sparkSession, folder)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _serialize_page_record(date=date, **page)
            for batch in batches
            for chunk in parts(byte_lengths(batch["payload"]), MAX_CHUNK_BYTES)
            for page in batch[chunk].to_pylist()
        )
        for file_idx, first_record in enumerate(records):
            path = f"{folder}/pages-{TaskContext.get().partitionId():07d}-{file_idx:05d}.warc.zst"
            _write_archive(path, chain([first_record], records), archive_bytes)
            yield pa.record_batch({"path": [path]})

    payload = sanitize_text("html").cast("binary").alias("payload")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"), sanitize_text("url"), payload
    ).withColumn("digest", F.sha2("payload", 256))
    # Including page_id in the join key avoids skew from heavily duplicated pages.
    pages_to_write = hashed_pages.join(
        _find_revisits(hashed_pages, min_revisit_bytes), ["page_id", "digest"], "left"
    )
    pages_to_write.mapInArrow(write_archives, "path string").write.format("noop").mode(
        "append"
    ).save()


def build_page_catalogue(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit from :func:`read_warc`, with revisits resolved.

    ``payload_bytes`` and the SHA-256 ``payload_digest`` describe the full payload, and
    ``refers_to`` is the id of a revisit's original page. All three are null for a revisit whose
    response is missing from ``records``.
    """
    headers = F.col("headers")
    entries = records.where(headers["warc-type"].isin("response", "revisit")).select(
        headers["warc-page-id"].try_cast("long").alias("page_id"),
        headers["warc-type"].alias("record_type"),
        headers["warc-target-uri"].alias("url"),
        F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "response_id"
        ),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    entries = materialize(entries, "warc-entries")
    payload_cols = ["payload_bytes", "payload_digest"]
    is_revisit = F.col("record_type") == "revisit"
    responses = entries.where(~is_revisit).groupBy("response_id")
    originals = responses.agg(
        F.min(F.struct("page_id", *payload_cols)).alias("response")
    )
    return salted_join(entries.drop(*payload_cols), originals, ["response_id"]).select(
        "page_id",
        *(F.col("response")[name].alias(name) for name in payload_cols),
        "record_type",
        F.when(is_revisit, F.col("response.page_id")).alias("refers_to"),
        "url",
    )


def _read_archive(
    path: str, strict: bool, max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    with open_stream(path) as stream:
        for record in read_records(stream, max_record_bytes):
            if record.error and strict:
                raise WarcError(f"{path}, byte {record.offset}: {record.error}")
            rows.append({"path": path, **record._asdict()})
            batch_bytes += len(record.payload or b"") + (record.frame_bytes or 0)
            if batch_bytes >= MAX_CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _find_revisits(hashed_pages: DataFrame, min_bytes: int) -> DataFrame:
    candidates = hashed_pages.where(F.length("payload") >= min_bytes).select(
        "page_id", "digest"
    )
    page_digests = materialize(candidates.distinct(), "page-digests")
    originals = page_digests.groupBy("digest").agg(F.min("page_id").alias("original"))
    return salted_join(page_digests, originals, ["digest"]).where("page_id > original")


def _serialize_page_record(
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    original: int | None,
    date: str,
) -> bytes:
    def make_record_id(page: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page}/{digest}').urn}>"

    is_revisit = original is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)
        or "about:blank",
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(original) if is_revisit else None,
        "Content-Type": "application/http;msgtype=response",
    }
    body = b"" if is_revisit else payload
    return serialize_record(headers, _HTTP_HEAD % len(payload) + b"\r\n\r\n" + body)


def _write_archive(path: str, records: Iterator[bytes], target_bytes: int) -> None:
    """Write records until the file reaches ``target_bytes`` or the iterator is exhausted."""
    sample, sample_bytes = [], 0
    while sample_bytes < min(_DICTIONARY_SAMPLE_BYTES, target_bytes) and (
        record := next(records, None)
    ):
        sample.append(record)
        sample_bytes += len(record)
    dictionary = _train_dictionary(sample, min(sample_bytes, _DICTIONARY_SAMPLE_BYTES))
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    ).compress
    with publishing(path) as archive:
        if dictionary:
            archive.write(build_dictionary_frame(dictionary.as_bytes()))
        archive.writelines(map(compress, sample))
        while archive.tell() < target_bytes and (record := next(records, None)):
            archive.write(compress(record))


def _train_dictionary(
    sample: list[bytes], sample_bytes: int
) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary, or return ``None`` if there are too few records."""
    try:
        dict_size = sample_bytes // _SAMPLE_BYTES_PER_DICTIONARY_BYTE
        return zstandard.train_dictionary(dict_size, sample, k=256, d=8)
    except zstandard.ZstdError:
        return None
