import base64
import hashlib
import io

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.support import generate_text, read_table_rows
from tests.support import assert_same_rows
from tickboard.llm import queries
from tickboard.llm.warc import build_page_catalogue, read_warc, write_warc
from tickboard.llm.warc_format import read_records

# A handwritten synthetic WARC record that the tests deliberately corrupt.
RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:test:1>\r\n"
    b"WARC-Date: 2024-01-02T03:04:05Z\r\nWARC-Target-URI: http://a.example/\r\n"
    b"X-Note: folded\r\n\tline\r\nWARC-Block-Digest: sha1:%s\r\n"
    b"Content-Length: 9\r\n\r\nab\r\n\r\ncde\r\n\r\n"
) % base64.b32encode(hashlib.sha1(b"ab\r\n\r\ncde").digest())
FRAME = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)


def read(archive: bytes, max_record_bytes: int = 10_000):
    return list(read_records(io.BytesIO(archive), max_record_bytes))


def build_skippable_frame(magic: int, content: bytes) -> bytes:
    return magic.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content


def expected_catalogue(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            (pid for pid, _, body in pages if body == html and pid is not None),
            default=None,
        )
        is_revisit = len(payload) >= 100 and page_id not in (original_id, None)
        size_and_digest = len(payload), hashlib.sha256(payload).hexdigest()
        yield page_id, *size_and_digest, *(
            ("revisit", original_id) if is_revisit else ("response", None)
        )


@pytest.mark.parametrize("stored_as", [bytes, zstandard.compress])
def test_reads_dictionary_from_leading_frame(stored_as):
    dictionary = zstandard.train_dictionary(
        2000, [RECORD + generate_text(n).encode() for n in range(60)]
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    dict_frame = build_skippable_frame(0x184D2A5D, stored_as(dictionary.as_bytes()))
    frame = compressor.compress(RECORD)
    skippable_frame = build_skippable_frame(0x184D2A50, b"x")
    records = read(dict_frame + frame + skippable_frame + frame)
    assert [record.offset for record in records] == [
        len(dict_frame),
        len(dict_frame + frame + skippable_frame),
    ]
    assert [record.payload for record in records] == [b"ab\r\n\r\ncde"] * 2
    assert records[0].headers["x-note"] == "folded line"
    assert read(frame)[0].error


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (RECORD.replace(b"WARC/1.0", b"WARC/9.9"), "version"),
        (RECORD.replace(b"Length: 9", b"Length: 2"), "Content-Length"),
        (RECORD.replace(b"Length: 9", b"Length: 10"), "Content-Length"),
        (RECORD.replace(b"Length: 9", b"Length: -9"), "content-length"),
        (
            RECORD.replace(b"X-Note: folded", b"Content-Length: 9\r\nX: y"),
            "content-length",
        ),
        (RECORD.replace(b"WARC-Date", b"Date"), "warc-date"),
        (RECORD.replace(b"WARC-Target-URI", b"URI"), "warc-target-uri"),
        (RECORD.replace(b"X-Note:", b"X Note"), "header line"),
        (RECORD.replace(b"folded", b"\xff"), "utf-8"),
        (RECORD.replace(b"cde", b"cdf"), "digest"),
        (RECORD[:-2], "does not end"),
        (RECORD + RECORD, "does not end"),
        (RECORD + bytes(500_000), "larger than"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_invalid_record_and_continues_reading(damaged, complaint):
    invalid_record, valid_record = read(zstandard.compress(damaged) + FRAME)
    assert complaint in invalid_record.error and valid_record.error is None


def test_reports_corrupt_and_truncated_frames():
    assert "checksum" in read(FRAME[:-1] + bytes([FRAME[-1] ^ 1]))[0].error
    assert "no Zstandard frame" in read(FRAME + b"junk" + FRAME)[-1].error
    for length in range(1, len(FRAME)):
        assert [bool(record.error) for record in read(FRAME + FRAME[:length])] == [
            False,
            True,
        ]


def test_truncated_archive_fails_job_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut 100%.warc.zst").write_bytes(FRAME + FRAME[:20])
    with pytest.raises(PythonException, match="ends inside a frame"):
        read_warc(spark, str(tmp_path)).collect()
    records = read_warc(spark, str(tmp_path), strict=False).orderBy("offset").collect()
    assert [record.error is None for record in records] == [True, False]


def test_edge_case_pages_round_trip(spark, tmp_path, small_batches):
    htmls = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        generate_text(1, 90_000),
        RECORD.decode(),
    ]
    urls = [None, "", "http://a.example/é b\r\nWARC-Type: x", "http://a.example"]
    pages = [(10 - index, urls[index % 4], html) for index, html in enumerate(htmls)]
    pages += [pages[4], pages[5], (None, "u:v", "é" * 50)]
    pages_df = spark.createDataFrame(pages, "page_id long, url string, html string")
    extra_columns = dict.fromkeys(["digest", "payload", "original"], F.lit(1))
    write_warc(pages_df.withColumns(extra_columns), str(tmp_path), archive_bytes=500)
    records_df = read_warc(spark, str(tmp_path))
    assert_same_rows(
        build_page_catalogue(records_df).drop("url"), expected_catalogue(pages)
    )
    assert {bytes(row.payload) for row in records_df.collect()} == {
        (h or "").encode() for h in htmls
    }


def test_empty_table_round_trips(spark, tmp_path):
    write_warc(
        spark.createDataFrame([], "page_id long, url string, html string"),
        str(tmp_path),
    )
    assert build_page_catalogue(read_warc(spark, str(tmp_path))).collect() == []


def test_round_trip_query_writes_archives_with_dictionaries(
    spark, medium_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(queries, "scratch_folder", lambda *_: str(tmp_path))
    pages = read_table_rows(medium_dir, "pages", "page_id", "url", "html")
    result_df = queries.warc_round_trip(spark, medium_dir)
    assert_same_rows(result_df.drop("url"), expected_catalogue(pages))
    assert {file.read_bytes()[:4] for file in tmp_path.iterdir()} == {
        b"\x5d\x2a\x4d\x18"
    }
