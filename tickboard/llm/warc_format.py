"""Binary format of Zstandard-compressed WARC files (ISO 28500 records in RFC 8878 frames).

A file may begin with a skippable frame containing an optionally compressed dictionary. Each
non-skippable frame contains one record, which allows random access by offset.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import zstandard

FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_FRAME_MAGIC = b"\x5d\x2a\x4d\x18"

_SKIPPABLE_MAGIC = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18")
_RLE_BLOCK_TYPE = 1
_HEADER_TERMINATOR = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_HEADER_FIELD_PATTERN = re.compile(r"([!#$%&'*+.^_`|~0-9A-Za-z-]+):([^\r\n]*)")
_LINE_FOLDING_PATTERN = re.compile(r"\r\n[ \t]+")

# Headers required on every record, with their formats, and extra headers required by record type.
_REQUIRED_HEADER_PATTERNS = {
    "warc-type": re.compile(r"\S+"),
    "warc-record-id": re.compile(r"<\S+:\S+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
_REQUIRED_HEADERS_BY_TYPE = {
    "request": ["warc-target-uri"],
    "response": ["warc-target-uri"],
    "resource": ["warc-target-uri"],
    "conversion": ["warc-target-uri"],
    "revisit": ["warc-target-uri", "warc-profile"],
}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class WarcError(ValueError):
    """An archive or one of its records is malformed."""


class Record(NamedTuple):
    """A frame's file offset and size, with either the parsed record or an error message."""

    offset: int
    frame_bytes: int | None = None
    headers: dict[str, str] | None = None
    http_head: bytes | None = None
    payload: bytes | None = None
    error: str | None = None


def serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize one uncompressed record, omitting headers whose value is ``None``."""
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    header_text = "\r\n".join([_VERSIONS[-1], *fields, f"Content-Length: {len(block)}"])
    return b"".join(
        [header_text.encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]
    )


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores ``dictionary`` at the start of an archive."""
    content = zstandard.compress(dictionary)
    return DICTIONARY_FRAME_MAGIC + len(content).to_bytes(4, "little") + content


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Decode and validate an archive, holding one record in memory at a time.

    An invalid record is reported and reading continues. Corrupt framing or a corrupt dictionary is
    reported once and stops the read, since the rest of the file cannot be decoded reliably.
    """
    decoder, offset = zstandard.ZstdDecompressor(), 0
    try:
        while frame := _read_next_frame(stream, max_record_bytes):
            if frame.startswith(FRAME_MAGIC):
                yield _decode_frame(offset, frame, decoder, max_record_bytes)
            elif offset == 0 and frame.startswith(DICTIONARY_FRAME_MAGIC):
                content = frame[8:]
                if content.startswith(FRAME_MAGIC):
                    content = _decompress(content, decoder, max_record_bytes)
                decoder = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(content)
                )
            offset += len(frame)
    except (WarcError, zstandard.ZstdError) as error:
        yield Record(offset, error=f"unreadable from here on: {error}")


def _read_next_frame(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read the next frame, using its block headers to find the end without decompressing."""
    frame = bytearray(stream.read(4))

    def read_into_frame(size: int) -> bytes:
        if len(frame) + size > max_bytes:
            raise WarcError(f"a frame is larger than {max_bytes} bytes")
        data = stream.read(size)
        if len(data) < size:
            raise WarcError("the file ends inside a frame")
        frame.extend(data)
        return data

    if _SKIPPABLE_MAGIC.match(frame):
        read_into_frame(int.from_bytes(read_into_frame(4), "little"))
    elif frame == FRAME_MAGIC:
        has_checksum = read_into_frame(1)[0] >> 2 & 1
        read_into_frame(zstandard.frame_header_size(bytes(frame)) - len(frame))
        is_last = False
        while not is_last:
            header = int.from_bytes(read_into_frame(3), "little")
            is_last = header & 1
            block_type = header >> 1 & 3
            block_size = header >> 3
            read_into_frame(1 if block_type == _RLE_BLOCK_TYPE else block_size)
        read_into_frame(4 * has_checksum)
    elif frame:
        raise WarcError("no Zstandard frame begins here")
    return bytes(frame)


def _decompress(
    frame: bytes, decoder: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    content = bytearray()
    for chunk in decoder.read_to_iter(frame):
        content += chunk
        if len(content) > max_bytes:
            raise WarcError(f"a record is larger than {max_bytes} bytes")
    return bytes(content)


def _decode_frame(
    offset: int, frame: bytes, decoder: zstandard.ZstdDecompressor, max_bytes: int
) -> Record:
    try:
        return Record(
            offset, len(frame), *_parse_record(_decompress(frame, decoder, max_bytes))
        )
    except (WarcError, UnicodeDecodeError, zstandard.ZstdError) as error:
        return Record(offset, len(frame), error=str(error))


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes | None, bytes]:
    raw_headers, _, rest = record.partition(_HEADER_TERMINATOR)
    headers = _parse_headers(raw_headers.decode())
    length = int(headers["content-length"])
    if rest[length:] != _HEADER_TERMINATOR:
        raise WarcError(
            f"the frame does not end after the {length} bytes of Content-Length"
        )
    http_head, payload = None, rest[:length]
    _check_digest(headers, "warc-block-digest", payload)
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = payload.partition(_HEADER_TERMINATOR)
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if headers["warc-type"] != "revisit" and not is_partial:
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, http_head, payload


def _parse_headers(header_text: str) -> dict[str, str]:
    """Parse and validate headers, lowercasing names and joining repeated headers with commas."""
    version, *lines = _LINE_FOLDING_PATTERN.sub(" ", header_text).split("\r\n")
    if version not in _VERSIONS:
        raise WarcError(f"unknown version line {version[:20]!r}")
    headers = {}
    for line in lines:
        if not (match := _HEADER_FIELD_PATTERN.fullmatch(line)):
            raise WarcError(f"malformed header line {line[:40]!r}")
        name = match[1].lower()
        value = match[2].strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name, pattern in _REQUIRED_HEADER_PATTERNS.items():
        if not pattern.fullmatch(headers.get(name, "")):
            raise WarcError(f"{name} is missing or malformed")
    for name in _REQUIRED_HEADERS_BY_TYPE.get(headers["warc-type"], []):
        if not headers.get(name):
            raise WarcError(f"{name} is missing")
    return headers


def _check_digest(headers: dict[str, str], name: str, content: bytes) -> None:
    """Verify ``content`` against a hex or Base32 digest header. Unknown algorithms are skipped."""
    algorithm, _, expected = (
        headers.get(name, "").lower().replace("-", "").partition(":")
    )
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        expected = expected.rstrip("=")
        if expected not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise WarcError(f"{name} does not match")
