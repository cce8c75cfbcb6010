"""Small synthetic corpora and naive reference implementations of the corpus operators."""

from __future__ import annotations

import random
import re
import struct
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from tokenizers import Tokenizer

from tickboard.llm.queries import WORD_TOKENIZER
from tickboard.llm.tokenization import resolve_tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "block component_id document fingerprint group host ids kept leader n_bytes n_words place "
    "row score secrets spans start tie toxic verdict _salt a.b"
).split()


def generate_text(seed: int, n_words: int = 80) -> str:
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "nu",
        "pé",
        "ro",
        "sti",
        "tu",
        "vo",
        "zü",
        "an",
        "el",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, generate_text(1)),
    (2, None),
    (3, ""),
    (4, " \t\r\n\x0b\x0c"),
    (5, generate_text(1)),
    (5, generate_text(1)),
    (5, generate_text(2)),
    (None, generate_text(2)),
    (None, generate_text(3)),
    (-(2**63), "one"),
    (2**63 - 1, generate_text(4, 30_000)),
    (6, "It's WE'LL ?'s 'tis İstanbul ΟΔΟΣ é ́ x y  z\x85\x1c 12٣½\0"),
    (7, "a<|endoftext|> b  <|startoftext|><|endoftext|>\n\n 🙂🙂 中文。　　 "),
    (8, "a" * 3000 + " " + "ab" * 700),
    (9, "go " * 60 + "\nsame line\n\nsame line\nsame line\r\n \n \n"),
]


def documents(spark, rows, **columns):
    """Build a three-partition DataFrame of ``(doc_id, text)`` rows plus unrelated extra columns."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    string_columns = {"text": texts, "source": ["site"] * len(rows)}
    string_columns |= {
        name: ["extra"] * len(rows) for name in CONFLICTING_COLUMNS
    } | columns
    arrays = {
        name: pa.array(values, pa.string()) for name, values in string_columns.items()
    }
    table = pa.table({"doc_id": pa.array(ids, pa.int64()), **arrays})
    return spark.createDataFrame(table).repartition(3)


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_documents(data_dir: str) -> list[tuple]:
    return read_table_rows(data_dir, "documents", "doc_id", "text")


def packed(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_token_ids(rows, tokenizer_name: str = WORD_TOKENIZER) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]


def reference_signals(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_starts = [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
    covered = {i + offset for i in repeat_starts for offset in range(3)}
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def reference_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints: list[int], radius: int = 4) -> list[set[int]]:
    """Return the row indices of each connected component, using all-pairs comparison."""
    unvisited, groups = set(range(len(fingerprints))), []
    while unvisited:
        group = [unvisited.pop()]
        for node in group:
            current = fingerprints[node]
            neighbors = {
                i
                for i in unvisited
                if (current ^ fingerprints[i]).bit_count() <= radius
            }
            unvisited -= neighbors
            group.extend(neighbors)
        groups.append(set(group))
    return groups


def reference_repeats(rows, length: int = 50) -> list[tuple]:
    """Return each row's ID, size, removed spans and retained bytes by indexing every window."""
    texts = [(text or "").encode() for _, text in rows]
    min_ids = {}
    results = []
    for (doc_id, _), text in zip(rows, texts):
        for i in range(len(text) - length + 1) if doc_id is not None else ():
            min_ids[text[i : i + length]] = min(
                min_ids.get(text[i : i + length], doc_id), doc_id
            )
    for (doc_id, _), text in zip(rows, texts):
        removed = bytearray(len(text))
        for i in range(len(text) - length + 1) if doc_id is not None else ():
            if min_ids[text[i : i + length]] < doc_id:
                removed[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removed)]
        results.append(
            (doc_id, len(text), spans, bytes(b for b, r in zip(text, removed) if not r))
        )
    return results


def reference_secrets(text: str | None) -> list[tuple]:
    """Find secrets that have no checksum by running each regex over the full text."""
    key_names = "password|passwd|secret|token|api_?key"
    rules = [
        (
            "assign",
            rf"""(?ai)({key_names})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
