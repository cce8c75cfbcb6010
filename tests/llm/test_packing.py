import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    packed,
    generate_text,
    read_documents,
)
from tickboard.llm import queries
from tickboard.llm.packing import (
    TournamentTree,
    pack_documents,
    build_training_sequences,
)
from tickboard.llm.tokenization import resolve_tokenizer_path


def pack(corpus, **options):
    return pack_documents(
        corpus, resolve_tokenizer_path(queries.WORD_TOKENIZER), 1, **options
    )


def first_fit(sizes, capacity):
    loads, placements = [], []
    for size in sizes:
        bin_id = next(
            (i for i, load in enumerate(loads) if load + size <= capacity), len(loads)
        )
        loads += [0] * (bin_id + 1 - len(loads))
        placements.append((bin_id, loads[bin_id]))
        loads[bin_id] += size
    return placements


def validate_and_group_sequences(pieces, capacity):
    """Group pieces by sequence, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, total = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and total <= capacity
    return sequences


def test_tournament_tree_matches_first_fit():
    sizes = random.Random(0).choices(range(1, 101), k=700)
    assert list(map(TournamentTree(700, 100).place, sizes)) == first_fit(sizes, 100)


def test_packs_group_by_first_fit_decreasing(spark):
    rows = [(doc_id, generate_text(doc_id, doc_id % 23)) for doc_id in range(150)]
    pieces = pack(documents(spark, rows), sequence_length=128).collect()
    pieces.sort(key=lambda piece: (-piece.length, piece.doc_id))
    expected = first_fit([piece.length for piece in pieces], 128)
    assert [(piece.sequence_id, piece.offset) for piece in pieces] == expected


def test_preserves_all_tokens_with_edge_cases_and_skew(spark, small_batches):
    rows = EDGE_CASE_ROWS + [(77, generate_text(5, 150))] * 40
    corpus = documents(spark, rows)
    pieces_df = pack(corpus, sequence_length=512, group_documents=4)
    pieces = pieces_df.collect()
    expected = [
        (doc_id, start, len(ids) + 1, packed([*ids, 1][start : start + 512]))
        for (doc_id, _), ids in zip(rows, reference_token_ids(rows))
        for start in range(0, len(ids) + 1, 512)
    ]
    assert Counter((p.doc_id, p.start, p.doc_tokens, p.ids) for p in pieces) == Counter(
        expected
    )
    coalesced_pieces_df = pack(
        corpus.coalesce(1), sequence_length=512, group_documents=4
    )
    assert Counter(coalesced_pieces_df.collect()) == Counter(pieces)

    sequences = validate_and_group_sequences(pieces, 512)
    for row in build_training_sequences(
        pieces_df, pad_id=9, sequence_length=512
    ).collect():
        content = b"".join(piece.ids for piece in sequences.pop(row.sequence_id))
        assert row.ids == content + packed([9] * (512 - row.n_tokens))
    assert not sequences


def test_empty_input(spark):
    assert pack(documents(spark, [])).collect() == []


def test_packed_pieces_query_has_low_padding_overhead(spark, small_dir):
    rows = read_documents(small_dir)
    pieces = queries.packed_pieces(spark, small_dir).collect()
    tokens_by_doc = {
        doc_id: [*ids, 1] for (doc_id, _), ids in zip(rows, reference_token_ids(rows))
    }
    for piece in pieces:
        piece_tokens = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(packed(piece_tokens))
    n_tokens = sum(piece.length for piece in pieces)
    assert (
        n_tokens
        == sum(map(len, tokens_by_doc.values()))
        > 0.98 * 2048 * len(validate_and_group_sequences(pieces, 2048))
    )
