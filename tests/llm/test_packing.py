"""Test that sequence packing preserves all tokens and minimizes slack, using brute-force checks."""

import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest

from kinfold.llm import queries
from kinfold.llm.packing import (
    tokenize_and_split,
    pack_pieces,
    plan_bins,
    assemble_sequences,
)
from tests.llm.support import documents, random_text, with_conflicting_columns


def validate_and_count_tokens(pieces, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the token counts."""
    spans_by_sequence = defaultdict(list)
    for piece in pieces:
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert offsets == tuple(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) <= capacity
    return [sum(length for _, length in spans) for spans in spans_by_sequence.values()]


def test_each_bin_minimizes_slack_given_its_longest_piece():
    rng = random.Random(1)
    for _ in range(200):
        remaining = sorted(rng.choices(range(1, 31), k=rng.randint(0, 10)))
        for pattern, num_bins in plan_bins(Counter(remaining), 30):
            for _ in range(num_bins):
                subsets = (
                    s
                    for size in range(len(remaining))
                    for s in combinations(remaining[:-1], size)
                )
                totals = (remaining[-1] + sum(subset) for subset in subsets)
                assert sum(pattern) == max(total for total in totals if total <= 30)
                for length in pattern:
                    remaining.remove(length)
        assert remaining == []


def test_finds_exact_packing_where_first_fit_needs_extra_bin():
    assert list(plan_bins({4: 2, 3: 4}, 10)) == [([4, 3, 3], 2)]


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="1 to 10"):
        list(plan_bins({length: 1}, 10))


def test_edge_case_rows_round_trip_through_splitting_and_sharded_packing(
    spark, codec, library_ids
):
    rows = [(1, None), (2, ""), (None, "no id"), (3, " a" * 15), (4, " a" * 16)]
    rows += [(5, random_text(1, 3000)), *[(6, "a repeated row")] * 200]
    pieces = with_conflicting_columns(
        tokenize_and_split(documents(spark, rows), codec, end_id=7, capacity=16)
    )
    packed_df = pack_pieces(pieces, capacity=16, pieces_per_shard=100)
    packed_rows = packed_df.collect()
    validate_and_count_tokens(packed_rows, 16)
    assert {(row.row, row.shard, row["odd.name"]) for row in packed_rows} == {
        ("mine",) * 3
    }
    assert len({row.sequence_id >> 32 for row in packed_rows if row.doc_id == 6}) > 4

    expected = Counter()
    for doc_id, text in rows:
        ids = (*library_ids(text), 7)
        for piece_index, stop in enumerate(
            range(len(ids) % 16 or 16, len(ids) + 1, 16)
        ):
            expected[
                doc_id, piece_index, max(stop - 16, 0), ids[max(stop - 16, 0) : stop]
            ] += 1
    ids_by_sequence = {
        row.sequence_id: tuple(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert expected == Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            ids_by_sequence[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_rows
    )


def test_empty_input_returns_no_rows(spark, codec):
    assert (
        pack_pieces(tokenize_and_split(documents(spark, []), codec, 0)).collect() == []
    )


def test_corpus_packing_is_within_one_sequence_of_lower_bound(
    spark, corpus_dir, corpus, library_ids
):
    pieces = queries.best_fit_packing(spark, corpus_dir).collect()
    ids_by_doc = {doc_id: [*library_ids(text), 0] for doc_id, text in corpus.items()}
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *token_ids)
        )
    sequence_lengths = validate_and_count_tokens(pieces, 2048)
    assert sum(sequence_lengths) == sum(map(len, ids_by_doc.values()))
    assert len(sequence_lengths) < sum(sequence_lengths) / 2048 + 2
