"""Tests that sequence packing places every token exactly once with little unused capacity."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetlens.llm import jobs
from fleetlens.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from fleetlens.llm.packing_plan import plan_sequences
from fleetlens.llm.tokenizer import TOKEN_ID_DTYPE, word_vocabulary
from tests.compare import collect_records, collect_sorted_rows
from tests.llm.texts import (
    documents,
    in_order,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)


def expected_pieces(rows, encode, capacity):
    for doc_id, text in rows:
        token_ids = np.array([*encode(text), 1], TOKEN_ID_DTYPE)
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def count_gapless_sequences(packed, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def pack_lengths(lengths, capacity):
    patterns = plan_sequences(Counter(lengths), capacity)
    sequences = [
        sorted(p.pieces.elements()) for p in patterns for _ in range(p.sequences)
    ]
    assert all(0 < sum(sequence) <= capacity for sequence in sequences)
    assert sorted(length for sequence in sequences for length in sequence) == sorted(
        lengths
    )
    return sorted(sequences)


@given(st.lists(st.integers(1, 40), max_size=120))
def test_plan_includes_each_piece_exactly_once(lengths):
    pack_lengths(lengths, 40)


def test_exact_fit_matching_outperforms_plain_best_fit():
    # Plain best-fit packs 5 + 4 first and ends up needing three sequences.
    assert pack_lengths([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]
    assert pack_lengths([10, 6, 4, 7, 1, 1, 1], 10) == [[1, 1, 1, 7], [4, 6], [10]]


def test_plan_respects_piece_count_per_length():
    assert pack_lengths([6, 2, 5], 10) == [[2, 6], [5]]


def test_plan_size_does_not_grow_with_piece_counts():
    patterns = plan_sequences({1: 10**12, 700: 10**11, 3000: 10**10}, 4096)
    assert len(patterns) < 10
    # Optimal plan: pair each 3000 with a 700, pack the other 700s in fives, and fill gaps with 1s.
    assert sum(p.sequences for p in patterns) == 10**10 + 9 * 10**10 // 5


def test_packing_overhead_is_negligible_for_typical_lengths():
    lengths = (
        np.random.default_rng(0).lognormal(6.5, 1, 50_000).astype(int) % 4096 + 1
    ).tolist()
    assert len(pack_lengths(lengths, 4096)) <= 1.001 * sum(lengths) / 4096


def test_edge_case_rows_and_skewed_lengths_round_trip(spark, plain_ids):
    rows = make_edge_case_rows() + [
        (doc_id, "one common text") for doc_id in range(500)
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "piece ids length")
    pieces_df = with_conflicting_columns(
        tokenize_and_split(docs_df, word_vocabulary(), 1, 128),
        "offset number part first",
    )
    packed = pack_pieces(pieces_df, 128).toArrow()
    expected = in_order(expected_pieces(rows, plain_ids, 128))
    assert (
        collect_sorted_rows(packed, "doc_id", "piece", "start", "length", "ids")
        == expected
    )
    assert set(collect_sorted_rows(packed, "number", "part", "first")) == {
        ("mine",) * 3
    }
    count_gapless_sequences(packed, 128)

    assembled_df = assemble_sequences(spark.createDataFrame(packed))
    sequences = dict(collect_sorted_rows(assembled_df, "sequence_id", "ids"))
    for piece in collect_records(packed):
        assert sequences[piece["sequence_id"]].startswith(
            piece["ids"], 4 * piece["offset"]
        )


def test_packs_sample_corpus_near_optimally(spark, sample_dir, plain_ids):
    packed = jobs.best_fit_packing(spark, sample_dir).toArrow()
    pieces = expected_pieces(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), plain_ids, 4096
    )
    expected = sorted((*piece[:4], zlib.crc32(piece[4])) for piece in pieces)
    assert (
        collect_sorted_rows(packed, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    min_sequences = -(-sum(piece[3] for piece in expected) // 4096)
    assert count_gapless_sequences(packed, 4096) <= min_sequences + 1


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        pack_pieces(
            tokenize_and_split(documents(spark, []), word_vocabulary(), 1)
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="no length between"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 11 AS length"), 10)
