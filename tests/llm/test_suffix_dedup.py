"""Compare substring deduplication with a brute-force reference that indexes every byte window."""

import hashlib
import math
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetlens.llm import jobs
from fleetlens.llm.suffixes.dedup import remove_duplicate_substrings
from fleetlens.llm.suffixes.difference_cover import SuffixSorter
from fleetlens.llm.suffixes.keys import SymbolAccessor
from fleetlens.llm.suffixes.records import dense_ranks, pack, unpack
from fleetlens.sources.parquet import materialize
from tests.compare import collect_records, collect_sorted_rows
from tests.llm.texts import (
    documents,
    in_order,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)


def brute_force_dedup(rows, window):
    """Yield the ID, original bytes, removed spans and kept bytes for each row."""
    texts = [
        (i, math.inf if i is None else i, (text or "").encode()) for i, text in rows
    ]
    min_key_by_window = {}
    for _, sort_key, data in sorted(texts, key=lambda row: row[1]):
        for pos in range(len(data) - window + 1):
            min_key_by_window.setdefault(data[pos : pos + window], sort_key)
    for doc_id, sort_key, data in texts:
        is_removed = np.zeros(len(data), bool)
        for pos in range(len(data) - window + 1):
            if min_key_by_window[data[pos : pos + window]] < sort_key:
                is_removed[pos : pos + window] = True
        boundaries = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(data, np.uint8)[~is_removed].tobytes()
        yield doc_id, data, list(zip(boundaries[::2], boundaries[1::2])), kept_bytes


def assert_matches_brute_force(spark, rows, window, block_bytes):
    docs = with_conflicting_columns(
        documents(spark, rows), "key spans data kept_bytes own_key fields"
    )
    result = collect_records(remove_duplicate_substrings(docs, window, block_bytes))
    actual = [
        (
            row["doc_id"],
            [tuple(span.values()) for span in row["removed_spans"]],
            row["kept_bytes"],
        )
        for row in result
    ]
    expected = [
        (doc_id, spans, kept_bytes)
        for doc_id, _, spans, kept_bytes in brute_force_dedup(rows, window)
    ]
    assert in_order(actual) == in_order(expected)
    assert all(row["key"] == row["spans"] == row["fields"] == "mine" for row in result)


def test_edge_cases_and_duplicates_at_length_threshold(spark):
    passage = "".join(Random(1).choices("abcdefghij", k=50))
    rows = make_edge_case_rows() + [
        (1, f"<{passage}>"),
        (2, f"({passage})"),
        (3, f"[{passage[:49]}]"),
        (4, passage[:25]),
        (5, passage[25:]),
        (6, prose(6, 40) * 2),
        (7, "a" * 30_000),
        (8, "a" * 60),
        (2**62 + 1, prose(904, 40_000)[1000:60_000]),
    ]
    assert_matches_brute_force(spark, rows, 50, 8192)


@pytest.mark.parametrize("window", [8, 21, 64])
def test_binary_alphabet_across_many_blocks_and_buckets(spark, window):
    rng = Random(window)
    source = "".join(rng.choices("ab", k=3000))
    rows = [(100 + i, source[:150]) for i in range(60)]
    for doc_id in range(120):
        parts = (
            source[pos : pos + rng.randint(1, 99)]
            for pos in rng.choices(range(2900), k=3)
        )
        rows.append((doc_id * 7 % 200, "".join(parts)))
    assert_matches_brute_force(spark, rows, window, 1024)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "short")], [(1, prose(1, 99)), (2, prose(2, 99))]]
)
def test_input_without_duplicates(spark, rows):
    assert_matches_brute_force(spark, rows, 50, 4096)


def test_sample_corpus_report_matches_reference(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(data),
            len(data) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, data, spans, kept_bytes in brute_force_dedup(rows, 50)
    ]
    assert collect_sorted_rows(jobs.suffix_array_dedup(spark, sample_dir)) == sorted(
        expected
    )


def test_ranks_match_suffix_array_order(spark):
    rng, depth = Random(5), 40
    strings = {
        block: bytes([*rng.choices([1, 1, 1, 1, 2], k=400), 0]) for block in range(5)
    }
    packed = [
        (b, pack(np.frombuffer(s, np.uint8)[:, None])) for b, s in strings.items()
    ]
    blocks = spark.createDataFrame(packed, "block long, letters binary")
    symbols = SymbolAccessor(lambda row: unpack([row["letters"]]).ravel(), 1)
    sorter = SuffixSorter(200, materialize)
    ranked_df, ranks = sorter.rank(*sorter.prefix_keys(blocks, symbols, depth), keep=[])
    pairs = {
        (int(rank), strings[row["block"]][pos : pos + depth])
        for row in collect_records(ranked_df)
        for pos, rank in enumerate(ranks.of(row)[:-depth])
    }
    prefixes = [prefix for _, prefix in sorted(pairs)]
    assert prefixes == sorted(set(prefixes))
    assert len({rank for rank, _ in pairs}) == len(pairs)


@given(
    st.lists(
        st.lists(st.sampled_from([0, 255]), min_size=19, max_size=19), max_size=300
    )
)
def test_records_rank_lexicographically_and_packing_round_trips(values):
    matrix = np.array(values, np.uint8).reshape(-1, 19)
    distinct = sorted(set(map(tuple, values)))
    assert dense_ranks(matrix).tolist() == [
        distinct.index(tuple(value)) for value in values
    ]
    tiled = np.tile(matrix, (130, 1))
    assert np.array_equal(
        unpack([pack(matrix), pack(tiled)]), np.vstack([matrix, tiled])
    )
