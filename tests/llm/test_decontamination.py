"""Tests for benchmark decontamination against a brute-force n-gram lookup."""

import hashlib
import re
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetlens.llm import jobs
from fleetlens.llm.decontamination import REMOVAL_MARKER, decontaminate
from fleetlens.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from fleetlens.llm.window_screen import WindowPrefilter
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.texts import (
    documents,
    in_order,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def build_ngram_index(items):
    ngram_index = defaultdict(set)
    for item_id, words, size in items:
        for start in range(len(words) - size + 1):
            ngram_index[tuple(words[start : start + size])].add(item_id)
    return ngram_index


def find_reference_hits(words, ngram_index):
    hit_positions, item_ids = set(), set()
    for size in set(map(len, ngram_index)):
        for start in range(len(words) - size + 1):
            if matched_ids := ngram_index.get(tuple(words[start : start + size])):
                hit_positions.update(range(start, start + size))
                item_ids |= matched_ids
    return hit_positions, item_ids


def brute_force_contamination(rows, benchmark):
    items = [("" if i is None else str(i), split_words(text)) for i, text in benchmark]
    ngram_index = build_ngram_index(
        (i, words, min(10, len(words))) for i, words in items if words
    )
    for doc_id, text in rows:
        hit_positions, item_ids = find_reference_hits(split_words(text), ngram_index)
        yield doc_id, len(split_words(text)), len(hit_positions), sorted(item_ids)


@given(
    st.lists(
        st.tuples(st.text("ab", min_size=1, max_size=12), st.integers(1, 6)), max_size=6
    ),
    st.text("aabbc", max_size=60),
)
def test_suffix_automaton_matches_brute_force(specs, text):
    items = [
        BenchmarkItem(n, words, min(size, len(words)))
        for n, (words, size) in enumerate(specs)
    ]
    spans, item_ids = SuffixAutomaton(items).scan(text)
    hit_positions = {pos for start, end in spans for pos in range(start, end)}
    assert (hit_positions, item_ids) == find_reference_hits(
        text, build_ngram_index(items)
    )


@given(
    st.lists(
        st.tuples(st.text("ab", min_size=1, max_size=12), st.integers(1, 6)), max_size=6
    ),
    st.text("aabbc", max_size=60),
)
def test_prefilter_is_exact_when_sparse_and_has_no_false_negatives_when_saturated(
    specs, text
):
    def as_words(letters):
        return [letter.encode() for letter in letters]

    items = [
        BenchmarkItem(n, as_words(word), min(size, len(word)))
        for n, (word, size) in enumerate(specs)
    ]
    is_hit = bool(find_reference_hits(as_words(text), build_ngram_index(items))[0])
    assert WindowPrefilter(items, address_bits=20).suspects(as_words(text)) == is_hit
    assert WindowPrefilter(items, address_bits=5).suspects(as_words(text)) >= is_hit


def test_scans_documents_twice_regardless_of_block_count(spark):
    benchmark = [(item_id, prose(item_id, 20)) for item_id in range(6)]
    rows = [(doc_id, prose(doc_id, 40)) for doc_id in range(3, 30)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs_df = documents(spark, rows).mapInArrow(count_rows, "doc_id long, text string")
    report_df = decontaminate(
        docs_df, documents(spark, benchmark, "item_id"), block_words=20
    )
    actual = collect_sorted_rows(report_df, "doc_id", "n_words", "n_hit", "item_ids")
    assert actual == in_order(brute_force_contamination(rows, benchmark))
    assert rows_read.value == 2 * len(rows)


@pytest.mark.parametrize("block_words", [25, 200_000])
def test_edge_cases_match_brute_force_across_block_sizes(spark, block_words):
    item_words = prose(1, 30).split()
    benchmark = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[5:20])),
        (9, "Two words"),
        (None, "x"),
    ]
    benchmark += [(3, None), (4, "?!"), (5, prose(901, 60)), (5, prose(901, 60))]
    rows = make_edge_case_rows() + [
        (1, "Before " + "_".join(item_words[8:18]) + " after"),
        (2, " ".join(item_words[:9])),
        (3, "TWO... words, two words; two swords"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "n_hit earlier spans key"
    )
    report_df = decontaminate(
        docs_df, documents(spark, benchmark, "item_id"), block_words=block_words
    )
    actual = collect_sorted_rows(
        report_df.filter("earlier = 'mine'"), "doc_id", "n_words", "n_hit", "item_ids"
    )
    assert actual == in_order(brute_force_contamination(rows, benchmark))


def test_removes_contaminated_spans_without_creating_new_matches(spark):
    benchmark_df = documents(spark, [(1, "red fox")], "item_id")
    docs_df = documents(
        spark, [(1, "Él: red (Red, fox) fox!"), (2, None), (3, "red hen")]
    )
    cleaned_df = decontaminate(docs_df, benchmark_df).selectExpr(
        "doc_id", "clean_text AS text"
    )
    assert collect_sorted_rows(cleaned_df) == [
        (1, f"Él: red ({REMOVAL_MARKER}) fox!"),
        (2, None),
        (3, "red hen"),
    ]
    assert (
        collect_sorted_rows(decontaminate(cleaned_df, benchmark_df), "n_hit")
        == [(0,)] * 3
    )


def test_min_coverage_allows_partial_item_match(spark):
    benchmark_df = documents(spark, [(1, "a b c d e f")], "item_id")
    docs_df = documents(spark, [(1, "b c d"), (2, "b c")])
    report_df = decontaminate(docs_df, benchmark_df, min_coverage=0.5)
    assert collect_sorted_rows(report_df, "doc_id", "n_hit") == [(1, 3), (2, 0)]


def test_handles_empty_tables(spark):
    rows, empty_rows = [(1, "a text")], []
    report_df = decontaminate(
        documents(spark, rows), documents(spark, empty_rows, "item_id")
    )
    assert collect_sorted_rows(report_df, "n_words", "n_hit", "clean_text") == [
        (2, 0, "a text")
    ]
    assert (
        decontaminate(
            documents(spark, empty_rows), documents(spark, rows, "item_id")
        ).count()
        == 0
    )


def test_sample_report_matches_brute_force_without_shuffle(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in brute_force_contamination(
            rows, read_sample_rows(sample_dir, "benchmark", "item_id", "text")
        )
    ]
    report_df = jobs.benchmark_decontamination(spark, sample_dir)
    assert collect_sorted_rows(report_df) == sorted(expected) and any(
        row[-1] for row in expected
    )
    assert "Exchange" not in get_physical_plan(report_df)
