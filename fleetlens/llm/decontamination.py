"""Remove benchmark contamination from training documents."""

import math
import re
from collections.abc import Iterator
from functools import cache, partial
from itertools import chain, pairwise

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.corpus import (
    with_lookup_column,
    row_key,
    text_or_empty,
    unique_column_name,
    utf8_bytes,
)
from fleetlens.llm.spans import SPANS_TYPE, merge_spans, split_around_spans
from fleetlens.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from fleetlens.llm.window_screen import WindowPrefilter
from fleetlens.llm.workers import batch_by_size, with_row_results
from fleetlens.operators.relational import union_all
from fleetlens.sources.parquet import materialize

# The ellipsis counts as a word, so the words on either side cannot form a new matching window.
REMOVAL_MARKER = "[…]"

_WORD_RE = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALIZATION_TABLE = bytes(
    c if _WORD_RE.match(bytes([c])) else ord(" ") for c in range(256)
).lower()
_HITS_SCHEMA = "spans array<array<long>>, item_ids array<string>"
_REPORT_SCHEMA = f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>, clean_text string"


def decontaminate(
    docs_df: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    block_words: int = 200_000,
) -> DataFrame:
    """Find and remove document spans that match the ``text`` of any benchmark ``item_id``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    A matching span is a hit if it has at least ``min_words`` words or covers at least the fraction
    ``min_coverage`` of its item, so by default a shorter item must match in full.

    Every row is returned, with these columns added or replaced: ``n_words``; ``n_hit``, the number
    of words in hits; ``hit_spans``, the merged hits as word offsets; ``item_ids``, sorted as
    strings; and ``clean_text``, with each merged span replaced by ``REMOVAL_MARKER``.

    Items are processed in blocks of ``block_words`` words plus at most one item, which bounds the
    broadcast size. The last block scans all documents without a shuffle. Earlier blocks scan only
    candidates flagged by a fixed-size ``WindowPrefilter``, so the input is read at most twice.

    A null text has no words and stays null, and an item without words matches nothing. A duplicate
    ``item_id`` counts once, and a null one is reported as the empty string. Each row is matched on
    its text alone. An empty benchmark removes nothing, and empty input produces empty output.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1"
        )
    iter_items = partial(_iter_benchmark_items, benchmark, min_words, min_coverage)
    blocks = batch_by_size(iter_items(), lambda item: len(item.words), block_words)
    get_candidates = cache(
        lambda: _materialize_candidates(docs_df, WindowPrefilter(iter_items()))
    )
    hit_dfs = []
    for block, next_block in pairwise(chain([next(blocks, [])], blocks, [None])):
        automaton = docs_df.sparkSession.sparkContext.broadcast(SuffixAutomaton(block))
        if next_block:
            hit_dfs.append(materialize(_find_hits(get_candidates(), automaton)))
            automaton.destroy()

    def build_report(text: bytes, prev_hits: dict | None) -> tuple:
        words = normalized_words(text)
        spans, item_ids = automaton.value.scan(words)
        if prev_hits:
            spans += map(tuple, prev_hits["spans"])
            item_ids.update(prev_hits["item_ids"])
        hit_spans = merge_spans(spans)
        n_hit = sum(end - start for start, end in hit_spans)
        return (
            len(words),
            n_hit,
            hit_spans,
            sorted(item_ids),
            _remove_spans(text, hit_spans) if hit_spans else None,
        )

    hits_col = unique_column_name(docs_df, "earlier")
    docs_df = _with_previous_hits(docs_df, hit_dfs, hits_col)
    report_df = with_row_results(
        docs_df, build_report, [utf8_bytes(), F.col(hits_col)], _REPORT_SCHEMA
    ).drop(hits_col)
    return report_df.withColumn("clean_text", F.coalesce("clean_text", "text"))


def normalized_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into words normalized for matching."""
    return text.translate(_NORMALIZATION_TABLE).split()


def _iter_benchmark_items(
    benchmark: DataFrame, min_words: int, min_coverage: float
) -> Iterator[BenchmarkItem]:
    items_df = benchmark.select(text_or_empty("item_id"), utf8_bytes()).distinct()
    for item_id, text in items_df.toLocalIterator():
        if words := normalized_words(bytes(text)):
            yield BenchmarkItem(
                item_id, words, min(min_words, math.ceil(min_coverage * len(words)))
            )


def _materialize_candidates(
    docs_df: DataFrame, prefilter: WindowPrefilter
) -> DataFrame:
    """Materialize the ``doc_id`` and ``text`` of documents the prefilter flags as possible matches."""
    broadcast_prefilter = docs_df.sparkSession.sparkContext.broadcast(prefilter)

    def flag_candidate(text: bytes) -> tuple[bool]:
        return (broadcast_prefilter.value.suspects(normalized_words(text)),)

    flagged_df = with_row_results(
        docs_df.select("doc_id", "text"),
        flag_candidate,
        [utf8_bytes()],
        "suspect boolean",
    )
    candidates_df = materialize(flagged_df.filter("suspect").drop("suspect"))
    broadcast_prefilter.destroy()
    return candidates_df


def _find_hits(docs_df: DataFrame, automaton: Broadcast) -> DataFrame:
    """Return the document hits for one block of benchmark items, keyed by ``row_key``."""

    def scan(text: bytes) -> tuple:
        spans, item_ids = automaton.value.scan(normalized_words(text))
        return merge_spans(spans), list(item_ids)

    scanned_df = with_row_results(docs_df, scan, [utf8_bytes()], _HITS_SCHEMA)
    return scanned_df.filter("size(spans) > 0").select(
        row_key().alias("key"), "spans", "item_ids"
    )


def _with_previous_hits(
    docs_df: DataFrame, hit_dfs: list[DataFrame], output_col: str
) -> DataFrame:
    if not hit_dfs:
        return docs_df.withColumn(output_col, F.lit(None).cast("string"))
    merged_hits = F.struct(
        *(F.flatten(F.collect_set(c)).alias(c) for c in ("spans", "item_ids"))
    )
    return with_lookup_column(
        docs_df,
        row_key(),
        union_all(hit_dfs).groupBy("key").agg(merged_hits),
        output_col,
    )


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> str:
    byte_offsets = [word.span() for word in _WORD_RE.finditer(text)]
    clean_parts = split_around_spans(
        text,
        [(byte_offsets[start][0], byte_offsets[end - 1][1]) for start, end in spans],
    )
    return REMOVAL_MARKER.encode().join(clean_parts).decode(errors="replace")
