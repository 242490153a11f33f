"""Exact substring deduplication: remove text that also occurs in an earlier document.

1. Deduplicate identical texts, keeping the earliest, and use ``anchors`` to filter out passages
   that cannot occur in any other text.
2. Pack the remaining passages into blocks, co-locating similar ones.
3. Sort their suffixes with ``difference_cover``. Adjacent suffixes with the same prefix form a
   group, and every suffix that is not from the group's earliest document starts a duplicate span.
4. Remove the duplicate spans from their documents.

Every step is checkpointed to shared storage, so losing an executor reruns only part of one step.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import total
from fleetlens.llm.corpus import (
    digest,
    with_lookup_column,
    unique_column_name,
    utf8_bytes,
)
from fleetlens.llm.spans import SPANS_TYPE, merge_spans, split_around_spans
from fleetlens.llm.suffixes.anchors import (
    WORD_BYTES,
    find_candidate_passages,
    take_keys,
)
from fleetlens.llm.suffixes.difference_cover import (
    SuffixKeys,
    SuffixSorter,
    iter_block_rows,
    range_partition_keys,
)
from fleetlens.llm.suffixes.exchange import (
    RequestBatch,
    make_block_id,
    compute_block_size,
    bucket_size,
    run_exchange,
)
from fleetlens.llm.suffixes.keys import SymbolAccessor
from fleetlens.llm.suffixes.records import (
    pack,
    pack_indexes,
    find_true_runs,
    concat_fields,
    to_indexes,
    to_records,
    unpack,
    unpack_indexes,
)
from fleetlens.llm.workers import (
    batch_by_size,
    map_batches,
    iter_row_tuples,
    with_row_results,
)
from fleetlens.sources.parquet import materialize, scratch_tables

_NULL_OWNER_ID = np.iinfo(np.int64).max
_OWNER_BYTES = 8
# Most positions in a block are duplicates or start no full window, so a bucket fits several blocks.
_BLOCKS_PER_BUCKET = 3
# This byte never occurs in UTF-8. Symbols are encoded as byte + 1, so it wraps to the separator 0.
_SEPARATOR = b"\xff"

_PASSAGES_SCHEMA = "anchor long, key binary, owner long, start long, data binary"
_BLOCKS_SCHEMA = (
    "block long, letters binary, text_keys binary, owners binary, starts binary"
)
_DUPLICATE_SPANS_SCHEMA = "key binary, start long, end long"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a lower id.

    Texts are compared as UTF-8 bytes. Substrings never cross documents, may overlap, and are
    matched against the original input. The result is exact and independent of ``block_bytes``,
    the minimum amount of text that a task processes at once.

    Every row is returned, with these columns added or replaced:

    - ``removed_spans``: the merged removed spans, as ``start`` and ``end`` byte offsets.
    - ``kept_bytes``: the remaining bytes. A span may split a character, so decode leniently.

    Null text is treated as empty. Duplicates within a text or between rows with the same ``doc_id``
    are not removed. A null ``doc_id`` sorts last. Empty input produces empty output.
    """
    if min_bytes < WORD_BYTES:
        raise ValueError(f"min_bytes must be at least {WORD_BYTES}")
    texts = (
        docs.filter(F.length(utf8_bytes()) >= min_bytes)
        .groupBy(digest(utf8_bytes()).alias("key"))
        .agg(F.min(_owner_id()).alias("owner"), F.any_value(utf8_bytes()).alias("data"))
    )
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    duplicates = _find_duplicate_spans(
        texts, min_bytes, total_bytes, compute_block_size(total_bytes, block_bytes)
    )
    spans = duplicates.groupBy("key").agg(
        F.collect_list(F.array("start", "end")).alias("spans")
    )
    span_lookup = texts.join(spans, "key", "left").select(
        "key", F.struct("owner", "spans")
    )

    # Materialize the lookup so AQE can split join partitions skewed by texts with many copies.
    lookup_col = unique_column_name(docs, "first_copy")
    joined = with_lookup_column(
        docs, digest(utf8_bytes()), materialize(span_lookup), lookup_col
    )
    full_span = F.array(F.array(F.lit(0), F.octet_length("text")))
    removed_spans = F.when(
        _owner_id() > F.col(lookup_col)["owner"], full_span
    ).otherwise(F.col(lookup_col)["spans"])
    schema = f"removed_spans {SPANS_TYPE}, kept_bytes binary"
    return with_row_results(
        joined, _remove_spans, [utf8_bytes(), removed_spans], schema
    ).drop(lookup_col)


def _owner_id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_OWNER_ID))


def _find_duplicate_spans(
    texts: DataFrame, window: int, total_bytes: int, block_size: int
) -> DataFrame:
    """Find the possibly overlapping byte ranges that each text shares with a lower ``owner`` id."""
    spark = texts.sparkSession
    with scratch_tables(spark, keep_last=1) as checkpoint:
        candidates = find_candidate_passages(
            texts, window, total_bytes, block_size, checkpoint
        )
        lengths = F.zip_with("starts", "ends", lambda start, end: end - start)
        symbol_count = candidates.agg(
            F.sum(total(lengths, lambda length: length))
        ).first()[0]
        if not symbol_count:
            return spark.createDataFrame([], _DUPLICATE_SPANS_SCHEMA)
        passages = checkpoint(
            _extract_passages(texts.join(candidates, "key"), window, block_size)
        )
        blocks = checkpoint(_build_blocks(passages, block_size))
        sorter = SuffixSorter(
            bucket_size(spark, symbol_count, _BLOCKS_PER_BUCKET * block_size),
            checkpoint,
        )
        blocks, keys = sorter.prefix_keys(
            blocks, SymbolAccessor(_unpack_symbols, 1), window
        )
        splitters = sorter.splitters(blocks, keys)

        def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[RequestBatch]:
            return (
                _build_prefix_requests(row, keys, splitters.value)
                for row in iter_block_rows(batches)
            )

        process_bucket = partial(_has_earlier_occurrence, keys)
        finalize_block = partial(_build_duplicate_span_columns, window)
        return materialize(
            run_exchange(
                blocks,
                build_requests,
                process_bucket,
                finalize_block,
                _DUPLICATE_SPANS_SCHEMA,
                checkpoint,
            )
        )


def _extract_passages(texts: DataFrame, window: int, block_size: int) -> DataFrame:
    """Extract candidate passages, splitting those larger than a block into overlapping chunks."""

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, owner, data, starts, ends, anchors in iter_row_tuples(batches):
            for start, end, anchor in zip(starts, ends, anchors):
                for chunk_start in range(start, end - window + 1, block_size):
                    chunk_end = min(end, chunk_start + block_size + window - 1)
                    yield anchor, key, owner, chunk_start, data[chunk_start:chunk_end]

    def batch_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            zip(*rows)
            for rows in batch_by_size(iter_chunks(batches), _passage_size, block_size)
        )

    return map_batches(texts, batch_chunks, _PASSAGES_SCHEMA)


def _build_blocks(passages: DataFrame, block_size: int) -> DataFrame:
    """Concatenate passages into blocks.

    Sorting by anchor co-locates duplicates in one block, so their keys are shuffled only once.
    Range partitioning includes the text key to avoid skew from heavily duplicated passages.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for index, rows in enumerate(
            batch_by_size(iter_row_tuples(batches), _passage_size, block_size)
        ):
            _, keys, owners, starts, data = zip(*rows)
            symbols = np.frombuffer(_SEPARATOR.join([*data, b""]), np.uint8) + np.uint8(
                1
            )
            owner_records = to_records(np.array(owners), _OWNER_BYTES)
            metadata = (
                b"".join(keys),
                pack(owner_records),
                pack_indexes(np.array(starts)),
            )
            yield [
                [value]
                for value in (make_block_id(index), pack(symbols[:, None]), *metadata)
            ]

    sort_cols = ["anchor", "key", "start"]
    sorted_passages = passages.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    return map_batches(sorted_passages, pack_blocks, _BLOCKS_SCHEMA)


def _passage_size(passage: tuple) -> int:
    return len(passage[-1])


def _unpack_symbols(row: dict) -> np.ndarray:
    return unpack([row["letters"]]).ravel()


def _build_prefix_requests(
    row: dict, keys: SuffixKeys, splitters: np.ndarray
) -> RequestBatch:
    """Build one request per distinct prefix, paired with its minimum owner id in the block."""
    length, positions, records = keys.extract(row)
    distinct_keys, buckets, inverse = range_partition_keys(keys, records, splitters)
    ends = np.flatnonzero(_unpack_symbols(row) == 0) + 1
    owners = np.repeat(unpack_indexes(row["owners"]), np.diff(ends, prepend=0))[
        positions
    ]
    min_owners = _min_per_group(owners, inverse, len(distinct_keys))
    # 0: no prefix starts here. 1: duplicate within this block. Otherwise: response index + 2.
    response_indexes = np.zeros(length, np.int64)
    response_indexes[positions] = np.where(owners > min_owners[inverse], 1, inverse + 2)
    metadata = [
        row["text_keys"],
        row["starts"],
        pack_indexes(ends),
        pack_indexes(response_indexes),
    ]
    requests = concat_fields(distinct_keys, to_records(min_owners, _OWNER_BYTES))
    return RequestBatch(row["block"], requests, buckets, metadata)


def _has_earlier_occurrence(
    keys: SuffixKeys, _bucket: int, records: np.ndarray
) -> np.ndarray:
    """Flag the suffixes in one suffix array bucket that share their prefix with an earlier text."""
    ranks = keys.ranks(records[:, :-_OWNER_BYTES])
    owners = to_indexes(records[:, -_OWNER_BYTES:])
    return to_records(owners > _min_per_group(owners, ranks, len(ranks))[ranks], 1)


def _min_per_group(
    values: np.ndarray, groups: np.ndarray, group_count: int
) -> np.ndarray:
    min_values = np.full(group_count, _NULL_OWNER_ID)
    np.minimum.at(min_values, groups, values)
    return min_values


def _build_duplicate_span_columns(
    window: int, _block: int, answers: np.ndarray, keys: bytes, *notes: bytes
) -> list:
    starts, ends, response_indexes = map(unpack_indexes, notes)
    run_starts, run_ends = find_true_runs(
        np.append([False, True], answers.ravel() > 0)[response_indexes]
    )
    passage_indexes = np.searchsorted(ends, run_starts, side="right")
    offsets = starts[passage_indexes] - np.append(0, ends)[passage_indexes]
    return [
        take_keys(keys, passage_indexes),
        run_starts + offsets,
        run_ends + offsets + window - 1,
    ]


def _remove_spans(
    data: bytes, spans: list[list[int]] | None
) -> tuple[list[tuple[int, int]], bytes]:
    merged_spans = merge_spans(spans or [])
    return merged_spans, b"".join(split_around_spans(data, merged_spans))
