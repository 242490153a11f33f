"""Minimizer prefilter that discards text unique to one document before the suffix sort.

A window's anchor is the minimum hash of its n-grams (a minimizer). Equal windows have equal
anchors, so a window whose anchor appears in no other document is unique and can safely be left
out of the suffix array. Adjacent windows usually share an anchor, so the anchors are about a tenth
the size of the text. Windows that pass the filter are only candidates and may still be unique.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlens.llm.corpus import KEY_BYTES
from fleetlens.llm.suffixes.exchange import (
    RequestBatch,
    make_block_id,
    bucket_size,
    run_exchange,
)
from fleetlens.llm.suffixes.records import (
    pack_indexes,
    find_true_runs,
    to_indexes,
    to_numbers,
    to_records,
    unpack_indexes,
)
from fleetlens.llm.workers import batch_by_size, iter_row_tuples

WORD_BYTES = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_WORD_BITS = np.uint64(32)
_WINDOWS_PER_PASS = 1 << 15
_CANDIDATES_SCHEMA = (
    "key binary, starts array<long>, ends array<long>, anchors array<long>"
)


def find_candidate_passages(
    texts: DataFrame,
    window: int,
    total_bytes: int,
    block_size: int,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Find the byte ranges of each text that cover all windows it may share with another text.

    Args:
        texts: Rows with a unique ``key`` and at least ``window`` bytes of ``data``.
        window: Window size in bytes.
        total_bytes: Total size of all texts in bytes.
        block_size: Block size in bytes.
        checkpoint: Writes an intermediate result to shared storage and reads it back.

    Returns:
        One row per ``key`` that has candidate passages, with their ``starts``, ``ends`` and
        minimum ``anchors``. Passages with the same minimum anchor are likely to be similar.
    """
    ngram_size = max(WORD_BYTES, 2 * window // 3 // WORD_BYTES * WORD_BYTES)
    anchor_count = 2 * total_bytes // (window - ngram_size + 2)
    bucket_count = 1 + anchor_count // bucket_size(
        texts.sparkSession, anchor_count, 2 * block_size
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[RequestBatch]:
        for index, rows in enumerate(
            batch_by_size(iter_row_tuples(batches), lambda row: len(row[1]), block_size)
        ):
            yield _build_anchor_requests(
                make_block_id(index), rows, window, ngram_size, bucket_count
            )

    # Sort so that a retried task builds the same blocks regardless of input row order.
    sorted_texts = texts.select("key", "data").sortWithinPartitions("key")
    return run_exchange(
        sorted_texts,
        build_requests,
        _mark_duplicate_anchors,
        partial(_build_passage_columns, window),
        _CANDIDATES_SCHEMA,
        checkpoint,
    )


def take_keys(keys: bytes, indexes: np.ndarray) -> list[bytes]:
    """Return the keys at ``indexes`` from a buffer of concatenated fixed-width keys."""
    return [
        keys[offset : offset + KEY_BYTES] for offset in (indexes * KEY_BYTES).tolist()
    ]


def _compute_window_anchors(data: bytes, window: int, ngram_size: int) -> np.ndarray:
    """Return the minimum hash over the ``ngram_size``-byte substrings of each window."""
    words = (
        np.ndarray(len(data) - WORD_BYTES + 1, "<u8", data, strides=(1,))
        * _HASH_MULTIPLIER
    )
    words ^= words >> _HALF_WORD_BITS
    hashes = np.zeros(len(data) - ngram_size + 1, np.uint64)
    for offset in range(0, ngram_size, WORD_BYTES):
        hashes += words[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    covered = 1
    ngrams_per_window = window - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def _iter_anchor_runs(
    data: bytes, boundaries: np.ndarray, window: int, ngram_size: int
) -> Iterator[np.ndarray]:
    """Return the starts and anchors of runs of windows sharing an anchor, split at ``boundaries``.

    The data is hashed in chunks to limit memory overhead on very long texts.
    """
    is_start = np.zeros(len(data) + 1, bool)
    is_start[boundaries] = True
    runs = []
    for offset in range(0, len(data), _WINDOWS_PER_PASS):
        count = min(_WINDOWS_PER_PASS, len(data) - offset)
        chunk_size = count + window - 1
        anchors = _compute_window_anchors(
            data[offset : offset + chunk_size].ljust(chunk_size), window, ngram_size
        )
        anchor_changed = np.append(True, anchors[1:] != anchors[:-1])
        starts = np.flatnonzero(anchor_changed | is_start[offset : offset + count])
        runs.append((offset + starts, anchors[starts]))
    return map(np.concatenate, zip(*runs))


def _build_anchor_requests(
    block_id: int,
    rows: list[tuple[bytes, bytes]],
    window: int,
    ngram_size: int,
    bucket_count: int,
) -> RequestBatch:
    keys, texts = zip(*rows)
    ends = np.cumsum([len(text) for text in texts])
    boundaries = np.append(ends, ends - window + 1)
    starts, anchors = _iter_anchor_runs(b"".join(texts), boundaries, window, ngram_size)
    text_indexes = np.searchsorted(ends, starts, side="right")
    is_full_window = starts + window <= ends[text_indexes]

    hashes = anchors[is_full_window]
    text_indexes = text_indexes[is_full_window]
    bucketed_hashes = (hashes >> _HALF_WORD_BITS) % np.uint64(
        bucket_count
    ) << _HALF_WORD_BITS | hashes.astype(np.uint32)
    bucketed_hashes, inverse = np.unique(bucketed_hashes, return_inverse=True)
    representative_texts = np.empty(len(bucketed_hashes), np.int64)
    representative_texts[inverse] = text_indexes
    # Send an anchor twice if several texts in this block share it, so it is marked as a duplicate.
    copies = np.ones(len(bucketed_hashes), np.int64)
    copies[inverse[text_indexes != representative_texts[inverse]]] = 2
    requests = np.repeat(bucketed_hashes, copies)
    response_indexes = np.zeros(len(starts), np.int64)
    response_indexes[is_full_window] = np.cumsum(copies)[inverse]

    run_lengths = np.diff(starts, append=ends[-1])
    metadata = [
        b"".join(keys),
        *map(pack_indexes, (ends, run_lengths, response_indexes)),
    ]
    return RequestBatch(
        block_id,
        to_records(requests, 4),
        (requests >> _HALF_WORD_BITS).astype(np.int64),
        metadata,
    )


def _mark_duplicate_anchors(_bucket: int, records: np.ndarray) -> np.ndarray:
    """Map unique anchors to 0 and duplicates to themselves, with the low bit set to stay nonzero."""
    # Pack each anchor's index into the low 32 bits, since sorting by value is faster than argsort.
    tagged = np.sort(
        to_numbers(records) << _HALF_WORD_BITS
        | np.arange(len(records), dtype=np.uint64)
    )
    pair_starts = np.flatnonzero((tagged[1:] ^ tagged[:-1]) >> _HALF_WORD_BITS == 0)
    duplicates = tagged[np.append(pair_starts, pair_starts + 1)]
    responses = np.zeros(len(records), np.uint64)
    responses[duplicates.astype(np.uint32)] = duplicates >> _HALF_WORD_BITS | np.uint64(
        1
    )
    return to_records(responses, 4)


def _build_passage_columns(
    window: int, _block: int, answers: np.ndarray, keys: bytes, *notes: bytes
) -> list:
    text_ends, run_lengths, response_indexes = map(unpack_indexes, notes)
    anchors = np.append(0, to_indexes(answers))[response_indexes]
    boundaries = np.append(0, np.cumsum(run_lengths))
    starts, ends = find_true_runs(anchors > 0)
    min_anchors = np.minimum.reduceat(np.where(anchors > 0, anchors, 1 << 32), starts)
    text_indexes = np.searchsorted(text_ends, boundaries[starts], side="right")
    text_starts = np.append(0, text_ends)[text_indexes]
    distinct_texts, offsets = np.unique(text_indexes, return_index=True)
    offsets = np.append(offsets, len(text_indexes))
    columns = (
        boundaries[starts] - text_starts,
        boundaries[ends] + window - 1 - text_starts,
        min_anchors,
    )
    list_arrays = (pa.ListArray.from_arrays(offsets, values) for values in columns)
    return [take_keys(keys, distinct_texts), *list_arrays]
