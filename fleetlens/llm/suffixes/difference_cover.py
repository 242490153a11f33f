"""Distributed suffix sorting with a difference cover modulo 3 (DC3).

Follows Karkkainen, Sanders and Burkhardt, "Linear work suffix array construction" (2006): assign
lexicographic names to the triples at sampled positions, recursively rank the suffixes of the
reduced string, and merge in the remaining suffixes. Here suffixes only need to be sorted to a
given depth. Each level divides the depth by three, so the recursion ends after a few levels
regardless of duplicate length, and ranks are equal if and only if the prefixes are equal.

Strings are stored in blocks, one per row. Every sort is a distributed sample sort.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from fleetlens.llm.suffixes.exchange import RequestBatch, run_exchange
from fleetlens.llm.suffixes.keys import (
    SymbolAccessor,
    MergeKeys,
    TupleKeys,
    take_sample_positions,
)
from fleetlens.llm.suffixes.records import (
    pack,
    pack_indexes,
    to_indexes,
    to_records,
    unpack,
    unpack_indexes,
    min_byte_width,
)
from fleetlens.llm.workers import map_batches

SuffixKeys = TupleKeys | MergeKeys

# Prefixes of up to this many symbols are compared directly, as a merge key would be no shorter.
_DIRECT_DEPTH = 4
_SAMPLES_PER_BUCKET = 16
# Each bucket reserves a rank range this many times its expected size.
_RANK_HEADROOM = 8


@dataclass(frozen=True)
class SuffixSorter:
    """Sorts the suffixes in a DataFrame of blocks, each with a ``block`` id and binary columns.

    Each step passes through all columns needed downstream, so it reads only the previous table.

    Attributes:
        bucket_size: Target number of keys for a task to sort at once.
        store: Writes an intermediate result to shared storage and reads it back.
    """

    bucket_size: int
    store: Callable[[DataFrame], DataFrame]

    def prefix_keys(
        self, blocks: DataFrame, symbols: SymbolAccessor, depth: int
    ) -> tuple[DataFrame, SuffixKeys]:
        """Return blocks and the sort keys that order their suffixes by the first ``depth`` symbols."""
        if depth <= _DIRECT_DEPTH:
            return blocks, TupleKeys(symbols, depth)
        named_blocks, names = self._name_sampled_triples(blocks, symbols)
        name_depth = (depth - 2) // 3
        if name_depth > _DIRECT_DEPTH:
            # Names are wider than the input symbols, so minimize how many are inlined in a key.
            name_depth -= (name_depth - 2) % 3
        sample_keys = self.prefix_keys(named_blocks, names, name_depth)
        ranked_blocks, sample_ranks = self.rank(*sample_keys, keep=blocks.columns)
        return ranked_blocks, MergeKeys(symbols, sample_ranks, 3 * name_depth, depth)

    def rank(
        self, blocks: DataFrame, keys: SuffixKeys, keep: list[str]
    ) -> tuple[DataFrame, SymbolAccessor]:
        """Rank keys across all blocks, adding a column of per-position ranks to the ``keep`` columns.

        Equal keys get equal ranks, and a position without a key gets the separator 0.
        """
        passthrough_cols = [name for name in keep if name != "block"]
        rank_col = f"ranks_{len(passthrough_cols)}"
        splitters = self.splitters(blocks, keys)
        stride = _RANK_HEADROOM * self.bucket_size
        width = min_byte_width((len(splitters.value) + 1) * stride)

        def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[RequestBatch]:
            for row in iter_block_rows(batches):
                length, positions, records = keys.extract(row)
                distinct_keys, buckets, inverse = range_partition_keys(
                    keys, records, splitters.value
                )
                response_indexes = np.zeros(length, np.int64)
                response_indexes[positions] = inverse + 1
                metadata = [
                    pack_indexes(response_indexes),
                    *(row[name] for name in passthrough_cols),
                ]
                yield RequestBatch(row["block"], distinct_keys, buckets, metadata)

        def rank_bucket(bucket: int, records: np.ndarray) -> np.ndarray:
            _, ranks = _compact_ranks(keys.ranks(records))
            if ranks.max() >= stride:
                raise OverflowError(
                    f"bucket {bucket} has more than {stride} different keys"
                )
            return to_records(bucket * stride + ranks + 1, width)

        def finalize_block(
            block_id: int,
            responses: np.ndarray,
            response_indexes: bytes,
            *passthrough: bytes,
        ) -> list:
            ranks = np.append(0, to_indexes(responses))[
                unpack_indexes(response_indexes)
            ]
            return [[value] for value in (block_id, *passthrough, pack_indexes(ranks))]

        schema = ", ".join(
            [
                "block long",
                *(f"{name} binary" for name in (*passthrough_cols, rank_col)),
            ]
        )
        ranked_blocks = run_exchange(
            blocks, build_requests, rank_bucket, finalize_block, schema, self.store
        )
        return ranked_blocks, SymbolAccessor(
            lambda row: unpack_indexes(row[rank_col]), width
        )

    def splitters(self, blocks: DataFrame, keys: SuffixKeys) -> Broadcast:
        """Broadcast the range partition boundaries, chosen from about 16 sampled keys per bucket.

        Sampling only affects load balancing, not the sort order.
        """
        rate = min(1.0, _SAMPLES_PER_BUCKET / self.bucket_size)

        def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for row in iter_block_rows(batches):
                _, _, records = keys.extract(
                    row, partial(_sample_positions, rate, row["block"])
                )
                yield [[pack(records)]]

        samples = unpack(
            map_batches(blocks, sample_keys, "sample binary").toArrow()[0].to_pylist()
        )
        sorted_samples = samples[np.argsort(keys.ranks(samples))]
        boundaries = sorted_samples[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET]
        return blocks.sparkSession.sparkContext.broadcast(boundaries)

    def _name_sampled_triples(
        self, blocks: DataFrame, symbols: SymbolAccessor
    ) -> tuple[DataFrame, SymbolAccessor]:
        """Build the reduced string (2/3 the length) from the sampled triples' lexicographic names."""
        if symbols.width == 1:
            # Use each byte triple directly as its name, since it is shorter than a rank would be.
            return blocks, SymbolAccessor(
                lambda row: take_sample_positions(
                    _encode_byte_triples(symbols.of(row))
                ),
                3,
            )
        named_blocks, names = self.rank(
            blocks, TupleKeys(symbols, 3, sampled=True), blocks.columns
        )
        return named_blocks, SymbolAccessor(
            lambda row: take_sample_positions(names.of(row)), names.width
        )


def iter_block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield a partition's blocks as dicts, converting one row at a time."""
    for batch in batches:
        for index in range(batch.num_rows):
            yield from batch.slice(index, 1).to_pylist()


def range_partition_keys(
    keys: SuffixKeys, records: np.ndarray, splitters: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a block's sorted distinct keys, their buckets, and each record's index in those keys."""
    ranks = keys.ranks(np.vstack([records, splitters]))
    distinct_ranks, inverse = _compact_ranks(ranks[: len(records)])
    distinct_indexes = np.empty(len(distinct_ranks), np.int64)
    distinct_indexes[inverse] = np.arange(len(records))
    ends = np.searchsorted(distinct_ranks, ranks[len(records) :], side="right")
    buckets = np.repeat(
        np.arange(len(ends) + 1), np.diff(ends, prepend=0, append=len(distinct_indexes))
    )
    return records.take(distinct_indexes, axis=0), buckets, inverse


def _compact_ranks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ranks and the index of each input rank among them."""
    is_present = np.zeros(ranks.max(initial=0) + 1, bool)
    is_present[ranks] = True
    distinct = np.flatnonzero(is_present)
    index = np.empty(len(is_present), np.int64)
    index[distinct] = np.arange(len(distinct))
    return distinct, index.take(ranks)


def _sample_positions(rate: float, seed: int, positions: np.ndarray) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.choice(positions, rng.binomial(len(positions), rate))


def _encode_byte_triples(symbols: np.ndarray) -> np.ndarray:
    padded = np.pad(symbols, (0, 2)).astype(np.uint32)
    first = padded[:-2]
    second = padded[1:-1]
    third = padded[2:]
    return (first << 16 | second << 8 | third) * (
        (first > 0) & (second > 0) & (third > 0)
    )
