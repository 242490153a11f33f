"""A two-shuffle exchange: blocks send requests to buckets and collect the responses.

There is a request for nearly every byte of a block, far too many for one Spark row each. All
requests from one block to one bucket are therefore packed into a single row, and responses come
back in the same order. Requests are deduplicated within each block, which prevents bucket skew
even when one value makes up a third of the corpus.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.suffixes.records import pack, unpack
from fleetlens.llm.workers import ddl_to_arrow_schema, map_batches

_MESSAGES_SCHEMA = "bucket long, block long, part long, size long, payload binary"
_MIN_BUCKET_SIZE = 4096


class RequestBatch(NamedTuple):
    """The requests sent by one block.

    Attributes:
        block: The id of the block.
        records: One record per request.
        buckets: The bucket of each record, in ascending order.
        notes: Packed metadata returned to the block unchanged, used to interpret the responses.
    """

    block: int
    records: np.ndarray
    buckets: np.ndarray
    notes: list[bytes]


def compute_block_size(total_bytes: int, min_size: int) -> int:
    """Return the block size in bytes.

    For a very large corpus, block size and block count both grow with the square root of its size,
    reaching about 20 MB and 5 million blocks at 100 TB.
    """
    return max(min_size, 2 * math.isqrt(total_bytes))


def bucket_size(spark: SparkSession, record_count: int, max_size: int) -> int:
    """Return the records per bucket, up to ``max_size``, aiming for a bucket per shuffle partition."""
    partition_count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(max_size, max(_MIN_BUCKET_SIZE, record_count // partition_count))


def make_block_id(block_index: int) -> int:
    """Combine the current partition id and ``block_index`` into an id that is stable across retries."""
    return TaskContext.get().partitionId() << 32 | block_index


def run_exchange(
    df: DataFrame,
    build_requests: Callable[[Iterator[pa.RecordBatch]], Iterable[RequestBatch]],
    process_bucket: Callable[[int, np.ndarray], np.ndarray],
    finalize_block: Callable[..., list],
    schema: str,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run one request/response exchange and return its checkpointed result.

    Args:
        df: Input rows from which the blocks are built.
        build_requests: Maps a partition's Arrow batches to one ``RequestBatch`` per block.
        process_bucket: Maps a bucket id and all its records to one response per record.
        finalize_block: Maps a block's id, responses and metadata to the columns of ``schema``.
        schema: Output schema as a DDL string.
        checkpoint: Writes a step to shared storage, so the previous step's disk space can be freed.
    """
    message_schema = ddl_to_arrow_schema(_MESSAGES_SCHEMA)
    result_schema = ddl_to_arrow_schema(schema)

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block_id, records, buckets, metadata in build_requests(batches):
            bucket_starts = np.flatnonzero(np.diff(buckets, prepend=-1))
            parts = np.split(records, bucket_starts)[1:]
            targets = buckets[bucket_starts].tolist()
            # Metadata messages hold no requests, so they have size 0 and can pass through any bucket.
            targets = [Random(block_id).choice(targets or [0])] * len(
                metadata
            ) + targets
            sizes = [0] * len(metadata) + list(map(len, parts))
            payloads = [*metadata, *map(pack, parts)]
            yield [
                targets,
                [block_id] * len(targets),
                range(len(targets)),
                sizes,
                payloads,
            ]

    def handle_requests(messages: pa.Table) -> pa.Table:
        sizes = messages["size"].to_numpy()
        payloads = messages["payload"].to_numpy()
        is_request = sizes > 0
        if is_request.any():
            responses = process_bucket(
                messages["bucket"][0].as_py(), unpack(payloads[is_request])
            )
            parts = np.split(responses, np.cumsum(sizes[is_request])[:-1])
            payloads[is_request] = np.array([pack(part) for part in parts], object)
        return pa.table([*messages.columns[:-1], payloads], schema=message_schema)

    def collect_responses(messages: pa.Table) -> pa.Table:
        payloads = messages.sort_by("part")["payload"].to_pylist()
        metadata_count = np.count_nonzero(messages["size"].to_numpy() == 0)
        metadata = payloads[:metadata_count]
        response_payloads = payloads[metadata_count:]
        responses = (
            unpack(response_payloads)
            if response_payloads
            else np.empty((0, 1), np.uint8)
        )
        return pa.table(
            finalize_block(messages["block"][0].as_py(), responses, *metadata),
            schema=result_schema,
        )

    responses_df = (
        map_batches(df, send_requests, _MESSAGES_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(handle_requests, _MESSAGES_SCHEMA)
    )
    return checkpoint(
        checkpoint(responses_df)
        .groupBy("block")
        .applyInArrow(collect_responses, schema)
    )
