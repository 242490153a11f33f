"""Write a corpus as binary token files in ``doc_id`` order, and read it back.

A dataset is a folder of token files (see ``token_format``) plus a Parquet ``manifest``. Each task
attempt writes uniquely named files, and Spark commits the manifest rows of one attempt per task.
Readers only open files listed in the manifest, so orphaned files from a lost executor are ignored.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlens.llm.corpus import text_or_empty
from fleetlens.llm.token_format import TokenReader, TokenWriter
from fleetlens.llm.tokenizer import SLICE_BYTES, Vocabulary, encode, ids_to_binary_array
from fleetlens.llm.workers import map_batches, slice_by_bytes, iter_row_tuples
from fleetlens.sources.filesystem import FileSystem, resolve_executor_filesystem

_MANIFEST_SCHEMA = (
    "file string, task long, number long, n_documents long, n_tokens long"
)
_TOKENS_PER_BATCH = 1 << 20
_TASKS_PER_GROUP = 1024


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    eos_id: int,
    chunk_tokens: int = 1 << 16,
    file_tokens: int = 1 << 28,
) -> DataFrame:
    """Tokenize documents, write them to token files and return the manifest.

    Each text is encoded without truncation and terminated with ``eos_id``. Documents are sorted by
    ascending ``doc_id`` across files, nulls last. Rows with duplicate ids are all written, ordered
    by text hash. A null or empty text produces only the EOS token. Other columns are ignored, and
    empty input produces an empty manifest. The writer rolls over to a new file soon after
    ``file_tokens`` tokens, but never splits a document across files.

    ``folder`` must not already contain a dataset, and must be accessible to executors via PyArrow.
    """
    spark = docs.sparkSession
    driver_fs = FileSystem(spark, folder)
    driver_fs.make_folder(folder)
    dataset_uri = driver_fs.qualify(folder)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], min(SLICE_BYTES, file_tokens)):
                yield batch["doc_id"][rows], *encode(
                    batch["text"][rows], vocabulary, eos_id
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        executor_fs, root = resolve_executor_filesystem(dataset_uri)
        partition_id = TaskContext.get().partitionId()
        attempt_id = TaskContext.get().taskAttemptId()
        encoded_slices = encode_batches(batches)
        for file_index, first_slice in enumerate(encoded_slices):
            file_name = f"{partition_id:07d}-{file_index:05d}-{attempt_id}.tok"
            with executor_fs.open_output_stream(f"{root}/{file_name}") as stream:
                writer = TokenWriter(stream, chunk_tokens)
                for encoded_slice in chain([first_slice], encoded_slices):
                    writer.append(*encoded_slice)
                    if writer.n_tokens >= file_tokens:
                        break
                writer.finish()
            yield [
                [file_name],
                [partition_id],
                [file_index],
                [writer.n_documents],
                [writer.n_tokens],
            ]

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    texts_df = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{dataset_uri}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ``file`` with its ``start``, ``n_documents`` and ``n_tokens``.

    ``start`` is the file's token offset within the dataset.
    """
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    manifest_df = manifest_df.withColumn(
        "tasks", F.expr(f"task div {_TASKS_PER_GROUP}")
    )
    group_totals_df = manifest_df.groupBy("tasks").agg(
        F.sum("n_tokens").alias("n_tokens")
    )

    def token_offset(window: WindowSpec) -> Column:
        return F.sum("n_tokens").over(window) - F.col("n_tokens")

    group_offsets_df = group_totals_df.select(
        "tasks", token_offset(Window.orderBy("tasks")).alias("group_start")
    )
    start = F.col("group_start") + token_offset(
        Window.partitionBy("tasks").orderBy("task", "number")
    )
    joined_df = manifest_df.join(group_offsets_df, "tasks")
    return joined_df.select("file", start.alias("start"), "n_documents", "n_tokens")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with its ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset within the dataset.
    """
    dataset_uri = FileSystem(spark, folder).qualify(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        executor_fs, root = resolve_executor_filesystem(dataset_uri)
        for file_name, file_start in iter_row_tuples(batches):
            with executor_fs.open_input_file(f"{root}/{file_name}") as file:
                reader = TokenReader(file)
                split_indices = (
                    np.flatnonzero(np.diff(reader.starts // _TOKENS_PER_BATCH)) + 1
                )
                for rows in np.split(np.arange(len(reader.starts)), split_indices):
                    starts, lengths = reader.starts[rows], reader.lengths[rows]
                    ids = ids_to_binary_array(
                        reader.read(starts[0], starts[-1] + lengths[-1]), lengths
                    )
                    yield [reader.doc_ids.take(rows), file_start + starts, lengths, ids]

    # Manifest rows are tiny but expensive to process, so Spark must not coalesce the partitions.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files_df = (
        read_manifest(spark, folder).select("file", "start").repartition(n_partitions)
    )
    return map_batches(
        files_df, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
