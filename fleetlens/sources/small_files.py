"""Distributed listing and reading of large numbers of small files.

Spark's file sources collect every file's status in one process and launch a task for every few
dozen files. Here the listing is a regular DataFrame that can be stored, joined and shuffled, and
each task reads thousands of files. The task functions are self-contained, so executors do not need
this package installed. They use PyArrow, which does not support every filesystem that Spark does.
"""

import math
from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.filesystem import (
    FileSystem,
    to_arrow_uri,
    resolve_executor_filesystem,
)

LISTING_SCHEMA = "uri string, location string, length bigint"

# Estimated cost of opening a file, expressed in bytes read.
_OPEN_COST_BYTES = 16 << 10
_PARTITION_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20


def is_readable_by_pyarrow(spark: SparkSession, root: str) -> bool:
    """Return whether PyArrow can access ``root`` and agrees with Spark on whether it exists."""
    spark_fs = FileSystem(spark, root)
    try:
        arrow_fs, base_path = resolve_executor_filesystem(spark_fs.qualify(root))
        return (
            arrow_fs.get_file_info(base_path).type != fs.FileType.NotFound
        ) == spark_fs.exists(root)
    except (OSError, pa.ArrowException):
        return False


def list_files(
    spark: SparkSession, root: str, folders: list[str], pattern: str
) -> DataFrame:
    """Recursively list files whose names match ``pattern`` in qualified ``folders`` under ``root``.

    Each row has the file's ``uri``, its ``location`` in the filesystem and its ``length``. Names
    that Spark's readers treat as hidden are skipped. Every action on the result reruns the listing.
    """
    qualified_root = FileSystem(spark, root).qualify(root)
    root_uri = to_arrow_uri(qualified_root)
    prefix = qualified_root.rstrip("/")
    base_path = resolve_executor_filesystem(qualified_root)[1].rstrip("/")

    # A row with a null length is a directory that has not been listed yet.
    def expand_directories(batches, recursive):
        import re
        from fnmatch import fnmatchcase
        from itertools import islice
        from urllib.parse import quote

        arrow_fs, _ = fs.FileSystem.from_uri(root_uri)
        hidden_name_re = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
        unsafe_uri_char_re = re.compile(r'[\s\x00-\x1f\x7f-\x9f"#%<>?\[\\\]^`{|}]')

        def iter_entries(folder):
            for info in arrow_fs.get_file_info(
                fs.FileSelector(folder, allow_not_found=True)
            ):
                if hidden_name_re.fullmatch(info.base_name):
                    continue
                if info.type == fs.FileType.Directory:
                    yield from (
                        iter_entries(info.path)
                        if recursive
                        else [{"location": info.path}]
                    )
                elif info.is_file and fnmatchcase(info.base_name, pattern):
                    path = prefix + info.path.removeprefix(base_path)
                    uri = unsafe_uri_char_re.sub(lambda match: quote(match[0]), path)
                    yield {"uri": uri, "location": info.path, "length": info.size}

        for batch in batches:
            yield batch.filter(batch["length"].is_valid())
            for folder in (
                batch["location"].filter(batch["length"].is_null()).to_pylist()
            ):
                entries = iter_entries(folder)
                while rows := list(islice(entries, 10_000)):
                    yield pa.RecordBatch.from_pylist(rows, batch.schema)

    # Skip directories nested in another requested directory so they are not listed twice.
    subdirs = {PurePosixPath(folder.removeprefix(prefix)) for folder in folders}
    top_level_dirs = sorted(
        folder for folder in subdirs if subdirs.isdisjoint(folder.parents)
    )
    locations = pa.array(
        [f"{base_path}{folder}" for folder in top_level_dirs], pa.string()
    )
    return (
        spark.createDataFrame(pa.table({"location": locations}))
        .selectExpr("string(NULL) AS uri", "location", "bigint(NULL) AS length")
        .mapInArrow(
            lambda batches: expand_directories(batches, recursive=False), LISTING_SCHEMA
        )
        .repartition(spark.sparkContext.defaultParallelism, "location")
        .mapInArrow(
            lambda batches: expand_directories(batches, recursive=True), LISTING_SCHEMA
        )
    )


def repartition_by_read_cost(listing_df: DataFrame) -> DataFrame:
    """Repartition a file listing by estimated read cost, which Spark cannot infer on its own."""
    total_cost = (
        listing_df.agg(F.sum(F.col("length") + _OPEN_COST_BYTES)).first()[0] or 1
    )
    parallelism = listing_df.sparkSession.sparkContext.defaultParallelism
    target_bytes = min(
        _PARTITION_BYTES, max(_BATCH_BYTES, math.ceil(total_cost / parallelism))
    )
    return listing_df.repartition(
        math.ceil(total_cost / target_bytes), "uri"
    ).sortWithinPartitions("uri")


def read_files(
    listing_df: DataFrame, root: str, skip_missing: bool = False
) -> DataFrame:
    """Read each listed file in full and return its ``uri`` and ``payload``.

    The listing may be a streaming DataFrame. In that case set ``skip_missing``, or a file deleted
    after it was listed would block the stream permanently.
    """
    root_uri = to_arrow_uri(FileSystem(listing_df.sparkSession, root).qualify(root))

    def read_partition(batches):
        arrow_fs, base_path = fs.FileSystem.from_uri(root_uri)
        rows, buffered_bytes = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                try:
                    with arrow_fs.open_input_file(row["location"]) as file:
                        content = file.read()
                except FileNotFoundError:
                    if (
                        skip_missing
                        and arrow_fs.get_file_info(base_path).type
                        != fs.FileType.NotFound
                    ):
                        continue
                    raise
                rows.append({"uri": row["uri"], "content": content})
                buffered_bytes += len(row["uri"]) + len(content)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    contents_df = listing_df.select("uri", "location").mapInArrow(
        read_partition, "uri string, content binary"
    )
    return contents_df.selectExpr("uri", "string(content) AS payload")
