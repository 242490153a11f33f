"""Run this package's Python functions on executors, over Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens.llm.corpus import with_struct_fields
from fleetlens.sources.filesystem import FileSystem
from fleetlens.sources.parquet import new_checkpoint_path

T = TypeVar("T")

SLICE_BYTES = 1 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and cap Arrow batches at 4 MB unless a limit is already set.

    Spark's 64 MB default is costly because every running task holds several batch copies off-heap.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "4m")
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors where it is not installed, once per SparkContext."""
    context = spark.sparkContext
    if context in _contexts_with_library:
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for name, source in _iter_source_files(
            resources.files("fleetlens"), "fleetlens"
        ):
            zip_file.writestr(name, source)
    path = f"{new_checkpoint_path(spark, 'library')}.zip"
    shared_fs = FileSystem(spark, path)
    shared_fs.publish(path, archive.getvalue())
    context.addPyFile(shared_fs.qualify(path))
    _contexts_with_library.add(context)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[list]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields each output batch as a list of columns."""
    prepare_workers(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in function(batches)
        )

    return df.mapInArrow(map_partition, schema)


def with_batch_results(
    df: DataFrame,
    function: Callable[..., Iterable],
    inputs: list[Column],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, which ``function`` computes from Arrow arrays of ``inputs``.

    Only the input columns are serialized to Python. The first must be a text column, and each call
    receives about ``slice_bytes`` of it. Existing columns are kept unless a new column has the
    same name.
    """
    prepare_workers(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(
                list(function(*(array[rows] for array in arrays))), schema=arrow_schema
            )
            for rows in slice_by_bytes(arrays[0], slice_bytes)
        ]
        return pa.concat_arrays([result.to_struct_array() for result in results])

    # Spark would inline a deterministic UDF into each filter on its result and evaluate it twice.
    udf = F.arrow_udf(process_batch, schema).asNondeterministic()
    return with_struct_fields(df, udf(*inputs))


def with_row_results(
    df: DataFrame, function: Callable[..., tuple], inputs: list[Column], schema: str
) -> DataFrame:
    """Apply ``with_batch_results`` with a function that maps one row's inputs to a result tuple."""

    def map_rows(*arrays: pa.Array) -> Iterable:
        return zip(*map(function, *(array.to_pylist() for array in arrays)))

    return with_batch_results(df, map_rows, inputs, schema)


def slice_by_bytes(texts: pa.Array, slice_bytes: int) -> list[slice]:
    """Return consecutive row slices, each at most ``slice_bytes`` excluding its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    _, starts = np.unique((np.cumsum(sizes) - sizes) // slice_bytes, return_index=True)
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    ]


def iter_row_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row of the record batches as a plain tuple."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def batch_by_size(
    items: Iterable[T], size_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Batch consecutive items, yielding each batch as soon as its total size reaches ``limit``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
