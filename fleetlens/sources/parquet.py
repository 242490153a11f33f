"""Helpers for writing Parquet tables and materializing intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fleetlens.session import temporary_conf
from fleetlens.sources.filesystem import FileSystem

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> DataFrame:
    """Write rows to Parquet and read them back, preserving column names, order and types."""
    writer = rows.write.mode(mode).option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """A path that nothing else uses, in the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    return f"{_get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to the checkpoint directory and return a DataFrame that reads from it.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, it also gives
    the optimizer accurate size statistics for its broadcast decisions.
    """
    return write_parquet(
        rows, new_checkpoint_path(rows.sparkSession, "step"), mode="error"
    )


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, float]:
    """Materialize rows and compute an aggregate metric in the same pass. A null metric becomes 0."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"] or 0


@contextmanager
def scratch_tables(
    spark: SparkSession, keep_last: int | None = None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits.

    With ``keep_last``, each step also cleans up its shuffle files and retains only that many recent
    tables. Peak disk usage then depends on the largest step rather than the sum of all steps.
    """
    root = _get_checkpoint_root(spark)
    filesystem = FileSystem(spark, root)
    table_paths = []
    scratch_dir = filesystem.name_own_folder(f"{root}/scratch")

    def materialize_step(rows: DataFrame) -> DataFrame:
        table_paths.append(f"{scratch_dir}/{uuid.uuid4().hex}")
        with (
            temporary_conf(spark, _SHUFFLE_CLEANUP_CONF) if keep_last else nullcontext()
        ):
            materialized_df = write_parquet(rows, table_paths[-1], mode="error")
        if keep_last and len(table_paths) > keep_last:
            filesystem.remove_own_folder(table_paths.pop(0))
        return materialized_df

    try:
        yield materialize_step
    finally:
        filesystem.remove_own_folder(scratch_dir)


def _get_checkpoint_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlens-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/fleetlens"
