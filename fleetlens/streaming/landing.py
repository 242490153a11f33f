"""Incremental file discovery for raw directories too large for Spark's file source to track.

Executors list the directory tree and append new files to a *registry*, a Parquet table. The stream
reads from that table, so a single checkpoint entry covers thousands of raw files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlens.sources import folders, small_files
from fleetlens.sources.feeds import Feed
from fleetlens.sources.filesystem import FileSystem
from fleetlens.sources.inputs import UNLIMITED_FILE_AGE_OPTIONS
from fleetlens.sources.parquet import new_checkpoint_path, write_parquet
from fleetlens.streaming.runner import start

# The default committer also commits an interrupted append's leftovers, registering files twice.
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


class FileRegistry:
    """A table at ``path`` with one row per feed file. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str, feed: Feed, path: str):
        self._spark = spark
        self._root = root
        self._feed = feed
        self._path = path
        FileSystem(spark, path).make_folder(path)
        self._known = spark.read.schema(small_files.LISTING_SCHEMA).parquet(path)
        self._scratch = new_checkpoint_path(spark, "names")
        self._scratch_files = FileSystem(spark, self._scratch)
        self._copy: str | None = None

    def catch_up(self) -> None:
        """Register all newly arrived files, regardless of their age."""
        known_df = self._known.selectExpr("uri", "true AS known")
        listing_df = folders.list_landed_files(self._spark, self._root, self._feed)
        # The next call reads this full snapshot instead of the registry's many small files.
        snapshot_path = self._scratch_files.name_own_folder(self._scratch)
        snapshot_df = write_parquet(
            listing_df.join(known_df, "uri", "full"), snapshot_path, mode="error"
        )
        new_df = snapshot_df.filter("known IS NULL").drop("known")
        if not new_df.isEmpty():
            writer = small_files.repartition_by_read_cost(new_df).write.options(
                **_COMMITTER_V2_OPTIONS
            )
            writer.parquet(self._path, mode="append")
        if self._copy:
            self._scratch_files.remove_own_folder(self._copy)
        self._known, self._copy = snapshot_df, snapshot_path

    def stream(self) -> DataFrame:
        """Return the registered files as a streaming DataFrame."""
        reader = self._spark.readStream.schema(small_files.LISTING_SCHEMA).options(
            **UNLIMITED_FILE_AGE_OPTIONS
        )
        return reader.parquet(self._path)

    def start(self, interval: str) -> StreamingQuery:
        """Start a query that registers new files at the given interval."""
        rate_df = self._spark.readStream.format("rate").load()
        writer = rate_df.writeStream.foreachBatch(
            lambda _batch_df, _batch_id: self.catch_up()
        )
        return start(writer, f"{self._path}/_checkpoint", interval)


class RawDirectoryWatcher:
    """Streams feeds from the raw directory tree at ``root``, using file registries if possible."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        self._registers: list[FileRegistry] = []

    def documents(self, feed: Feed, path: str) -> DataFrame:
        """Stream a feed's documents for queries whose tables and checkpoints are under ``path``."""
        filesystem = FileSystem(self._spark, path)
        registry_root = f"{path}/landed"
        # An existing stream must keep its original source, or every file would be reprocessed.
        create_registry = not filesystem.exists(
            path
        ) and small_files.is_readable_by_pyarrow(self._spark, self._root)
        if not (create_registry or filesystem.exists(registry_root)):
            return folders.stream_feed(self._spark, self._root, feed)
        registry = FileRegistry(
            self._spark, self._root, feed, f"{registry_root}/{feed.name}"
        )
        registry.catch_up()
        self._registers.append(registry)
        return folders.stream_feed(self._spark, self._root, feed, registry.stream())

    def start(self, interval: str | None) -> list[StreamingQuery]:
        """Start polling for new files for each registry. No-op without an interval."""
        return (
            [registry.start(interval) for registry in self._registers]
            if interval
            else []
        )
