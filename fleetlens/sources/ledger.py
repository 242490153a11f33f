"""A Parquet table with atomic, idempotent loads, backed by a transaction log (the ledger).

Plain Parquet cannot atomically update several partitions and record the load. Each load therefore
writes its changed partitions to a new directory, then commits by publishing a small, versioned
ledger entry with the load ID and the partition directories. A load that fails before committing has
no visible effect. Concurrent writers are not supported.

The ledger directory is never listed. The latest version is found by binary search, and periodic
entries hold a full snapshot of all partitions, so opening a table takes a few dozen reads
regardless of the number of loads.
"""

import json
from bisect import bisect_left
from collections import deque
from collections.abc import Iterable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.sources.filesystem import FileSystem

PART = "part"

# A partition is compacted into one directory once appends have created this many.
_MAX_FOLDERS_PER_PART = 32
_LOADS_PER_FULL_ENTRY = 32
# Retain replaced directories for this many further loads so in-flight queries can still read them.
_GRACE_LOADS = 16


class LedgerTable:
    """A table at ``path``, made up of ``data``, the ``ledger`` and a load ID index in ``loads``.

    An instance only deletes directories that it wrote itself, a number of loads after replacing
    them. Stale directories from earlier runs are listed by ``superseded_folders`` but not deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = FileSystem(spark, path)
        self._count = 0
        self._last: dict = {}
        self._folders: dict[str, list[str]] = {}
        self._expiring: deque[list[str]] = deque()

    def load_count(self) -> int:
        """Return the number of committed loads."""
        self._catch_up()
        return self._count

    def is_new(self) -> bool:
        """Return whether the table has no committed loads."""
        return not self.load_count()

    def loads(self) -> list[str]:
        """Return the committed load IDs, oldest first. This reads the entire ledger."""
        return [self._entry(version)["load"] for version in range(self.load_count())]

    def parts(self) -> list[str]:
        """Return the non-empty partitions in sorted order."""
        self._catch_up()
        return sorted(self._folders)

    def parts_changed_by(self, load_id: str) -> list[str] | None:
        """Return the partitions a load wrote or replaced, or None if it is not committed."""
        self._catch_up()
        if self._last.get("load") == load_id:
            return self._last["changed"]
        if self._files.exists(self._index_path(load_id)):
            return self._entry(int(self._files.read_text(self._index_path(load_id))))[
                "changed"
            ]
        return None

    def has_load(self, load_id: str) -> bool:
        """Return whether a load has been committed."""
        return self.parts_changed_by(load_id) is not None

    def read(
        self, partitions: Iterable[str] | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read a snapshot of some or all partitions. The next loads do not affect the result.

        A table with no loads has no schema yet, so the result is empty with the schema of ``like``.
        """
        if self.is_new():
            if like is None:
                raise FileNotFoundError(f"no load has been applied to {self.path}")
            return like.limit(0)
        selected = self._folders if partitions is None else partitions
        folders = [
            folder
            for partition in selected
            for folder in self._folders.get(partition, [])
        ]
        reader = self.spark.read.schema(StructType.fromJson(self._last["schema"]))
        return reader.parquet(*(f"{self.path}/data/{folder}" for folder in folders))

    def commit(
        self,
        load_id: str,
        rows: DataFrame,
        replacing: Iterable[str] = (),
        gather: bool = True,
    ) -> None:
        """Truncate the ``replacing`` partitions and append ``rows``. No-op if already committed.

        The ``PART`` column of ``rows`` holds the partition value, which must be a path-safe string.
        With ``gather``, each partition is rebalanced into a few well-sized files. Disable it to
        skip the shuffle when the input is already roughly clustered by partition.
        """
        if self.has_load(load_id):
            return
        version = self._count
        previous_folders = self._folders
        replaced_partitions = set(replacing)
        for partition, folders in previous_folders.items():
            if (
                len(folders) >= _MAX_FOLDERS_PER_PART
                and partition not in replaced_partitions
            ):
                rows = rows.unionByName(
                    self.read([partition]).withColumn(PART, F.lit(partition))
                )
                replaced_partitions.add(partition)

        if gather:
            rows = rows.hint("rebalance", PART)
        changes: dict[str, list[str]] = {
            partition: [] for partition in replaced_partitions
        }
        for partition, folder in self._write(rows, version).items():
            changes[partition] = [
                *changes.get(partition, previous_folders.get(partition, [])),
                folder,
            ]
        entry = {
            "load": load_id,
            "schema": rows.drop(PART).schema.jsonValue(),
            "changed": sorted(changes),
            "folders": (
                changes
                if version % _LOADS_PER_FULL_ENTRY
                else previous_folders | changes
            ),
        }
        if version:
            # The latest load is resolved from its entry, so it only needs indexing at the next commit.
            self._files.write(
                self._index_path(self._last["load"]), str(version - 1).encode()
            )
        self._files.publish(self._entry_path(version), json.dumps(entry).encode())
        self._expire(
            [
                folder
                for p in replaced_partitions
                for folder in previous_folders.get(p, [])
            ]
        )

    def superseded_folders(self) -> list[str]:
        """List stale data directories. A retention job may delete them between loads."""
        active = {
            folder for partition in self.parts() for folder in self._folders[partition]
        }
        all_paths = self._files.glob(f"{self.path}/data/*/{PART}=*")
        return [
            path for path in all_paths if "/".join(path.split("/")[-2:]) not in active
        ]

    def _write(self, rows: DataFrame, version: int) -> dict[str, str]:
        """Write rows to a new directory and return each written partition's relative path."""
        output_dir = self._files.name_own_folder(f"{self.path}/data/{version}")
        rows.write.partitionBy(PART).parquet(output_dir)
        partitions = (
            path.rpartition("=")[2]
            for path in self._files.glob(f"{output_dir}/{PART}=*")
        )
        return {p: f"{output_dir.rpartition('/')[2]}/{PART}={p}" for p in partitions}

    def _expire(self, replaced_folders: list[str]) -> None:
        paths = (f"{self.path}/data/{folder}" for folder in replaced_folders)
        self._expiring.append(list(filter(self._files.is_own_folder, paths)))
        if len(self._expiring) > _GRACE_LOADS:
            for path in self._expiring.popleft():
                self._files.remove_own_folder(path)

    def _catch_up(self) -> None:
        """Refresh the cached table state from entries published since the last refresh."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._entry_path(version))

        step = 1
        while not is_missing(upper_bound := self._count + step - 1):
            step *= 2
        count = bisect_left(range(upper_bound), True, self._count, key=is_missing)
        snapshot_version = count - 1 - (count - 1) % _LOADS_PER_FULL_ENTRY
        for version in range(max(self._count, snapshot_version), count):
            self._last = self._entry(version)
            merged = (
                {} if version == snapshot_version else self._folders
            ) | self._last["folders"]
            self._folders = {
                partition: folders for partition, folders in merged.items() if folders
            }
        self._count = count

    def _entry(self, version: int) -> dict:
        return json.loads(self._files.read_text(self._entry_path(version)))

    def _entry_path(self, version: int) -> str:
        return f"{self.path}/ledger/{version:012d}.json"

    def _index_path(self, load_id: str) -> str:
        return f"{self.path}/loads/{quote(load_id, safe='')}.txt"
