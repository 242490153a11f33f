"""File listing and small-file I/O on any file system that Spark is configured to access."""

import uuid
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession


def to_arrow_uri(qualified_path: str) -> str:
    """Convert a path from ``FileSystem.qualify`` to a PyArrow-compatible URI."""
    return quote(qualified_path.replace("s3a://", "s3://", 1), safe=":/@")


def resolve_executor_filesystem(
    qualified_path: str,
) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow file system and the path within it, for Python code on an executor."""
    return pyarrow.fs.FileSystem.from_uri(to_arrow_uri(qualified_path))


class FileSystem:
    """Wraps the Hadoop file system for ``location``. Deletes only directories that it owns."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own_folders: set[str] = set()

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    def name_own_folder(self, prefix: str) -> str:
        """Generate a unique path from ``prefix`` and register it for ``remove_own_folder``."""
        path = f"{prefix}-{uuid.uuid4().hex}"
        self._own_folders.add(path)
        return path

    def is_own_folder(self, path: str) -> bool:
        """Return whether this instance generated the path or its immediate parent."""
        return path in self._own_folders or path.rpartition("/")[0] in self._own_folders

    def remove_own_folder(self, path: str) -> None:
        """Delete a directory this instance owns. Raise ``PermissionError`` for any other path."""
        if not self.is_own_folder(path):
            raise PermissionError(f"{path} was not made in this run")
        self._fs.delete(self._path(path), True)

    def glob(self, pattern: str) -> list[str]:
        """Return the qualified paths that match a glob pattern, in ascending order."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in matches]

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, path: str, content: bytes) -> None:
        """Create or overwrite a small file."""
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f".draft-{uuid.uuid4().hex}")
        self.write(temp_path.toString(), content)
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"could not publish {path}")
