"""Fault injection for simulating job failures at commit time."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from fleetlens.sources.filesystem import FileSystem


@contextmanager
def stopped_at_commit(number: int) -> Iterator[None]:
    """Fail commit ``number`` (zero-based) after its data is written, and assert the block raises."""
    original_publish = FileSystem.publish
    commit_counter = count()

    def publish_or_fail(self, path: str, content: bytes) -> None:
        if next(commit_counter) == number:
            raise OSError("stopped by the test")
        original_publish(self, path, content)

    with patch.object(FileSystem, "publish", publish_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
