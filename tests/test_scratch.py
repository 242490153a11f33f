"""Tests that cleanup deletes scratch tables and never deletes unrelated paths."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from fleetlens.sources.filesystem import FileSystem
from fleetlens.sources.parquet import scratch_tables


def test_scratch_tables_retains_only_latest_table_and_cleans_up_on_exit(spark):
    with scratch_tables(spark, keep_last=1) as materialize:
        first = materialize(spark.range(5))
        second = materialize(first.filter("id > 1"))
        files = [Path(urlparse(df.inputFiles()[0]).path) for df in (first, second)]
        assert [file.exists() for file in files] == [False, True]
        assert second.count() == 3
    assert not files[1].exists()


def test_remove_own_folder_rejects_unowned_folder(spark, tmp_path):
    with pytest.raises(PermissionError):
        FileSystem(spark, str(tmp_path)).remove_own_folder(str(tmp_path))
    assert tmp_path.exists()
