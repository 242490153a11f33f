"""Tests for size-bounded batching."""

import pyarrow as pa

from fleetlens.llm.workers import batch_by_size, prepare_workers, slice_by_bytes
from fleetlens.session import temporary_conf

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_slices_cover_all_rows_and_split_after_long_text():
    texts = pa.array(["ab", "", "c" * 50, "de", "f", "g" * 9, "h"])
    assert slice_by_bytes(texts, 10) == [slice(0, 3), slice(3, 6), slice(6, 7)]


def test_batches_flush_at_size_limit():
    assert list(batch_by_size([3, 1, 9, 2], lambda size: size, 4)) == [[3, 1], [9], [2]]


def test_prepare_workers_preserves_configured_batch_limit(spark):
    with temporary_conf(spark, {MAX_BATCH_BYTES_KEY: "32m"}):
        prepare_workers(spark)
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "32m"
