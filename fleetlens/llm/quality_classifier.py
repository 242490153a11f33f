"""Document quality scoring with a byte-level convolutional neural network."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import byte_cnn
from fleetlens.llm.byte_cnn import CHUNK_BYTES, ByteCnn
from fleetlens.llm.corpus import utf8_bytes
from fleetlens.llm.workers import with_batch_results, with_row_results

THRESHOLD = 0.3
NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_chunks: int = 16,
    steps: int = 400,
    seed: int = 0,
) -> ByteCnn:
    """Train a classifier to predict ``labels.quality`` using only the text in ``docs``.

    Training runs locally on a bounded sample: at most ``max_documents`` labelled documents,
    selected by id hash, with at most ``max_chunks`` evenly spaced chunks from each. The defaults
    cap the sample at 8 MB.

    Holdout ids, null ids, labels other than 0 and 1, and ids with conflicting labels are excluded.
    Duplicate rows count once. If either class is missing, all texts get the same score.
    """
    sampled_labels = (
        labels.filter(
            F.col("doc_id").isNotNull() & ~is_held_out() & F.col("quality").isin(0, 1)
        )
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("other_label"))
        .filter("label = other_label")
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
        .limit(max_documents)
    )

    def sample_chunks(text: bytes) -> tuple[bytes]:
        chunks = byte_cnn.split_into_chunks(text)
        indices = (
            np.linspace(0, len(chunks) - 1, min(len(chunks), max_chunks))
            .round()
            .astype(int)
        )
        return (chunks[indices].tobytes(),)

    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    sample = (
        with_row_results(labelled, sample_chunks, [utf8_bytes()], "chunks binary")
        .select("doc_id", "label", "chunks")
        .distinct()
        .orderBy(F.xxhash64("doc_id", "chunks"), "doc_id")
        .limit(max_documents)
        .collect()
    )
    examples = [
        np.frombuffer(row.chunks, np.uint8).reshape(-1, CHUNK_BYTES) for row in sample
    ]
    return byte_cnn.train(
        examples, np.array([row.label for row in sample]), steps, seed
    )


def score_quality(
    docs: DataFrame, model: ByteCnn, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace ``score`` (probability of good quality) and ``predicted`` (0 or 1).

    The score depends only on the full, untruncated ``text``, so duplicate rows get the same score.
    Null text is scored as an empty string. A score equal to ``threshold`` predicts 1. Requires no
    shuffle. Empty input returns an empty DataFrame.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [model.probabilities(texts.to_pylist())]

    scored = with_batch_results(docs, score_batch, [utf8_bytes()], "score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
