"""Tests for the quality classifier, evaluated on held-out documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import byte_cnn, jobs
from fleetlens.llm.corpus import read_table
from fleetlens.llm.quality_classifier import fit_classifier, is_held_out, score_quality
from tests.compare import collect_sorted_rows
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tables(spark, sample_dir):
    return [read_table(spark, sample_dir, name) for name in ("documents", "labels")]


@pytest.fixture(scope="module")
def network(tables):
    return fit_classifier(*tables, steps=60)


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dict(read_sample_rows(data_dir, "labels", "doc_id", "quality"))
    scored_rows = collect_sorted_rows(jobs.quality_scores(spark, data_dir))
    assert len(scored_rows) == len(read_sample_rows(data_dir, "documents", "doc_id"))
    for doc_id, held_out, score, predicted in scored_rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    for label, min_recall in ((0, 0.95), (1, 0.99)):
        predictions = [
            row[3] for row in scored_rows if row[1] and labels.get(row[0]) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions)


def test_training_ignores_held_out_invalid_and_duplicate_labels(spark, tables, network):
    docs_df, labels_df = tables
    flipped_df = labels_df.withColumn(
        "quality", F.abs(is_held_out().cast("int") - F.col("quality"))
    )
    invalid_df = spark.sql("VALUES (NULL, 1, 0), (1, NULL, 0), (2, 7, 0), (-77, 0, 0)")
    duplicated_df = docs_df.union(docs_df).repartition(5)
    retrained = fit_classifier(
        duplicated_df, flipped_df.union(invalid_df).union(flipped_df), steps=60
    )
    assert all(map(np.array_equal, vars(network).values(), vars(retrained).values()))


def test_edge_case_scores_depend_only_on_text(spark, network):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "score predicted"
    )
    scored_rows = collect_sorted_rows(score_quality(docs_df, network), "text", "score")
    assert len(scored_rows) == len(make_edge_case_rows())
    for text, score in scored_rows:
        assert score == pytest.approx(
            network.probabilities([(text or "").encode()])[0], abs=1e-5
        )
    assert score_quality(documents(spark, []), network).count() == 0


def test_scores_default_to_one_half_without_labels(tables):
    docs_df, labels_df = tables
    assert (
        fit_classifier(docs_df, labels_df.limit(0))
        .probabilities([b"", b"text"])
        .tolist()
        == [0.5] * 2
    )


@pytest.mark.parametrize("length", [8, 127, 128, 129, 249, 250, 1000])
def test_chunks_cover_every_convolution_window(length):
    text = np.random.default_rng(length).integers(0, 255, length, np.uint8).tobytes()
    chunks = [chunk.tobytes() for chunk in byte_cnn.split_into_chunks(text)]
    assert all(
        any(text[i : i + 8] in chunk for chunk in chunks) for i in range(length - 7)
    )


def test_trailing_noise_lowers_long_text_score(network):
    clean_text = prose(1, 5000).encode()
    clean_score, noisy_score = network.probabilities(
        [clean_text, clean_text + b" junk### junk$$$" * 2000]
    )
    assert noisy_score < clean_score


def test_gradients_match_finite_differences(network):
    model_fp64 = byte_cnn.ByteCnn(
        *(weight.astype(float) for weight in vars(network).values())
    )
    texts = [prose(1, 10).encode(), b"no no no no no no no no"]
    labels = np.array([0, 1])
    gradients = model_fp64.gradients(
        np.concatenate([byte_cnn.split_into_chunks(t) for t in texts]), labels
    )

    def compute_loss():
        return -np.log(np.abs(1 - labels - model_fp64.probabilities(texts))).mean()

    for weight, gradient in zip(vars(model_fp64).values(), vars(gradients).values()):
        index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        weight.flat[index] += 1e-6
        assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
            gradient.flat[index], rel=1e-2
        )
