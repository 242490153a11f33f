"""Tests for the corpus pipeline, per stage on constructed cases and end to end."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm.decontamination import REMOVAL_MARKER
from fleetlens.sources.parquet import materialize
from tests.compare import collect_sorted_rows
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)

CONFLICTING_COLUMNS = (
    "row score predicted key changed old_hash secrets n_hit clean_text piece offset"
)


@pytest.fixture(scope="module")
def clean_texts(sample_dir):
    high_quality_ids = {
        i
        for i, quality in read_sample_rows(sample_dir, "labels", "doc_id", "quality")
        if quality
    }
    rows = sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    benchmark_prefixes = [
        text[:40] for (text,) in read_sample_rows(sample_dir, "benchmark", "text")
    ]
    texts = [text for i, text in rows if i in high_quality_ids and len(text) > 1500]
    return [
        text
        for text in texts
        if not any(
            substring in text for substring in [*benchmark_prefixes, *"0123456789"]
        )
    ]


def run_pipeline_stages(spark, docs_df, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs_df, data_dir))
        )
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
    return results


def test_stages_filter_and_redact_while_preserving_clean_documents(
    spark, sample_dir, clean_texts
):
    clean_text, text_for_leak, text_for_secret = clean_texts[:3]
    item, other_item = (
        text.rstrip(".")
        for (text,) in read_sample_rows(sample_dir, "benchmark", "text")[:2]
    )
    rows = [
        (1, clean_text),
        (2, clean_text),
        (3, clean_text + " Ende."),
        # The low-quality text and the credential below are synthetic test data.
        (4, "### ".join(clean_text.split())),
        (5, f"{text_for_leak}\n{item}."),
        (6, other_item + "."),
        (7, text_for_secret + ' token = "made-up-for-the-test"'),
    ]
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    results = run_pipeline_stages(
        spark, with_conflicting_columns(docs_df, CONFLICTING_COLUMNS), sample_dir
    )
    ids_by_stage = [
        {doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")} for df in results
    ]
    assert ids_by_stage == [
        {1, 2, 3, 5, 6, 7},
        {1, 5, 6, 7},
        {1, 5, 7},
        {1, 5, 7},
        {1, 5, 7},
    ]
    expected_texts = {
        1: clean_text,
        5: f"{text_for_leak}\n{REMOVAL_MARKER}.",
        7: text_for_secret + ' token = "[REDACTED]"',
    }
    passthrough_values = ["mine"] * len(CONFLICTING_COLUMNS.split())
    assert collect_sorted_rows(results[3]) == [
        (i, text, len(text), *passthrough_values) for i, text in expected_texts.items()
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, sample_dir, name, stage):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), CONFLICTING_COLUMNS
    )
    result_df = stage(spark, docs_df, sample_dir)
    if name in ("benchmark_decontamination", "secret_scan"):
        assert collect_sorted_rows(result_df) == collect_sorted_rows(docs_df)
    elif name == "best_fit_packing":
        assert collect_sorted_rows(
            result_df.filter("piece = 0"), "doc_id"
        ) == collect_sorted_rows(docs_df, "doc_id")
    else:
        assert (
            set()
            < set(collect_sorted_rows(result_df))
            <= set(collect_sorted_rows(docs_df))
        )


def test_handles_empty_input(spark, sample_dir):
    assert run_pipeline_stages(spark, documents(spark, []), sample_dir)[-1].count() == 0


def test_end_to_end_run_packs_most_high_quality_documents(spark, sample_dir):
    packed_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            corpus_pipeline.run(spark, sample_dir), "doc_id"
        )
    }
    labels = read_sample_rows(sample_dir, "labels", "doc_id", "quality")
    high_quality_ids, low_quality_ids = (
        {doc_id for doc_id, quality in labels if quality == q} for q in (1, 0)
    )
    assert len(packed_ids & high_quality_ids) > 0.75 * len(high_quality_ids) and len(
        packed_ids & low_quality_ids
    ) < 0.2 * len(low_quality_ids)
