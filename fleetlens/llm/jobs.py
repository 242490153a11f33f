"""Jobs that run each operator on a directory of corpus tables and return a compact per-row report.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
Reports use hashes in place of full text and id lists, so runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import packing, quality_classifier, simhash, token_files
from fleetlens.llm.arrays import total
from fleetlens.llm.corpus import read_table, utf8_bytes
from fleetlens.llm.decontamination import decontaminate
from fleetlens.llm.html.extraction import extract_main_text
from fleetlens.llm.quality_rules import apply_quality_rules
from fleetlens.llm.secret_scan import BASE_RULES, find_secrets
from fleetlens.llm.suffixes.dedup import remove_duplicate_substrings
from fleetlens.llm.tokenizer import word_vocabulary
from fleetlens.sources.parquet import new_checkpoint_path

PACKING_END_ID = 1
TOKEN_FILE_END_ID = 2


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 50+ bytes; report removal counts and a hash of the remaining text."""
    return remove_duplicate_substrings(_texts(spark, data_dir), min_bytes=50).select(
        "doc_id",
        F.length(utf8_bytes()).cast("long").alias("n_bytes"),
        total(F.col("removed_spans"), lambda span: span["end"] - span["start"]).alias(
            "n_removed"
        ),
        _count("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return each chunk's position."""
    chunks = packing.tokenize_and_split(
        _texts(spark, data_dir), word_vocabulary(), PACKING_END_ID
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate cluster."""
    hex_fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return simhash.find_near_duplicates(_texts(spark, data_dir)).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def token_binary_output(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files (to a new shared directory by default) and read them back."""
    output_dir = output_dir or new_checkpoint_path(spark, "tokens")
    docs = _texts(spark, data_dir)
    token_files.write_token_files(
        docs, output_dir, word_vocabulary(), TOKEN_FILE_END_ID
    )
    tokenized_docs = token_files.read_token_files(spark, output_dir)
    return tokenized_docs.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained without the held-out labels."""
    docs = _texts(spark, data_dir)
    model = quality_classifier.fit_classifier(
        docs, read_table(spark, data_dir, "labels")
    )
    held_out = quality_classifier.is_held_out().alias("held_out")
    scored_docs = quality_classifier.score_quality(docs, model)
    return scored_docs.select("doc_id", held_out, "score", "predicted")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word statistics, failed line counts and whether it passes the filter."""
    evaluated_docs = apply_quality_rules(_texts(spark, data_dir))
    return evaluated_docs.select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "lost_share"),
        *("n_navigation_lines", "n_boilerplate_lines", "n_punctuation_lines"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials and report full match spans as ``kind:start:end``."""

    def format_findings(findings: Column | str) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return _count(F.filter("secrets", lambda f: f["kind"] == kind)).alias(
            f"n_{kind}"
        )

    base_findings = F.filter("secrets", lambda f: f["rule"] < len(BASE_RULES))
    return find_secrets(_texts(spark, data_dir)).select(
        "doc_id",
        *(count_findings(rule.kind) for rule in BASE_RULES),
        F.sha2(format_findings(base_findings), 256).alias("base_sha256"),
        format_findings("secrets").alias("spans"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and a hash of the matching benchmark ids."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontaminate(_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _count(array_col: Column | str) -> Column:
    return F.size(array_col).cast("long")
