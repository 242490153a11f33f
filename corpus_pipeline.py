"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the corpus table directory.
All stages except the last preserve the input columns and update ``n_chars`` for rows whose text
changed. Every stage accepts null ids, null text, duplicate rows and extra columns, and returns
an empty DataFrame for empty input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import packing, quality_classifier, simhash
from fleetlens.llm.corpus import read_table, unique_column_name
from fleetlens.llm.decontamination import decontaminate
from fleetlens.llm.jobs import PACKING_END_ID
from fleetlens.llm.secret_scan import redact_secrets
from fleetlens.llm.tokenizer import word_vocabulary
from fleetlens.sources.parquet import materialize

MAX_HIT_SHARE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``."""
    training_tables = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = quality_classifier.fit_classifier(*training_tables)
    scored_df = quality_classifier.score_quality(_wrap_row(docs), model)
    return scored_df.filter("predicted = 1").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop documents that are more than 50% contaminated."""
    report_df = decontaminate(_wrap_row(docs), read_table(spark, sf_dir, "benchmark"))
    filtered_df = report_df.filter(F.col("n_hit") <= MAX_HIT_SHARE * F.col("n_words"))
    return _unwrap_row_with_text(filtered_df, F.col("clean_text"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a placeholder, without dropping any documents."""
    old_hash_col = unique_column_name(docs, "old_hash")
    redacted_df = redact_secrets(docs.withColumn(old_hash_col, F.xxhash64("text")))
    return _update_char_count(
        redacted_df, F.col(old_hash_col) != F.xxhash64("text")
    ).drop(old_hash_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ``ids`` and sequence position."""
    pieces_df = packing.tokenize_and_split(docs, word_vocabulary(), PACKING_END_ID)
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids"))
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", cut_benchmark_text),
    ("secret_scan", hide_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_row(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct so that operator output cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _unwrap_row_with_text(wrapped_df: DataFrame, text: Column) -> DataFrame:
    """Flatten the struct created by ``_wrap_row``, updating ``text`` and ``n_chars``."""
    changed_col = unique_column_name(wrapped_df.select("row.*"), "changed")
    df = wrapped_df.select(
        F.col("row").withField("text", text).alias("row"),
        (text != F.col("text")).alias(changed_col),
    )
    return _update_char_count(df.select("row.*", changed_col), F.col(changed_col)).drop(
        changed_col
    )


def _update_char_count(docs: DataFrame, is_changed: Column) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn(
        "n_chars", F.when(is_changed, length).otherwise(F.col("n_chars"))
    )
