"""Table reader and column helpers for text corpora."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def utf8_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def digest(value: Column) -> Column:
    """Return the first 128 bits of a value's SHA-256, for use as a hash key."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 2 * KEY_BYTES))


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a join key that tolerates null or duplicate IDs."""
    return digest(F.concat(text_or_empty("doc_id"), F.lit(":"), text_or_empty()))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any with the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_lookup_column(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` from a key-value table with unique keys. Unmatched rows get null."""
    left_key = unique_column_name(df, "own_key")
    right_key = unique_column_name(df, "other_key")
    joined_df = df.withColumn(left_key, key).join(
        lookup_df.toDF(right_key, output_col),
        F.col(left_key) == F.col(right_key),
        "left",
    )
    return joined_df.drop(left_key, right_key)
