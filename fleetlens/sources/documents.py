"""Parse raw feed documents and extract their entries.

A *document* is a row with the JSON text in ``payload``, and ``fetched_at`` and ``fetch_id`` as
sort keys. Documents come from a payload table, the archive or the raw directory tree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.json_text import with_parsed_json
from fleetlens.sources.feeds import Feed


def filter_feed_documents(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Return the successful downloads of one feed."""
    return payloads.filter((F.col("feed") == feed.name) & F.isnotnull("payload"))


def parse_documents(
    documents: DataFrame, feed: Feed, entry_type: str | None = None
) -> DataFrame:
    """Parse the feed's array into an ``entries`` column, which is null for unparseable documents.

    A document is unparseable if it is not entirely valid JSON or lacks the array. Entries are
    parsed with the feed's schema unless ``entry_type`` overrides it. Fields are matched by name:
    missing fields are null and unknown fields are ignored.
    """
    entry_type = entry_type or f"struct<{feed.columns_ddl}>"
    schema = f"array<{entry_type}>"
    for key in reversed(f"data.{feed.array}".split(".")):
        schema = f"struct<{key}: {schema}>"
    return (
        with_parsed_json(documents, F.col("payload"), schema, "_document")
        .withColumn("entries", F.col(f"_document.data.{feed.array}"))
        .drop("_document")
    )


def count_entries(documents: DataFrame, feed: Feed) -> DataFrame:
    """Add ``entry_count``, null for unparseable documents, without deserializing entry fields."""
    parsed_df = parse_documents(documents, feed, entry_type="struct<>")
    return parsed_df.withColumn("entry_count", F.array_size("entries")).drop("entries")


def explode_entries(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode to one row per ``entry``, with a zero-based ``entry_pos`` and the fetch ID and time.

    ``extra_cols`` lists additional document columns to pass through.
    """
    # Catalyst adds a filter on the array before an inner explode, which would parse every
    # document twice. An outer explode avoids that filter.
    return parsed_df.select(
        "fetch_id",
        "fetched_at",
        *extra_cols,
        F.posexplode_outer("entries").alias("entry_pos", "entry"),
    ).filter("entry_pos IS NOT NULL")


def flatten_entries(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Apply ``explode_entries`` and expand each entry field into its own column."""
    return explode_entries(parsed_df, *extra_cols).selectExpr(
        "fetch_id",
        "fetched_at",
        *extra_cols,
        "bigint(entry_pos) AS entry_pos",
        "entry.*",
    )
