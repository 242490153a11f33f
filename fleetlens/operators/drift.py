"""Schema drift handling for feeds that add, drop and reorder entry fields over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.sources.documents import explode_entries, parse_documents
from fleetlens.sources.feeds import Feed


def merge_by_field_name(
    documents: DataFrame, feed: Feed, promote: Sequence[str] = ()
) -> DataFrame:
    """Normalize a feed's entries to a single schema without dropping entries or fields.

    Declared fields become typed columns, null when missing. Undeclared fields are stored as JSON
    text in the ``extra_fields`` map, and also become columns if listed in ``promote``. The
    ``field_names`` and ``null_fields`` arrays distinguish missing fields from explicit nulls.
    Non-object elements have no fields and are preserved in ``other_value``.
    """
    # Parse elements individually so that a malformed one cannot invalidate the whole array.
    elements = explode_entries(parse_documents(documents, feed, "string"))
    entry_map = F.when(
        F.col("entry").startswith("{"), F.from_json("entry", "map<string, string>")
    )
    entries = elements.withColumns({"element": F.col("entry"), "entry": entry_map})
    entry = F.col("entry")
    return entries.select(
        F.lit(feed.name).alias("feed"),
        "fetch_id",
        "fetched_at",
        "entry_pos",
        *(
            _parse_as_type(entry[name], dtype).alias(name)
            for name, dtype in feed.fields.items()
        ),
        *(entry[name].alias(name) for name in promote),
        F.map_filter(entry, lambda name, _: ~name.isin(*feed.fields)).alias(
            "extra_fields"
        ),
        F.map_keys(entry).alias("field_names"),
        F.map_keys(F.map_filter(entry, lambda _, value: value.isNull())).alias(
            "null_fields"
        ),
        F.when(entry.isNull(), F.col("element")).alias("other_value"),
    )


def profile_field_usage(merged_entries: DataFrame) -> DataFrame:
    """Compute present, non-null and missing counts and first/last seen times per feed and field."""
    # There are few distinct entry schemas, so aggregate by schema before exploding the fields.
    schema_counts = merged_entries.groupBy("feed", "field_names", "null_fields").agg(
        F.count("*").alias("n"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    # Add a null sentinel field name to every schema; its group holds the feed's total entry count.
    field_names_sql = "array_union(coalesce(field_names, array()), array(string(NULL)))"
    field_stats = (
        schema_counts.selectExpr("*", f"explode({field_names_sql}) AS field_name")
        .groupBy("feed", "field_name")
        .agg(
            F.sum("n").alias("entries"),
            F.expr("sum(if(array_contains(null_fields, field_name), 0, n)) AS filled"),
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )
    )
    feed_total = F.max("entries").over(Window.partitionBy("feed"))
    return field_stats.select(
        "feed",
        "field_name",
        "entries",
        "filled",
        (feed_total - F.col("entries")).alias("missing"),
        "first_fetched_at",
        "last_fetched_at",
    ).filter("field_name IS NOT NULL")


def _parse_as_type(text: Column, dtype: str) -> Column:
    is_nested = "<" in dtype
    return F.from_json(text, dtype) if is_nested else text.try_cast(dtype)
