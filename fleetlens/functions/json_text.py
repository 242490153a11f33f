"""Strict JSON parsing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}


def with_parsed_json(
    df: DataFrame, text: Column, schema: str, output_col: str
) -> DataFrame:
    """Parse ``text`` into a struct column of type ``schema``, with null for malformed JSON.

    ``from_json`` ignores content after the first value and returns partial results for malformed
    input, so the text is wrapped in an array between two sentinels. These contain the text's own
    hash, which the text cannot forge, so both match only if it is exactly one complete value.
    Spark marks both syntax errors and type mismatches as corrupt records. Only those are reparsed
    to check syntax, so a type mismatch nulls the field without rejecting the whole document.
    """
    sentinel = F.concat(F.lit('{"_seal":'), F.xxhash64(text), F.lit("}"))
    envelope_prefix = F.concat(
        F.lit('{"values":['), sentinel, F.lit(","), text, F.lit(","), sentinel
    )
    envelope = F.concat(envelope_prefix, F.lit('],"complete":true}'))
    element_schema = f"{schema.removesuffix('>')}, _seal: bigint>"
    parsed = F.from_json(
        envelope,
        f"values array<{element_schema}>, complete boolean, flawed string",
        _STRICT_JSON_OPTIONS,
    )
    is_well_formed = F.from_json(envelope, "complete boolean", _STRICT_JSON_OPTIONS)[
        "complete"
    ]
    is_single_value = F.col("_parsed.values._seal") == F.array(
        F.xxhash64(text), F.get("_parsed.values._seal", 1), F.xxhash64(text)
    )
    is_valid = is_single_value & (F.isnull("_parsed.flawed") | is_well_formed)
    return (
        df.withColumn("_parsed", parsed)
        .withColumn(
            output_col, F.when(is_valid, F.get("_parsed.values", 1).dropFields("_seal"))
        )
        .drop("_parsed")
    )
