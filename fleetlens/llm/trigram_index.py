"""An inverted index from trigrams to documents, built and searched with DataFrame functions.

Each posting list is split into blocks of 64 consecutive ids, and each block is stored as a 64-bit
bitmap of its documents. Intersection and union of postings are then bitwise operations within a
block, and a trigram that occurs in every document does not cause data skew.
"""

import string
from collections.abc import Collection, Mapping
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.corpus import utf8_bytes
from fleetlens.llm.trigram_query import AllOf, Query


def doc_block_id() -> Column:
    """Return the id of the block that contains a row's ``doc_id``."""
    return F.shiftright(_doc_id_or_zero(), 6)


def doc_bit() -> Column:
    """Return the bitmask for a row's ``doc_id`` within its block."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), _doc_id_or_zero().bitwiseAND(63).cast("int")
    )


def build_index(docs: DataFrame, trigrams: Collection[str]) -> DataFrame:
    """Build postings (``trigram``, ``block``, ``documents``) for lowercase ASCII ``trigrams``.

    Each text is scanned once, regardless of the number of trigrams. Rows with the same ``doc_id``
    share a bit, and a null id is treated as 0; both can only add false-positive candidates.
    """
    case_variants = {
        "".join(letters)
        for trigram in trigrams
        for letters in product(*({letter, letter.upper()} for letter in trigram))
    }
    texts_df = docs.select(doc_block_id(), doc_bit(), utf8_bytes()).toDF(
        "block", "bit", "data"
    )
    # Extract trigrams from short chunks, since Spark may copy the source value for each position.
    chunks_df = texts_df.filter("length(data) >= 3").selectExpr(
        "block",
        "bit",
        "explode(transform(array(data), d ->"
        " transform(sequence(1, length(d) - 2, 64), at -> substring(d, at, 66)))[0]) AS stretch",
    )
    matches_df = (
        chunks_df.selectExpr("*", "explode(sequence(1, length(stretch) - 2)) AS at")
        .selectExpr("block", "bit", "string(substring(stretch, at, 3)) AS spelling")
        .filter(F.col("spelling").isin(sorted(case_variants)))
    )
    trigram = F.translate("spelling", string.ascii_uppercase, string.ascii_lowercase)
    return matches_df.groupBy(trigram.alias("trigram"), "block").agg(
        F.bit_or("bit").alias("documents")
    )


def search(index_df: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return the blocks that contain at least one candidate document.

    The output columns are ``block`` and ``candidates``, a struct with one bitmap per query. The
    index must cover every trigram in the queries, and each query must have at least one trigram.
    """
    entries = F.collect_list(F.struct("trigram", "documents"))
    blocks_df = index_df.groupBy("block").agg(
        F.map_from_entries(entries).alias("postings")
    )

    def build_bitmap(query: Query) -> Column:
        if isinstance(query, str):
            return F.coalesce(F.try_element_at("postings", F.lit(query)), F.lit(0))
        if isinstance(query, AllOf):
            return reduce(lambda a, b: a.bitwiseAND(b), map(build_bitmap, query.parts))
        return reduce(lambda a, b: a.bitwiseOR(b), map(build_bitmap, query.parts))

    bitmaps = F.struct(
        *(build_bitmap(query).alias(name) for name, query in queries.items())
    )
    bitmaps_df = blocks_df.select("block", bitmaps.alias("candidates"))
    return bitmaps_df.filter(
        reduce(or_, (bitmaps_df.candidates[name] != 0 for name in queries))
    )


def _doc_id_or_zero() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
