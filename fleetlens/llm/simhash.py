"""Near-duplicate document detection using SimHash fingerprints.

The search follows Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (2007).
Each fingerprint is split into b blocks. Two fingerprints within Hamming distance d share at least
b - d blocks, so joining on every combination of b - d blocks finds all such pairs.
"""

from itertools import combinations, islice, repeat
from math import comb

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetlens.llm.corpus import row_key, unique_column_name, utf8_bytes
from fleetlens.llm.workers import with_row_results
from fleetlens.operators.graph import connected_components
from fleetlens.sources.parquet import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_MAX_MASKS = 256
# Larger buckets are salted into cells of about this size for the first comparison pass.
_CELL_SIZE = 16
# Their remaining comparisons are split into tiles of about this many fingerprints per side.
_TILE_SIZE = 256


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within ``max_distance`` bits.

    Returns one row per input row with only these columns: ``doc_id``, ``key`` (see ``row_key``),
    ``fingerprint`` (64 bits as a signed long), ``group`` and ``component_id`` (the group's minimum
    ``doc_id``). The search is exact regardless of how many fingerprints share a block.

    Null or blank text has fingerprint 0, which is matched like any other. Duplicate rows belong to
    the same group. Null ids are ignored when taking the minimum, so ``component_id`` is null only
    if every ``doc_id`` in the group is null. Empty input returns an empty DataFrame.
    """
    if shingle_words < 1 or not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(
            "shingle_words must be positive, and max_distance between 0 and 63"
        )
    hashed = with_row_results(
        docs,
        lambda text: (fingerprint(text, shingle_words),),
        [utf8_bytes()],
        "fingerprint long",
    )
    fingerprints = materialize(
        hashed.select("doc_id", row_key().alias("key"), "fingerprint")
    )
    # Partial aggregation deduplicates before the shuffle; only distinct fingerprints are compared.
    by_fingerprint = fingerprints.groupBy(F.col("fingerprint").alias("node"))
    nodes = materialize(by_fingerprint.agg(F.min("doc_id").alias("least_id")))
    groups = _link(nodes, build_block_masks(nodes.count(), max_distance), max_distance)
    component_ids = groups.groupBy("group").agg(F.min("least_id").alias("component_id"))
    # Materialize so adaptive query execution can split the skewed join when a group is very large.
    components = groups.join(materialize(component_ids), "group").withColumnRenamed(
        "node", "fingerprint"
    )
    return fingerprints.join(components, "fingerprint").select(
        *fingerprints.columns, "group", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the minimum ``doc_id`` per group, preserving all columns."""
    key_col = unique_column_name(docs, "key")
    canonical_key = F.min(F.struct(F.isnull("doc_id"), "doc_id", "key"))["key"].alias(
        key_col
    )
    representatives = (
        find_near_duplicates(docs, shingle_words, max_distance)
        .groupBy("group")
        .agg(canonical_key)
    )
    distinct_docs = docs.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return distinct_docs.join(
        materialize(representatives.select(key_col)), key_col, "left_semi"
    ).drop(key_col)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash from the bits set in over half of the XXH64 shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Shingles are joined with
    single spaces and weighted by frequency. Non-blank text with fewer than ``shingle_words`` words
    forms a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def build_block_masks(count: int, max_distance: int) -> list[int]:
    """Build signed bitmasks so any pair within ``max_distance`` bits matches under at least one.

    More blocks produce wider masks, but also more masks. Uses the fewest blocks that make bucket
    collisions rare among ``count`` unrelated fingerprints. The block count affects only
    performance, not the matches found.
    """
    n_blocks = max_distance + 1
    while (
        _FINGERPRINT_BITS * (n_blocks - max_distance) // n_blocks <= count.bit_length()
        and n_blocks < _FINGERPRINT_BITS
        and comb(n_blocks + 1, max_distance) <= _MAX_MASKS
    ):
        n_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(offset, _FINGERPRINT_BITS, n_blocks))
        for offset in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _link(nodes: DataFrame, masks: list[int], max_distance: int) -> DataFrame:
    """Add ``group``, the connected component of each fingerprint in the ``node`` column."""
    bucket_keys = (
        F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask)) for mask in masks
    )
    entries = nodes.select("node", F.explode(F.array(*bucket_keys)).alias("bucket"))
    sizes = materialize(
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    members = materialize(entries.join(sizes, "bucket"))

    salted = members.select(
        "bucket",
        _random_salt("node", _num_splits("size", _CELL_SIZE)).alias("cell"),
        "node",
    )
    edges = (
        salted.withColumnRenamed("node", "src")
        .join(salted.withColumnRenamed("node", "dst"), ["bucket", "cell"])
        .filter(
            (F.col("src") < F.col("dst"))
            & _is_within_hamming_distance("src", "dst", max_distance)
        )
    )
    groups = materialize(
        connected_components(nodes, edges).withColumnRenamed("component", "group")
    )

    skewed_buckets = materialize(
        members.filter(F.col("size") > _CELL_SIZE).join(groups, "node")
    )
    group_nodes = groups.selectExpr(
        "node AS fingerprint", "least_id", "`group` AS node"
    )
    merged = connected_components(
        group_nodes, _find_cross_group_edges(skewed_buckets, max_distance)
    )
    return materialize(
        merged.selectExpr("fingerprint AS node", "least_id", "component AS `group`")
    )


def _find_cross_group_edges(skewed_buckets: DataFrame, max_distance: int) -> DataFrame:
    """Find edges between groups that the salted first pass missed in skewed buckets.

    The skew comes from near-duplicates, most of which the first pass has already merged into one
    group. Pairs within that largest group can be skipped. Every other member is compared against
    the whole bucket, using tiles to distribute the comparisons across tasks.
    """
    group_counts = skewed_buckets.groupBy("bucket", "group").count().groupBy("bucket")
    largest_group = F.max(F.struct("count", "group")).alias("largest")
    members = skewed_buckets.join(
        materialize(group_counts.agg(largest_group)), "bucket"
    ).withColumns(
        {
            "rows": _num_splits(F.col("size") - F.col("largest.count"), _TILE_SIZE),
            "columns": _num_splits("size", _TILE_SIZE),
        }
    )
    small_group_members = members.filter("`group` != largest.`group`").select(
        "bucket",
        _random_salt("node", F.col("rows")).alias("row"),
        F.expr("explode(sequence(0, columns - 1)) AS column"),
        F.col("node").alias("outsider"),
        F.col("group").alias("src"),
    )
    all_members = members.filter("rows > 0").select(
        "bucket",
        F.expr("explode(sequence(0, rows - 1)) AS row"),
        _random_salt("node", F.col("columns")).alias("column"),
        "node",
        F.col("group").alias("dst"),
    )
    return small_group_members.join(all_members, ["bucket", "row", "column"]).filter(
        (F.col("src") != F.col("dst"))
        & _is_within_hamming_distance("outsider", "node", max_distance)
    )


def _num_splits(count: Column | str, size: int) -> Column:
    return F.ceil(F.try_divide(count, F.lit(size)))


def _random_salt(node_col: str, num_splits: Column) -> Column:
    """Return a hash-based salt in ``[0, num_splits)``, computed independently for each bucket."""
    return F.pmod(F.xxhash64("bucket", node_col), F.greatest(num_splits, F.lit(1)))


def _is_within_hamming_distance(left: str, right: str, max_distance: int) -> Column:
    return F.bit_count(F.col(left).bitwiseXOR(F.col(right))) <= max_distance
