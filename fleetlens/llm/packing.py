"""Sequence packing for training, splitting only documents longer than the sequence capacity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.corpus import text_or_empty
from fleetlens.llm.packing_plan import PackingPattern, plan_sequences
from fleetlens.llm.tokenizer import SLICE_BYTES, Vocabulary, encode, ids_to_binary_array
from fleetlens.llm.workers import map_batches, slice_by_bytes
from fleetlens.sources.parquet import materialize

MAX_SEQUENCE_LENGTH = 4096

# Maximum number of salted groups used for row numbering, plus one per distinct length.
_MAX_GROUPS = 1 << 16
_MIN_GROUP_ROWS = 64


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize documents, append ``eos_id``, and split those longer than ``capacity``.

    Returns one row per piece with only these columns: ``doc_id``, ``piece`` (zero-based),
    ``start`` (token offset in the document), ``length`` and ``ids`` (see
    ``tokenizer.TOKEN_ID_DTYPE``). Only a document's last piece can be shorter than ``capacity``.
    Null or empty text yields one piece containing just the EOS token. Each input row is treated
    as a separate document, even if its ``doc_id`` is null or duplicated.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], SLICE_BYTES):
                ids, token_counts = encode(batch["text"][rows], vocabulary, eos_id)
                piece_counts = -(-token_counts // capacity)
                doc_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
                piece = (
                    np.arange(len(doc_idx))
                    - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
                )
                start = piece * capacity
                length = np.minimum(token_counts[doc_idx] - start, capacity)
                doc_ids = batch["doc_id"][rows].take(doc_idx)
                yield [doc_ids, piece, start, length, ids_to_binary_array(ids, length)]

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece to a sequence, adding or replacing ``sequence_id`` and ``offset``.

    A global packing plan is computed from the ``length`` histogram, which has at most
    ``capacity`` rows. Pieces of each length are then numbered in parallel, and the n-th piece is
    assigned to the plan's n-th slot for that length. Sequence ids start at 0, and each sequence
    is filled contiguously from offset 0. Sequences with the same pattern have consecutive ids,
    so shuffle them before training.

    Every row gets its own slot, including duplicates. Raises ``ValueError`` if a length is null
    or not between 1 and ``capacity``. Drop ``ids`` first if only the assignments are needed: all
    columns are materialized once and shuffled once.
    """
    spark = pieces.sparkSession
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    slots = F.broadcast(_places(spark, plan_sequences(histogram, capacity)))
    joined = _add_row_number_by_length(materialized, histogram).join(slots, "length")
    return joined.filter(
        "number >= first AND number < first + copies * sequences"
    ).selectExpr(
        "piece.*",
        "first_sequence + (number - first) div copies AS sequence_id",
        "first_offset + (number - first) % copies * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into ``ids``, ``offsets`` and ``doc_ids``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", ids, "pieces.offset", "pieces.doc_id")
        .toDF("sequence_id", "ids", "offsets", "doc_ids")
    )


def _add_row_number_by_length(
    pieces: DataFrame, histogram: dict[int, int]
) -> DataFrame:
    """Return ``piece``, ``length`` and a zero-based row ``number`` within each length.

    Frequent lengths are salted across tasks to avoid skew.
    """
    rows_per_group = max(_MIN_GROUP_ROWS, sum(histogram.values()) // _MAX_GROUPS + 1)
    salt_counts = [
        (length, count // rows_per_group + 1) for length, count in histogram.items()
    ]
    salted = (
        pieces.select(F.struct("*"), "length", F.xxhash64("doc_id", "piece"))
        .toDF("piece", "length", "ticket")
        .join(
            F.broadcast(
                _create_long_dataframe(
                    pieces.sparkSession, salt_counts, "length groups"
                )
            ),
            "length",
        )
        .withColumn("part", F.pmod("ticket", "groups"))
    )
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col(
        "count"
    )
    group_offsets = (
        salted.groupBy("length", "part").count().withColumn("before", offset)
    )
    local_idx = (
        F.row_number().over(Window.partitionBy("length", "part").orderBy("ticket")) - 1
    )
    numbered = salted.withColumn("within", local_idx).join(
        F.broadcast(group_offsets), ["length", "part"]
    )
    return numbered.selectExpr("piece", "length", "before + within AS number")


def _places(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Build a lookup from row-number ranges to sequence slots, one row per pattern and length."""
    rows, assigned_counts, first_sequence = [], {}, 0
    for pieces, num_sequences in patterns:
        offset = 0
        for length, copies in pieces.items():
            first_row = assigned_counts.get(length, 0)
            rows.append(
                (length, first_row, copies, num_sequences, first_sequence, offset)
            )
            assigned_counts[length] = first_row + copies * num_sequences
            offset += copies * length
        first_sequence += num_sequences
    return _create_long_dataframe(
        spark, rows, "length first copies sequences first_sequence first_offset"
    )


def _create_long_dataframe(
    spark: SparkSession, rows: list[tuple], columns: str
) -> DataFrame:
    names = columns.split()
    values = np.array(rows, np.int64).reshape(-1, len(names))
    return spark.createDataFrame(pa.table(dict(zip(names, values.T))))
