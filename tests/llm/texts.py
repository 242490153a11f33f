"""Helpers for building small test corpora. All text is synthetic."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

_SYLLABLES = "ba be di do ka ku la li ma mo na ne ra ri sa so ta tu ö ñé".split()


def prose(seed: int, num_words: int) -> str:
    """Generate sentences of random words. Different seeds produce texts with almost no overlap."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[pos : pos + 9]).capitalize() + "."
        for pos in range(0, num_words, 9)
    )
    return " ".join(sentences)


def make_edge_case_rows() -> list[Row]:
    """Return nulls, empty and blank texts, duplicate rows and IDs, unusual Unicode and a very long text."""
    return [
        (-3, prose(900, 30)),
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "x"),
        (9005, prose(901, 60)),
        (9005, prose(901, 60)),
        (9005, prose(902, 60)),
        (None, prose(901, 60)),
        (None, prose(903, 20)),
        (None, None),
        (
            9006,
            "ΟΔΟΣ İ ǅ 😀😀 e\u0301 \u0301a no\u00a0break\u2028line\x85next \x00 \x1c 日本語。"
            * 3,
        ),
        (2**62, prose(904, 40_000)),
    ]


def documents(
    spark: SparkSession, rows: list[Row], id_col: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame of IDs and texts with three partitions."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {id_col: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add sentinel columns whose names collide with those an operator uses."""
    return df.withColumns({name: F.lit("mine") for name in column_names.split()})


def read_sample_rows(
    data_dir: str | Path, table_name: str, *columns: str
) -> list[tuple]:
    """Read the given columns of a sample Parquet table as row tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def in_order(rows: list[tuple]) -> list[tuple]:
    """Sort rows with nulls last, matching ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
