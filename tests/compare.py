"""Helpers for comparing query results with each other and with DuckDB."""

import io
import math
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlens.sources.inputs import SCHEMAS


def run_duckdb(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, preserving their order."""
    return _as_arrow(result).to_pylist()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted row tuples, with nulls last."""
    table = _as_arrow(result)
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(
        zip(*values), key=lambda row: [(value is None, value) for value in row]
    )


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert _describe_schema(actual.schema) == _describe_schema(expected.schema)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sort_for_comparison(actual), _sort_for_comparison(expected)
    ):
        assert all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, interpreting it as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _describe_schema(schema: pa.Schema) -> list[tuple[str, str]]:
    def describe_type(data_type: pa.DataType) -> str:
        if pa.types.is_timestamp(data_type):
            return "instant" if data_type.tz else "wall time"
        return str(data_type)

    return [(field.name, describe_type(field.type)) for field in schema]


def _sort_for_comparison(table: pa.Table) -> list[tuple]:
    """Sort by non-float columns first, so that rounding errors cannot reorder rows."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    columns = (table[field.name] for field in fields)
    normalized = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c for c in columns
    )

    def sort_key(row: tuple) -> list:
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    return sorted(zip(*(column.to_pylist() for column in normalized)), key=sort_key)


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
