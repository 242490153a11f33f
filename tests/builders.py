"""Helpers for building small test inputs."""

import math
import os
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens.sources.inputs import SCHEMAS

# Noon on 22 October 2025 in the default time zone.
NOON = 1_761_127_200
HOME = (50.0, 15.0)
METRES_PER_DEGREE = 6_371_000 * math.pi / 180


def frame(spark: SparkSession, ddl: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(_build_arrow_table(ddl, rows), StructType.fromDDL(ddl))


def input_frame(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the schema of the given input table."""
    return frame(spark, SCHEMAS[table_name], rows)


def write_input(
    data_dir: Path, table_name: str, rows: Iterable[dict], days_old: int = 0
) -> None:
    """Atomically add a Parquet file to an input table, so streams never read a partial file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _build_arrow_table(SCHEMAS[table_name], rows), table_dir / ".landing"
    )
    backdate(table_dir / ".landing", days_old)
    (table_dir / ".landing").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def backdate(path: Path, days: int) -> None:
    """Move a file's modification time back to simulate a restored file."""
    mtime = path.stat().st_mtime - 86_400 * days
    os.utime(path, (mtime, mtime))


def at(epoch_s: float) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return datetime.fromtimestamp(epoch_s, UTC)


def offset(
    origin: tuple[float, float], north_m: float, east_m: float
) -> tuple[float, float]:
    """Return the (lat, lon) position the given metres north and east of the origin."""
    lat, lon = origin
    delta_lon = east_m / (METRES_PER_DEGREE * math.cos(math.radians(lat)))
    return lat + north_m / METRES_PER_DEGREE, (lon + delta_lon + 180) % 360 - 180


def great_circle_m(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the great-circle distance in metres, computed from the chord length."""

    def to_unit_vector(position: tuple[float, float]) -> tuple[float, float, float]:
        lat, lon = map(math.radians, position)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(min(1, math.dist(to_unit_vector(a), to_unit_vector(b)) / 2))
    )


def report(offset_s: int, north_m: float | None, **fields) -> dict:
    """Build an in-service vehicle report, `offset_s` after NOON and `north_m` north of HOME."""
    lat, lon = (None, None) if north_m is None else offset(HOME, north_m, 0)
    return {
        "bike_id": "v",
        "vehicle_type_id": "scooter",
        "pricing_plan_id": "basic",
        "lat": lat,
        "lon": lon,
        "is_disabled": False,
        "is_reserved": False,
        "last_reported": NOON + offset_s,
        "fetched_at": at(NOON + offset_s + 5),
        **fields,
    }


def listing(
    offset_s: float, entry_pos: int = 0, folder: str | None = None, **fields
) -> dict:
    """Build a static feed entry fetched `offset_s` seconds after NOON."""
    fetched_at = at(NOON + offset_s)
    filename = f"area/static/{folder or fetched_at.date()}/feed_{fetched_at:%Y%m%dT%H%M%S}.json"
    return {
        "filename": filename,
        "entry_pos": entry_pos,
        "fetched_at": fetched_at,
        **fields,
    }


def tiers(*triples: tuple) -> list[dict]:
    """Build pricing tiers from (start, interval, rate) tuples."""
    return [dict(zip(("start", "interval", "rate"), triple)) for triple in triples]


def _build_arrow_table(ddl: str, rows: Iterable[tuple | dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)
