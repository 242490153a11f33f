"""Spatial distance joins implemented as equi-joins on a grid index.

Earth-centred (ECEF) space is divided into cubic cells. Each station is replicated to every cell
within the search radius, and each point is joined on its own cell only. A chord is never longer
than its arc, so no pair is missed, and the poles and antimeridian need no special handling.
Candidate pairs are then filtered by exact distance.

No join hints are used. The station index is materialized first so Spark knows its actual size.
Spark broadcasts it if it is small enough; otherwise it shuffles by cell and splits skewed
partitions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import geo
from fleetlens.settings import SNAP_RADIUS_M
from fleetlens.sources.parquet import materialize

# This minimum cell size ensures that a cell's three indexes fit in one 64-bit key.
_MIN_SIDE_M = 8.0
_INDEX_BITS = 21
_ROUNDING_MARGIN_M = 0.001
_AXES = ("_x", "_y", "_z")


def add_haversine_distance(
    pairs: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str
) -> DataFrame:
    """Add ``distance_m``, the great-circle distance between the two points of each row."""
    return pairs.withColumn("distance_m", geo.haversine_m(lat1, lon1, lat2, lon2))


def join_stations_within_radius(
    points: DataFrame,
    stations: DataFrame,
    radius_m: float = SNAP_RADIUS_M,
    coord_cols: tuple[str, str] = ("lat", "lon"),
) -> DataFrame:
    """Join points to stations strictly within the radius and add ``dist_m``.

    ``coord_cols`` names the points' coordinate columns. ``stations`` must have ``latitude`` and
    ``longitude``, and must not share any column names with ``points``.
    """
    grid = _Grid(radius_m)
    dist_m = geo.unguarded_haversine_sql(*coord_cols, "latitude", "longitude")
    return (
        grid.with_own_cube(points, coord_cols)
        .join(materialize(grid.list_under_cubes(stations)), "_cube")
        .selectExpr("* EXCEPT (_cube)", f"{dist_m} AS dist_m")
        .filter(F.col("dist_m") < radius_m)
    )


def nearness(*point_key: str, station_id: str = "station_id") -> Column:
    """Rank each point's stations from 1 by ``dist_m``, breaking ties by id with nulls last."""
    window = Window.partitionBy(*point_key).orderBy(
        "dist_m", F.asc_nulls_last(station_id)
    )
    return F.row_number().over(window)


def snap_to_nearest_station(
    points: DataFrame,
    stations: DataFrame,
    radius_m: float = SNAP_RADIUS_M,
    coord_cols: tuple[str, str] = ("lat", "lon"),
    output_col: str = "station_id",
) -> DataFrame:
    """Add ``output_col`` with the id of the nearest station within the radius, or null if none."""
    return NearestStationIndex(stations, radius_m).snap(points, coord_cols, output_col)


class NearestStationIndex:
    """A reusable spatial index for snapping points to the nearest station within a radius.

    Ties are broken by lowest id, nulls last. Each point joins to a single row holding its cell's
    candidate stations, and each distance is computed once. The cost is therefore linear in the
    number of nearby stations, with no aggregation after the join. Co-located stations are first
    deduplicated to the lowest id, so shared default coordinates do not inflate the candidate lists.
    """

    def __init__(self, stations: DataFrame, radius_m: float = SNAP_RADIUS_M):
        self._radius_m = radius_m
        self._grid = _Grid(radius_m)
        sites = stations.groupBy("latitude", "longitude").agg(
            F.min("station_id").alias("id")
        )
        sites_by_cell = self._grid.list_under_cubes(sites).groupBy("_cube")
        candidates = F.collect_list(F.struct(*sites.columns)).alias("_sites")
        self._lists = materialize(sites_by_cell.agg(candidates))

    def snap(
        self,
        points: DataFrame,
        coord_cols: tuple[str, str] = ("lat", "lon"),
        output_col: str = "station_id",
    ) -> DataFrame:
        """Add ``output_col`` with the id of the station nearest to ``coord_cols``, or null."""
        dist_m = geo.unguarded_haversine_sql(
            *coord_cols, "_site.latitude", "_site.longitude"
        )
        sort_key = f"struct({dist_m} AS dist_m, isnull(_site.id), _site.id AS id)"
        nearest_id = f"if(_best.dist_m < {self._radius_m}D, _best.id, NULL)"
        return (
            self._grid.with_own_cube(points, coord_cols)
            .join(self._lists, "_cube", "left")
            .withColumn(
                "_best", F.expr(f"array_min(transform(_sites, _site -> {sort_key}))")
            )
            .selectExpr(*points.columns, f"{nearest_id} AS {output_col}")
        )


class _Grid:
    """A 3D grid of cubic cells sized to the search radius and keyed by ``_cube``."""

    def __init__(self, radius_m: float):
        self._radius_m = radius_m
        self._side = f"{max(radius_m, _MIN_SIDE_M)}D"

    def with_own_cube(
        self, points: DataFrame, coord_cols: tuple[str, str]
    ) -> DataFrame:
        """Add ``_cube``, the key of the cell containing each point."""
        indexes = map(self._index, geo.ecef_coordinates_sql(*coord_cols))
        return points.selectExpr("*", f"{_cube_key(*indexes)} AS _cube")

    def list_under_cubes(self, stations: DataFrame) -> DataFrame:
        """Explode each station into one row per cell that may contain a point within the radius."""
        buffer_m = f"{self._radius_m + _ROUNDING_MARGIN_M}D"
        ecef_coords = zip(_AXES, geo.ecef_coordinates_sql("latitude", "longitude"))
        cells = stations.filter(geo.is_finite_sql("latitude", "longitude")).selectExpr(
            "*", *(f"{coord_m} AS {axis}" for axis, coord_m in ecef_coords)
        )
        for axis in _AXES:
            first = self._index(f"{axis} - {buffer_m}")
            last = self._index(f"{axis} + {buffer_m}")
            cells = cells.selectExpr(
                "*", f"explode(sequence({first}, {last})) AS {axis}_index"
            )

        centre = {axis: f"({axis}_index + 0.5D) * {self._side}" for axis in _AXES}
        axis_dists = (
            f"greatest(abs({axis} - {centre[axis]}) - {self._side} / 2, 0)"
            for axis in _AXES
        )
        # Points lie on the Earth's surface, so prune cells centred a full side or more away from it.
        altitude = f"{_euclidean_norm(*centre.values())} - {geo.EARTH_RADIUS_M}D"
        cell_key = _cube_key(*(f"{axis}_index" for axis in _AXES))
        candidates = cells.filter(
            f"{_euclidean_norm(*axis_dists)} <= {buffer_m} AND abs({altitude}) < {self._side}"
        )
        return candidates.selectExpr(*stations.columns, f"{cell_key} AS _cube")

    def _index(self, coord_m: str) -> str:
        return f"floor(({coord_m}) / {self._side})"


def _euclidean_norm(x: str, y: str, z: str) -> str:
    return f"hypot({x}, hypot({y}, {z}))"


def _cube_key(x: str, y: str, z: str) -> str:
    return f"shiftleft({x}, {2 * _INDEX_BITS}) + shiftleft({y}, {_INDEX_BITS}) + {z}"
