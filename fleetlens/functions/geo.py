"""Geospatial expressions for spherical and planar (longitude-latitude) geometry."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def is_finite_sql(*values: str) -> str:
    """Build a SQL predicate that is true if all values are finite, and null if any is null."""
    return f"abs({' + '.join(values)}) < double('inf')"


def haversine_m(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the great-circle distance in metres, given names of coordinate columns in degrees.

    The distance is null unless all four coordinates are finite. The squared half chord is
    clamped because floating-point rounding can push it above 1 for antipodal points.
    """
    clamped = (
        f"least(greatest({_half_chord_squared_sql(lat1, lon1, lat2, lon2)}, 0D), 1D)"
    )
    return F.expr(
        f"if({is_finite_sql(lat1, lon1, lat2, lon2)}, {_arc_length_m_sql(clamped)}, NULL)"
    )


def unguarded_haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Build haversine SQL without clamping or finiteness checks, to keep join conditions small.

    Inputs that need those guards produce NaN, which never compares as less than a radius.
    """
    return _arc_length_m_sql(_half_chord_squared_sql(lat1, lon1, lat2, lon2))


def ecef_coordinates_sql(lat: str, lon: str) -> tuple[str, str, str]:
    """Build SQL for a point's Earth-centred (ECEF) x, y and z coordinates in metres."""
    return (
        f"{EARTH_RADIUS_M}D * cos(radians({lat})) * cos(radians({lon}))",
        f"{EARTH_RADIUS_M}D * cos(radians({lat})) * sin(radians({lon}))",
        f"{EARTH_RADIUS_M}D * sin(radians({lat}))",
    )


def ring_edges(ring: Column) -> Column:
    """Return the edges of a ring of ``(lon, lat)`` vertices, including the closing edge."""

    def build_edge(vertex: Column, index: Column) -> Column:
        next_vertex = F.get(ring, (index + 1) % F.size(ring))
        return F.struct(
            vertex["lon"].alias("lon1"),
            vertex["lat"].alias("lat1"),
            next_vertex["lon"].alias("lon2"),
            next_vertex["lat"].alias("lat2"),
        )

    return F.transform(ring, build_edge)


def is_inside_ring(edges: Column, lat: Column, lon: Column) -> Column:
    """Run a point-in-polygon test by casting a ray eastward and applying the even-odd rule."""

    def intersects_ray(edge: Column) -> Column:
        fraction = F.try_divide(lat - edge["lat1"], edge["lat2"] - edge["lat1"])
        spans_latitude = (edge["lat1"] > lat) != (edge["lat2"] > lat)
        return spans_latitude & (
            lon < edge["lon1"] + fraction * (edge["lon2"] - edge["lon1"])
        )

    return F.size(F.filter(edges, intersects_ray)) % 2 == 1


def _half_chord_squared_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )


def _arc_length_m_sql(half_chord_squared: str) -> str:
    return f"{2 * EARTH_RADIUS_M}D * asin(sqrt({half_chord_squared}))"
