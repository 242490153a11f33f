"""Build the dashboard datasets from the persisted warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators import insights, revenue
from fleetlens.operators.relational import union_all
from fleetlens.sources import warehouse as tables

_REQUIRED_TABLES = (
    tables.DIM_STATIONS,
    tables.MART_STATION_UTILIZATION_HOURLY,
    tables.MART_FLEET_HEALTH_HOURLY,
    tables.MART_TRIPS_ENRICHED,
)
_LABEL_COLUMNS = ("station_id", "station_name", "hour", "hour_of_day")
_MEASURES = {
    "map": ("latitude", "longitude", "avg_bikes_available", "is_empty"),
    "station": ("avg_bikes_available",),
    "battery": ("fleet_avg_battery", "low_battery_share"),
    "revenue": ("rides", "revenue_pln"),
}


def build_dashboard_tables(
    warehouse: tables.Warehouse, station_name: str | None = None
) -> dict[str, DataFrame]:
    """Return the four panels and the selectable ``station_names``, defaulting to the first name.

    Raises ``FileNotFoundError`` if a table is missing, and ``LookupError`` for an unknown name.
    """
    if missing := [
        table.name for table in _REQUIRED_TABLES if not warehouse.holds(table)
    ]:
        raise FileNotFoundError(
            f"{warehouse.root} lacks {', '.join(missing)}; run build_warehouse"
        )
    stations, utilization, fleet_health, trips = map(
        warehouse.read_table, _REQUIRED_TABLES
    )
    matching_stations = insights.resolve_station_ids(stations, station_name)
    selected_name = matching_stations.agg(F.min("station_name")).first()[0]
    if station_name is not None and selected_name is None:
        raise LookupError(f"no station is named {station_name!r}")
    return {
        "map": insights.build_station_status_map(utilization, stations),
        "station": insights.get_station_availability_series(
            utilization, stations, selected_name
        ),
        "battery": insights.compute_weighted_fleet_battery(fleet_health),
        "revenue": revenue.compute_revenue_by_hour_of_day(trips),
        "station_names": insights.station_names(stations),
    }


def unpivot_panels(panels: dict[str, DataFrame]) -> DataFrame:
    """Unpivot the panels into one long-format table, with one row per measure value."""

    def unpivot_panel(panel: str) -> DataFrame:
        stack_args = ", ".join(f"'{name}', double({name})" for name in _MEASURES[panel])
        stack_expr = f"stack({len(_MEASURES[panel])}, {stack_args}) AS (measure, value)"
        return panels[panel].selectExpr(f"'{panel}' AS panel", "*", stack_expr)

    long_df = union_all(map(unpivot_panel, _MEASURES), fill_missing=True)
    return long_df.select("panel", *_LABEL_COLUMNS, "measure", "value")
