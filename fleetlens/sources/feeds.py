"""Storage locations and entry schemas of the six GBFS feeds."""

from collections.abc import Mapping
from dataclasses import dataclass, field

STATIC_FOLDER = "static"

# Matches the download timestamp in a file name, formatted as yyyyMMdd'T'HHmmss.
STAMP_PATTERN = "[0-9]{8}T[0-9]{6}"


@dataclass(frozen=True)
class Feed:
    """Definition of a GBFS feed.

    Attributes:
        name: The feed's name in the GBFS standard.
        array: The dotted path from ``data`` to the array of entries.
        is_static: Whether the feed changes rarely and is stored in the shared static directory.
        fields: The name and SQL type of each entry field to read.
    """

    name: str
    array: str
    is_static: bool
    fields: Mapping[str, str] = field(default_factory=dict, compare=False)

    @property
    def folder(self) -> str:
        """The directory in the raw tree that contains this feed's date directories."""
        return STATIC_FOLDER if self.is_static else self.name

    @property
    def columns_ddl(self) -> str:
        """The entry schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.fields.items()
        )


VEHICLE_STATUS = Feed(
    "free_bike_status",
    array="bikes",
    is_static=False,
    fields={
        "bike_id": "string",
        "vehicle_type_id": "string",
        "pricing_plan_id": "string",
        "lat": "double",
        "lon": "double",
        "current_range_meters": "double",
        "current_fuel_percent": "double",
        "is_disabled": "boolean",
        "is_reserved": "boolean",
        "last_reported": "bigint",
    },
)
STATION_STATUS = Feed(
    "station_status",
    array="stations",
    is_static=False,
    fields={
        "station_id": "string",
        "is_installed": "boolean",
        "is_renting": "boolean",
        "is_returning": "boolean",
        "num_bikes_available": "bigint",
        "vehicle_types_available": "array<struct<vehicle_type_id: string, count: bigint>>",
        "last_reported": "bigint",
    },
)
STATION_INFORMATION = Feed(
    "station_information",
    array="stations",
    is_static=True,
    fields={
        "station_id": "string",
        "name": "string",
        "lat": "double",
        "lon": "double",
        "vehicle_capacity": "map<string, bigint>",
    },
)
PRICING_PLANS = Feed(
    "system_pricing_plans",
    array="plans",
    is_static=True,
    fields={
        "plan_id": "string",
        "name": "string",
        "currency": "string",
        "price": "double",
        "per_min_pricing": "array<struct<start: bigint, interval: bigint, rate: double>>",
        "description": "string",
    },
)
VEHICLE_TYPES = Feed(
    "vehicle_types",
    array="vehicle_types",
    is_static=True,
    fields={
        "vehicle_type_id": "string",
        "form_factor": "string",
        "propulsion_type": "string",
        "max_range_meters": "double",
    },
)
GEOFENCING_ZONES = Feed(
    "geofencing_zones",
    array="geofencing_zones.features",
    is_static=True,
    fields={
        "id": "string",
        "geometry": "struct<coordinates: array<array<array<array<double>>>>>",
        "properties": (
            "struct<name: string, "
            "rules: array<struct<ride_allowed: boolean, maximum_speed_kph: bigint>>>"
        ),
    },
)

WAREHOUSE_FEEDS = (VEHICLE_STATUS, STATION_STATUS, STATION_INFORMATION, PRICING_PLANS)
ALL_FEEDS = (*WAREHOUSE_FEEDS, VEHICLE_TYPES, GEOFENCING_ZONES)
