"""Synthetic feeds for a small fleet, with many edge cases and data quality issues.

Trips span both DST transitions, midnight and the Unix epoch, and one town lies on the
antimeridian. Fields are occasionally null, and reports include duplicates, timestamp ties and
late arrivals.
"""

import json
import random
from functools import cache
from itertools import groupby

from tests.builders import HOME, NOON, at, listing, offset, tiers

TOWNS = {"inland": HOME, "dateline": (-16.8, 179.996)}
SPRING_CHANGE = 1_743_296_400
AUTUMN_CHANGE = 1_761_440_400
MIDNIGHT = 1_761_519_600
POLL_S = 300
# Names that differ in case, whitespace or Unicode normalization, and two that UTF-16 sorts incorrectly.
NAMES = [
    "Gate",
    "gate",
    "Gate ",
    "Caf\u00e9",
    "Cafe\u0301",
    "\uff5e",
    "\U0001f6f4",
    "",
    None,
]
TARIFFS = {
    "basic": (2.0, tiers((0, 1, 0.8))),
    "steps": (1.5, tiers((8, 0, 0.3), (0, 2, 1.1), (3, None, None), (3, 2, 0.5))),
    "odd": (None, tiers((None, 1, 0.1), (2, -3, 0.4), (2, -3, 0.4))),
    "flat": (6.0, []),
    "staff": (0.5, None),
    None: (9.0, tiers((0, 1, 1.0))),
}


@cache
def messy_tables() -> dict[str, list[dict]]:
    """Generate rows for all seven input tables, keyed by table name."""
    rng = random.Random(7)
    tables = {
        "vehicle_reports": _generate_vehicle_reports(rng),
        "station_reports": _generate_station_reports(rng),
        "station_listings": _generate_station_listings(rng),
        "plan_listings": _generate_plan_listings(rng),
        "vehicle_type_listings": _generate_vehicle_type_listings(),
        "zone_listings": _generate_zone_listings(),
    }
    return {**tables, "feed_payloads": _generate_payloads(rng, tables)}


def _sites(town: str) -> dict[str, tuple[float, float]]:
    return {
        f"{town}-{n}": (n // 3 * 330 + n * n / 9, n % 3 * 330 + n**3 / 70)
        for n in range(9)
    }


def _add_nulls_and_duplicates(
    rng: random.Random, row: dict, conflicting_values: dict
) -> list[dict]:
    """Randomly null out fields, then sometimes add exact duplicates or copies with one field changed."""
    row = {
        k: None if k != "fetched_at" and rng.random() < 0.015 else v
        for k, v in row.items()
    }
    rows = [row] * rng.choice([1, 1, 1, 2])
    for field, value in conflicting_values.items():
        if rng.random() < 0.04:
            rows.append({**row, field: value})
    return rows


def _sample_poll_time_after(rng: random.Random, epoch_s: int):
    delay = rng.choice([0] * 40 + [-400, 300, 600, 3_400, 90_000])
    poll_index = (epoch_s + delay) // POLL_S + 1
    return at(poll_index * POLL_S + poll_index % 2 * 0.25)


def _generate_vehicle_reports(rng: random.Random) -> list[dict]:
    rows = []
    for index, vehicle in enumerate(["a", "A", "a ", "b", "c", "d", "e", "", None]):
        town = list(TOWNS)[index % 2]
        stops = [*_sites(town).values(), *[(1_500, 1_500), (1_600, 1_560)] * 2]
        for start in (
            0,
            SPRING_CHANGE,
            NOON,
            AUTUMN_CHANGE,
            MIDNIGHT,
            MIDNIGHT + 90_000,
        ):
            epoch_s, origin, battery = (
                start - rng.randrange(2_400),
                rng.choice(stops),
                0.5,
            )
            for _ in range(6):
                destination, num_legs = rng.choice(stops), rng.randint(1, 5)
                plan = rng.choice([*TARIFFS, "basic", "steps", "unlisted"])
                for leg in [0, *range(num_legs + 1)]:
                    epoch_s += rng.choice(
                        [1, 20, 60, 61, 90, 120, 150] * 5 + [1_900, 4_000]
                    )
                    battery = round(battery - 0.02 if battery > 0.1 else 0.95, 2)
                    offset_m = (
                        a + (b - a) * leg / num_legs + rng.gauss(0, 4)
                        for a, b in zip(origin, destination)
                    )
                    lat, lon = offset(TOWNS[town], *offset_m)
                    row = {
                        "bike_id": vehicle,
                        "vehicle_type_id": ["scooter", "bike", "unlisted"][index % 3],
                        "pricing_plan_id": plan,
                        "lat": lat,
                        "lon": lon,
                        "current_range_meters": round(
                            battery * 30_000 + rng.gauss(0, 2_000)
                        ),
                        "current_fuel_percent": battery,
                        "is_disabled": rng.random() < 0.06,
                        "is_reserved": rng.random() < 0.03,
                        "last_reported": epoch_s,
                        "fetched_at": _sample_poll_time_after(
                            rng, max(epoch_s, NOON - 3_000)
                        ),
                    }
                    conflicting_values = {
                        "pricing_plan_id": "odd",
                        "lat": lat + 0.001,
                        "is_disabled": True,
                        "current_fuel_percent": battery * 100,
                    }
                    rows += _add_nulls_and_duplicates(rng, row, conflicting_values)
                origin = destination
    invalid_coords = [{"lat": 0.0, "lon": 0.0}, {"lat": 91.0}, {"lon": -181.0}]
    return rows + [
        {**rows[-1], "bike_id": "faulty", **coords} for coords in invalid_coords
    ]


def _generate_station_reports(rng: random.Random) -> list[dict]:
    rows = []
    for index, station in enumerate(
        [*_sites("inland"), *_sites("dateline"), "twin", "unlisted"]
    ):
        epoch_s = AUTUMN_CHANGE - 50_000
        counts = [[0, 0, 1], [3, 6, 9], [0, 2, 7, -1]][index % 3]
        bikes = counts[0]
        while epoch_s < MIDNIGHT + 30_000:
            epoch_s += rng.choice([1, 600, 900, 1_500, 1_800] * 4 + [3_600, 9_000])
            bikes = rng.choice([bikes, bikes, rng.choice(counts)])
            type_counts = [("scooter", bikes), ("bike", None), (None, 1)][
                : rng.randint(0, 3)
            ]
            row = {
                "station_id": station,
                "is_installed": True,
                "is_renting": rng.random() < 0.9,
                "is_returning": rng.random() < 0.9,
                "num_bikes_available": bikes,
                "vehicle_types_available": [
                    {"vehicle_type_id": k, "count": n} for k, n in type_counts
                ],
                "last_reported": epoch_s,
                "fetched_at": _sample_poll_time_after(rng, epoch_s),
            }
            rows += _add_nulls_and_duplicates(
                rng, row, {"num_bikes_available": bikes + 1, "last_reported": 0}
            )
    return rows


def _generate_station_listings(rng: random.Random) -> list[dict]:
    sites = {
        id_: offset(TOWNS[town], *offset_m)
        for town in TOWNS
        for id_, offset_m in _sites(town).items()
    }
    sites |= {
        "twin": sites["inland-4"],
        None: offset(HOME, 667, 669),
        "nowhere": (None, 15.0),
    }
    names = {station: rng.choice(NAMES) for station in sites}
    rows = []
    for hour in range(0, 72, 6):
        listed_stations = [station for station in sites if rng.random() < 0.85] + [
            "inland-0"
        ]
        for position, station in enumerate(listed_stations):
            capacity_options = [
                None,
                [],
                [("scooter", None)],
                [("scooter", 4), ("bike", 2)],
            ]
            row = listing(
                hour * 3_600,
                position,
                folder="restored" if hour == 6 else None,
                station_id=station,
                name=rng.choice([names[station]] * 8 + ["Renamed"]),
                lat=sites[station][0],
                lon=sites[station][1],
                vehicle_capacity=rng.choices(capacity_options, [1, 1, 1, 9])[0],
            )
            rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_plan_listings(rng: random.Random) -> list[dict]:
    rows = []
    # Two of the fetches have the same local time because of the autumn DST transition.
    fetch_times = [
        NOON + 0.5,
        AUTUMN_CHANGE - 1_800,
        AUTUMN_CHANGE + 600,
        AUTUMN_CHANGE + 1_800,
    ]
    for version, epoch_s in enumerate(fetch_times):
        listed_plans = [plan for plan in TARIFFS if rng.random() < 0.8] + ["basic"]
        for position, plan in enumerate(listed_plans):
            price, tariff = TARIFFS[plan]
            row = listing(
                epoch_s - NOON,
                position,
                plan_id=plan,
                name=rng.choice(NAMES),
                currency="PLN",
                price=price and price + version + position / 10,
                per_min_pricing=tariff,
            )
            rows += [row] * rng.choice([1, 2])
    return rows


def _generate_vehicle_type_listings() -> list[dict]:
    return [
        listing(0, 0, vehicle_type_id="scooter", max_range_meters=25_000.0),
        listing(0, 1, vehicle_type_id="bike", max_range_meters=0.0),
        listing(60, 0, vehicle_type_id="scooter", max_range_meters=32_000.0),
        listing(60, 1, vehicle_type_id=None, max_range_meters=1.0),
    ]


def _generate_zone_listings() -> list[dict]:
    def build_ring(*vertices: tuple[float, float]) -> list[dict]:
        return [dict(zip(("lat", "lon"), offset(HOME, *vertex))) for vertex in vertices]

    square = build_ring((-99, -99), (-99, 400), (400, 400), (400, -99))
    boundaries = {
        "square": square,
        "closed": [*square[::-1], {"lat": None, "lon": 15.0}, square[-1]],
        "concave": build_ring(
            (-99, -99), (800, -99), (200, 330), (800, 800), (-99, 800)
        ),
        "bow": build_ring((-99, -99), (800, 800), (-99, 800), (800, -99)),
        "country": build_ring((-4e5, -4e5), (-4e5, 4e5), (6e5, 0)),
        "desert": build_ring((9e4, 9e4), (9e4, 9.1e4), (9.1e4, 9e4)),
        "dot": build_ring((0, 0), (0, 0), (0, 0)),
        "line": square[:2],
        "lifted": square,
        "shapeless": None,
        None: square,
    }
    rules = {"ride_allowed": False, "maximum_speed_kph": 10}
    rows = [
        listing(0, position, zone_id=zone, name=zone, boundary=boundary, **rules)
        for position, (zone, boundary) in enumerate(boundaries.items())
    ]
    return rows + [listing(60, zone_id="lifted", ride_allowed=None, boundary=square)]


def _generate_payloads(rng: random.Random, tables: dict[str, list[dict]]) -> list[dict]:
    feeds = [
        ("free_bike_status", "bikes", "vehicle_reports"),
        ("station_status", "stations", "station_reports"),
        ("station_information", "stations", "station_listings"),
        ("system_pricing_plans", "plans", "plan_listings"),
        ("vehicle_types", "vehicle_types", "vehicle_type_listings"),
        ("Station_Status", "stations", "station_listings"),
    ]
    rows = []
    for feed, array_key, table_name in feeds:
        sorted_rows = sorted(tables[table_name], key=lambda row: row["fetched_at"])
        for fetched_at, fetched_rows in groupby(
            sorted_rows, key=lambda row: row["fetched_at"]
        ):
            entries = [_to_feed_entry(rng, row) for row in fetched_rows]
            document = {"ttl": 60, "data": {array_key: entries}}
            text = json.dumps(document, ensure_ascii=rng.random() < 0.5)
            # Deliberately corrupted payloads.
            malformed = [
                None,
                "",
                " ",
                text[:-1],
                text[:-2],
                text + "}",
                text * 2,
                f"[{text}]",
            ]
            edge_cases = [
                text,
                '{"error": 503}',
                '{"data": 1}',
                json.dumps({"data": {array_key: []}}),
            ]
            area = rng.choice(["north", "north", "_a b+c/%41.é", "static"])
            for payload in [text] + rng.sample(
                malformed + edge_cases, rng.choice([0, 0, 1])
            ):
                row = {
                    "area_id": area,
                    "feed": feed,
                    "fetched_at": fetched_at,
                    "payload": payload,
                }
                rows.append({"fetch_id": len(rows), **row})
    return rows


def _to_feed_entry(rng: random.Random, row: dict) -> dict:
    fields = [
        (
            name,
            dict(value) if name == "vehicle_capacity" and value is not None else value,
        )
        for name, value in row.items()
        if name not in ("fetched_at", "filename", "entry_pos")
        and (value is not None or rng.random() < 0.5)
    ]
    fields += rng.sample(
        [("LAT", 1), ("links", {"web": "x"}), ("note", None)], rng.randint(0, 1)
    )
    rng.shuffle(fields)
    return dict(fields)
