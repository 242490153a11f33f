"""Job configuration: thresholds, paths and their defaults."""

from dataclasses import dataclass
from datetime import datetime

TIME_ZONE = "Europe/Warsaw"
SNAP_RADIUS_M = 200.0
LOW_BATTERY = 0.2
LATENESS_S = 300


@dataclass(frozen=True)
class TripRules:
    """Thresholds that distinguish trips from GPS noise.

    Attributes:
        jitter_m: A vehicle that moves at most this many metres between positions is stationary.
        min_trip_m: The distance between a trip's start and end must exceed this.
        min_speed_kmh: Minimum trip speed. Slower movement is treated as GPS drift.
    """

    jitter_m: float = 15.0
    min_trip_m: float = 50.0
    min_speed_kmh: float = 1.0


@dataclass(frozen=True)
class SpeedRules:
    """Thresholds for deriving a valid riding speed from two vehicle positions.

    Attributes:
        min_span_s: Shorter segments are merged until they span this long, to smooth GPS noise.
        max_span_s: No speed is computed for positions further apart in time than this.
        max_speed_kmh: Faster movement is treated as transport by van or a GPS error.
    """

    min_span_s: int = 20
    max_span_s: int = 300
    max_speed_kmh: float = 45.0


@dataclass(frozen=True)
class Settings:
    """The parameters shared by all jobs.

    Attributes:
        time_zone: Time zone of the local timestamps in the tables.
        trip_rules: Thresholds for trip reconstruction.
        speed_rules: Thresholds for speed measurement.
        snap_radius_m: A position is snapped to the nearest station strictly within this radius.
        low_battery: A battery level strictly below this fraction counts as low.
        history_from: Start of the demand history, in local time.
        holdout_from: Start of the holdout period, in local time. Models train on earlier data.
        output_root: Root path for output tables. If unset, each run uses a new directory under
            ``spark.checkpoint.dir``.
        warehouse_root: Path to an existing warehouse. If set, jobs read the tables it contains,
            such as the trips, instead of recomputing them from the inputs.
        stream_interval: Trigger interval for long-running streams, such as ``"60 seconds"``.
            If unset, streams process all available data and stop.
        lateness_s: How long live trip processing waits for late files from a lagging area.
        station_name: Station to return the availability time series for.
    """

    time_zone: str = TIME_ZONE
    trip_rules: TripRules = TripRules()
    speed_rules: SpeedRules = SpeedRules()
    snap_radius_m: float = SNAP_RADIUS_M
    low_battery: float = LOW_BATTERY
    history_from: datetime = datetime(2025, 10, 22)
    holdout_from: datetime = datetime(2025, 10, 27)
    output_root: str | None = None
    warehouse_root: str | None = None
    stream_interval: str | None = None
    lateness_s: int = LATENESS_S
    station_name: str | None = None

    def __post_init__(self) -> None:
        roots = [
            root.rstrip("/") for root in (self.output_root, self.warehouse_root) if root
        ]
        if len(set(roots)) < len(roots):
            raise ValueError(
                "a job cannot write to the warehouse that it reads its tables from"
            )


DEFAULTS = Settings()
