"""Predict a ride's destination from its start station and departure time."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.models.base import TableModel
from fleetlens.operators.relational import top_k

NUM_PREDICTIONS = 3

_DAY_PARTS = 4
_DAY_PART_EXPR = f"int(hour(departed_at) DIV {24 // _DAY_PARTS})"
# Each training ride has weight 1, plus this bonus if it departed in the same day part.
_SAME_DAY_PART_BONUS = 0.5
_RANKED_DESTINATIONS_EXPR = (
    "array_sort(collect_list(struct(position, end_station_id))).end_station_id"
)


@dataclass(frozen=True)
class TripDestinationModel(TableModel):
    """The top destinations per start station and day part, with a global popularity fallback."""

    favourites: DataFrame
    popular: DataFrame

    @classmethod
    def fit(cls, od_pairs: DataFrame) -> Self:
        """Fit the model on station-to-station rides."""
        od_counts = od_pairs.groupBy("start_station_id", "end_station_id").agg(
            F.count("*").alias("rides"),
            F.array(
                *(
                    F.expr(f"count_if({_DAY_PART_EXPR} = {part})")
                    for part in range(_DAY_PARTS)
                )
            ).alias("by_day_part"),
        )
        arrival_counts = od_pairs.groupBy("end_station_id").agg(
            F.count("*").alias("arrivals")
        )
        rank_window = Window.partitionBy("start_station_id", "day_part").orderBy(
            F.expr(f"rides + {_SAME_DAY_PART_BONUS} * rides_then").desc(),
            F.desc("arrivals"),
            "end_station_id",
        )
        top_destinations = (
            od_counts.join(arrival_counts, "end_station_id")
            .selectExpr("*", "posexplode(by_day_part) AS (day_part, rides_then)")
            .withColumn("position", F.row_number().over(rank_window))
            .filter(F.col("position") <= NUM_PREDICTIONS)
            .groupBy("start_station_id", "day_part")
            .agg(F.expr(f"{_RANKED_DESTINATIONS_EXPR} AS favourites"))
        )
        # Keep one extra fallback, since predictions exclude the ride's start station.
        popular = top_k(
            arrival_counts,
            NUM_PREDICTIONS + 1,
            F.desc("arrivals"),
            F.asc("end_station_id"),
        )
        return cls(
            top_destinations,
            popular.agg(F.expr(f"{_RANKED_DESTINATIONS_EXPR} AS popular")),
        )

    def predict(self, departures: DataFrame) -> DataFrame:
        """Add ``guess_1`` to ``guess_3``, most likely first, falling back to popular stations."""
        candidates = F.concat(
            F.coalesce("favourites", F.array()), self.popular.scalar()
        )
        predictions = F.array_except(candidates, F.array("start_station_id"))
        return (
            departures.selectExpr("*", f"{_DAY_PART_EXPR} AS day_part")
            .join(self.favourites, ["start_station_id", "day_part"], "left")
            .withColumn("guesses", predictions)
            .selectExpr(
                *departures.columns,
                *(
                    f"get(guesses, {n}) AS guess_{n + 1}"
                    for n in range(NUM_PREDICTIONS)
                ),
            )
        )
