"""Persistence and evaluation metrics for models whose parameters are stored as tables."""

import logging
from dataclasses import dataclass, fields
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.concurrency import run_concurrently
from fleetlens.sources.parquet import write_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableModel:
    """Base class for models whose fields are DataFrames, which allows per-station parameters."""

    def save(self, path: str) -> Self:
        """Save the model to ``path``, overwriting any existing one, and return it reloaded."""
        tables = {field.name: getattr(self, field.name) for field in fields(self)}
        spark = next(iter(tables.values())).sparkSession
        write_tasks = (
            partial(write_parquet, df, f"{path}/{name}") for name, df in tables.items()
        )
        return type(self)(*run_concurrently(spark, *write_tasks))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model to score new rows without retraining."""
        return cls(
            *(spark.read.parquet(f"{path}/{field.name}") for field in fields(cls))
        )


def log_regression_metrics(
    scored_df: DataFrame, label_col: str, prediction_col: str
) -> dict[str, float | None]:
    """Log and return the row count (``rows``), mean absolute error and mean squared error."""
    error = F.col(prediction_col) - F.col(label_col).cast("double")
    metrics = scored_df.agg(
        F.count("*").alias("rows"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.avg(error * error).alias("mean_squared_error"),
    ).first()
    log.info("%s against %s: %s", prediction_col, label_col, metrics.asDict())
    return metrics.asDict()
