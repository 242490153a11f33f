"""Row counts observed during a write, without a second pass over the data."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class CountedRows:
    """Observes a DataFrame to count the rows matching each named condition on its first action.

    Use the counts for monitoring only: a stage retry after an executor loss can inflate them.
    """

    def __init__(self, rows: DataFrame, **conditions: Column):
        self._counts = [
            F.count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        self._uncounted = rows
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *self._counts)

    def report(self, label: str) -> dict[str, int]:
        """Log and return the counts. Call this after an action on ``rows``."""
        try:
            counts = self._observation.get
        except Py4JJavaError:
            # Spark prunes an empty stage along with its observed metrics, for example when every
            # document is unparseable. Only in that case, fall back to a separate aggregation.
            counts = self._uncounted.agg(*self._counts).first().asDict()
        log.info(
            "%s: %s", label, ", ".join(f"{name}={n}" for name, n in counts.items())
        )
        return counts
