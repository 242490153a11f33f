"""A materialized aggregate that is updated by merging in new rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from fleetlens.incremental.loads import cached, collect_distinct_partitions
from fleetlens.operators.measures import Measure, aggregate, build_agg_exprs
from fleetlens.sources.ledger import PART, LedgerTable


@dataclass(frozen=True)
class IncrementalAggregate:
    """A table of ``measures`` grouped by ``keys`` and partitioned by the key expression ``part``.

    The table itself stores the aggregation state. Unlike a streaming aggregate, it needs no
    watermark to limit the cost of that state, so late rows are never dropped.
    """

    table: LedgerTable
    keys: Sequence[str]
    measures: Mapping[str, Measure]
    part: Column

    def merge(self, load_id: str, df: DataFrame) -> list[str]:
        """Upsert a load's aggregates and return the affected partitions.

        Other partitions are neither read nor written.
        """
        partitions = self.table.parts_changed_by(load_id)
        if partitions is not None:
            return partitions
        with cached(aggregate(df, self.keys, self.measures)) as updates_df:
            partitions = collect_distinct_partitions(updates_df, self.part)
            combined_df = self.table.read(partitions, like=updates_df).unionByName(
                updates_df
            )
            merged_df = combined_df.groupBy(*self.keys).agg(
                *build_agg_exprs(self.measures)
            )
            self.table.commit(
                load_id, merged_df.withColumn(PART, self.part), replacing=partitions
            )
        return partitions
