"""Helpers for starting streaming queries and awaiting their termination."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetlens.incremental.loads import IncrementalTable, split_by_fetch_time


def start(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None
) -> StreamingQuery:
    """Start a query with a processing-time trigger, or ``availableNow`` if there is no interval."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def stream_into(
    table: IncrementalTable, df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Apply each micro-batch to a table as one load. Replaying a batch is idempotent."""
    writer = df.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.apply_load(f"batch-{batch_id}", batch_df)
    )
    return start(writer, f"{table.path}/checkpoint", interval)


def backfill(table: IncrementalTable, df: DataFrame, num_loads: int = 3) -> DataFrame:
    """Apply a stream's unprocessed files to a table in several loads and return its contents.

    Progress is tracked per file, so a new file is processed regardless of its age or
    ``fetched_at``. The checkpoint records each micro-batch's files, so an interrupted batch is
    split into the same loads on replay.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for slice_id, slice_df in split_by_fetch_time(batch_df, num_loads):
            table.apply_load(f"batch-{batch_id}-{slice_id}", slice_df)

    await_all(
        start(
            df.writeStream.foreachBatch(process_batch), f"{table.path}/checkpoint", None
        )
    )
    return table.read()


def append_to_parquet(
    df: DataFrame, path: str, partition_by: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to a partitioned Parquet table with exactly-once semantics."""
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(partition_by)
    )
    return start(writer, f"{path}/_checkpoint", interval)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
