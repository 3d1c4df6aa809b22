"""Run streaming queries with checkpoints stored in the warehouse."""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from spendloom.primitives.scratch import short_lived_scratch
from spendloom.storage.warehouse import Warehouse

BatchHandler = Callable[[Warehouse, DataFrame, int], None]

_POLL_SECONDS = 1


def build_batch_writer(
    warehouse: Warehouse, stream_df: DataFrame, handler: BatchHandler
) -> DataStreamWriter:
    """Build a `foreachBatch` writer that calls `handler` with each micro-batch and its batch ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(warehouse.spark):
            handler(warehouse, batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_batch)


def run_streams(
    warehouse: Warehouse, trigger_interval: str | None, **writers: DataStreamWriter
) -> None:
    """Run the writers concurrently, each checkpointed under its name. If one query fails, stop them all.

    Returns once all available input is processed. With a trigger interval such as "5 minutes", runs indefinitely.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with ExitStack() as stack:
        active_queries = []
        for name, writer in writers.items():
            checkpoint = warehouse.root / "checkpoints" / name
            active_queries.append(
                writer.option("checkpointLocation", checkpoint.path)
                .trigger(**trigger)
                .start()
            )
            stack.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
