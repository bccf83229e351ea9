"""Exactly-once streaming sink for a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from billsift.operators.frames import create_empty_table
from billsift.schemas import Table
from billsift.session import materialize
from billsift.sources.folders import Folder
from billsift.sources.store import Store


def write_to_store(
    stream: DataFrame,
    store_folder: str,
    name: str,
    process_batch: Callable[[Store, DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` with the store and each micro-batch, then commits.

    `every` is the trigger interval, such as '5 minutes'. Without it, the query processes the available data and stops.
    The batch id is committed with the batch's writes, so a batch replayed after a failure is applied only once.
    """
    spark = stream.sparkSession
    batch_schema = Table(name, dict(stream.dtypes))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Reopen the store for each batch so that it can be compacted between batches.
        store = Store(spark, store_folder)
        last_batch_id = store.last_batches.get(name, -1)
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise RuntimeError(
                f"{store.folder} is at batch {last_batch_id} of {name}, but its checkpoint at {batch_id}"
            )
        # Materialize replayed batches too, because computing them is what advances the query's state.
        materialized_df = materialize(batch_df)
        if batch_id > last_batch_id:
            # AQE is disabled in the micro-batch's session; the union rebinds the batch to the caller's session.
            process_batch(
                store, create_empty_table(spark, batch_schema).union(materialized_df)
            )
            store.last_batches[name] = batch_id
            store.commit()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", Folder(spark, store_folder).path(f"_streams/{name}")
    ).start()
