"""Run a streaming query over all available data, resuming from its checkpoint."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import DataFrame

from tablewarden.scratch import (
    MaterializedStep,
    notify_step_listeners,
    discarding_steps,
)
from tablewarden.sources.stored_table import Batch


def run_batches(
    stream: DataFrame,
    checkpoint_location: str,
    process_batch: Callable[[DataFrame, Batch], None],
) -> None:
    """Pass each available micro-batch to `process_batch`, then stop. A failed batch is replayed on the next run."""
    spark = stream.sparkSession

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        notify_step_listeners(MaterializedStep(stream, batch_df))
        with discarding_steps(spark):
            process_batch(
                batch_df,
                Batch(
                    spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                    batch_id,
                ),
            )

    # Spark runs the callback on a separate thread, so copy the context to propagate the caller's step listeners.
    caller_context = copy_context()
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: caller_context.run(handle_batch, batch_df, batch_id)
    )
    query = (
        writer.option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
