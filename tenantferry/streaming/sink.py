"""A streaming sink that writes each micro-batch to a store exactly once."""

from collections.abc import Callable, Mapping
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tenantferry.sources.scratch import job_scratch
from tenantferry.sources.store import Change, ConcurrentChangeError, Snapshot, Store
from tenantferry.sources.upkeep import compact_small_folders

# Keyword arguments of ``DataStreamWriter.trigger``.
Trigger = Mapping[str, object]
# Process all available data, then stop. Pass ``{"processingTime": "1 minute"}`` to keep a job running.
AVAILABLE_NOW: Trigger = {"availableNow": True}


def stream_into(
    store: Store,
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, Snapshot, Change], None],
    trigger: Trigger = AVAILABLE_NOW,
    exclusive: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, snapshot, change)`` for each batch and publishes the change.

    The batch id is committed with the batch's rows, keyed by the checkpoint path, so a batch that Spark replays
    after a failure is skipped. With ``exclusive``, a batch fails if another job modified the store concurrently.

    Small directories written by earlier batches are compacted to keep each version's directory list short.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with suppress(ConcurrentChangeError):
            compact_small_folders(store)
        snapshot = store.snapshot()
        change = store.begin(
            "streamed batch",
            checkpoint,
            batch_id,
            based_on=snapshot if exclusive else None,
        )
        last_batch_id = change.progress["step"] if change.progress else -1
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the store is ahead of the checkpoint {checkpoint}, which must have been reset"
            )
        if batch_id > last_batch_id:
            with job_scratch(store.spark):
                process_batch(batch_df, snapshot, change)
                change.publish()

    return (
        stream.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
