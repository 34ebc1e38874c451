"""Utilities for replaying static tables through a streaming job."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from tenantferry.session import run_in_parallel
from tenantferry.sources.files import Folder
from tenantferry.sources.scratch import new_scratch_path

NUM_BATCHES = 3


class ReplaySource:
    """A file stream source that delivers all rows of a table, unchanged, in batches."""

    def __init__(self, rows: DataFrame, num_batches: int = NUM_BATCHES):
        spark = rows.sparkSession
        folder = Folder(spark, new_scratch_path(spark, "feed"))
        self._pending = folder / "pending"
        self._inbox = (folder / "inbox").make()
        batched_df = rows.withColumn(
            "instalment", monotonically_increasing_id() % num_batches
        )
        batched_df.write.parquet(self._pending.path, partitionBy="instalment")
        self.stream = spark.readStream.schema(rows.schema).parquet(
            self._inbox.path, recursiveFileLookup=True
        )

    def deliver(self, batch_index: int) -> None:
        batch_dir = self._pending / f"instalment={batch_index}"
        if batch_dir.exists():
            batch_dir.move_to(self._inbox / str(batch_index))


def replay(
    start_query: Callable[..., StreamingQuery],
    *tables: DataFrame,
    num_batches: int = NUM_BATCHES,
) -> None:
    """Run ``start_query(*streams, checkpoint)`` over ``tables``, one batch at a time.

    The query stops after each batch and is restarted for the next, so it resumes using only its checkpoint and
    persisted state.
    """
    spark = tables[0].sparkSession
    sources = run_in_parallel(spark, lambda df: ReplaySource(df, num_batches), tables)
    checkpoint = new_scratch_path(spark, "checkpoint")
    for batch_index in range(num_batches):
        for source in sources:
            source.deliver(batch_index)
        start_query(
            *(source.stream for source in sources), checkpoint
        ).awaitTermination()
