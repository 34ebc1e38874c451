"""Streaming jobs that restore a plan's staged users and purge their records from incoming task history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tenantferry.operators.joins import lookup_join
from tenantferry.operators.numbering import get_max_id, add_row_numbers
from tenantferry.operators.rows import filter_plan
from tenantferry.plans.purge import purge_plan
from tenantferry.plans.scope import Registry, get_covered_user_names
from tenantferry.sources.store import Change, Snapshot, Store
from tenantferry.streaming.sink import AVAILABLE_NOW, Trigger, stream_into


def stream_restore_users(
    registry: Registry,
    staged_users: DataFrame,
    target: Store,
    plan_id: int,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Purge the plan's users from the target, once per checkpoint, and then insert its staged users as they arrive.

    Each batch records the last id it assigned. The table is scanned for its maximum id only on the first batch and
    after another job has modified the store.
    """
    purged_snapshot = purge_plan(
        registry, target, plan_id, ["users"], run_id=checkpoint
    )

    def get_last_id(snapshot: Snapshot, progress: dict | None) -> int:
        if progress is None:
            return get_max_id(
                snapshot["users"].union(
                    target.snapshot(purged_snapshot.version - 1)["users"]
                )
            )
        if progress["version"] == snapshot.version:
            return progress["last_id"]
        return max(progress["last_id"], get_max_id(snapshot["users"]))

    def process_batch(batch_df: DataFrame, snapshot: Snapshot, change: Change) -> None:
        last_id = get_last_id(snapshot, change.progress)
        numbered_df = add_row_numbers(batch_df, "objid", after=last_id)
        change.append("users", numbered_df)
        change.notes["last_id"] = last_id + numbered_df.count()

    return stream_into(
        target,
        filter_plan(staged_users, plan_id),
        checkpoint,
        process_batch,
        trigger,
        exclusive=True,
    )


def create_record_store(
    spark: SparkSession, root: str, record_schema: StructType
) -> Store:
    """Create a store with an empty ``task_records`` table partitioned by ``destination``."""
    schema = StructType([StructField("destination", StringType()), *record_schema])
    return Store.create(
        spark, root, {"task_records": schema}, partition_by="destination"
    )


def stream_purge_task_records(
    registry: Registry,
    users: DataFrame,
    records: DataFrame,
    store: Store,
    plan_id: int,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Route each incoming task record to ``purged`` if a user of the plan handled it, otherwise to ``kept``."""
    covered_names = get_covered_user_names(
        registry.only(plan_id).scope(), users
    ).frozen()
    destination = when(col("planid").isNull(), "kept").otherwise("purged")

    def process_batch(batch_df: DataFrame, snapshot: Snapshot, change: Change) -> None:
        joined_df = lookup_join(
            batch_df, covered_names.keys, "left", key=registry.match.key("operator")
        )
        change.append(
            "task_records",
            joined_df.select(destination.alias("destination"), *batch_df.columns),
        )

    return stream_into(store, records, checkpoint, process_batch, trigger)
