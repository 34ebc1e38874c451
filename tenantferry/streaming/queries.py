"""Queries that replay a data directory through the streaming jobs in batches, restarting the job after each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tenantferry.dataset import Dataset
from tenantferry.operators.counts import count_by
from tenantferry.plans.queries import staged_names
from tenantferry.plans.restore import show_new_ids
from tenantferry.plans.scope import Registry
from tenantferry.sources.scratch import new_scratch_path
from tenantferry.streaming import activity, backup, restore
from tenantferry.streaming.buckets import BucketLayout
from tenantferry.streaming.replay import replay

# Each batch holds a third of a table and touches all of a stream's state, so more buckets would not reduce reads.
_BUCKETS = BucketLayout(4)
_PERIOD_DAYS = 28


def stream_backup_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the source users and return the users staged for all plans."""
    dataset = Dataset(spark, data_dir)
    staging = dataset.empty_staging_store()

    def start_query(users: DataFrame, checkpoint: str) -> StreamingQuery:
        return backup.stream_backup_users(dataset.registry, users, staging, checkpoint)

    replay(start_query, dataset.source["users"])
    return staging.snapshot()["users"]


def stream_backup_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream users and memberships, arriving in either order, and return the memberships staged for all plans."""
    dataset = Dataset(spark, data_dir)
    staging = dataset.empty_staging_store()

    def start_query(
        users: DataFrame, memberships: DataFrame, checkpoint: str
    ) -> StreamingQuery:
        streams = users, memberships
        return backup.stream_backup_memberships(
            dataset.registry, *streams, staging, checkpoint, buckets=_BUCKETS
        )

    replay(start_query, dataset.source["users"], dataset.source["memberships"])
    return staging.snapshot()["memberships"]


def stream_registry_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream registry entries to extend every plan's backup, and return staged row counts per table, plan and name."""
    dataset = Dataset(spark, data_dir)
    staging = dataset.empty_staging_store()

    def start_query(entries: DataFrame, checkpoint: str) -> StreamingQuery:
        return backup.stream_registry_backup(
            Registry(entries), dataset.source, staging, checkpoint, buckets=_BUCKETS
        )

    replay(start_query, dataset.registry.entries)
    return count_by(staged_names(staging.snapshot()), "*")


def stream_restore_users(
    spark: SparkSession, data_dir: str, plan_id: int = 1
) -> DataFrame:
    """Purge a plan's users once, stream in its staged users, and return the target's users."""
    dataset = Dataset(spark, data_dir)
    target = dataset.target_store()

    def start_query(staged_users: DataFrame, checkpoint: str) -> StreamingQuery:
        return restore.stream_restore_users(
            dataset.registry, staged_users, target, plan_id, checkpoint
        )

    replay(start_query, dataset.staging["users"])
    return show_new_ids(target.snapshot(), "users").drop("planid")


def stream_purge_task_records(
    spark: SparkSession, data_dir: str, plan_id: int = 1
) -> DataFrame:
    """Return each streamed task record with its destination: purged if a user of the plan handled it, else kept."""
    dataset = Dataset(spark, data_dir)
    users = dataset.target["users"]
    records = dataset.target["task_records"]
    store = restore.create_record_store(
        spark, new_scratch_path(spark, "records"), records.schema
    )

    def start_query(stream: DataFrame, checkpoint: str) -> StreamingQuery:
        return restore.stream_purge_task_records(
            dataset.registry, users, stream, store, plan_id, checkpoint
        )

    replay(start_query, records)
    return store.snapshot()["task_records"]


def stream_plan_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the task records and return record and operator counts per plan and clock hour."""
    dataset = Dataset(spark, data_dir)
    store = activity.create_activity_store(spark, new_scratch_path(spark, "activity"))

    def start_query(records: DataFrame, checkpoint: str) -> StreamingQuery:
        users = dataset.target["users"]
        return activity.stream_plan_activity(
            dataset.registry,
            users,
            records,
            store,
            checkpoint,
            period_days=_PERIOD_DAYS,
        )

    replay(start_query, dataset.target["task_records"])
    return store.snapshot()["hourly"].drop("period")
