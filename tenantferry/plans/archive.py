"""Archive the task history that a restore deletes, and reload it for restored users."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tenantferry.operators.bags import get_added_rows, compute_change_set
from tenantferry.operators.rows import filter_plan
from tenantferry.plans.purge import Purge
from tenantferry.plans.scope import Registry
from tenantferry.schemas import HISTORY_TABLES, NAME_COLUMN, staged_schema
from tenantferry.sources.scratch import job_scratch
from tenantferry.sources.store import Snapshot, Store
from tenantferry.sources.tables import Tables


def create_archive(spark: SparkSession, root: str, target: Tables) -> Store:
    """Create an empty archive, partitioned by plan, with schemas derived from the target's task tables."""
    schemas = {table: staged_schema(target[table].schema) for table in HISTORY_TABLES}
    return Store.create(spark, root, schemas, partition_by="planid")


def archive_task_history(
    registry: Registry, target: Tables, archive: Store, plan_id: int
) -> Snapshot:
    """Archive the task records and flows that purging the plan would delete.

    Only rows not yet archived for the plan are appended, so the job is idempotent. A rerun after the purge,
    when the rows are gone from the target, leaves the archive intact.
    """
    archived = archive.snapshot()
    purge = Purge(registry.only(plan_id).scope(), target)

    def get_unarchived_rows(table: str) -> DataFrame:
        to_delete_df = purge.deleted(table)
        if plan_id not in archived.plans():
            return to_delete_df
        return get_added_rows(
            compute_change_set(filter_plan(archived[table], plan_id), to_delete_df)
        )

    change = archive.begin(f"archiving of plan {plan_id}", based_on=archived)
    for table in HISTORY_TABLES:
        change.append(table, partial(get_unarchived_rows, table))
    with job_scratch(archive.spark):
        return change.publish()


def reload_task_history(
    registry: Registry, archived: Tables, target: Store, plan_id: int
) -> Snapshot:
    """After a restore, reload the archived history of the plan's users that exist in the target again.

    History for users that were not restored stays in the archive. Rows already in the target are skipped,
    so the job is idempotent. The task tables are appended to, not rewritten.
    """
    snapshot = target.snapshot()
    purge = Purge(registry.only(plan_id).scope(), snapshot)

    def get_missing_rows(table: str) -> DataFrame:
        archived_df = filter_plan(archived[table], plan_id)
        return get_added_rows(
            compute_change_set(
                purge.deleted(table),
                purge.names().rows_of(archived_df, NAME_COLUMN[table]),
            )
        )

    change = target.begin(
        f"reload of the task history of plan {plan_id}", based_on=snapshot
    )
    for table in HISTORY_TABLES:
        change.append(table, partial(get_missing_rows, table))
    with job_scratch(target.spark):
        return change.publish()
