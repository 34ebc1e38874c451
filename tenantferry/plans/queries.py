"""Migration jobs that run on a data directory. Jobs that write use scratch stores and return the stored result."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from tenantferry.dataset import Dataset
from tenantferry.functions.text import fold
from tenantferry.operators.bags import count_row_occurrences
from tenantferry.operators.counts import total
from tenantferry.operators.rows import union_with_label, union_all, filter_non_null_plan
from tenantferry.plans import (
    archive,
    backup,
    cleanup,
    incremental,
    layout,
    purge,
    relink,
    restore,
    revert,
)
from tenantferry.plans import migrate as entry_point
from tenantferry.plans.scope import Registry
from tenantferry.schemas import (
    ACCOUNT_TABLES,
    HISTORY_TABLES,
    LIVE,
    NAME_COLUMN,
    SOURCE,
    STAGING,
    TARGET,
)
from tenantferry.session import run_in_parallel
from tenantferry.sources.changes import build_change_feed
from tenantferry.sources.scratch import freeze, new_scratch_path
from tenantferry.sources.tables import Tables


def plan_scope(spark: SparkSession, data_dir: str, plan_id: int = 1) -> DataFrame:
    """Return the routing keys of a plan's eligible tenants."""
    return (
        Dataset(spark, data_dir)
        .registry.only(plan_id)
        .routing_keys()
        .select("dbswitch")
    )


def _extract_backup_tables(spark: SparkSession, data_dir: str, plan_id: int) -> Tables:
    data = Dataset(spark, data_dir)
    return backup.extract(data.registry.only(plan_id).scope(), data.source)


def backup_users(spark: SparkSession, data_dir: str, plan_id: int = 1) -> DataFrame:
    """Return the user accounts to migrate with a plan."""
    return _extract_backup_tables(spark, data_dir, plan_id)["users"]


def backup_memberships(
    spark: SparkSession, data_dir: str, plan_id: int = 1
) -> DataFrame:
    """Return the group memberships of a plan's users."""
    return _extract_backup_tables(spark, data_dir, plan_id)["memberships"]


def backup_groups(spark: SparkSession, data_dir: str, plan_id: int = 1) -> DataFrame:
    """Return the groups to migrate with a plan, resolved through its users' memberships."""
    return _extract_backup_tables(spark, data_dir, plan_id)["groups"]


def backup_plan(spark: SparkSession, data_dir: str, plan_id: int = 1) -> DataFrame:
    """Overwrite one plan's backup and return all staging rows."""
    data = Dataset(spark, data_dir)
    return union_with_label(
        backup.backup_plan(data.registry, data.source, data.staging_store(), plan_id),
        STAGING,
    )


def backup_all_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up every registered plan in one run and return all staging rows."""
    data = Dataset(spark, data_dir)
    return union_with_label(
        backup.backup_all_plans(data.registry, data.source, data.staging_store()),
        STAGING,
    )


def backup_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally back up every registered plan and return the changes merged into staging."""
    data = Dataset(spark, data_dir)
    changes = union_with_label(
        incremental.backup_incremental(
            data.registry, data.source, data.staging_store()
        ),
        STAGING,
    )
    return changes.select(*changes.drop("delta").columns, "delta")


def staged_names(staged: Tables) -> DataFrame:
    """Return ``table_name``, ``planid`` and the unnormalized ``name`` of every staging row."""
    names = {
        table: staged[table].select("planid", col(NAME_COLUMN[table]).alias("name"))
        for table in ACCOUNT_TABLES
    }
    return union_with_label(names, STAGING)


def replace_plan_slice(
    spark: SparkSession, data_dir: str, plan_id: int = 1
) -> DataFrame:
    """Refresh one plan's rows in the memberships table only, and return all staged memberships."""
    data = Dataset(spark, data_dir)
    new_df = backup_memberships(spark, data_dir, plan_id)
    return backup.replace_plan_slice(
        data.staging_store("memberships"), "memberships", plan_id, new_df
    )["memberships"]


def clear_retired_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear plans with no eligible tenant and return staged row counts per table and plan, before and after."""
    data = Dataset(spark, data_dir)
    cleared = backup.clear_retired_plans(data.registry, data.staging_store())
    phases = {
        "rows_before": staged_names(data.staging),
        "rows_after": staged_names(cleared),
    }
    counts = [count_if(col("phase") == phase).alias(phase) for phase in phases]
    return (
        union_with_label(phases, label="phase")
        .groupBy("table_name", "planid")
        .agg(*counts)
    )


def _purge_table(
    spark: SparkSession, data_dir: str, plan_id: int, table: str
) -> DataFrame:
    data = Dataset(spark, data_dir)
    return purge.purge_plan(data.registry, data.target_store(), plan_id, [table])[table]


def purge_users(spark: SparkSession, data_dir: str, plan_id: int = 1) -> DataFrame:
    """Return the target's users after deleting those of a plan's tenants."""
    return _purge_table(spark, data_dir, plan_id, "users")


def purge_memberships(
    spark: SparkSession, data_dir: str, plan_id: int = 1
) -> DataFrame:
    """Return the target's memberships after deleting those of a plan's users."""
    return _purge_table(spark, data_dir, plan_id, "memberships")


def purge_task_records(
    spark: SparkSession, data_dir: str, plan_id: int = 1
) -> DataFrame:
    """Return the target's task records after deleting those handled by a plan's users."""
    return _purge_table(spark, data_dir, plan_id, "task_records")


def purge_task_flows(spark: SparkSession, data_dir: str, plan_id: int = 1) -> DataFrame:
    """Return the target's task flows after deleting those started by a plan's users."""
    return _purge_table(spark, data_dir, plan_id, "task_flows")


def _union_purged_tables(target: Tables) -> DataFrame:
    return union_with_label(
        {table: target[table] for table in purge.PURGED_TABLES}, TARGET
    )


def purge_clustered(
    spark: SparkSession, data_dir: str, plan_ids: tuple[int, ...] = (1, 2)
) -> DataFrame:
    """Cluster the target, purge the plans in order, and return the remaining users, memberships and task history."""
    data = Dataset(spark, data_dir)
    store = data.target_store()
    target = layout.cluster_by_plan(data.registry, store)
    for plan_id in plan_ids:
        target = purge.purge_plan(data.registry, store, plan_id)
    return _union_purged_tables(target)


def purge_reclustered(
    spark: SparkSession, data_dir: str, plan_id: int = 2
) -> DataFrame:
    """Recluster for a plan registered after the initial clustering, purge it, and return the purged tables."""
    data = Dataset(spark, data_dir)
    store = data.target_store()
    layout.cluster_by_plan(
        Registry(data.registry.entries.filter(col("planid") != plan_id)), store
    )
    layout.recluster(data.registry, store)
    return _union_purged_tables(purge.purge_plan(data.registry, store, plan_id))


def purge_reverted(
    spark: SparkSession, data_dir: str, plan_id: int = 1, later_plan_id: int = 2
) -> DataFrame:
    """Purge two plans, revert only the first purge, and return the purged tables."""
    data = Dataset(spark, data_dir)
    store = data.target_store()
    first_purge = purge.purge_plan(data.registry, store, plan_id)
    purge.purge_plan(data.registry, store, later_plan_id)
    return _union_purged_tables(
        revert.revert(data.registry, store, first_purge.version)
    )


def restore_change_feed(
    spark: SparkSession, data_dir: str, plan_id: int = 1
) -> DataFrame:
    """Return every row deleted or loaded by a plan's restore, derived from the files it added and removed.

    ``delta`` is the negated occurrence count for a deleted row, and 1 for each loaded row, whose id is in ``new_id``.
    """
    data = Dataset(spark, data_dir)
    store = data.target_store()
    before = store.snapshot()
    after = restore.restore_plan(
        data.registry, data.staging, store, plan_id, require_backup=False
    )
    is_loaded = col("delta") > 0
    objid = col("objid")
    id_columns = {"objid": when(~is_loaded, objid), "new_id": when(is_loaded, objid)}
    return build_change_feed(before, after, TARGET).withColumns(id_columns)


def purge_rewrite_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and rows each plan's purge would drop or copy, before and after clustering the target."""
    data = Dataset(spark, data_dir)
    store = data.target_store()
    snapshots = {
        "given": store.snapshot(),
        "clustered": layout.cluster_by_plan(data.registry, store),
    }
    return union_with_label(
        {
            name: layout.purge_costs(data.registry, stored)
            for name, stored in snapshots.items()
        },
        label="layout",
    )


def archive_task_history(
    spark: SparkSession, data_dir: str, plan_id: int = 1
) -> DataFrame:
    """Archive and return the task records and flows that a plan's restore would delete."""
    data = Dataset(spark, data_dir)
    store = archive.create_archive(
        spark, new_scratch_path(spark, "archive"), data.target
    )
    df = union_with_label(
        archive.archive_task_history(data.registry, data.target, store, plan_id), TARGET
    )
    return df.select("planid", *df.drop("planid").columns)


def reload_task_history(
    spark: SparkSession, data_dir: str, plan_id: int = 1
) -> DataFrame:
    """Return the target's task tables after archiving, restoring, and reloading history for the restored users."""
    data = Dataset(spark, data_dir)
    target = data.target_store()
    store = archive.create_archive(
        spark, new_scratch_path(spark, "archive"), data.target
    )
    archived = archive.archive_task_history(data.registry, data.target, store, plan_id)
    restore.restore_plan(
        data.registry, data.staging, target, plan_id, require_backup=False
    )
    reloaded = archive.reload_task_history(data.registry, archived, target, plan_id)
    return union_with_label(
        {table: reloaded[table] for table in HISTORY_TABLES}, TARGET
    )


def _restore_table(
    spark: SparkSession, data_dir: str, plan_id: int, table: str
) -> DataFrame:
    data = Dataset(spark, data_dir)
    store = data.target_store()
    target = restore.restore_plan(
        data.registry, data.staging, store, plan_id, [table], require_backup=False
    )
    return restore.show_new_ids(target, table).drop("planid")


def restore_users(spark: SparkSession, data_dir: str, plan_id: int = 1) -> DataFrame:
    """Return the target's users after replacing a plan's users with its staged users."""
    return _restore_table(spark, data_dir, plan_id, "users")


def restore_memberships(
    spark: SparkSession, data_dir: str, plan_id: int = 1
) -> DataFrame:
    """Return the target's memberships after replacing those of a plan's users with its staged memberships."""
    return _restore_table(spark, data_dir, plan_id, "memberships")


def restore_groups(spark: SparkSession, data_dir: str, plan_id: int = 1) -> DataFrame:
    """Return the target's groups after inserting a plan's missing groups."""
    data = Dataset(spark, data_dir)
    target = restore.restore_groups(
        data.staging["groups"], data.target_store(), plan_id
    )
    return restore.show_new_ids(target, "groups").drop("planid")


def restore_relinked_groups(
    spark: SparkSession, data_dir: str, plan_id: int = 1
) -> DataFrame:
    """Insert a plan's missing groups with parent ids translated to target ids, and return the relink report."""
    data = Dataset(spark, data_dir)
    return relink.restore_relinked_groups(
        data.source["groups"], data.staging["groups"], data.target_store(), plan_id
    )


def restore_relinked_users(
    spark: SparkSession, data_dir: str, plan_id: int = 1
) -> DataFrame:
    """Restore a plan's staged users with parent ids translated to target ids, and return the relink report."""
    data = Dataset(spark, data_dir)
    stores = data.source["users"], data.staging, data.target_store()
    return relink.restore_relinked_users(
        data.registry, *stores, plan_id, require_backup=False
    )


def migrate(
    spark: SparkSession,
    data_dir: str,
    calls: tuple[tuple[int | None, int | None], ...] = (
        (2, 1),
        (2, 0),
        (3, None),
        (11, 2),
        (None, 1),
    ),
) -> DataFrame:
    """Call the entry point for each (plan, backup flag) pair and return change counts per call and table."""
    data = Dataset(spark, data_dir)
    staging = data.staging_store()
    target = data.target_store()
    reports = []
    for call_no, (plan_id, flag) in enumerate(calls, start=1):
        report = entry_point.migrate(
            data.registry,
            data.source,
            staging,
            target,
            plan_id,
            flag,
            require_backup=False,
        )
        call = {"call_no": call_no, "planid": plan_id, "is_backup": flag}
        reports.append(
            report.select(
                *(lit(value).cast("int").alias(name) for name, value in call.items()),
                "*"
            )
        )
    return union_all(*reports)


def _count_table_rows(target: Tables) -> DataFrame:
    counts = {
        table: df.agg(
            count("*").alias("n_rows"),
            count_distinct(fold(NAME_COLUMN[table])).alias("n_names"),
        )
        for table, df in target.items()
    }
    return union_with_label(counts, TARGET)


def source_cleanup(spark: SparkSession, data_dir: str, plan_id: int = 1) -> DataFrame:
    """Delete a migrated plan's users, memberships and emptied groups from the source, and return the deleted rows."""
    data = Dataset(spark, data_dir)
    deleted = union_with_label(
        cleanup.source_cleanup(data.registry, data.source_store(), plan_id), SOURCE
    )
    return deleted.select(
        "table_name",
        "objid",
        coalesce("objname", "username").alias("name"),
        "groupname",
    )
