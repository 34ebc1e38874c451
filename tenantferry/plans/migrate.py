"""Single entry point that backs up or restores a plan, depending on a flag, and reports what changed."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

from tenantferry.plans.backup import backup_plan
from tenantferry.plans.remote import StagingDatabase
from tenantferry.plans.restore import restore_plan
from tenantferry.plans.scope import Registry
from tenantferry.schemas import ACCOUNT_TABLES, LIVE_TABLES, STAGING, TARGET
from tenantferry.sources.row_counts import RowCounts
from tenantferry.sources.scratch import job_scratch
from tenantferry.sources.store import Snapshot, Store
from tenantferry.sources.tables import Tables

BACKUP = 1

# (table_name, rows_deleted, rows_inserted, rows_after)
_TableChangeCounts = tuple[str, int, int, int]
# Maps a store's table name prefix to its snapshots before and after one change.
_SnapshotPairs = dict[str, tuple[Snapshot, Snapshot]]


def migrate(
    registry: Registry,
    source: Tables | None,
    staging: Store | StagingDatabase,
    target: Store | None,
    plan_id: int | None,
    is_backup: int | None,
    run_id: str | None = None,
    require_backup: bool = True,
) -> DataFrame:
    """Back up the plan if ``is_backup`` is 1, and restore it for any other value, including None.

    A ``plan_id`` of None is a no-op. A backup needs no target, and a restore needs no source. A database backup is a
    single idempotent transaction, so ``run_id`` does not apply to it. The result has one row per staging
    and target table, as in :func:`count_changes`.
    """
    do_backup, do_restore = (
        plan_id is not None and mode
        for mode in (is_backup == BACKUP, is_backup != BACKUP)
    )
    if do_backup and source is None or do_restore and target is None:
        raise ValueError("a backup needs a source, and a restore a target")
    stores = {
        prefix: store
        for prefix, store in ((STAGING, staging), (TARGET, target))
        if isinstance(store, Store)
    }
    snapshot_pairs = {
        prefix: (store.snapshot(),) * 2 for prefix, store in stores.items()
    }
    spark = registry.entries.sparkSession
    change_counts = []

    def record_snapshots(prefix: str, after: Snapshot) -> None:
        snapshot_pairs[prefix] = stores[prefix].snapshot(after.version - 1), after

    if isinstance(staging, StagingDatabase):
        change_counts += _stage_in_database(
            registry, source, staging, plan_id if do_backup else None
        )
    elif do_backup:
        record_snapshots(
            STAGING, backup_plan(registry, source, staging, plan_id, run_id)
        )
    if do_restore:
        with job_scratch(spark):
            staged = (
                staging.fetch(plan_id)
                if isinstance(staging, StagingDatabase)
                else staging.snapshot()
            )
            record_snapshots(
                TARGET,
                restore_plan(
                    registry,
                    staged,
                    target,
                    plan_id,
                    run_id=run_id,
                    require_backup=require_backup,
                ),
            )
    return _build_report(spark, [*change_counts, *_iter_change_counts(snapshot_pairs)])


def _stage_in_database(
    registry: Registry,
    source: Tables | None,
    staging: StagingDatabase,
    plan_id: int | None,
) -> Iterator[_TableChangeCounts]:
    deleted_counts = {
        table: staging.count(table, plan_id)[1]
        for table in ACCOUNT_TABLES
        if plan_id is not None
    }
    if plan_id is not None:
        staging.back_up(registry, source, plan_id)
    for table in ACCOUNT_TABLES:
        n_rows, n_inserted = staging.count(table, plan_id)
        yield STAGING + table, deleted_counts.get(table, 0), n_inserted, n_rows


def count_changes(spark: SparkSession, snapshot_pairs: _SnapshotPairs) -> DataFrame:
    """Return ``table_name``, ``rows_deleted``, ``rows_inserted`` and ``rows_after`` for one change to each store.

    A replaced row counts as both deleted and inserted. Rows are counted per folder, and folders with a recorded
    row count are not scanned.
    """
    return _build_report(spark, _iter_change_counts(snapshot_pairs))


def _iter_change_counts(snapshot_pairs: _SnapshotPairs) -> Iterator[_TableChangeCounts]:
    counts = RowCounts(
        snapshot for pair in snapshot_pairs.values() for snapshot in pair
    )
    for prefix, (before, after) in snapshot_pairs.items():
        for table in filter(after.__contains__, LIVE_TABLES):
            new_folders = set(after.folders(table)).difference(before.folders(table))
            # Rows in a new folder that were not loaded by a plan are rewrites, not inserts.
            n_inserted = counts.of(after, table, new_folders).n_loaded
            n_after = counts.in_table(after, table)
            yield prefix + table, counts.in_table(
                before, table
            ) + n_inserted - n_after, n_inserted, n_after


def _build_report(
    spark: SparkSession, change_counts: Iterable[_TableChangeCounts]
) -> DataFrame:
    values = ", ".join("('{}', {}L, {}L, {}L)".format(*row) for row in change_counts)
    return spark.sql(
        f"VALUES {values} AS report(table_name, rows_deleted, rows_inserted, rows_after)"
    )
