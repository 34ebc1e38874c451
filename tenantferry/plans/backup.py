"""Copy a plan's users, their memberships and the referenced groups from a live store to staging.

Rows with id 0 or null are not copied, but are still used to find related rows.
"""

from collections.abc import Callable, Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tenantferry.operators.rows import filter_sentinel, project_columns, stamp_plan
from tenantferry.plans.scope import (
    PlanKeys,
    Registry,
    get_covered_user_names,
    covered_users,
)
from tenantferry.schemas import ACCOUNT_TABLES
from tenantferry.session import once
from tenantferry.sources.scratch import freeze, job_scratch
from tenantferry.sources.store import Change, Snapshot, Store
from tenantferry.sources.tables import LazyTables, Tables


def reached_rows(
    scope: PlanKeys,
    source: Tables,
    share: Callable[[DataFrame], DataFrame] | None = None,
    wanted: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Tables:
    """Return the users, memberships and groups in each plan's scope, with ``planid`` and their original ``objid``.

    Groups are derived from the in-scope memberships. A job that needs both should pass ``share=freeze`` so the
    memberships table is joined only once. ``wanted`` filters each result, and is pushed down to the scan when the
    rows are not needed to derive another table.
    """

    def filter_memberships(df: DataFrame) -> DataFrame:
        return get_covered_user_names(scope, source["users"]).rows_of(df, "username")

    @once
    def get_memberships() -> DataFrame:
        df = filter_memberships(source["memberships"])
        return share(df) if share else df

    builders = {
        "users": lambda: covered_users(scope, wanted(source["users"])),
        "memberships": lambda: (
            wanted(get_memberships())
            if share
            else filter_memberships(wanted(source["memberships"]))
        ),
        "groups": lambda: scope.keys_in(get_memberships(), "groupname").rows_of(
            wanted(source["groups"]), "objname"
        ),
    }
    return LazyTables(builders, lambda table: builders[table]())


def to_staging_rows(scoped_df: DataFrame) -> DataFrame:
    """Convert in-scope rows with a valid id to staging rows. Ids are dropped because each server assigns its own."""
    return filter_sentinel(scoped_df).drop("objid")


def extract(
    scope: PlanKeys,
    source: Tables,
    share: Callable[[DataFrame], DataFrame] | None = None,
) -> Tables:
    """Return the rows that a backup of the plans in ``scope`` would stage, keyed by table."""
    scoped_tables = reached_rows(scope, source, share, wanted=filter_sentinel)
    return LazyTables(scoped_tables, lambda table: scoped_tables[table].drop("objid"))


def _add_staging_writes(
    change: Change, plan_ids: Collection[int], scope: PlanKeys, source: Tables
) -> Change:
    extracted = extract(scope, source, share=freeze)
    change.complete_plans = set(plan_ids)
    for table in ACCOUNT_TABLES:
        change.replace_plans(table, plan_ids, lambda table=table: extracted[table])
    return change


def prepare_backup(
    registry: Registry,
    source: Tables,
    staging: Store,
    plan_id: int,
    run_id: str | None = None,
) -> Change:
    """Begin a backup and materialize its scope keys, without writing the tables yet."""
    change = staging.begin(
        f"backup of plan {plan_id}", run_id, inputs=(source, registry.conventions())
    )
    scope = (
        registry.only(plan_id).scope().frozen(lambda keys: change.pin("scope", keys))
    )
    return _add_staging_writes(change, [plan_id], scope, source)


def backup_plan(
    registry: Registry,
    source: Tables,
    staging: Store,
    plan_id: int,
    run_id: str | None = None,
) -> Snapshot:
    """Overwrite a plan's staged rows with a fresh extract, even if it is empty.

    The three tables are committed atomically. Backups of other plans may run concurrently on the same store. If a
    run with a ``run_id`` is interrupted, retrying it writes only the unfinished tables.
    """
    with job_scratch(staging.spark):
        return prepare_backup(registry, source, staging, plan_id, run_id).publish()


def find_staged_plan_ids(df: DataFrame, staged: Snapshot) -> set[int]:
    """Return the ids of the staged plans that appear in ``df``. Collects at most one row per staged partition."""
    plan_ids_df = (
        df.filter(col("planid").isin(staged.plans())).select("planid").distinct()
    )
    return {row.planid for row in plan_ids_df.collect()}


def backup_all_plans(
    registry: Registry, source: Tables, staging: Store, run_id: str | None = None
) -> Snapshot:
    """Back up every registered plan in one pass of joins. Staged rows with a null or unregistered plan id are kept."""
    staged = staging.snapshot()
    change = staging.begin(
        "backup of all plans",
        run_id,
        based_on=staged,
        inputs=(source, registry.conventions()),
    )
    with job_scratch(staging.spark):
        registry = replace(registry, entries=change.pin("registry", registry.entries))
        return _add_staging_writes(
            change, registry.plan_ids(), registry.scope(), source
        ).publish()


def replace_plan_slice(
    staging: Store, table: str, plan_id: int, df: DataFrame
) -> Snapshot:
    """Overwrite one plan's partition of a staging table with the payload of ``df``, e.g. for a manual repair."""
    change = staging.begin(f"replacement of the {table} of plan {plan_id}")
    change.replace_plans(table, [plan_id], stamp_plan(project_columns(df), plan_id))
    return change.publish()


def clear_retired_plans(registry: Registry, staging: Store) -> Snapshot:
    """Drop the staged partitions of plans with no eligible tenant, without reading or rewriting any staged rows."""
    staged = staging.snapshot()
    retired_plan_ids = staged.plans() - find_staged_plan_ids(
        registry.eligible(), staged
    )
    if not retired_plan_ids:
        return staged
    change = staging.begin("clearing of retired plans", based_on=staged)
    for table in ACCOUNT_TABLES:
        change.replace_plans(table, retired_plan_ids)
    return change.publish()
