"""Load staged plans into a live store: purge existing rows, then insert missing groups, users and memberships."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_list, struct, when

from tenantferry.functions.matching import FOLDED, Matching
from tenantferry.operators.joins import lookup_join, not_in_join
from tenantferry.operators.numbering import (
    assign_ids,
    get_max_id,
    add_row_numbers_unsorted,
)
from tenantferry.operators.rows import (
    append_rows,
    filter_plan,
    union_with_label,
    union_all,
)
from tenantferry.plans.parents import translate_parents, apply_new_parent_ids
from tenantferry.plans.purge import PURGED_TABLES, Purge, build_purge_record
from tenantferry.plans.scope import PlanKeys, Registry
from tenantferry.schemas import ACCOUNT_TABLES, LIVE_TABLES
from tenantferry.session import run_in_parallel
from tenantferry.sources.scratch import freeze, job_scratch
from tenantferry.sources.store import Change, Rewrite, Snapshot, Store
from tenantferry.sources.tables import LazyTables, Tables


class MissingBackupError(RuntimeError):
    """Raised when a restore would delete a plan's rows without a complete backup to replace them."""


def require_backups(staged: Tables, plan_ids: Collection[int]) -> None:
    """Refuse plans that have no staged users, and those whose backup may have stopped halfway.

    A plan without staged memberships or groups passes only if the staging store has its backup on record as finished.
    """
    completed = staged.complete_plans() if isinstance(staged, Snapshot) else set()
    required = {
        table: set(plan_ids) - (set() if table == "users" else completed)
        for table in ACCOUNT_TABLES
    }
    df = union_with_label(
        {
            table: staged[table]
            .select("planid")
            .filter(col("planid").isin(required[table]))
            for table in required
        }
    )
    present = set(map(tuple, df.distinct().collect()))
    for table, plans in required.items():
        if missing_plans := [plan for plan in plans if (table, plan) not in present]:
            raise MissingBackupError(f"plan {min(missing_plans)} has no staged {table}")


def find_missing_groups(
    staged_groups: DataFrame, groups: DataFrame, match: Matching = FOLDED
) -> DataFrame:
    """Return the staged groups whose name is not in the target. Existing groups are never updated.

    Follows SQL NOT IN semantics: a null name in the target blocks all inserts, and a staged group with a null name is
    inserted only into an empty table. Staged groups that share a missing name are all inserted.
    """
    return not_in_join(staged_groups, "objname", groups, "objname", match)


def filter_staged_by_plan(staged: Tables, plan_id: int | None) -> Tables:
    """Return one plan's staged rows, using partition pruning for a store and predicate pushdown for a database."""
    return LazyTables(staged, lambda table: filter_plan(staged[table], plan_id))


class Restore(Purge):
    """Compute the effect of restoring one plan on each table. ``staged`` must contain only that plan's rows."""

    def __init__(
        self,
        scope: PlanKeys,
        staged: Tables,
        target: Tables,
        relink_from: Tables | None = None,
    ):
        super().__init__(scope, target)
        self.staged = staged
        self.relink_from = relink_from

    def inserted(self, table: str) -> DataFrame:
        """Return the staged users, memberships or groups to insert into the target, with their ``planid``."""
        if table == "groups":
            return find_missing_groups(
                self.staged[table], self.target[table], self.scope.match
            )
        return self.staged[table]

    def preview(self, table: str) -> DataFrame:
        """Preview the restored users, memberships or groups, skipping costly id assignment for inserted rows."""
        return append_rows(self.kept(table), self.inserted(table).drop("planid"))

    def numbered(self, table: str) -> DataFrame:
        """Return the inserted rows with new ids assigned.

        Ids start above the current maximum, including purged rows, so a stale parent id never references a new row.
        """
        df = self.inserted(table)
        if self.relink_from is None or "parentid" not in df.columns:
            return add_row_numbers_unsorted(
                df, "objid", after=get_max_id(self.target[table])
            )
        # Ties between candidate parents are broken by lowest id, so id assignment must be deterministic.
        df = assign_ids(df, self.target[table])
        return apply_new_parent_ids(
            translate_parents(
                df, self.relink_from[table], self.kept(table), self.scope.match
            )
        )

    def rewrite(self, stored: Snapshot, table: str) -> Rewrite:
        """Build a rewrite that replaces affected files with their retained rows plus inserted rows tagged by plan."""
        build_rewrite = partial(super().rewrite, stored, table)
        if table not in ACCOUNT_TABLES:
            return build_rewrite()
        rewrite, inserted = run_in_parallel(
            stored.root.spark, call, [build_rewrite, partial(self.numbered, table)]
        )
        return rewrite.adding(inserted)


class MultiPlanRestore(Restore):
    """Compute the result of restoring multiple plans in ascending order, in one pass instead of one per plan.

    A user is purged by the first plan that covers it after it is loaded, and the delete cascades to all rows that
    reference its name at that point. A row is therefore retained if and only if the last purge of its key or name is
    no later than its own plan.
    """

    def _find_names(self) -> PlanKeys:
        """Return each purged name with the last plan that purges it."""
        match = self.scope.match
        plans_by_key = self.scope.keys.groupBy("key").agg(
            collect_list("planid").alias("plans")
        )
        users = union_all(self.target["users"], self.staged["users"]).select(
            "planid", "objname", "dbswitch"
        )
        later_plans = F.filter(
            "plans", lambda plan: col("planid").isNull() | (plan > col("planid"))
        )
        purges = lookup_join(users, plans_by_key, key=match.key("dbswitch")).select(
            array_min(later_plans).alias("planid"), match.key("objname").alias("key")
        )
        return PlanKeys(
            purges.dropna().groupBy("key").agg(F.max("planid").alias("planid")), match
        )

    def inserted(self, table: str) -> DataFrame:
        if table == "groups":
            return self._first_staged_groups()
        keys, column = self.selection(table)
        last_purges = keys.keys.groupBy("key").agg(F.max("planid").alias("last_purge"))
        df = lookup_join(
            self.staged[table], last_purges, "left", key=keys.match.key(column)
        )
        return df.filter("last_purge IS NULL OR last_purge <= planid").drop(
            "last_purge"
        )

    def _first_staged_groups(self) -> DataFrame:
        """For each missing group name, return all its rows from the first plan that stages it.

        If the target table is empty, the first plan also inserts groups with null names, which block all later plans.
        """
        missing = freeze(super().inserted("groups"))
        name_key = self.scope.match.key("objname")
        first_plan_by_name = (
            missing.withColumn("key", name_key)
            .groupBy("key")
            .agg(F.min("planid").alias("supplier"))
        )
        first_plan = missing.agg(
            F.min(struct("planid", col("objname").isNotNull().alias("all_named")))
        ).scalar()
        df = lookup_join(missing, first_plan_by_name, "left", key=name_key).withColumn(
            "opening", first_plan
        )
        return df.filter(
            "planid = opening.planid OR opening.all_named AND planid = supplier"
        ).select(*missing.columns)


def _add_restore_writes(
    change: Change, before: Snapshot, restore: Restore, tables: Sequence[str]
) -> Change:
    """Add writes to ``change``. Groups and new tenants are appended; only files with deleted rows are rewritten."""
    for table in tables:
        if table in PURGED_TABLES:
            change.rewrite(table, partial(restore.rewrite, before, table))
        elif table in ACCOUNT_TABLES:
            change.append(table, partial(restore.numbered, table))
    return change


def prepare_restore(
    registry: Registry,
    staged: Tables,
    target: Store,
    plan_id: int,
    tables: Sequence[str] = LIVE_TABLES,
    run_id: str | None = None,
    relink_from: Tables | None = None,
) -> Change:
    """Return a pending restore with its keys and target version pinned, without writing its tables yet."""
    before = target.snapshot()
    label = f"restore of plan {plan_id} into {', '.join(tables)}"
    settings = (*registry.conventions(), relink_from is not None)
    change = target.begin(
        label, run_id, based_on=before, inputs=(staged, relink_from, settings)
    )
    change.purges = build_purge_record([plan_id], tables)
    scope = (
        registry.only(plan_id).scope().frozen(lambda keys: change.pin("scope", keys))
    )
    return _add_restore_writes(
        change,
        before,
        Restore(scope, filter_staged_by_plan(staged, plan_id), before, relink_from),
        tables,
    )


def restore_plan(
    registry: Registry,
    staged: Tables,
    target: Store,
    plan_id: int,
    tables: Sequence[str] = LIVE_TABLES,
    run_id: str | None = None,
    require_backup: bool = True,
    relink_from: Tables | None = None,
) -> Snapshot:
    """Restore one plan atomically across all tables. Use ``Store.undo`` to roll it back.

    A restore is not idempotent, because a rerun also purges by the names that the first run loaded. Pass a
    ``run_id`` to make retries safe: the run then takes effect exactly once and reuses the tables it has completed.

    If ``require_backup`` is set, a plan without a complete backup is rejected rather than deleted from the target.
    Parent ids are copied unchanged, or translated to target ids if the source is passed as ``relink_from``.
    """
    if require_backup:
        require_backups(staged, [plan_id])
    with job_scratch(target.spark):
        return prepare_restore(
            registry, staged, target, plan_id, tables, run_id, relink_from
        ).publish()


def restore_all_plans(
    registry: Registry,
    staged: Tables,
    target: Store,
    run_id: str | None = None,
    require_backup: bool = True,
) -> Snapshot:
    """Restore every registered plan as if run sequentially, but rewrite each file at most once."""
    if require_backup:
        require_backups(
            staged, replace(registry, entries=registry.eligible()).plan_ids()
        )
    before = target.snapshot()
    change = target.begin(
        "restore of all plans",
        run_id,
        based_on=before,
        inputs=(staged, registry.conventions()),
    )
    with job_scratch(target.spark):
        registry = replace(registry, entries=change.pin("registry", registry.entries))
        plans = freeze(registry.plans())
        change.purges = build_purge_record(
            (row.planid for row in plans.collect()), LIVE_TABLES
        )
        registered = LazyTables(
            staged,
            lambda table: lookup_join(
                staged[table], plans, "left_semi", planid="planid"
            ),
        )
        restore = MultiPlanRestore(registry.scope(), registered, before)
        return _add_restore_writes(change, before, restore, LIVE_TABLES).publish()


def restore_groups(
    staged_groups: DataFrame, target: Store, plan_id: int, match: Matching = FOLDED
) -> Snapshot:
    """Insert a plan's missing groups before its restore. This deletes nothing and needs no registry."""
    before = target.snapshot()
    groups = before["groups"]
    change = target.begin(f"restore of the groups of plan {plan_id}", based_on=before)
    with job_scratch(target.spark):
        missing = find_missing_groups(
            filter_plan(staged_groups, plan_id), groups, match
        )
        change.append(
            "groups",
            add_row_numbers_unsorted(missing, "objid", after=get_max_id(groups)),
        )
        return change.publish()


def show_new_ids(target: Snapshot, table: str) -> DataFrame:
    """Return a stored table, moving the ids of rows loaded during or since its last rewrite to ``new_id``."""
    df = target.with_origin(table)
    if "objid" not in df.columns:
        return df
    payload = [column for column in df.columns if column not in ("planid", "objid")]
    is_loaded = col("planid").isNotNull()
    objid = col("objid")
    return df.select(
        "planid",
        when(~is_loaded, objid).alias("objid"),
        when(is_loaded, objid).alias("new_id"),
        *payload,
    )
