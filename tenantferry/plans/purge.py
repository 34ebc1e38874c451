"""Delete a plan's users, and all rows that reference them by name, from a live store."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tenantferry.functions.text import ColumnOrName
from tenantferry.plans.scope import PlanKeys, Registry, get_covered_user_names
from tenantferry.schemas import DEPENDENT_TABLES, NAME_COLUMN
from tenantferry.session import once
from tenantferry.sources.deletion import plan_row_deletion
from tenantferry.sources.scratch import job_scratch
from tenantferry.sources.store import PurgeRecord, Rewrite, Snapshot, Store
from tenantferry.sources.tables import Tables

PURGED_TABLES = ("users", *DEPENDENT_TABLES)


def build_purge_record(
    plan_ids: Iterable[int | None], tables: Iterable[str]
) -> PurgeRecord:
    """Build the version metadata needed to revert a purge, or to preserve it when other versions are reverted."""
    return PurgeRecord(
        sorted(set(plan_ids) - {None}),
        [table for table in tables if table in PURGED_TABLES],
    )


def without_keys(
    stored: Snapshot, table: str, keys: PlanKeys, column: ColumnOrName
) -> Rewrite:
    """Build a rewrite that deletes rows whose ``column`` matches a key. Only partially deleted files are copied."""
    return plan_row_deletion(
        stored,
        table,
        partial(keys.reached_rows, column=column),
        partial(keys.other_rows, column=column),
    )


class Purge:
    """Compute the effect of a purge on each table, always evaluated against ``target`` as passed in.

    Users in scope are deleted regardless of id. Memberships and task history are deleted by those users' names, even
    if a user of another tenant has the same name. Rows with a null name or key are retained, as are all groups.
    """

    def __init__(self, scope: PlanKeys, target: Tables):
        self.scope = scope
        self.target = target
        # Materialize on first use: three tables share the names, and a known size lets a small set be broadcast,
        # which avoids shuffling the task history.
        self.names = once(lambda: self._find_names().frozen())

    def _find_names(self) -> PlanKeys:
        return get_covered_user_names(self.scope, self.target["users"])

    def selection(self, table: str) -> tuple[PlanKeys, str]:
        """Return the keys to delete from a table and the column to match them against."""
        return (
            (self.scope, "dbswitch")
            if table == "users"
            else (self.names(), NAME_COLUMN[table])
        )

    def kept(self, table: str, subset_df: DataFrame | None = None) -> DataFrame:
        """Return the rows retained from the whole table, or from ``subset_df`` if given."""
        df = self.target[table] if subset_df is None else subset_df
        if table not in PURGED_TABLES:
            return df
        keys, column = self.selection(table)
        return keys.other_rows(df, column)

    def rewrite(self, stored: Snapshot, table: str) -> Rewrite:
        """Build a rewrite that replaces a table's affected files with their retained rows."""
        return without_keys(stored, table, *self.selection(table))

    def deleted(self, table: str) -> DataFrame:
        """Return the users, memberships, task records or task flows to delete, with the deleting ``planid``."""
        keys, column = self.selection(table)
        return keys.rows_of(self.target[table], column)


def purge_plan(
    registry: Registry,
    target: Store,
    plan_id: int,
    tables: Sequence[str] = PURGED_TABLES,
    run_id: str | None = None,
) -> Snapshot:
    """Atomically purge a plan from the given target tables without loading anything.

    Files with no deleted rows are untouched. If no users are in scope, the new version has the same files as the old.
    """
    before = target.snapshot()
    label = f"purge of plan {plan_id} from {', '.join(tables)}"
    change = target.begin(
        label, run_id, based_on=before, inputs=(registry.conventions(),)
    )
    change.purges = build_purge_record([plan_id], tables)
    scope = registry.only(plan_id).scope()
    if run_id is not None and not change.progress:
        scope = scope.frozen(partial(change.pin, "scope"))
    purge = Purge(scope, before)
    with job_scratch(target.spark):
        for table in change.purges.tables:
            change.rewrite(table, partial(purge.rewrite, before, table))
        return change.publish()
