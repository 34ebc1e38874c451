"""Revert an earlier purge or restore while preserving subsequent changes.

``Store.undo`` rolls back to the previous version. When migrating many plans, a problem with one often surfaces only
after others have been migrated. A revert derives the rows that a single job deleted and inserted from the data files,
and applies the inverse changes to the current target.
"""

from dataclasses import replace
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, xxhash64

from tenantferry.operators.bags import repeat_rows
from tenantferry.operators.joins import lookup_join
from tenantferry.operators.rows import union_all
from tenantferry.plans.purge import Purge
from tenantferry.plans.scope import Registry
from tenantferry.schemas import NAME_COLUMN
from tenantferry.sources.changes import compute_row_changes
from tenantferry.sources.deletion import plan_row_deletion
from tenantferry.sources.scratch import freeze, job_scratch
from tenantferry.sources.store import ConcurrentChangeError, Rewrite, Snapshot, Store


class _Revert:
    """Builds the per-table rewrites that revert one version on top of the ``latest`` snapshot."""

    def __init__(
        self,
        registry: Registry,
        target: Store,
        latest: Snapshot,
        version: int,
        require_free_ids: bool,
    ):
        purges = latest.purges()
        self.latest = latest
        self.require_free_ids = require_free_ids
        self.snapshot = cache(target.snapshot)
        self.standing = {
            v: purge
            for v, purge in purges.items()
            if v != version and purge.reverted_in is None
        }
        # Include earlier jobs reverted while this one was active: their reverts skipped rows that this job also covers.
        self.versions = [
            *(
                v
                for v, purge in purges.items()
                if v < version < (purge.reverted_in or 0)
            ),
            version,
        ]

        @cache
        def build_purge(plan_ids: frozenset[int], snapshot_version: int) -> Purge:
            entries = registry.entries.filter(col("planid").isin(sorted(plan_ids)))
            return Purge(
                replace(registry, entries=entries).scope(),
                self.snapshot(snapshot_version),
            )

        self._purge = build_purge

    def _own_changes(self, version: int, table: str) -> DataFrame:
        """Return the rows a version deleted and inserted, excluding those also covered by a later active purge."""
        changes = compute_row_changes(
            self.snapshot(version - 1), self.snapshot(version), table
        )
        later_purges = (
            purge
            for v, purge in self.standing.items()
            if v > version and table in purge.tables
        )
        plan_ids = frozenset(
            plan_id for purge in later_purges for plan_id in purge.plans
        )
        if not plan_ids:
            return changes
        changes = freeze(changes)
        deleted = self._purge(plan_ids, version - 1).kept(
            table, changes.filter("delta < 0")
        )
        return deleted.union(
            self._purge(plan_ids, version).kept(table, changes.filter("delta > 0"))
        )

    def _absent(self, table: str, deleted: DataFrame) -> DataFrame:
        """Return the deleted rows that are still missing, skipping copies already reloaded (e.g. from the archive)."""
        current = self.latest[table]
        name_hash = xxhash64(NAME_COLUMN[table])
        existing = lookup_join(
            current,
            deleted.select(name_hash.alias("name")).distinct(),
            "left_semi",
            name=name_hash,
        )
        grouped = deleted.unionByName(existing.withColumn("delta", lit(1))).groupBy(
            *current.columns
        )
        return repeat_rows(
            freeze(grouped.agg(F.sum("delta").alias("delta"))), -col("delta")
        ).drop("delta")

    def _check_ids(
        self, table: str, retained: DataFrame, to_reinsert: DataFrame
    ) -> None:
        """Raise if the id of a row to reinsert has since been reassigned.

        A restore allocates ids from the current maximum, which can be lower than the ids removed by an earlier purge.
        """
        states = {
            "before": self.snapshot(min(self.versions) - 1)[table],
            "after": retained,
            "back": to_reinsert,
        }
        ids = union_all(
            *(df.select("objid", lit(1).alias(state)) for state, df in states.items())
        )
        id_counts = (
            ids.filter("objid <> 0")
            .groupBy("objid")
            .agg(*(count(state).alias(state) for state in states))
        )
        if conflict := id_counts.filter(
            "back > 0 AND after + back > greatest(before, 1)"
        ).first():
            raise ConcurrentChangeError(
                f"id {conflict.objid} of {table} has since been given to another row"
            )

    def rewrite(self, table: str) -> Rewrite:
        columns = self.latest.schema(table).names
        changes = union_all(
            *(self._own_changes(version, table) for version in self.versions)
        )
        # A row inserted by one version and deleted by another counts as inserted.
        changes = freeze(changes.groupBy(*columns).agg(F.max("delta").alias("delta")))
        n_inserted, n_deleted = changes.selectExpr(
            "count_if(delta > 0)", "count_if(delta < 0)"
        ).first()
        inserted = changes.filter("delta > 0").select(struct(*columns).alias("row"))

        def join_inserted(how: str, df: DataFrame) -> DataFrame:
            return lookup_join(df, inserted, how, row=struct(*columns))

        rewrite = Rewrite(None)
        retained = self.latest[table]
        if n_inserted:
            rewrite = plan_row_deletion(
                self.latest,
                table,
                partial(join_inserted, "left_semi"),
                partial(join_inserted, "left_anti"),
            )
            retained = join_inserted("left_anti", retained)
        if not n_deleted:
            return rewrite
        to_reinsert = self._absent(table, changes.filter("delta < 0"))
        if self.require_free_ids and "objid" in columns:
            self._check_ids(table, retained, to_reinsert)
        return rewrite.adding(to_reinsert)


def revert(
    registry: Registry, target: Store, version: int, require_free_ids: bool = True
) -> Snapshot:
    """Revert the purge or restore that published ``version``, regardless of how many versions followed it.

    Rows it deleted are reinserted with their original ids, and the users and memberships it inserted are deleted. All
    tables are updated atomically. Subsequent changes are preserved:

    - A row stays deleted if it is also covered by a plan that was purged or restored later, based on ``registry`` and
      the users at the time. It is reinserted once that job is reverted too, so jobs can be reverted in any order.
    - Groups are retained, since a later plan may have reused one instead of inserting its own.
    - Rows added since are retained, and rows that were already reinserted are not duplicated.

    The revert fails if an id to reinsert now belongs to another row, unless ``require_free_ids`` is false.
    Reverting a version again is a no-op, and ``Store.undo`` rolls back a revert. The files of ``version`` and of the
    preceding version must still exist.
    """
    latest = target.snapshot()
    purge = latest.purges().get(version)
    if purge is None:
        raise ValueError(
            f"version {version} of {target.root.path} is no purge or restore that is in effect"
        )
    if purge.reverted_in is not None:
        target.refresh_names()
        return latest
    transaction = target.begin(f"revert of version {version}", based_on=latest)
    transaction.reverts = version
    with job_scratch(target.spark):
        job = _Revert(registry, target, latest, version, require_free_ids)
        for table in dict.fromkeys(
            table for v in job.versions for table in latest.purges()[v].tables
        ):
            transaction.rewrite(table, partial(job.rewrite, table))
        return transaction.publish()
