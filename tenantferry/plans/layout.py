"""Optimize a live store's file layout for cheap purges, and estimate purge costs for the current layout.

A purge rewrites the retained rows of every file it touches. Task history is stored in ingestion order, so each plan
has rows in nearly every file, and migrating many plans rewrites the history many times. Clustering rewrites it once,
before the cutovers. After that, a purge drops its plan's files whole and rewrites only shared rows.
Newly ingested rows and registry changes can mix owners within a file again. Reclustering rewrites only those files.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from tenantferry.operators.joins import lookup_join
from tenantferry.operators.rows import union_with_label
from tenantferry.operators.skew import deterministic_row_salt
from tenantferry.plans.purge import PURGED_TABLES, Purge
from tenantferry.plans.scope import Registry
from tenantferry.sources.deletion import plan_file_removal
from tenantferry.sources.scratch import freeze, job_scratch
from tenantferry.sources.store import (
    FILE,
    ConcurrentChangeError,
    Rewrite,
    Snapshot,
    Store,
)

# Sentinel owners outside the plan id range, for rows purged by multiple plans and by no plan, respectively.
_SHARED, _NOBODY = 2**32, 2**32 + 1


def _build_owner_lookup(purge: Purge, table: str) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds ``_owner``: the only plan that would purge each row, or else a sentinel."""
    keys, column = purge.selection(table)
    key_owner = when(F.count("*") == 1, F.min("planid")).otherwise(_SHARED)
    owners = freeze(keys.keys.groupBy("key").agg(key_owner.alias("_owner")))
    owner = coalesce("_owner", lit(_NOBODY))
    return lambda df: lookup_join(
        df, owners, "left", key=keys.match.key(column)
    ).withColumn("_owner", owner)


def _repartition_by_owner(
    df: DataFrame, with_owner: Callable[[DataFrame], DataFrame], rows_per_file: int
) -> DataFrame:
    """Repartition so each partition has a single owner, allocating partitions by each owner's row count."""
    salted_df = with_owner(df.withColumn("_turn", deterministic_row_salt(df)))
    owner = col("_owner")
    # Collects only one row per plan.
    n_files = {
        plan: ceil(n_rows / rows_per_file)
        for plan, n_rows in salted_df.groupBy(owner).count().collect()
    }
    if not n_files:
        return df
    spans = zip(n_files.items(), accumulate(n_files.values(), initial=0))
    span = expr(
        f"map({', '.join(f'{plan}L, array({offset}, {count})' for (plan, count), offset in spans)})"
    )[owner]
    partition_id = (span[0] + pmod(xxhash64("_turn"), span[1])).cast("int")
    return salted_df.repartitionById(sum(n_files.values()), partition_id).select(
        *df.columns
    )


def _cluster_table(
    purge: Purge, stored: Snapshot, table: str, rows_per_file: int
) -> DataFrame:
    return _repartition_by_owner(
        stored.with_origin(table), _build_owner_lookup(purge, table), rows_per_file
    )


def _build_recluster_rewrite(
    purge: Purge, stored: Snapshot, table: str, rows_per_file: int
) -> Rewrite:
    """Build a rewrite of the files with multiple owners. Only file names and row counts are collected."""
    with_owner = _build_owner_lookup(purge, table)
    mixed = defaultdict(dict)
    owners = with_owner(
        stored.with_files(table).select(FILE, purge.selection(table)[1])
    )
    stats = owners.groupBy(FILE).agg(
        F.count("*").alias("n_rows"),
        (F.min("_owner") < F.max("_owner")).alias("is_mixed"),
    )
    for folder, name, n_rows in (
        stats.filter("is_mixed")
        .select(*stored.folder_and_name(table), "n_rows")
        .collect()
    ):
        mixed[folder][name] = n_rows
    if not mixed:
        return Rewrite(None)
    rewrite = plan_file_removal(stored, table, mixed)
    df = (
        stored.read(table, rewrite.dropped_folders)
        if not rewrite.retired_files
        else stored.with_files(table, mixed)
    )
    if df.count() != sum(sum(row_counts.values()) for row_counts in mixed.values()):
        raise ConcurrentChangeError(
            f"the files of {table} are not those that were just searched"
        )
    return rewrite.adding(
        _repartition_by_owner(df.drop(FILE), with_owner, rows_per_file)
    )


def cluster_by_plan(
    registry: Registry,
    target: Store,
    tables: Sequence[str] = PURGED_TABLES,
    rows_per_file: int = 5_000_000,
) -> Snapshot:
    """Rewrite tables so that rows purged by exactly one plan are stored in files dedicated to that plan.

    The data and the results of later jobs are unaffected, even if the registry changes. Rows are distributed evenly
    across their plan's files, so a large tenant or busy account does not cause skew.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be positive")
    before = target.snapshot()
    change = target.begin("clustering by plan", based_on=before)
    with job_scratch(target.spark):
        purge = Purge(registry.scope().frozen(), before)
        for table in tables:
            change.replace(
                table, partial(_cluster_table, purge, before, table, rows_per_file)
            )
        return change.publish()


def recluster(
    registry: Registry,
    target: Store,
    tables: Sequence[str] = PURGED_TABLES,
    rows_per_file: int = 5_000_000,
) -> Snapshot:
    """Cluster like :func:`cluster_by_plan`, but skip files that already have a single owner.

    A single-column scan finds the mixed files, so a run before each cutover rewrites little more than the rows
    ingested since the previous run. If no file is mixed, nothing is written.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be positive")
    before = target.snapshot()
    change = target.begin("reclustering by plan", based_on=before)
    with job_scratch(target.spark):
        purge = Purge(registry.scope().frozen(), before)
        for table in tables:
            change.rewrite(
                table,
                partial(_build_recluster_rewrite, purge, before, table, rows_per_file),
            )
        return change.publish()


def purge_costs(
    registry: Registry, stored: Snapshot, tables: Sequence[str] = PURGED_TABLES
) -> DataFrame:
    """Compute each plan's purge cost per table, assuming it runs next. All plans are evaluated in one pass.

    Returns ``table_name``, ``planid``, ``files_dropped`` (all rows deleted), ``files_rewritten``, ``rows_deleted``
    and ``rows_copied``. A plan that deletes nothing from a table has no row for it.
    """
    purge = Purge(registry.scope(), stored)

    def compute_table_costs(table: str) -> DataFrame:
        keys, column = purge.selection(table)
        df = stored.with_files(table).select(FILE, column)
        deleted_counts = (
            keys.rows_of(df, column)
            .groupBy("planid", FILE)
            .agg(F.count("*").alias("n_lost"))
        )
        file_stats = deleted_counts.join(
            df.groupBy(FILE).agg(F.count("*").alias("n_rows")), FILE
        )
        n_retained = col("n_rows") - col("n_lost")
        return file_stats.groupBy("planid").agg(
            count_if(n_retained == 0).alias("files_dropped"),
            count_if(n_retained > 0).alias("files_rewritten"),
            F.sum("n_lost").alias("rows_deleted"),
            F.sum(n_retained).alias("rows_copied"),
        )

    return union_with_label({table: compute_table_costs(table) for table in tables})
