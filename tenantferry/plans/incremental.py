"""Incrementally update the staging tables by merging changes from the source."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tenantferry.operators.bags import apply_changes, compute_change_set
from tenantferry.plans.backup import extract
from tenantferry.plans.scope import Registry
from tenantferry.schemas import ACCOUNT_TABLES
from tenantferry.session import run_in_parallel
from tenantferry.sources.scratch import freeze, job_scratch
from tenantferry.sources.store import Store
from tenantferry.sources.tables import Tables


def backup_incremental(
    registry: Registry, source: Tables, staging: Store
) -> dict[str, DataFrame]:
    """Merge every registered plan's changes into staging, and return the change sets by table.

    A change set holds distinct staging rows with ``delta``, the source count minus the staged count. For each table,
    unchanged plans are skipped, insert-only changes are appended, and only plans with deletes are rewritten.
    If nothing changed, no version is published.
    """
    staged = staging.snapshot()
    change = staging.begin("incremental backup", based_on=staged)
    with job_scratch(staging.spark):
        registry = replace(registry, entries=freeze(registry.entries))
        registered_plan_ids = change.complete_plans = registry.plan_ids()
        extracted = extract(registry.scope(), source, share=freeze)

        def merge_table(table: str) -> tuple[DataFrame, bool]:
            staged_df = staged[table].filter(col("planid").isin(registered_plan_ids))
            changes_df = change.pin(
                f"changed_{table}",
                compute_change_set(
                    staged_df, extracted[table].to(staged.schema(table))
                ),
            )
            changed_plans = (
                changes_df.groupBy("planid")
                .agg((F.min("delta") < 0).alias("loses_rows"))
                .collect()
            )
            if changed_plans:
                plans_to_rewrite = {
                    plan.planid for plan in changed_plans if plan.loses_rows
                }
                merged_df = apply_changes(
                    staged_df.filter(col("planid").isin(plans_to_rewrite)), changes_df
                )
                change.replace_plans(table, plans_to_rewrite, merged_df)
                change.write(table)
            return changes_df.drop("new_copies"), bool(changed_plans)

        change_sets, changed_flags = zip(
            *run_in_parallel(staging.spark, merge_table, ACCOUNT_TABLES)
        )
        if any(changed_flags):
            change.publish()
    return dict(zip(ACCOUNT_TABLES, change_sets))
