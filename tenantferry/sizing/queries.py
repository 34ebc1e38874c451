"""Sizing report queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tenantferry.dataset import Dataset
from tenantferry.schemas import SOURCE, TARGET
from tenantferry.sizing import (
    batches,
    classes,
    estimates,
    footprint,
    forecast,
    screening,
)
from tenantferry.sources.scratch import new_scratch_path

_MEASURES = ["users", "memberships", "task_records"]


def tenant_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each planned tenant's source rows and the target rows that a restore would purge."""
    data = Dataset(spark, data_dir)
    return footprint.tenant_footprint(data.registry.scope(), data.source, data.target)


def tenant_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each plan's tenants into eight batches, roughly balanced by user count."""
    data = Dataset(spark, data_dir)
    return batches.assign_tenant_batches(data.registry.scope(), data.source["users"])


def _target_tenant_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return footprint.compute_tenant_sizes(
        Dataset(spark, data_dir).target, ["memberships", "task_records"]
    )


def tenant_size_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the target's tenants into four classes by size and activity."""
    return classes.assign_size_classes(_target_tenant_sizes(spark, data_dir), _MEASURES)


def approx_tenant_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of tenant size on the target."""
    return estimates.approx_size_quantiles(
        _target_tenant_sizes(spark, data_dir), _MEASURES
    )


def approx_plan_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users, groups and user-group pairs in each plan."""
    data = Dataset(spark, data_dir)
    return estimates.approx_plan_sizes(data.registry, data.source)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tenants, groups and accounts that hold roughly 1% or more of a table and would skew a backup or purge."""
    data = Dataset(spark, data_dir)
    stores = {SOURCE: data.source, TARGET: data.target}
    join_keys = [
        (SOURCE, "users", "dbswitch"),
        (SOURCE, "memberships", "username"),
        (SOURCE, "memberships", "groupname"),
        (TARGET, "task_records", "operator"),
        (TARGET, "task_flows", "starter"),
    ]
    columns = {
        f"{prefix}{table}.{column}": stores[prefix][table].select(column)
        for prefix, table, column in join_keys
    }
    return estimates.find_hot_keys(columns)


def approx_name_screen(
    spark: SparkSession, data_dir: str, plan_id: int = 1
) -> DataFrame:
    """Screen a plan's source user names for collisions using a Bloom filter of the target's names."""
    data = Dataset(spark, data_dir)
    scope = data.registry.only(plan_id).scope()
    filter_path = new_scratch_path(spark, "name-summary")
    screening.write_name_bloom_filter(scope, data.target["users"], filter_path)
    return screening.screen_names(scope, data.source["users"], filter_path)


def cutover_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual task record counts per plan, weekday and hour for the last four weeks."""
    data = Dataset(spark, data_dir)
    return forecast.cutover_load_forecast(data.registry.scope(), data.target)


def cutover_windows(spark: SparkSession, data_dir: str, hours: int = 4) -> DataFrame:
    """For each plan, return the start of the weekly window of length ``hours`` with the lowest forecast load."""
    return forecast.find_lowest_load_windows(
        cutover_load_forecast(spark, data_dir), hours
    )
