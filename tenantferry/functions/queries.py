"""Queries that apply the column functions to the tables in a data directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit

from tenantferry.dataset import Dataset
from tenantferry.functions import routing
from tenantferry.functions.matching import EXACT, FOLDED, Matching
from tenantferry.operators.rows import union_with_label, union_all
from tenantferry.plans.backup import extract
from tenantferry.schemas import ACCOUNT_TABLES, SOURCE


def routing_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every registry entry with the expected routing key for its tenant's users."""
    return Dataset(spark, data_dir).registry.entries.withColumn(
        "dbswitch", routing.routing_key("sourceedb")
    )


def match_key(spark: SparkSession, data_dir: str, match: str = "ci") -> DataFrame:
    """Return the source memberships with their user and group join keys."""
    dataset = Dataset(spark, data_dir, match)
    join_keys = {
        "user_key": dataset.match.key("username"),
        "group_key": dataset.match.key("groupname"),
    }
    return (
        dataset.source["memberships"]
        .select("username", "groupname")
        .withColumns(join_keys)
    )


def match_key_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a backup copies per plan and table, under case-insensitive and exact matching."""
    dataset = Dataset(spark, data_dir)

    def extract_backup_rows(match: Matching) -> DataFrame:
        backup_dfs = extract(
            replace(dataset.registry, match=match).scope(), dataset.source
        )
        return union_with_label(
            {table: df.select("planid") for table, df in backup_dfs.items()}, SOURCE
        )

    mode_dfs = {
        "rows_ci": extract_backup_rows(FOLDED),
        "rows_exact": extract_backup_rows(EXACT),
    }
    table_names = explode(lit([SOURCE + table for table in ACCOUNT_TABLES]))
    plan_tables_df = dataset.registry.plans().withColumn("table_name", table_names)
    counts = [count_if(col("mode") == mode).alias(mode) for mode in mode_dfs]
    return (
        union_all(plan_tables_df, union_with_label(mode_dfs, label="mode"))
        .groupBy("planid", "table_name")
        .agg(*counts)
    )
