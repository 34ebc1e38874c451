"""Queries that apply each generic operator to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tenantferry.dataset import Dataset
from tenantferry.functions.routing import TENANT_PATTERN
from tenantferry.operators import cascade, joins, numbering, rows
from tenantferry.sources.scratch import new_scratch_path
from tenantferry.sources.tables import Tables

# Join path from region to part: table -> (join key to the previous table, join key to the next table).
_SALES_CHAIN = {
    "nation": ("n_regionkey", "n_nationkey"),
    "customer": ("c_nationkey", "c_custkey"),
    "orders": ("o_custkey", "o_orderkey"),
    "lineitem": ("l_orderkey", "l_partkey"),
    "part": ("p_partkey", None),
}


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the payload columns of the source groups, i.e. every column except the id."""
    return rows.project_columns(Dataset(spark, data_dir).source["groups"])


def stamp_plan(spark: SparkSession, data_dir: str, plan_id: int = 1) -> DataFrame:
    """Convert the source memberships to the staging schema, replacing the row id with a plan id."""
    return rows.stamp_plan(
        rows.project_columns(Dataset(spark, data_dir).source["memberships"]), plan_id
    )


def filter_plan(spark: SparkSession, data_dir: str, plan_id: int = 1) -> DataFrame:
    """Return the staged memberships for one plan."""
    return rows.filter_plan(Dataset(spark, data_dir).staging["memberships"], plan_id)


def filter_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source memberships eligible for copying, i.e. those whose id is neither 0 nor null."""
    return rows.filter_sentinel(Dataset(spark, data_dir).source["memberships"])


def filter_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry entries whose tenant name matches the pattern for migratable tenants."""
    return rows.filter_like(
        Dataset(spark, data_dir).registry.entries, "sourceedb", TENANT_PATTERN
    )


def filter_and(spark: SparkSession, data_dir: str, plan_id: int = 1) -> DataFrame:
    """Return the registry entries that belong to the plan and match the tenant pattern."""
    registry = Dataset(spark, data_dir).registry
    return rows.filter_and(registry.entries, rows.in_plan(plan_id), registry.fits())


def delete_where(spark: SparkSession, data_dir: str, plan_id: int = 1) -> DataFrame:
    """Return the staged memberships left after deleting one plan's rows. Rows with a null plan id are kept."""
    return rows.delete_where(
        Dataset(spark, data_dir).staging["memberships"], rows.in_plan(plan_id)
    )


def append_rows(spark: SparkSession, data_dir: str, plan_id: int = 1) -> DataFrame:
    """Append a plan's staged memberships to the target memberships by column name, without assigning ids."""
    dataset = Dataset(spark, data_dir)
    staged_df = rows.filter_plan(dataset.staging["memberships"], plan_id)
    return rows.append_rows(
        dataset.target["memberships"], staged_df, ["username", "groupname", "mainduty"]
    )


def semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the task records whose operator exists in the target users table."""
    target = Dataset(spark, data_dir).target
    return joins.semi_join(
        target["task_records"], "operator", target["users"], "objname"
    )


def not_in_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of four key sets, return the staged groups whose name is NOT IN it, using SQL null semantics."""
    dataset = Dataset(spark, data_dir)
    staged_df = dataset.staging["groups"].select("planid", "objname")
    names_in_use = dataset.target["memberships"].select(
        col("groupname").alias("objname")
    )
    key_sets = {
        "groups": dataset.target["groups"],
        "memberships": names_in_use,
        "named_memberships": names_in_use.dropna(),
        "empty": names_in_use.filter(lit(False)),
    }
    results = {
        name: joins.not_in_join(staged_df, "objname", keys, "objname")
        for name, keys in key_sets.items()
    }
    return rows.union_with_label(results, label="key_set")


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged memberships with the consecutive, deterministic ids they would get in the target."""
    dataset = Dataset(spark, data_dir)
    return numbering.assign_ids(
        dataset.staging["memberships"], dataset.target["memberships"]
    )


def _build_region_cascade(
    dataset: Dataset, region: str, *tables: str
) -> tuple[DataFrame, str, dict[str, cascade.CascadeStep]]:
    steps = {
        table: cascade.CascadeStep(dataset.table(table), *_SALES_CHAIN[table])
        for table in ("nation", *tables)
    }
    return dataset.table("region").filter(col("r_name") == region), "r_regionkey", steps


def _union_row_keys(tables: Tables) -> DataFrame:
    def select_keys(df: DataFrame) -> DataFrame:
        line_number = col("l_linenumber") if "l_linenumber" in df.columns else lit(None)
        return df.select(
            col(df.columns[0]).cast("long").alias("row_key"),
            line_number.cast("int").alias("line_no"),
        )

    return rows.union_with_label({name: select_keys(df) for name, df in tables.items()})


def semi_join_chain(
    spark: SparkSession, data_dir: str, region: str = "ASIA"
) -> DataFrame:
    """Return the keys of a referentially consistent subset: one region's customers, orders, line items and parts."""
    tables = ("customer", "orders", "lineitem", "part")
    subsets = cascade.semi_join_chain(
        *_build_region_cascade(Dataset(spark, data_dir), region, *tables)
    )
    return _union_row_keys({table: subsets[table] for table in tables})
