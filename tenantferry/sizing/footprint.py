"""Exact row counts per tenant."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from tenantferry.functions.matching import FOLDED, Matching
from tenantferry.operators.counts import count_by, sum_columns
from tenantferry.operators.joins import adaptive_join
from tenantferry.operators.rows import union_with_label
from tenantferry.plans.scope import PlanKeys
from tenantferry.schemas import DEPENDENT_TABLES, NAME_COLUMN
from tenantferry.sources.tables import Tables


def compute_tenant_sizes(
    store: Tables, tables: Sequence[str], match: Matching = FOLDED
) -> DataFrame:
    """For each ``tenant_key``, count its ``users`` and the rows in each of ``tables`` that reference them by name.

    A row counts once for every tenant that has a user with that name. Rows are pre-aggregated by name, which avoids
    join fan-out when many tenants and many rows share a name.
    """
    keys = match.keys(tenant_key="dbswitch", name="objname")
    user_counts = count_by(
        store["users"].dropna(subset="dbswitch"), *keys, into="users"
    )
    rows_per_name = (
        union_with_label(
            {
                table: store[table].select(*match.keys(name=NAME_COLUMN[table]))
                for table in tables
            }
        )
        .groupBy("name")
        .agg(*(count_if(col("table_name") == table).alias(table) for table in tables))
    )
    account_sizes = adaptive_join(user_counts, rows_per_name, "left", name="name")
    return account_sizes.groupBy("tenant_key").agg(*sum_columns("users", *tables))


def tenant_footprint(scope: PlanKeys, source: Tables, target: Tables) -> DataFrame:
    """Return each planned tenant's source row counts and the counts of target rows that a restore would purge."""
    source_sizes = compute_tenant_sizes(source, ["memberships"], scope.match)
    target_sizes = compute_tenant_sizes(target, DEPENDENT_TABLES, scope.match)
    footprint = scope.named("tenant_key")
    for prefix, sizes in (("source", source_sizes), ("target", target_sizes)):
        prefixed_sizes = sizes.withColumnsRenamed(
            {table: f"{prefix}_{table}" for table in ("users", "memberships")}
        )
        footprint = footprint.join(prefixed_sizes, "tenant_key", "left")
    return footprint.select("planid", *footprint.drop("planid").columns).fillna(0)
