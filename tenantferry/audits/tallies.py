"""Per-name counts shared by several audits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tenantferry.functions.matching import Matching
from tenantferry.operators.counts import count_by
from tenantferry.operators.joins import adaptive_join
from tenantferry.operators.rows import union_with_label
from tenantferry.plans.scope import PlanKeys
from tenantferry.schemas import DEPENDENT_TABLES, NAME_COLUMN, TARGET
from tenantferry.sources.tables import Tables


def count_rows_by_name(
    target: Tables, match: Matching, tables: Sequence[str] = DEPENDENT_TABLES
) -> DataFrame:
    """Count memberships, task records and flows per user name, returning ``table_name``, ``name`` and ``n_rows``."""
    names_by_table = {
        table: target[table].select(*match.keys(name=NAME_COLUMN[table]))
        for table in tables
    }
    return count_by(
        union_with_label(names_by_table, TARGET).dropna(), "table_name", "name"
    )


def count_users_by_name(
    scope: PlanKeys, users_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Count users and tenants per user name, both overall and within each plan's scope.

    The first DataFrame has ``name``, ``all_users`` and ``all_tenants``; the second has ``planid``, ``name``,
    ``covered_users`` and ``covered_tenants``. Subtracting them gives the counts outside a plan, which avoids a cross
    join of users and plans.
    """
    account_counts = count_by(
        users_df.dropna(subset="objname"),
        *scope.match.keys(name="objname", tenant_key="dbswitch"),
    )

    def build_aggs(prefix: str) -> tuple:
        return F.sum("n_rows").alias(f"{prefix}_users"), count("tenant_key").alias(
            f"{prefix}_tenants"
        )

    covered_df = adaptive_join(account_counts, scope.keys, key="tenant_key")
    return account_counts.groupBy("name").agg(*build_aggs("all")), covered_df.groupBy(
        "planid", "name"
    ).agg(*build_aggs("covered"))
