"""Split each plan into batches of whole tenants that fit short maintenance windows."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, floor, lit, when

from tenantferry.operators.counts import count_by, total
from tenantferry.operators.joins import lookup_join
from tenantferry.operators.numbering import add_row_numbers
from tenantferry.operators.rows import filter_sentinel
from tenantferry.plans.scope import PlanKeys


def assign_tenant_batches(
    scope: PlanKeys, users: DataFrame, n_batches: int = 8
) -> DataFrame:
    """Return each planned tenant with ``n_users`` (users a backup copies) and a ``batch`` from 1 to ``n_batches``.

    Tenants are sorted by descending size. A tenant that exceeds an even share of the unassigned users gets a dedicated
    batch; the rest are split into equal ranges of cumulative user count. No batch therefore exceeds an even share by
    more than one tenant. Tenants without users are distributed round-robin across the shared batches.
    """
    sizes = count_by(
        filter_sentinel(users), *scope.match.keys(tenant_key="dbswitch"), into="n_users"
    )
    tenants = (
        scope.named("tenant_key")
        .join(sizes, "tenant_key", "left")
        .fillna({"n_users": 0})
    )
    ranked_tenants = add_row_numbers(
        tenants, "place", ["planid", desc("n_users"), "tenant_key"]
    )

    # Compute running totals over distinct sizes rather than tenants: n users yield at most sqrt(2n) + 1 distinct sizes.
    plan_window = Window.partitionBy("planid")
    preceding_window = plan_window.orderBy(desc("n_users")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_over(expr: str, window: WindowSpec) -> Column:
        return coalesce(F.sum(F.expr(expr)).over(window), lit(0))

    size_stats = (
        ranked_tenants.groupBy("planid", "n_users")
        .agg(
            F.min("place").alias("first_place"),
            count("*").alias("n_tenants"),
            total("n_users").alias("users"),
        )
        .withColumns(
            {
                "users_ahead": sum_over("users", preceding_window),
                "tenants_ahead": sum_over("n_tenants", preceding_window),
            }
        )
        .withColumn("plan_users", sum_over("users", plan_window))
        .withColumn(
            "alone",
            F.expr(
                f"n_users * greatest({n_batches} - tenants_ahead, 0) > plan_users - users_ahead"
            ),
        )
        .withColumn("lone_tenants", sum_over("if(alone, n_tenants, 0)", plan_window))
        .withColumn("lone_users", sum_over("if(alone, users, 0)", plan_window))
    )

    n_shared_batches = n_batches - col("lone_tenants")
    index_within_size = col("place") - col("first_place")
    midpoint = (
        col("users_ahead")
        - col("lone_users")
        + (index_within_size + 0.5) * col("n_users")
    )
    cumulative_fraction = midpoint / (col("plan_users") - col("lone_users"))
    batch_index = (
        when(col("alone"), col("tenants_ahead") + index_within_size)
        .when(
            col("n_users") == 0,
            col("lone_tenants") + index_within_size % n_shared_batches,
        )
        .otherwise(col("lone_tenants") + floor(n_shared_batches * cumulative_fraction))
    )
    tenants_with_stats = lookup_join(
        ranked_tenants, size_stats, planid="planid", n_users="n_users"
    )
    return tenants_with_stats.select(
        "planid", "tenant_key", "n_users", (batch_index + 1).cast("int").alias("batch")
    )
