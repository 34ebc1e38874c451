"""Assess the impact of a purge on data outside the plan's scope."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from tenantferry.audits.tallies import count_users_by_name, count_rows_by_name
from tenantferry.operators.joins import lookup_join
from tenantferry.operators.rows import union_all
from tenantferry.plans.scope import PlanKeys, get_covered_user_names
from tenantferry.sources.tables import Tables


def purge_collateral(scope: PlanKeys, target: Tables) -> DataFrame:
    """Count the rows a purge would delete whose name also belongs to an out-of-scope user, per plan, table and name."""
    total_counts, covered_counts = count_users_by_name(scope, target["users"])
    shared_names = covered_counts.join(total_counts, "name").filter(
        "covered_users < all_users"
    )
    return shared_names.join(count_rows_by_name(target, scope.match), "name").select(
        "planid", "table_name", "name", "n_rows"
    )


def purge_split_flows(scope: PlanKeys, target: Tables) -> DataFrame:
    """Find partially purged flows: retained flows with deleted records, or deleted flows with retained records.

    This happens because flows are purged by ``starter`` and records by ``operator``.
    """
    purged_names = (
        get_covered_user_names(scope, target["users"])
        .keys.select("key", lit(True).alias("purged"))
        .distinct()
    )
    history = union_all(
        target["task_flows"].selectExpr(
            "flow_id", "starter AS actor", "true AS is_flow"
        ),
        target["task_records"].selectExpr(
            "flow_id", "operator AS actor", "false AS is_flow"
        ),
    )
    flagged = lookup_join(
        history.dropna(subset="flow_id"),
        purged_names,
        "left",
        key=scope.match.key("actor"),
    )
    is_flow = col("is_flow")
    is_retained = col("purged").isNull()
    flows = flagged.groupBy("flow_id").agg(
        bool_or(when(is_flow, is_retained)).alias("flow_kept"),
        count_if(~is_flow & ~is_retained).alias("records_deleted"),
        count_if(~is_flow & is_retained).alias("records_kept"),
    )
    return flows.filter(
        "flow_kept AND records_deleted > 0 OR NOT flow_kept AND records_kept > 0"
    )
