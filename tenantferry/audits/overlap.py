"""Detect overlap between plans and between tenants, which affects how migrations must be ordered and grouped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    posexplode,
    size,
    when,
)

from tenantferry.operators.counts import count_by, total
from tenantferry.operators.graphs import connected_components
from tenantferry.operators.joins import adaptive_join, distinct_keys, lookup_join
from tenantferry.operators.rows import union_with_label
from tenantferry.plans.scope import (
    PlanKeys,
    get_covered_user_names,
    get_required_group_names,
)
from tenantferry.sources.scratch import freeze
from tenantferry.sources.tables import Tables


def plan_overlap(scope: PlanKeys, source: Tables) -> DataFrame:
    """Count the tenants, user names and group names shared by each pair of overlapping plans.

    Values are pre-aggregated by the set of plans containing them, so pairs are generated per set, not per value.
    """
    user_names = get_covered_user_names(scope, source["users"])
    keys_by_kind = {
        "shared_tenants": scope.keys,
        "shared_user_names": user_names.keys,
        "shared_group_names": get_required_group_names(
            user_names, source["memberships"]
        ).keys,
    }
    plan_sets = (
        union_with_label(keys_by_kind, label="kind")
        .groupBy("kind", "key")
        .agg(array_sort(collect_list("planid")).alias("plans"))
        .filter(size("plans") > 1)
        .groupBy("plans")
        .agg(*(count_if(col("kind") == kind).alias(kind) for kind in keys_by_kind))
    )
    return (
        plan_sets.withColumn("plan_a", explode("plans"))
        .withColumn(
            "plan_b", explode(F.filter("plans", lambda plan: plan > col("plan_a")))
        )
        .groupBy("plan_a", "plan_b")
        .agg(*(total(kind).alias(kind) for kind in keys_by_kind))
    )


def shared_groups(
    scope: PlanKeys, source: Tables, target_groups: DataFrame
) -> DataFrame:
    """Find groups required by multiple plans. Unless a group is ``on_target``, the first restore sets its values."""
    plans_by_user = (
        get_covered_user_names(scope, source["users"])
        .keys.groupBy("key")
        .agg(array_sort(collect_list("planid")).alias("plans"))
    )
    memberships = source["memberships"].select(
        *scope.match.keys(member="username", group_name="groupname")
    )
    member_counts = count_by(
        adaptive_join(memberships.dropna().distinct(), plans_by_user, key="member"),
        "group_name",
        "plans",
    )
    groups = (
        member_counts.select(
            "group_name", "n_rows", posexplode("plans").alias("position", "planid")
        )
        .groupBy("group_name")
        .agg(
            count_distinct("planid").alias("n_plans"),
            F.min("planid").alias("first_plan"),
            total(when(col("position") == 0, col("n_rows"))).alias("n_members"),
        )
        .filter("n_plans > 1")
    )
    target_names = distinct_keys(target_groups, "objname", scope.match).selectExpr(
        "key AS group_name", "true AS on_target"
    )
    return groups.join(target_names, "group_name", "left").fillna({"on_target": False})


def tenant_move_sets(scope: PlanKeys, users: DataFrame) -> DataFrame:
    """Assign each tenant to a connected component of tenants linked by shared user names.

    Memberships and history are keyed by name, so a component must be migrated as a whole; ``n_plans`` above 1 means
    it is split across plans. ``set_key`` is its lowest tenant key. Each tenant with a given user name is linked only
    to the lowest tenant with that name, which yields the same components as linking all pairs.
    """
    key_cols = scope.match.keys(tenant_key="dbswitch", name="objname")
    accounts = freeze(users.dropna(subset="dbswitch").select(*key_cols).distinct())
    hubs = accounts.groupBy("name").agg(
        F.min("tenant_key").alias("hub"), count("*").alias("n_holders")
    )
    edges = lookup_join(accounts, hubs.filter("n_holders > 1"), name="name").selectExpr(
        "tenant_key AS a", "hub AS b"
    )
    tenants = freeze(
        accounts.select("tenant_key")
        .distinct()
        .join(
            connected_components(edges).withColumnRenamed("node", "tenant_key"),
            "tenant_key",
            "left",
        )
        .select("tenant_key", coalesce("component", "tenant_key").alias("set_key"))
    )
    plan_counts = (
        tenants.join(scope.named("tenant_key"), "tenant_key")
        .groupBy("set_key")
        .agg(count_distinct("planid").alias("n_plans"))
    )
    set_stats = (
        tenants.groupBy("set_key")
        .agg(count("*").alias("n_tenants"))
        .join(plan_counts, "set_key", "left")
    )
    return lookup_join(tenants, set_stats.fillna({"n_plans": 0}), set_key="set_key")
