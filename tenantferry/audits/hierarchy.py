"""Checks on the user and group hierarchies defined by ``parentid``, which a migration neither traverses nor repairs.

Ids are not unique, so a row can have multiple parents, and chains can be broken or cyclic. 0 and null create no edge.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when

from tenantferry.functions.matching import FOLDED, Matching
from tenantferry.operators.counts import zero_if_null
from tenantferry.operators.graphs import (
    distances_to_ancestors,
    distances_to_descendants,
)
from tenantferry.operators.joins import adaptive_join, lookup_join
from tenantferry.operators.rows import (
    filter_sentinel,
    is_valid_id,
    union_all,
    filter_non_null_plan,
)
from tenantferry.plans.scope import (
    PlanKeys,
    get_covered_user_names,
    get_required_group_names,
)
from tenantferry.sources.scratch import freeze
from tenantferry.sources.tables import Tables

# Seed distance for orphans, so one traversal handles rooted and broken chains and any path to a root is shorter.
_BROKEN_CHAIN_DISTANCE = 2**60


def _get_parent_edges(df: DataFrame) -> DataFrame:
    return df.filter(is_valid_id() & is_valid_id("parentid")).selectExpr(
        "objid AS child", "parentid AS parent"
    )


def _build_seed_nodes(
    df: DataFrame, id_col: str, distance: int, origin: str = "0L"
) -> DataFrame:
    return filter_sentinel(df, id_col).selectExpr(
        f"{id_col} AS node", f"{distance}L AS distance", f"{origin} AS origin"
    )


def _add_match_flag(
    df: DataFrame, plan_keys: PlanKeys, column: str, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether ``column`` matches a key of any plan."""
    flagged_keys = plan_keys.keys.select("key", lit(True).alias(flag_col)).distinct()
    return lookup_join(
        df, flagged_keys, "left", key=plan_keys.match.key(column)
    ).fillna({flag_col: False})


def parent_tree_check(df: DataFrame) -> DataFrame:
    """Return each id in a user or group table with the ``state`` of its parent chain.

    ``rooted``: it reaches a root; ``depth`` is the shortest distance and ``top_id`` the lowest root id at that depth.
    ``broken``: it reaches a nonexistent parent id and no root. Otherwise ``loop``.
    """
    df = filter_sentinel(df)
    ids = freeze(df.select("objid").distinct())
    roots = df.filter(zero_if_null("parentid") == 0)
    orphans = lookup_join(
        filter_sentinel(df, "parentid"), ids, "left_anti", objid="parentid"
    )
    seeds = union_all(
        _build_seed_nodes(roots, "objid", 0, origin="objid"),
        _build_seed_nodes(orphans, "objid", _BROKEN_CHAIN_DISTANCE),
    )
    distances = distances_to_descendants(seeds, _get_parent_edges(df))
    is_rooted = col("distance") < _BROKEN_CHAIN_DISTANCE
    return lookup_join(ids, distances, "left", node="objid").select(
        "objid",
        when(is_rooted, "rooted")
        .when(~is_rooted, "broken")
        .otherwise("loop")
        .alias("state"),
        when(is_rooted, col("distance")).cast("int").alias("depth"),
        when(is_rooted, col("origin")).alias("top_id"),
    )


def backup_group_ancestors(scope: PlanKeys, source: Tables) -> DataFrame:
    """Return the groups that a backup copies, at ``distance`` 0, and all their ancestors, which it does not copy."""
    output_cols = ["objid", "parentid", "objname"]
    required_names = get_required_group_names(
        get_covered_user_names(scope, source["users"]), source["memberships"]
    )
    groups = freeze(
        _add_match_flag(
            filter_sentinel(source["groups"]).select(*output_cols),
            required_names,
            "objname",
            "copied",
        )
    )
    parents = _build_seed_nodes(groups.filter("copied"), "parentid", 1)
    ancestors = distances_to_ancestors(
        parents, _get_parent_edges(groups.filter("NOT copied"))
    )
    distance = when(col("copied"), 0).otherwise(col("distance")).cast("int")
    joined = lookup_join(groups, ancestors, "left", node="objid")
    return joined.select(*output_cols, distance.alias("distance")).dropna(
        subset="distance"
    )


def purge_stranded_users(scope: PlanKeys, users: DataFrame) -> DataFrame:
    """Return the retained descendants of purged users, with the ``distance`` to the nearest purged ancestor."""
    output_cols = ["objid", "parentid", "objname", "dbswitch"]
    users = freeze(
        _add_match_flag(users.select(*output_cols), scope, "dbswitch", "purged")
    )
    retained = users.filter("NOT purged")
    descendants = distances_to_descendants(
        _build_seed_nodes(users.filter("purged"), "objid", 0),
        _get_parent_edges(retained),
    )
    orphans = lookup_join(retained, descendants, node="parentid")
    return orphans.select(
        *output_cols, (col("distance") + 1).cast("int").alias("distance")
    )


def restore_parent_links(
    staged: DataFrame,
    source: DataFrame,
    target: DataFrame,
    purge_scope: PlanKeys | None = None,
    match: Matching = FOLDED,
) -> DataFrame:
    """Report how each staged user's or group's parent id would resolve on the target, as ``outcome``.

    ``top``: it is 0 or null. ``missing``: no row retained by the restore has that id. ``same``: a retained row has the
    same id and name as on the source. Otherwise ``other``. For users, pass the plans' scope as ``purge_scope``.
    """
    source_keys = source.select(
        "objid", *match.keys(name="objname"), lit(True).alias("same")
    ).distinct()
    tenant_cols = {} if purge_scope is None else {"tenant_key": "dbswitch"}
    target_keys = (
        filter_sentinel(target)
        .select("objid", *match.keys(name="objname", **tenant_cols))
        .distinct()
    )
    target_keys = adaptive_join(
        target_keys, source_keys, "left", objid="objid", name="name"
    )

    def build_count_columns(prefix: str) -> list[Column]:
        return [
            count("*").alias(f"{prefix}_holders"),
            count("same").alias(f"{prefix}_same"),
        ]

    children = filter_non_null_plan(staged).select("planid", "objname", "parentid")
    parents = children.select("planid", col("parentid").alias("objid")).distinct()
    parents = parents.join(
        target_keys.groupBy("objid").agg(*build_count_columns("all")), "objid"
    )
    n_retained = col("all_holders")
    n_same_name = col("all_same")
    if purge_scope is not None:
        purged = adaptive_join(target_keys, purge_scope.keys, key="tenant_key").groupBy(
            "planid", "objid"
        )
        parents = parents.join(
            purged.agg(*build_count_columns("purged")), ["planid", "objid"], "left"
        )
        n_retained = n_retained - zero_if_null("purged_holders")
        n_same_name = n_same_name - zero_if_null("purged_same")
    retained_parents = parents.filter(n_retained > 0).select(
        "planid", "objid", (n_same_name > 0).alias("same")
    )
    outcome = (
        when(zero_if_null("parentid") == 0, "top")
        .when(col("same"), "same")
        .when(~col("same"), "other")
    )
    joined = lookup_join(
        children, retained_parents, "left", planid="planid", objid="parentid"
    )
    return joined.select(
        *children.columns, outcome.otherwise("missing").alias("outcome")
    )
