"""Validate staged backups before a restore."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, greatest, least, lit, when

from tenantferry.functions.matching import FOLDED, Matching
from tenantferry.operators.counts import count_by, sum_columns
from tenantferry.operators.joins import distinct_keys
from tenantferry.operators.rows import union_with_label, union_all, filter_non_null_plan
from tenantferry.plans.scope import Registry
from tenantferry.sources.tables import Tables

# The four staging columns that contain a user or group name.
_NAME_COLUMNS_BY_ROLE = {
    "as_user": ("users", "objname"),
    "as_member": ("memberships", "username"),
    "as_group": ("groups", "objname"),
    "as_joined": ("memberships", "groupname"),
}


def staging_validation(staged: Tables, match: Matching = FOLDED) -> DataFrame:
    """Return the names that violate a ``rule`` in each plan, with their row count (``n_rows``) in the checked table.

    Memberships without a user or group, and groups without members, indicate a partially written backup. Duplicate
    user or group names indicate a backup written twice. Null names never match and never count as duplicates.
    """
    names_by_role = {
        role: filter_non_null_plan(staged[table]).select(
            "planid", *match.keys(name=column)
        )
        for role, (table, column) in _NAME_COLUMNS_BY_ROLE.items()
    }
    counts = (
        union_with_label(names_by_role, label="role")
        .groupBy("planid", "name")
        .agg(
            *(
                count_if(col("role") == role).alias(role)
                for role in _NAME_COLUMNS_BY_ROLE
            )
        )
    )
    is_null_name = col("name").isNull()

    def count_unmatched(role: str, required_role: str) -> Column:
        return when(is_null_name | (col(required_role) == 0), col(role))

    def count_duplicates(role: str) -> Column:
        return when(~is_null_name & (col(role) > 1), col(role))

    rules = [
        count_unmatched("as_member", "as_user").alias("membership_without_user"),
        count_unmatched("as_joined", "as_group").alias("membership_without_group"),
        count_unmatched("as_group", "as_joined").alias("group_without_member"),
        count_duplicates("as_user").alias("user_name_repeated"),
        count_duplicates("as_group").alias("group_name_repeated"),
    ]
    violations = counts.select("planid", "name", *rules).unpivot(
        ["planid", "name"], None, "rule", "n_rows"
    )
    return violations.filter("n_rows > 0").select("planid", "rule", "name", "n_rows")


def restore_precheck(
    registry: Registry, staged: Tables, target_users: DataFrame
) -> DataFrame:
    """Check whether each plan has a usable backup.

    ``unstaged_keys`` counts tenants with users on the target but none staged; ``stray_users`` counts staged users
    outside the plan's scope. The ``verdict`` is the first that applies: ``no_scope`` (no keys), ``no_backup`` (nothing
    staged), ``partial`` (a table is empty), ``outdated`` (unstaged keys or out-of-scope users), otherwise ``ready``.
    """
    match = registry.match
    target_keys = distinct_keys(target_users, "dbswitch", match).withColumn(
        "on_target", lit(True)
    )
    scope_keys = (
        registry.scope()
        .keys.withColumn("n_keys", lit(1))
        .join(target_keys, "key", "left")
    )
    staged_keys = count_by(
        staged["users"], "planid", *match.keys(key="dbswitch"), into="staged_users"
    )
    key_counts = scope_keys.join(staged_keys, ["planid", "key"], "full").withColumns(
        {
            "unstaged_keys": (col("on_target") & col("staged_users").isNull()).cast(
                "int"
            ),
            "stray_users": when(col("n_keys").isNull(), col("staged_users")),
        }
    )
    table_counts = [
        count_by(staged[table], "planid", into=f"staged_{table}")
        for table in ("memberships", "groups")
    ]
    count_cols = ("staged_users", "staged_memberships", "staged_groups")
    verdict = (
        when(col("n_keys") == 0, "no_scope")
        .when(greatest(*count_cols) == 0, "no_backup")
        .when(least(*count_cols) == 0, "partial")
        .when(greatest("unstaged_keys", "stray_users") > 0, "outdated")
        .otherwise("ready")
    )
    return (
        filter_non_null_plan(
            union_all(key_counts, registry.entries.select("planid"), *table_counts)
        )
        .groupBy("planid")
        .agg(*sum_columns("n_keys", *count_cols, "unstaged_keys", "stray_users"))
        .withColumn("verdict", verdict)
    )
