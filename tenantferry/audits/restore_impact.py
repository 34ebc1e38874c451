"""Read-only audits of a restore's impact on the target. Each plan is evaluated independently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tenantferry.audits.tallies import count_users_by_name, count_rows_by_name
from tenantferry.functions.matching import FOLDED, Matching
from tenantferry.operators.counts import zero_if_null, count_by, sum_columns
from tenantferry.operators.joins import adaptive_join, distinct_keys, lookup_join
from tenantferry.operators.rows import union_with_label, union_all, filter_non_null_plan
from tenantferry.plans.restore import find_missing_groups
from tenantferry.plans.scope import (
    PlanKeys,
    Registry,
    get_covered_user_names,
    covered_users,
)
from tenantferry.schemas import (
    DEPENDENT_TABLES,
    GROUP_ATTRIBUTES,
    LIVE_TABLES,
    NAME_COLUMN,
    TARGET,
)
from tenantferry.sources.tables import Tables


def restore_dry_run(registry: Registry, staged: Tables, target: Tables) -> DataFrame:
    """Return the before, deleted, inserted and after row counts for each plan and target table."""
    match = registry.match
    covered_df = covered_users(
        registry.scope(), target["users"].select("objname", "dbswitch")
    )
    deleted_user_counts = count_by(
        covered_df, "planid", *match.keys(name="objname"), into="rows_deleted"
    )
    dependent_counts = deleted_user_counts.select("planid", "name").join(
        count_rows_by_name(target, match), "name"
    )
    inserts = {
        "users": staged["users"].select("planid"),
        "memberships": staged["memberships"].select("planid"),
        "groups": find_missing_groups(staged["groups"], target["groups"], match).select(
            "planid"
        ),
    }
    table_names = explode(lit([TARGET + table for table in LIVE_TABLES]))
    change_counts = (
        union_all(
            registry.plans().select(
                "planid", table_names.alias("table_name"), lit(True).alias("registered")
            ),
            union_with_label({"users": deleted_user_counts}, TARGET),
            dependent_counts.withColumnRenamed("n_rows", "rows_deleted"),
            union_with_label(inserts, TARGET).withColumn("rows_inserted", lit(1)),
        )
        .groupBy("planid", "table_name")
        .agg(
            bool_or("registered").alias("registered"),
            *sum_columns("rows_deleted", "rows_inserted"),
        )
        .filter("registered")
    )
    row_counts = count_by(
        union_with_label(
            {table: target[table].select() for table in LIVE_TABLES}, TARGET
        ),
        "table_name",
    )
    return (
        change_counts.join(row_counts, "table_name", "left")
        .select(
            "planid",
            "table_name",
            zero_if_null("n_rows").alias("rows_before"),
            "rows_deleted",
            "rows_inserted",
        )
        .withColumn("rows_after", expr("rows_before - rows_deleted + rows_inserted"))
    )


def restore_lost_users(
    scope: PlanKeys, staged_users: DataFrame, target_users: DataFrame
) -> DataFrame:
    """Return the target users that a plan's restore would delete and not reinsert, with a ``reason``.

    The reason is ``no_backup`` if the plan has no staged users, ``tenant_not_staged`` if it has none for the user's
    tenant, and ``user_not_staged`` otherwise.
    """
    match = scope.match
    staged_df = staged_users.select(
        "planid", *match.keys(key="dbswitch", name="objname")
    )

    def flag_staged_keys(flag_name: str, *key_columns: str) -> DataFrame:
        return staged_df.select(*key_columns, lit(True).alias(flag_name)).distinct()

    reason = (
        when(col("has_tenant"), "user_not_staged")
        .when(col("has_backup"), "tenant_not_staged")
        .otherwise("no_backup")
    )
    reasons_df = (
        adaptive_join(
            scope.keys,
            flag_staged_keys("has_backup", "planid"),
            "left",
            planid="planid",
        )
        .join(
            flag_staged_keys("has_tenant", "planid", "key"), ["planid", "key"], "left"
        )
        .select("planid", "key", reason.alias("reason"))
    )
    user_columns = ["objid", "objname", "dbswitch", "lastontime"]
    deleted_df = lookup_join(
        target_users.select(*user_columns), reasons_df, key=match.key("dbswitch")
    )
    join_keys = {
        "planid": "planid",
        "key": match.key("dbswitch"),
        "name": match.key("objname"),
    }
    return lookup_join(
        deleted_df, staged_df.distinct(), "left_anti", **join_keys
    ).select("planid", *user_columns, "reason")


def restore_name_collisions(
    scope: PlanKeys, staged_users: DataFrame, target_users: DataFrame
) -> DataFrame:
    """Return the staged names also used by target users outside the plan. A restore would duplicate these names."""
    staged_counts = count_by(
        filter_non_null_plan(staged_users),
        "planid",
        *scope.match.keys(name="objname"),
        into="n_staged",
    )
    total_counts, covered_counts = count_users_by_name(scope, target_users)
    return (
        staged_counts.join(covered_counts, ["planid", "name"], "left")
        .join(total_counts, "name")
        .select(
            "planid",
            "name",
            "n_staged",
            (col("all_users") - zero_if_null("covered_users")).alias("n_resident"),
            (col("all_tenants") - zero_if_null("covered_tenants")).alias(
                "n_resident_tenants"
            ),
        )
        .filter("n_resident > 0")
    )


def restore_inherited_rows(
    scope: PlanKeys, staged_users: DataFrame, target: Tables
) -> DataFrame:
    """Count the unpurged rows that a restored user would inherit by name, per plan, table and name.

    ``had_owner`` is true if the rows belong to another user and false if they were orphaned.
    """
    staged_names = scope.keys_in(filter_non_null_plan(staged_users), "objname")
    new_names = staged_names.without(
        get_covered_user_names(scope, target["users"]).keys
    ).named("name")
    owners_df = distinct_keys(target["users"], "objname", scope.match).selectExpr(
        "key AS name", "true AS had_owner"
    )
    return (
        new_names.join(count_rows_by_name(target, scope.match), "name")
        .join(owners_df, "name", "left")
        .select(
            "planid",
            "table_name",
            "name",
            "n_rows",
            col("had_owner").isNotNull().alias("had_owner"),
        )
    )


def restore_group_conflicts(
    staged_groups: DataFrame, target_groups: DataFrame, match: Matching = FOLDED
) -> DataFrame:
    """Return the staged group attributes discarded because a target group of the same name has different values.

    Values are deduplicated per name and attribute on both sides, so duplicate groups do not cause join fan-out.
    """

    def unpivot_attributes(
        groups_df: DataFrame, value_column: str, *id_columns: str
    ) -> DataFrame:
        attributes = [col(attribute).cast("string") for attribute in GROUP_ATTRIBUTES]
        wide_df = groups_df.select(
            *id_columns, *match.keys(group_name="objname"), *attributes
        )
        return wide_df.unpivot(
            [*id_columns, "group_name"], GROUP_ATTRIBUTES, "attribute", value_column
        ).distinct()

    staged_df = unpivot_attributes(
        filter_non_null_plan(staged_groups), "staged_value", "planid"
    )
    target_df = unpivot_attributes(target_groups, "target_value")
    joined_df = adaptive_join(
        staged_df, target_df, group_name="group_name", attribute="attribute"
    )
    return joined_df.filter("NOT staged_value <=> target_value")


def restore_stale_overwrites(
    scope: PlanKeys, staged_users: DataFrame, target_users: DataFrame
) -> DataFrame:
    """Return the target accounts with a later login or password change than the staged copy that would replace them."""
    account_keys = ["planid", "tenant_key", "name"]

    def get_latest_timestamps(users_df: DataFrame, prefix: str) -> DataFrame:
        return (
            users_df.select(
                "*", *scope.match.keys(tenant_key="dbswitch", name="objname")
            )
            .groupBy(*account_keys)
            .agg(
                F.max("lastontime").alias(f"{prefix}_login"),
                F.max("lastpwdtime").alias(f"{prefix}_password_time"),
            )
        )

    def is_target_newer(event: str) -> Column:
        staged_ts = col(f"staged_{event}")
        target_ts = col(f"target_{event}")
        return coalesce(target_ts > staged_ts, target_ts.isNotNull())

    return (
        get_latest_timestamps(staged_users, "staged")
        .join(
            get_latest_timestamps(covered_users(scope, target_users), "target"),
            account_keys,
        )
        .filter(is_target_newer("login") | is_target_newer("password_time"))
        .select(
            *account_keys,
            "staged_login",
            "target_login",
            "staged_password_time",
            "target_password_time",
        )
        .withColumn("password_reverts", is_target_newer("password_time"))
    )


def restore_access_changes(
    scope: PlanKeys, staged_memberships: DataFrame, target: Tables
) -> DataFrame:
    """Return the (user, group) pairs ``gained`` or ``lost`` by restoring one plan's staged memberships."""
    membership_keys = scope.match.keys(user_name="username", group_name="groupname")
    unmatched_df = (
        union_all(
            target["memberships"].select(*membership_keys, lit(False).alias("staged")),
            staged_memberships.select(*membership_keys, lit(True).alias("staged")),
        )
        .dropna()
        .groupBy("user_name", "group_name")
        .agg(bool_and("staged").alias("only_staged"), bool_or("staged").alias("staged"))
        .filter("only_staged OR NOT staged")
    )
    purged_names = get_covered_user_names(
        scope, target["users"]
    ).keys.withColumnRenamed("planid", "purged_by")
    return (
        adaptive_join(unmatched_df, purged_names, "left", key="user_name")
        .filter("only_staged OR purged_by IS NOT NULL")
        .selectExpr(
            "user_name", "group_name", "if(only_staged, 'gained', 'lost') AS change"
        )
    )


def restore_repeat_effect(scope: PlanKeys, staged: Tables, target: Tables) -> DataFrame:
    """Return the names whose row counts would change if a plan were restored a second time.

    ``staged`` holds that plan's rows. The first purge is based on the covered target users, and the second on the
    covered staged users, which are the only covered users left by then. Both results can therefore be derived from a
    single aggregation by name. Groups do not change after the first restore.
    """
    match = scope.match

    def classify_users(tables: Tables, prefix: str) -> DataFrame:
        joined_df = lookup_join(
            tables["users"].select("objname", "dbswitch"),
            scope.keys,
            "left",
            key=match.key("dbswitch"),
        )
        kind = when(col("planid").isNull(), f"{prefix}_others").otherwise(
            f"{prefix}_covered"
        )
        return joined_df.select(kind.alias("kind"), *match.keys(name="objname"))

    dependents = {
        table: target[table].select(*match.keys(name=NAME_COLUMN[table]))
        for table in DEPENDENT_TABLES
    }
    dependents["staged_memberships"] = staged["memberships"].select(
        *match.keys(name="username")
    )
    kinds = [
        "target_covered",
        "target_others",
        "staged_covered",
        "staged_others",
        *dependents,
    ]
    counts = (
        union_all(
            classify_users(target, "target"),
            classify_users(staged, "staged"),
            union_with_label(dependents, label="kind"),
        )
        .groupBy("name")
        .agg(*(count_if(col("kind") == kind).alias(kind) for kind in kinds))
    )

    def count_after_restore(
        table: str, count_before: Column, covered_column: str
    ) -> Column:
        retained_count = when(
            col("name").isNotNull() & (col(covered_column) > 0), 0
        ).otherwise(count_before)
        return (
            retained_count + col("staged_memberships")
            if table == "memberships"
            else retained_count
        )

    first_counts = {
        table: count_after_restore(table, col(table), "target_covered")
        for table in DEPENDENT_TABLES
    }
    second_counts = {
        table: count_after_restore(table, count, "staged_covered")
        for table, count in first_counts.items()
    }
    first_counts["users"] = expr("target_others + staged_covered + staged_others")
    second_counts["users"] = first_counts["users"] + col("staged_others")
    result_structs = [
        struct(
            lit(TARGET + table).alias("table_name"),
            "name",
            first_counts[table].alias("rows_after_first"),
            second_counts[table].alias("rows_after_second"),
        )
        for table in first_counts
    ]
    return counts.select(inline(array(*result_structs))).filter(
        "rows_after_first <> rows_after_second"
    )
