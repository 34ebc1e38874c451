"""Registry coverage checks. Invalid entries and uncovered users cause a migration to skip data silently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    lit,
    lower,
    substring,
    when,
)

from tenantferry.functions.matching import FOLDED
from tenantferry.functions.routing import extract_database_names
from tenantferry.operators.joins import distinct_keys, lookup_join
from tenantferry.operators.rows import delete_where, is_valid_id, filter_non_null_plan
from tenantferry.plans.scope import Registry


def registry_validation(registry: Registry, users: DataFrame) -> DataFrame:
    """Label each registry entry with the first ``verdict`` that applies.

    ``no_plan``, ``no_name``: the field is null. ``unfit``: the name does not match the pattern. ``several_plans``: the
    tenant is also in another plan. ``repeated``: it is duplicated in this plan. ``no_users``: no user has its routing
    key. ``odd_name``: the fourth character is not an underscore (a wildcard in the pattern). Otherwise ``ok``.
    """
    key_stats = (
        registry.eligible()
        .select("planid", registry.key_of().alias("key"))
        .groupBy("key")
        .agg(
            (F.min("planid") != F.max("planid")).alias("in_several_plans"),
            count("*").alias("n_entries"),
        )
        .join(
            distinct_keys(users, "dbswitch", registry.match).withColumn(
                "has_users", lit(True)
            ),
            "key",
            "left",
        )
    )
    verdict = (
        when(col("planid").isNull(), "no_plan")
        .when(col("sourceedb").isNull(), "no_name")
        .when(~registry.fits(), "unfit")
        .when(col("in_several_plans"), "several_plans")
        .when(col("n_entries") > 1, "repeated")
        .when(col("has_users").isNull(), "no_users")
        .when(substring("sourceedb", 4, 1) != "_", "odd_name")
        .otherwise("ok")
    )
    entries = lookup_join(registry.entries, key_stats, "left", key=registry.key_of())
    return entries.select("planid", "sourceedb", verdict.alias("verdict"))


def users_left_behind(registry: Registry, users: DataFrame) -> DataFrame:
    """Return the users excluded from every plan's backup, with a ``reason``.

    ``no_key``: no routing key. ``skipped_id``: in scope, but the id is 0 or null. ``unfit_tenant``: the tenant is in a
    plan under a name that does not match the pattern. Otherwise ``unplanned``.
    """
    planned_keys = (
        filter_non_null_plan(registry.entries)
        .select(registry.key_of().alias("key"), registry.fits().alias("fits"))
        .groupBy("key")
        .agg(bool_or("fits").alias("covered"))
    )
    accounts = users.select("objid", "objname", "dbswitch")
    flagged = lookup_join(
        accounts, planned_keys, "left", key=registry.match.key("dbswitch")
    )
    reason = (
        when(col("dbswitch").isNull(), "no_key")
        .when(col("covered"), "skipped_id")
        .when(~col("covered"), "unfit_tenant")
        .otherwise("unplanned")
    )
    return delete_where(flagged, col("covered") & is_valid_id()).select(
        *accounts.columns, reason.alias("reason")
    )


def routing_key_near_misses(registry: Registry, users: DataFrame) -> DataFrame:
    """Find users whose routing key references a plan's ``tenant``, but in a longer list or an unexpected format."""
    tenant_refs = users.select(
        "objid", "objname", "dbswitch", *registry.match.keys(own_key="dbswitch")
    ).withColumn("tenant", explode(extract_database_names("dbswitch")))
    # Nearly all references are the shared prefix or part of a well-formed key; filter them out before the shuffle.
    # With exact matching, the plan's key cannot be reconstructed from a lowercased tenant name.
    is_prefix = (col("tenant") == registry.key_prefix.lower()) & ~FOLDED.like(
        "tenant", registry.tenant_pattern
    )
    is_well_formed = (
        col("own_key") == registry.key_of("tenant")
        if registry.match is FOLDED
        else lit(False)
    )
    tenants = (
        registry.eligible()
        .select("planid", lower("sourceedb").alias("tenant"))
        .distinct()
    )
    candidates = lookup_join(
        tenant_refs.filter(~is_prefix & ~is_well_formed), tenants, tenant="tenant"
    )
    unmatched = lookup_join(
        candidates, registry.scope().keys, "left_anti", planid="planid", key="own_key"
    )
    return unmatched.select("planid", "tenant", "objid", "objname", "dbswitch")
