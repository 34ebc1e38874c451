"""Resolve the plan registry to the rows in scope for each plan."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame

from tenantferry.functions.matching import FOLDED, Matching
from tenantferry.functions.routing import KEY_PREFIX, TENANT_PATTERN, routing_key
from tenantferry.functions.text import ColumnOrName
from tenantferry.operators.joins import lookup_join
from tenantferry.operators.rows import filter_like, filter_plan, filter_non_null_plan
from tenantferry.sources.scratch import freeze


@dataclass(frozen=True)
class PlanKeys:
    """The routing keys, user names or group names in scope for each plan, as distinct ``(planid, key)`` rows.

    Single-plan and multi-plan jobs use the same joins, so a job over all plans still scans each table once. A key
    appears at most once per plan, regardless of how many rows contain it.
    """

    keys: DataFrame
    match: Matching = FOLDED

    def rows_of(self, df: DataFrame, column: ColumnOrName) -> DataFrame:
        """Return rows whose ``column`` matches a key, once per matching plan, with ``planid`` as the first column."""
        df = df.drop("planid")
        return lookup_join(df, self.keys, key=self.match.key(column)).select(
            "planid", *df.columns
        )

    def reached_rows(self, df: DataFrame, column: ColumnOrName) -> DataFrame:
        """Return rows whose ``column`` matches a key of any plan, without repeating them per plan (semi join)."""
        return lookup_join(
            df, self.keys.select("key"), "left_semi", key=self.match.key(column)
        )

    def other_rows(self, df: DataFrame, column: ColumnOrName) -> DataFrame:
        """Return rows whose ``column`` is null or matches no key of any plan (anti join)."""
        return lookup_join(
            df, self.keys.select("key"), "left_anti", key=self.match.key(column)
        )

    def keys_in(self, matched: DataFrame, column: str) -> PlanKeys:
        """Extract each plan's distinct non-null keys from ``column`` of a :meth:`rows_of` result."""
        keys = matched.select("planid", self.match.key(column).alias("key"))
        return replace(self, keys=keys.filter("key IS NOT NULL").distinct())

    def follow(self, df: DataFrame, join_column: str, output_column: str) -> PlanKeys:
        """Join ``df`` on ``join_column`` and return the keys in ``output_column`` of the matching rows."""
        return self.keys_in(
            self.rows_of(df.select(join_column, output_column), join_column),
            output_column,
        )

    def without(self, excluded_keys: DataFrame) -> PlanKeys:
        """Return the keys not present in ``excluded_keys``, which holds distinct ``(planid, key)`` rows."""
        return replace(
            self, keys=self.keys.join(excluded_keys, ["planid", "key"], "left_anti")
        )

    def frozen(
        self, materialize: Callable[[DataFrame], DataFrame] = freeze
    ) -> PlanKeys:
        """Return a copy with the keys materialized to avoid recomputation."""
        return replace(self, keys=materialize(self.keys))

    def named(self, name: str) -> DataFrame:
        """Return the keys as a ``(planid, <name>)`` DataFrame."""
        return self.keys.withColumnRenamed("key", name)


@dataclass(frozen=True)
class Registry:
    """The ``(planid, sourceedb)`` entries that assign tenants to plans, along with their matching rules."""

    entries: DataFrame
    match: Matching = FOLDED
    tenant_pattern: str = TENANT_PATTERN
    key_prefix: str = KEY_PREFIX

    def conventions(self) -> tuple[str, str, str]:
        """Return the settings that, together with the entries, determine each plan's scope."""
        return self.match.name, self.tenant_pattern, self.key_prefix

    def only(self, plan_id: int | None) -> Registry:
        return replace(self, entries=filter_plan(self.entries, plan_id))

    def plans(self) -> DataFrame:
        """Return every registered ``planid``, whether or not it has an eligible tenant."""
        return filter_non_null_plan(self.entries).select("planid").distinct()

    def plan_ids(self) -> set[int]:
        """Collect the plan ids into a set. Each plan is a staging directory, so even a large registry has few."""
        return {row.planid for row in self.plans().collect()}

    def fits(self, tenant: ColumnOrName = "sourceedb") -> Column:
        return self.match.like(tenant, self.tenant_pattern)

    def key_of(self, tenant: ColumnOrName = "sourceedb") -> Column:
        """Return the tenant's routing key, normalized for comparison."""
        return self.match.key(routing_key(tenant, self.key_prefix))

    def eligible(self) -> DataFrame:
        """Return the entries with a non-null plan id and a tenant name that matches the pattern."""
        return filter_like(
            filter_non_null_plan(self.entries),
            "sourceedb",
            self.tenant_pattern,
            self.match,
        )

    def routing_keys(self) -> DataFrame:
        """Return ``(planid, dbswitch)`` for every eligible entry, without normalizing or deduplicating."""
        return self.eligible().select(
            "planid", routing_key("sourceedb", self.key_prefix).alias("dbswitch")
        )

    def scope(self) -> PlanKeys:
        """Return each plan's routing keys. A plan *covers* the users whose entire ``dbswitch`` matches one of them."""
        return PlanKeys(
            self.eligible().select("planid", self.key_of().alias("key")).distinct(),
            self.match,
        )


def covered_users(scope: PlanKeys, users: DataFrame) -> DataFrame:
    """Return each user once per plan that covers it, regardless of its id."""
    return scope.rows_of(users, "dbswitch")


def get_covered_user_names(scope: PlanKeys, users: DataFrame) -> PlanKeys:
    """Return each plan's user names, the join keys for memberships and task history."""
    return scope.follow(users, "dbswitch", "objname")


def get_required_group_names(user_names: PlanKeys, memberships: DataFrame) -> PlanKeys:
    """Return the names of the groups that each plan's users belong to."""
    return user_names.follow(memberships, "username", "groupname")
