"""Complete a migration by deleting the backed-up rows from the source."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tenantferry.operators.joins import distinct_keys
from tenantferry.operators.rows import is_valid_id
from tenantferry.plans.purge import without_keys
from tenantferry.plans.scope import (
    PlanKeys,
    Registry,
    get_covered_user_names,
    get_required_group_names,
)
from tenantferry.sources.store import Store


def _null_unless_copied(column: str) -> Column:
    """Null out the join key for rows that a backup skips, so they never match."""
    return when(is_valid_id(), col(column))


def source_cleanup(
    registry: Registry, source: Store, plan_id: int
) -> dict[str, DataFrame]:
    """Delete the users and memberships that a backup of the plan copies, and return the deleted rows by table.

    Copied groups are also deleted, unless a remaining membership still references them. Rows with id 0 or null
    were never copied, so they are kept. Only files that contain deleted rows are rewritten.
    """
    snapshot = source.snapshot()
    change = source.begin(f"cleanup after plan {plan_id}", based_on=snapshot)
    scope = (
        registry.only(plan_id).scope().frozen(lambda keys: change.pin("scope", keys))
    )
    user_names = get_covered_user_names(scope, snapshot["users"]).frozen(
        lambda keys: change.pin("names", keys)
    )
    remaining_memberships = user_names.other_rows(
        snapshot["memberships"], _null_unless_copied("username")
    )
    referenced_groups = distinct_keys(
        remaining_memberships, "groupname", registry.match
    )
    unused_groups = get_required_group_names(
        user_names, snapshot["memberships"]
    ).keys.join(referenced_groups, "key", "left_anti")
    delete_keys = {
        "users": (scope, _null_unless_copied("dbswitch")),
        "memberships": (user_names, _null_unless_copied("username")),
        "groups": (
            PlanKeys(change.pin("vacated_groups", unused_groups), registry.match),
            _null_unless_copied("objname"),
        ),
    }
    for table, (keys, column) in delete_keys.items():
        change.rewrite(table, partial(without_keys, snapshot, table, keys, column))
    change.publish()
    return {
        table: keys.rows_of(snapshot[table], column)
        for table, (keys, column) in delete_keys.items()
    }
