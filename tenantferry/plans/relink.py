"""Restore one hierarchy (groups or users) with translated parent ids, and report how each row was linked.

To relink both hierarchies during a full restore, without the report, pass ``relink_from`` to ``restore_plan``.
"""

from pyspark.sql import DataFrame

from tenantferry.functions.matching import FOLDED, Matching
from tenantferry.operators.numbering import assign_ids
from tenantferry.operators.rows import filter_plan
from tenantferry.plans.parents import translate_parents, apply_new_parent_ids
from tenantferry.plans.purge import Purge
from tenantferry.plans.restore import find_missing_groups, require_backups
from tenantferry.plans.scope import Registry
from tenantferry.sources.scratch import job_scratch
from tenantferry.sources.store import Store
from tenantferry.sources.tables import Tables


def _build_report(relinked: DataFrame) -> DataFrame:
    return relinked.selectExpr(
        "objname",
        "parentid AS old_parentid",
        "parent_name",
        "parent_from",
        "objid AS new_id",
        "new_parentid",
    )


def restore_relinked_groups(
    source_groups: DataFrame,
    staged_groups: DataFrame,
    target: Store,
    plan_id: int,
    match: Matching = FOLDED,
) -> DataFrame:
    """Insert a plan's missing groups with translated parent ids, and report how each was linked.

    Run this before restoring the plan, so that the restore finds no missing groups.
    """
    before = target.snapshot()
    groups = before["groups"]
    change = target.begin(
        f"relinked restore of plan {plan_id} into groups", based_on=before
    )
    with job_scratch(target.spark):
        inserted = assign_ids(
            find_missing_groups(filter_plan(staged_groups, plan_id), groups, match),
            groups,
        )
        relinked = change.pin(
            "relinked_groups", translate_parents(inserted, source_groups, groups, match)
        )
        change.append("groups", apply_new_parent_ids(relinked))
        change.publish()
    return _build_report(relinked)


def restore_relinked_users(
    registry: Registry,
    source_users: DataFrame,
    staged: Tables,
    target: Store,
    plan_id: int,
    require_backup: bool = True,
) -> DataFrame:
    """Replace a plan's users with its staged users, translating parent ids, and report how each was linked.

    Run this after restoring the other four tables, because their purge depends on the users deleted here. If
    ``require_backup`` is set, a plan without a complete backup raises :class:`MissingBackupError`.
    """
    if require_backup:
        require_backups(staged, [plan_id])
    before = target.snapshot()
    purge = Purge(registry.only(plan_id).scope(), before)
    retained = purge.kept("users")
    change = target.begin(
        f"relinked restore of plan {plan_id} into users", based_on=before
    )
    with job_scratch(target.spark):
        inserted = assign_ids(filter_plan(staged["users"], plan_id), before["users"])
        relinked = change.pin(
            "relinked_users",
            translate_parents(inserted, source_users, retained, registry.match),
        )
        change.rewrite(
            "users",
            lambda: purge.rewrite(before, "users").adding(
                apply_new_parent_ids(relinked)
            ),
        )
        change.publish()
    return _build_report(relinked)
