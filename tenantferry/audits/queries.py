"""Entry points for running the audits against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tenantferry.audits import (
    backups,
    coverage,
    hierarchy,
    names,
    overlap,
    purge_impact,
    reconcile,
    renames,
    restore_impact,
)
from tenantferry.dataset import Dataset
from tenantferry.operators.rows import filter_plan, union_with_label, union_all
from tenantferry.plans.restore import Restore, filter_staged_by_plan
from tenantferry.schemas import SOURCE, STAGING, TARGET
from tenantferry.session import run_in_parallel

_HIERARCHY_TABLES = ("users", "groups")


def registry_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each registry entry for errors that would cause a tenant to be skipped or migrated twice."""
    data = Dataset(spark, data_dir)
    return coverage.registry_validation(data.registry, data.source["users"])


def users_left_behind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source users excluded from every plan's backup, with the reason for each."""
    data = Dataset(spark, data_dir)
    return coverage.users_left_behind(data.registry, data.source["users"])


def routing_key_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source users that a backup skips even though their routing key references one of its tenants."""
    data = Dataset(spark, data_dir)
    return coverage.routing_key_near_misses(data.registry, data.source["users"])


def plan_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of plans whose restore order matters because they share tenants, user names or groups."""
    data = Dataset(spark, data_dir)
    return overlap.plan_overlap(data.registry.scope(), data.source)


def shared_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups required by multiple plans."""
    data = Dataset(spark, data_dir)
    return overlap.shared_groups(
        data.registry.scope(), data.source, data.target["groups"]
    )


def tenant_move_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group source tenants into sets that must be migrated together because they share user names."""
    data = Dataset(spark, data_dir)
    return overlap.tenant_move_sets(data.registry.scope(), data.source["users"])


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names in memberships and task history with no matching user or group in the same store."""
    data = Dataset(spark, data_dir)
    return union_all(
        names.orphan_references(data.source, SOURCE),
        names.orphan_references(data.target, TARGET),
    )


def name_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names in source memberships that match a user or group only after whitespace and Unicode normalization."""
    source = Dataset(spark, data_dir).source
    near_misses_by_kind = {
        "user": names.name_near_misses(
            source["memberships"], "username", source["users"]
        ),
        "group": names.name_near_misses(
            source["memberships"], "groupname", source["groups"]
        ),
    }
    return union_with_label(near_misses_by_kind, label="kind")


def duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate user and group names within the source and within the target."""
    data = Dataset(spark, data_dir)
    stores = {SOURCE: data.source, TARGET: data.target}
    tables = {
        prefix + table: store[table]
        for prefix, store in stores.items()
        for table in _HIERARCHY_TABLES
    }
    return union_with_label(
        {name: names.duplicate_names(df) for name, df in tables.items()}
    )


def staging_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find integrity violations in each plan's staged users, memberships and groups."""
    return backups.staging_validation(Dataset(spark, data_dir).staging)


def restore_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each plan has a usable backup."""
    data = Dataset(spark, data_dir)
    return backups.restore_precheck(data.registry, data.staging, data.target["users"])


def purge_collateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the membership and task history rows each plan's purge would delete for same-named users outside it."""
    data = Dataset(spark, data_dir)
    return purge_impact.purge_collateral(data.registry.scope(), data.target)


def purge_split_flows(
    spark: SparkSession, data_dir: str, plan_id: int = 1
) -> DataFrame:
    """Find task flows that a plan's purge would partially delete."""
    data = Dataset(spark, data_dir)
    return purge_impact.purge_split_flows(
        data.registry.only(plan_id).scope(), data.target
    )


def restore_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each plan's restore would delete and insert in every target table."""
    data = Dataset(spark, data_dir)
    return restore_impact.restore_dry_run(data.registry, data.staging, data.target)


def restore_lost_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find target users that each plan's restore would delete and not reinsert."""
    data = Dataset(spark, data_dir)
    return restore_impact.restore_lost_users(
        data.registry.scope(), data.staging["users"], data.target["users"]
    )


def restore_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged user names that collide with target users outside the plan."""
    data = Dataset(spark, data_dir)
    return restore_impact.restore_name_collisions(
        data.registry.scope(), data.staging["users"], data.target["users"]
    )


def restore_inherited_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the memberships and task history that restored users would inherit through a name match alone."""
    data = Dataset(spark, data_dir)
    return restore_impact.restore_inherited_rows(
        data.registry.scope(), data.staging["users"], data.target
    )


def restore_group_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged group settings that a restore would discard in favour of the target's."""
    data = Dataset(spark, data_dir)
    return restore_impact.restore_group_conflicts(
        data.staging["groups"], data.target["groups"]
    )


def restore_stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that a restore would overwrite with a copy that has an older login or password."""
    data = Dataset(spark, data_dir)
    return restore_impact.restore_stale_overwrites(
        data.registry.scope(), data.staging["users"], data.target["users"]
    )


def restore_access_changes(
    spark: SparkSession, data_dir: str, plan_id: int = 1
) -> DataFrame:
    """Report the group memberships that users would gain or lose in a plan's restore."""
    data = Dataset(spark, data_dir)
    staged = filter_plan(data.staging["memberships"], plan_id)
    return restore_impact.restore_access_changes(
        data.registry.only(plan_id).scope(), staged, data.target
    )


def restore_repeat_effect(
    spark: SparkSession, data_dir: str, plan_id: int = 1
) -> DataFrame:
    """Check idempotency by reporting what a second restore of the same plan would change."""
    data = Dataset(spark, data_dir)
    scope = data.registry.only(plan_id).scope()
    return restore_impact.restore_repeat_effect(
        scope, filter_staged_by_plan(data.staging, plan_id), data.target
    )


def restore_parent_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the parent ids of staged users and groups would resolve on the target."""
    data = Dataset(spark, data_dir)
    purge_scopes = {"users": data.registry.scope(), "groups": None}
    outcomes = {
        table: hierarchy.restore_parent_links(
            data.staging[table], data.source[table], data.target[table], scope
        )
        for table, scope in purge_scopes.items()
    }
    return union_with_label(outcomes, STAGING)


def parent_tree_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each source user and group to its root, flagging broken chains and cycles."""
    source = Dataset(spark, data_dir).source
    results = run_in_parallel(
        spark,
        lambda table: hierarchy.parent_tree_check(source[table]),
        _HIERARCHY_TABLES,
    )
    return union_with_label(dict(zip(_HIERARCHY_TABLES, results)), SOURCE)


def backup_group_ancestors(
    spark: SparkSession, data_dir: str, plan_id: int = 1
) -> DataFrame:
    """Return a plan's groups and all their ancestors."""
    data = Dataset(spark, data_dir)
    return hierarchy.backup_group_ancestors(
        data.registry.only(plan_id).scope(), data.source
    )


def purge_stranded_users(
    spark: SparkSession, data_dir: str, plan_id: int = 1
) -> DataFrame:
    """Find target accounts that a plan's purge would orphan by deleting an ancestor at any depth."""
    data = Dataset(spark, data_dir)
    return hierarchy.purge_stranded_users(
        data.registry.only(plan_id).scope(), data.target["users"]
    )


def migration_reconcile(
    spark: SparkSession, data_dir: str, plan_id: int = 1
) -> DataFrame:
    """Reconcile the target as it would be after a plan's restore with the live source, per tenant and per user."""
    data = Dataset(spark, data_dir)
    scope = data.registry.only(plan_id).scope()
    restore = Restore(scope, filter_staged_by_plan(data.staging, plan_id), data.target)
    # Users retained by the purge are out of scope, so only inserted users need to be compared.
    restored = {
        "users": restore.inserted("users"),
        "memberships": restore.preview("memberships"),
    }
    return reconcile.migration_reconcile(scope, data.source, restored)


def match_renamed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether staged groups missing from the target appear to exist there under a different name."""
    data = Dataset(spark, data_dir)
    return renames.match_renamed_groups(data.staging, data.target)


def match_reorganised_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect renamed groups in a reorganised target, read from ``later_groups`` and ``later_memberships``."""
    data = Dataset(spark, data_dir)
    snapshot = {
        table: data.table(f"later_{table}", data.target[table].schema)
        for table in ("groups", "memberships")
    }
    return renames.match_renamed_groups(data.staging, snapshot)
