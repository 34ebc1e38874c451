"""Test backup, restore and related jobs on an example dataset and against a row-by-row reference model."""

import unicodedata
from collections import Counter
from dataclasses import replace

import pytest

from tenantferry import (
    EXACT,
    MissingBackupError,
    backup_all_plans,
    backup_plan,
    migrate,
    restore_plan,
)
from tenantferry.dataset import Dataset
from tenantferry.plans.archive import (
    archive_task_history,
    create_archive,
    reload_task_history,
)
from tenantferry.plans.backup import (
    clear_retired_plans,
    prepare_backup,
    replace_plan_slice,
)
from tenantferry.plans.cleanup import source_cleanup
from tenantferry.plans.incremental import backup_incremental
from tenantferry.plans.purge import purge_plan
from tenantferry.plans.relink import restore_relinked_groups, restore_relinked_users
from tenantferry.plans.restore import prepare_restore, restore_all_plans, restore_groups
from tenantferry.schemas import (
    ACCOUNT_TABLES,
    DEPENDENT_TABLES,
    HISTORY_TABLES,
    LIVE,
    NAME_COLUMN,
    STAGED,
)
from tenantferry.sources.row_counts import RowCounts
from tests import model
from tests.compare import to_multiset, records
from tests.samples import key, rows, build_example_tables, write_tables


@pytest.fixture
def example(spark, tmp_path) -> Dataset:
    return Dataset(spark, write_tables(tmp_path, build_example_tables()))


@pytest.fixture
def tangled(spark, data_dirs) -> Dataset:
    return Dataset(spark, data_dirs["tangled"])


def summary(tables) -> dict[str, list[str]]:
    """Return the sorted names in each table, formatting memberships as user/group."""

    def format_row(table: str, row: dict) -> str:
        return (
            f"{row['username']}/{row['groupname']}"
            if table == "memberships"
            else str(row[NAME_COLUMN[table]])
        )

    return {
        table: sorted(format_row(table, row) for row in records(df))
        for table, df in tables.items()
    }


def whole(tables) -> dict[str, Counter]:
    return {table: to_multiset(df) for table, df in tables.items()}


STAGED_MEMBERSHIPS = [
    "ANN /legal",
    "ann/all",
    "ann/sales",
    "ann/sales",
    "bob/ops",
    "root/admin",
]
RESTORED_ONCE = {
    "users": ["ann", "bob", "bob", "fay", "nil", "zed"],
    "memberships": sorted([*STAGED_MEMBERSHIPS, "zed/sales", "bob/hr", "None/hr"]),
    "groups": ["OPS", "admin", "audit", "hr", "legal", "sales"],
    "task_records": ["None", "bob", "zed"],
    "task_flows": ["None", "fay", "zed"],
}


def test_backup_skips_id_zero_rows_but_includes_related_rows(example):
    assert summary(
        backup_plan(example.registry, example.source, example.staging_store(), 1)
    ) == {
        "users": ["ann", "bob", "fay"],
        "memberships": STAGED_MEMBERSHIPS,
        "groups": ["admin", "audit", "legal", "ops", "sales"],
    }


def test_exact_matching_stages_fewer_users_and_matches_fewer_existing_groups(example):
    registry = replace(example.registry, match=EXACT)
    staged = backup_plan(registry, example.source, example.staging_store(), 1)
    assert summary(staged)["users"] == ["ann", "bob"]
    restored = restore_plan(registry, staged, example.target_store(), 1)
    assert summary(restored)["groups"] == [
        "OPS",
        "admin",
        "audit",
        "hr",
        "ops",
        "sales",
    ]


def test_backup_of_plan_without_tenants_clears_only_that_plan(example):
    staging = example.staging_store()
    backup_all_plans(example.registry, example.source, staging)
    staged = backup_plan(example.registry.only(2), example.source, staging, 1)
    assert summary(staged) == {
        "users": ["dan"],
        "memberships": ["dan/hr"],
        "groups": ["hr"],
    }


def test_second_restore_purges_rows_with_colliding_usernames_and_duplicates_orphans(
    example,
):
    staged = backup_plan(example.registry, example.source, example.staging_store(), 1)
    target = example.target_store()
    assert summary(restore_plan(example.registry, staged, target, 1)) == RESTORED_ONCE
    assert summary(
        restore_plan(example.registry, staged, target, 1)
    ) == RESTORED_ONCE | {
        "memberships": sorted(
            [*STAGED_MEMBERSHIPS, "zed/sales", "root/admin", "None/hr"]
        ),
        "task_records": ["None", "zed"],
        "task_flows": ["None", "zed"],
    }


def test_restore_appends_new_tenants_without_rewriting_existing_data(example):
    staging = example.staging_store()
    target = example.target_store()
    before = target.snapshot()
    backup_plan(example.registry, example.source, staging, 2)
    report = records(migrate(example.registry, None, staging, target, 2, 0))
    after = target.snapshot()
    assert summary(after)["users"] == sorted([*summary(before)["users"], "dan"])
    assert {
        "table_name": "tgt_memberships",
        "rows_deleted": 0,
        "rows_inserted": 1,
        "rows_after": 7,
    } in report
    assert all(
        after.folders(table)[:1] == before.folders(table) for table in ACCOUNT_TABLES
    )
    assert all(
        after.folders(table) == before.folders(table) for table in HISTORY_TABLES
    )


def test_folders_without_deleted_rows_are_not_rewritten(example):
    staged = backup_all_plans(example.registry, example.source, example.staging_store())
    target = example.target_store()
    (appended_folder,) = restore_plan(example.registry, staged, target, 2).own_folders(
        "users"
    )
    after = restore_plan(example.registry, staged, target, 1)
    assert appended_folder in after.folders("users")
    assert summary(after)["users"] == sorted([*RESTORED_ONCE["users"], "dan"])
    purged = purge_plan(example.registry, target, 2)
    assert set(after.folders("users")) - set(purged.folders("users")) == {
        appended_folder
    }
    assert summary(purged) == RESTORED_ONCE


def test_restore_with_run_id_is_idempotent(example):
    staged = backup_plan(example.registry, example.source, example.staging_store(), 1)
    target = example.target_store()
    uncommitted_restore = prepare_restore(
        example.registry, staged, target, 1, run_id="cutover"
    )
    first_attempt_files = uncommitted_restore.written("users").inputFiles()
    assert whole(target.snapshot()) == whole(example.target)
    for _ in range(2):
        restore_plan(example.registry, staged, target, 1, run_id="cutover")
    assert summary(target.snapshot()) == RESTORED_ONCE
    assert target.snapshot()["users"].inputFiles() == first_attempt_files


def test_resumed_backup_reuses_original_keys(example):
    staging = example.staging_store()
    prepare_backup(example.registry, example.source, staging, 1, "nightly").write(
        "users"
    )
    assert staging.snapshot()["users"].isEmpty()
    staged = backup_plan(
        example.registry.only(2), example.source, staging, 1, "nightly"
    )
    assert summary(staged)["memberships"] == STAGED_MEMBERSHIPS


def test_run_id_can_be_reused_across_plans(example):
    staging = example.staging_store()
    for plan in (1, 2):
        backup_plan(example.registry, example.source, staging, plan, "nightly")
    assert staging.snapshot().plans() == {1, 2}


def test_restore_without_backup_requires_explicit_opt_in(example):
    target = example.target_store()
    with pytest.raises(MissingBackupError):
        restore_plan(example.registry, example.staging, target, 1)
    with pytest.raises(MissingBackupError):
        restore_all_plans(example.registry, example.staging, target)
    assert target.latest_version() == 0
    purged = restore_plan(
        example.registry, example.staging, target, 1, require_backup=False
    )
    assert summary(purged)["users"] == ["bob", "nil", "zed"]


@pytest.mark.parametrize(
    ("plan", "lacking"), [(9, "memberships"), (10, "groups"), (11, "users")]
)
def test_restore_rejects_partial_backup(spark, data_dirs, plan, lacking):
    data = Dataset(spark, data_dirs["medium"])
    staged = data.staging_store().snapshot()
    target = data.target_store()
    restores = [
        lambda: restore_plan(data.registry, staged, target, plan),
        lambda: restore_all_plans(data.registry.only(plan), staged, target),
        lambda: restore_relinked_users(
            data.registry, data.source["users"], data.staging, target, plan
        ),
    ]
    for restore in restores:
        with pytest.raises(
            MissingBackupError, match=f"plan {plan} has no staged {lacking}"
        ):
            restore()
    assert target.latest_version() == 0


def test_completed_backup_without_memberships_is_accepted_until_modified(example):
    source = {**example.source, "memberships": example.source["memberships"].limit(0)}
    staging = example.staging_store()
    target = example.target_store()
    backup_plan(example.registry, source, staging, 1)
    staged = backup_plan(example.registry, source, staging, 2)
    assert (
        summary(restore_plan(example.registry, staged, target, 1))["users"]
        == RESTORED_ONCE["users"]
    )
    with pytest.raises(MissingBackupError):
        restore_plan(
            example.registry,
            replace_plan_slice(staging, "users", 1, source["users"]),
            target,
            1,
        )


def test_groups_are_appended_and_reports_scan_each_folder_once(example, monkeypatch):
    staging = example.staging_store()
    target = example.target_store()
    before = target.snapshot()
    migrate(example.registry, example.source, staging, target, 1, 1)
    scanned_folders = []
    original_rows_of = RowCounts._rows_of
    monkeypatch.setattr(
        RowCounts,
        "_rows_of",
        lambda _, *args: scanned_folders.append(args[2]) or original_rows_of(*args),
    )
    migrate(example.registry, None, staging, target, 1, 0)
    migrate(example.registry, None, staging, target, None, 0)
    after = target.snapshot()
    assert after.folders("groups")[:1] == before.folders("groups")
    assert scanned_folders == [
        folder for table in after for folder in after.own_folders(table)
    ]


@pytest.mark.parametrize("flag", [0, 2, None])
def test_migrate_restores_when_flag_is_not_one(example, flag):
    staging = example.staging_store()
    target = example.target_store()
    migrate(example.registry, example.source, staging, None, 1, 1)
    staged_version = staging.latest_version()
    report = migrate(example.registry, None, staging, target, 1, flag)
    assert summary(target.snapshot()) == RESTORED_ONCE
    assert staging.latest_version() == staged_version
    assert {
        "table_name": "tgt_users",
        "rows_deleted": 3,
        "rows_inserted": 3,
        "rows_after": 6,
    } in records(report)


@pytest.mark.parametrize("plan", [None, 99])
@pytest.mark.parametrize("flag", [0, 1])
def test_null_or_unknown_plan_leaves_data_unchanged(tangled, plan, flag):
    staging = tangled.staging_store()
    target = tangled.target_store()
    migrate(
        tangled.registry,
        tangled.source,
        staging,
        target,
        plan,
        flag,
        require_backup=False,
    )
    assert whole(staging.snapshot()) == whole(tangled.staging)
    assert whole(target.snapshot()) == whole(tangled.target)


def test_relinking_both_hierarchies_in_one_restore_matches_stepwise_restore(tangled):
    data = tangled
    combined_target = tangled.target_store()
    stepwise_target = tangled.target_store()
    restore_plan(
        data.registry, data.staging, combined_target, 1, relink_from=data.source
    )
    restore_relinked_groups(
        data.source["groups"], data.staging["groups"], stepwise_target, 1
    )
    restore_plan(data.registry, data.staging, stepwise_target, 1, DEPENDENT_TABLES)
    restore_relinked_users(
        data.registry, data.source["users"], data.staging, stepwise_target, 1
    )
    assert whole(combined_target.snapshot()) == whole(stepwise_target.snapshot())


def assert_target_equals(result, expected: dict, *ignored_columns: str) -> None:
    actual_rows = records(result)
    id_counts = Counter(
        (row["table_name"], row["new_id"] or row["objid"]) for row in actual_rows
    )
    new_ids = [
        (row["table_name"], row["new_id"])
        for row in actual_rows
        if row["new_id"] is not None
    ]
    assert all(id_counts[new_id] == 1 and new_id[1] > 0 for new_id in new_ids)
    null_overrides = dict.fromkeys(("new_id", *ignored_columns))
    assert to_multiset([row | null_overrides for row in actual_rows]) == to_multiset(
        [row | null_overrides for row in model.target_rows(expected)]
    )


def test_incremental_backup_matches_full_backup_and_is_idempotent(tangled):
    staging = tangled.staging_store()
    backup_incremental(tangled.registry, tangled.source, staging)
    merged = staging.snapshot()
    assert whole(merged) == whole(
        backup_all_plans(tangled.registry, tangled.source, tangled.staging_store())
    )
    assert all(
        df.isEmpty()
        for df in backup_incremental(tangled.registry, tangled.source, staging).values()
    )
    assert staging.latest_version() == merged.version


def test_incremental_backup_rewrites_only_partitions_with_deletes(example):
    staging = example.staging_store()
    before = backup_all_plans(example.registry, example.source, staging)
    users = example.source["users"]
    source = {
        **example.source,
        "users": users.filter("objname <> 'fay'").union(
            users.filter("objname = 'dan'")
        ),
    }
    changes = backup_incremental(example.registry, source, staging)
    after = staging.snapshot()
    assert to_multiset(changes["users"], "objname", "delta") == Counter(
        [("fay", -1), ("dan", 1)]
    )
    assert summary(after)["users"] == ["ann", "bob", "dan", "dan"]
    rewritten_folders = [
        folder
        for table in before
        for folder in before.folders(table)
        if folder not in after.folders(table)
    ]
    assert [
        (folder.split("/")[0], folder.split("/")[-1]) for folder in rewritten_folders
    ] == [("users", "planid=1")]


def test_backup_and_clear_retired_plans_are_idempotent(tangled):
    staging = tangled.staging_store()
    first_backup = whole(backup_plan(tangled.registry, tangled.source, staging, 1))
    assert (
        whole(backup_plan(tangled.registry, tangled.source, staging, 1)) == first_backup
    )
    cleared = clear_retired_plans(tangled.registry, staging)
    assert 13 not in cleared.plans()
    assert clear_retired_plans(tangled.registry, staging).version == cleared.version


def test_archive_contains_exactly_the_purged_history_after_reruns(
    spark, tangled, tmp_path
):
    target = tangled.target_store()
    archive = create_archive(spark, str(tmp_path), tangled.target)
    for _ in range(2):
        archive_task_history(tangled.registry, target.snapshot(), archive, 1)
    purged = purge_plan(tangled.registry, target, 1)
    archived = archive_task_history(tangled.registry, purged, archive, 1)
    for table in HISTORY_TABLES:
        assert not archived[table].isEmpty()
        assert to_multiset(archived[table].drop("planid")) + to_multiset(
            purged[table]
        ) == to_multiset(tangled.target[table])


def test_history_reload_is_idempotent_and_limited_to_restored_users(
    spark, example, tmp_path
):
    target = example.target_store()
    archive = create_archive(spark, str(tmp_path / "archive"), example.target)
    archived = archive_task_history(example.registry, example.target, archive, 1)
    restore_plan(
        example.registry,
        backup_plan(example.registry, example.source, example.staging_store(), 1),
        target,
        1,
    )
    for _ in range(2):
        reloaded = reload_task_history(example.registry, archived, target, 1)
        assert summary(reloaded) == RESTORED_ONCE | {
            "task_records": ["None", "ann", "bob", "zed"]
        }


def test_source_cleanup_deletes_exactly_the_reported_rows(tangled):
    source = tangled.source_store()
    deleted = source_cleanup(tangled.registry, source, 1)
    for table in ACCOUNT_TABLES:
        assert to_multiset(deleted[table].drop("planid")) + to_multiset(
            source.snapshot()[table]
        ) == to_multiset(tangled.source[table])
