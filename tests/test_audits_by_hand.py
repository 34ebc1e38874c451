"""Test each audit on a small synthetic dataset, with manually computed results covering every verdict or reason."""

from collections import Counter
from datetime import datetime

import pytest

from tenantferry.catalog import discover_queries
from tests.compare import to_multiset
from tests.samples import key, rows, write_tables

# Plan 1 has the tenants A and B, plan 2 has C, and Z is in no plan.
A, B, C, Z = (key(f"edb_a0000{letter}") for letter in "abcz")
REGISTRY = rows(
    "planid sourceedb",
    (1, "edb_a0000a"),
    (1, "EDB_A0000A"),
    (1, "edb_a0000b"),
    (2, "edb_a0000c"),
)
EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 6, 1)

CASES = {}


def case(name: str, expected: list[tuple], **tables: list[dict]) -> None:
    CASES[name] = {"plan_tenants": REGISTRY} | tables, expected


def users(*values: tuple) -> list[dict]:
    return rows("objname dbswitch", *values)


def staged_users(*values: tuple) -> list[dict]:
    return rows("planid objname dbswitch", *values)


def memberships(*values: tuple) -> list[dict]:
    return rows("username groupname", *values)


def single_column_rows(name: str, *values) -> list[dict]:
    return [{name: value} for value in values]


VERDICTS = [
    (None, "edb_a0000a", "no_plan"),
    (1, None, "no_name"),
    (1, "edb_a0000a ", "unfit"),
    (1, "edb_a0000b", "several_plans"),
    (2, "EDB_A0000B", "several_plans"),
    (2, "edb_a0000c", "repeated"),
    (2, "edb_a0000c", "repeated"),
    (3, "edb_a0000d", "no_users"),
    (3, "edb-a0000e", "odd_name"),
    (1, "edb_a0000a", "ok"),
]
case(
    "registry_validation",
    VERDICTS,
    plan_tenants=rows("planid sourceedb", *(row[:2] for row in VERDICTS)),
    src_users=users(("ann", A.upper() + " "), ("bob", key("edb-a0000e"))),
)
case(
    "users_left_behind",
    [
        (0, "nil", None, "no_key"),
        (0, "root", A, "skipped_id"),
        (None, "new", C, "skipped_id"),
        (2, "cat", key("shop"), "unfit_tenant"),
        *[(3, "zed", Z, "unplanned")] * 2,
    ],
    plan_tenants=REGISTRY + rows("planid sourceedb", (1, "shop"), (None, "edb_a0000z")),
    src_users=rows(
        "objid objname dbswitch",
        *[
            (1, "ann", A),
            (0, "nil", None),
            (0, "root", A),
            (None, "new", C),
            (2, "cat", key("shop")),
        ],
        *[(3, "zed", Z)] * 2,
    ),
)
case(
    "routing_key_near_misses",
    [
        (1, "edb_a0000a", 1, "bare", "EDB_A0000A"),
        (1, "edb_a0000a", 2, "two", f"{A}, 'edb_a0000c.'"),
        (2, "edb_a0000c", 2, "two", f"{A}, 'edb_a0000c.'"),
    ],
    src_users=rows(
        "objid objname dbswitch",
        (1, "bare", "EDB_A0000A"),
        (2, "two", f"{A}, 'edb_a0000c.'"),
        (3, "fine", A),
    ),
)
SHARED_ACCOUNT_TABLES = {
    "src_users": users(("ann", A), ("admin", B), ("ADMIN ", C), ("cat", C), ("zed", Z)),
    "src_memberships": memberships(
        ("ann", "all"), ("cat", "ALL"), ("zed", "all"), ("admin", "it"), ("ann", "own")
    ),
}
case(
    "plan_overlap",
    [(1, 2, 0, 1, 2), (1, 3, 1, 1, 2), (2, 3, 0, 0, 1)],
    plan_tenants=REGISTRY
    + rows("planid sourceedb", (3, "edb_a0000a"), (4, "edb_a0000d")),
    **SHARED_ACCOUNT_TABLES,
)
case(
    "shared_groups",
    [("all", 2, 1, 2, True), ("it", 2, 1, 1, False)],
    tgt_groups=single_column_rows("objname", "All"),
    **SHARED_ACCOUNT_TABLES,
)
case(
    "tenant_move_sets",
    [
        *((tenant.lower(), A.lower(), 3, 2) for tenant in (A, B, C)),
        (Z.lower(), Z.lower(), 1, 0),
    ],
    src_users=users(
        ("ann", A), ("ANN", B), ("", B), (" ", C), (None, C), (None, Z), ("ann", None)
    ),
)
case(
    "orphan_references",
    [
        ("src_memberships.username", " ann", 1),
        ("src_memberships.groupname", "gone", 2),
        ("tgt_memberships.username", "ann", 1),
        ("tgt_memberships.groupname", "", 1),
        ("tgt_task_records.operator", "robot", 2),
        ("tgt_task_flows.starter", "bob\t", 1),
    ],
    src_users=single_column_rows("objname", "ann", None),
    src_memberships=memberships(("ANN ", "gone"), (" ann", "Gone"), (None, None)),
    tgt_users=single_column_rows("objname", "bob"),
    tgt_memberships=memberships(("ann", "")),
    tgt_task_records=single_column_rows("operator", "robot", "robot", "bob", None),
    tgt_task_flows=single_column_rows("starter", "bob\t"),
)
case(
    "duplicate_names",
    [
        ("src_users", "ann", 3, 3, 1),
        ("tgt_users", "", 2, 2, 2),
        ("src_groups", "hr", 2, 1, None),
    ],
    src_users=users(
        ("ann", A), ("ANN", A.upper()), ("ann", None), ("bob", A), (None, A), (None, A)
    ),
    tgt_users=users(("", A), ("", B)),
    src_groups=single_column_rows("objname", "hr", "hr"),
    tgt_groups=single_column_rows("objname", "hr"),
)
case(
    "staging_validation",
    [
        (1, "membership_without_user", "bob", 1),
        (1, "membership_without_group", None, 2),
        (1, "group_without_member", "idle", 2),
        (1, "user_name_repeated", "ann", 2),
        (1, "group_name_repeated", "idle", 2),
    ],
    stg_users=rows(
        "planid objname", (1, "ann"), (1, "Ann"), (2, "bob"), (None, "x"), (None, "x")
    ),
    stg_memberships=rows(
        "planid username groupname",
        (1, "bob", "hr"),
        (1, "ann", None),
        (1, "ann", None),
    ),
    stg_groups=rows("planid objname", (1, "HR"), (1, "idle"), (1, "idle ")),
)
case(
    "restore_precheck",
    [
        (1, 2, 1, 1, 1, 1, 0, "outdated"),
        (2, 1, 1, 1, 1, 0, 0, "ready"),
        (3, 1, 0, 0, 0, 0, 0, "no_backup"),
        (4, 1, 0, 0, 1, 0, 0, "partial"),
        (5, 1, 1, 1, 1, 0, 1, "outdated"),
        (6, 0, 1, 0, 0, 0, 1, "no_scope"),
    ],
    plan_tenants=REGISTRY
    + rows("planid sourceedb", *((plan, f"edb_a0000{plan}") for plan in (3, 4, 5))),
    stg_users=staged_users(
        (1, "ann", A), (2, "cat", C), (5, "nil", None), (6, "zed", Z)
    ),
    stg_memberships=single_column_rows("planid", 1, 2, 5),
    stg_groups=single_column_rows("planid", 1, 2, 4, 5, None),
    tgt_users=users(("ann", A), ("bob", B)),
)
HISTORY_TABLES = {
    "tgt_memberships": single_column_rows("username", "admin", "ann"),
    "tgt_task_records": single_column_rows("operator", "admin", "ADMIN", "left", None),
    "tgt_task_flows": single_column_rows("starter", "admin "),
}
case(
    "purge_collateral",
    [
        (1, "tgt_memberships", "admin", 1),
        (1, "tgt_task_records", "admin", 2),
        (1, "tgt_task_flows", "admin", 1),
    ],
    tgt_users=users(
        ("admin", A), ("admin", B), ("admin", None), ("ann", A), ("ann", B)
    ),
    **HISTORY_TABLES,
)
case(
    "restore_inherited_rows",
    [
        (1, "tgt_memberships", "admin", 1, True),
        (1, "tgt_task_records", "admin", 2, True),
        (1, "tgt_task_flows", "admin", 1, True),
        (1, "tgt_task_records", "left", 1, False),
    ],
    stg_users=staged_users(
        (1, "admin", A), (1, "admin", B), (1, "ann", A), (1, "left", A)
    ),
    tgt_users=users(("admin", Z), ("ann", B)),
    **HISTORY_TABLES,
)
case(
    "tenant_footprint",
    [
        (1, A.lower(), 1, 2, 3, 2, 2, 1),
        (1, B.lower(), 1, 1, 0, 0, 0, 0),
        (2, C.lower(), 2, 2, 1, 1, 2, 1),
    ],
    tgt_users=users(("admin", A), ("admin", A), ("ann", A), ("admin", C)),
    **SHARED_ACCOUNT_TABLES,
    **HISTORY_TABLES,
)
case(
    "purge_split_flows",
    [(1, False, 1, 1), (2, True, 2, 0)],
    tgt_users=users(("ann", A), ("cat", C)),
    tgt_task_flows=rows(
        "flow_id starter", (1, "ann"), (2, "ann"), (2, None), (3, "ann"), (4, "cat")
    ),
    tgt_task_records=rows(
        "flow_id operator",
        *zip((1, 1, 2, 2, 3, 4, 5), "ann cat ann ANN ann cat ann".split()),
    ),
)
case(
    "restore_dry_run",
    [
        *[
            (1, "tgt_users", 2, 1, 2, 3),
            (1, "tgt_memberships", 2, 1, 1, 2),
            (1, "tgt_groups", 1, 0, 2, 3),
        ],
        *[(1, "tgt_task_records", 4, 2, 0, 2), (1, "tgt_task_flows", 1, 1, 0, 0)],
        *[
            (2, "tgt_users", 2, 0, 0, 2),
            (2, "tgt_memberships", 2, 0, 0, 2),
            (2, "tgt_groups", 1, 0, 0, 1),
        ],
        *[(2, "tgt_task_records", 4, 0, 0, 4), (2, "tgt_task_flows", 1, 0, 0, 1)],
    ],
    tgt_users=users(("admin", A), ("ann", Z)),
    tgt_groups=single_column_rows("objname", "hr"),
    stg_users=single_column_rows("planid", 1, 1, 7),
    stg_memberships=single_column_rows("planid", 1),
    stg_groups=rows("planid objname", (1, "HR"), (1, "new"), (1, "new"), (1, None)),
    **HISTORY_TABLES,
)
case(
    "restore_lost_users",
    [
        (1, None, "old", A, None, "user_not_staged"),
        (1, None, None, A, None, "user_not_staged"),
        (1, None, "ann", B, None, "tenant_not_staged"),
        (2, None, "cat", C, None, "no_backup"),
    ],
    stg_users=staged_users((1, "ANN", A), (1, None, A)),
    tgt_users=users(
        ("ann", A), ("old", A), (None, A), ("ann", B), ("cat", C), ("zed", Z)
    ),
)
case(
    "restore_name_collisions",
    [(1, "admin", 2, 3, 1), (7, "ann", 1, 1, 1)],
    stg_users=staged_users(
        (1, "admin", A), (1, "Admin", B), (1, "ann", A), (7, "ann", A)
    ),
    tgt_users=users(
        ("admin", A), ("admin", Z), ("admin", Z), ("admin", None), ("ann", A)
    ),
)
case(
    "restore_group_conflicts",
    [
        (1, "hr", "objorder", "1", "2"),
        (1, "hr", "memo", "", None),
        (1, "hr", "objjc", "a", "A"),
    ],
    stg_groups=rows(
        "planid objname objorder memo objjc",
        *[(1, "HR", 1, "", "a")] * 2,
        (None, "hr", 5, "", ""),
    ),
    tgt_groups=rows(
        "objname objorder memo objjc", ("hr", 2, None, "a"), ("hr ", 2, "", "A")
    ),
)
case(
    "restore_stale_overwrites",
    [
        (1, A.lower(), "ann", EARLY, LATE, LATE, LATE, False),
        (1, A.lower(), "bob", LATE, None, None, EARLY, True),
    ],
    stg_users=rows(
        "planid objname dbswitch lastontime lastpwdtime",
        *[
            (1, "ann", A, EARLY, LATE),
            (1, "bob", A, LATE, None),
            (1, "eve", A, LATE, LATE),
            (1, "cat", C, None, None),
        ],
    ),
    tgt_users=rows(
        "objname dbswitch lastontime lastpwdtime",
        *[
            ("ann", A, LATE, EARLY),
            ("ANN", A, EARLY, LATE),
            ("bob", A, None, EARLY),
            ("eve", A, LATE, None),
        ],
        ("cat", C, LATE, LATE),
    ),
)
case(
    "restore_access_changes",
    [("ann", "hr", "lost"), ("ann", "it", "gained")],
    tgt_users=users(("ann", A), ("zed", Z)),
    tgt_memberships=memberships(
        ("ann", "hr"), ("ann", "all"), ("ann", None), ("zed", "hr")
    ),
    stg_memberships=rows(
        "planid username groupname",
        (1, "ANN", "ALL"),
        (1, "ann", "it"),
        (1, "zed", "hr"),
        (2, "ann", "hr"),
    ),
)
case(
    "restore_repeat_effect",
    [
        *[
            ("tgt_users", "stray", 1, 2),
            ("tgt_memberships", None, 1, 2),
            ("tgt_memberships", "admin", 1, 0),
        ],
        *[("tgt_task_records", "admin", 2, 0), ("tgt_task_flows", "admin", 1, 0)],
    ],
    stg_users=staged_users((1, "admin", A), (1, "stray", Z)),
    stg_memberships=single_column_rows("planid", 1),
    stg_groups=rows("planid objname", (1, "new")),
    tgt_users=users(("admin", Z)),
    **HISTORY_TABLES,
)
case(
    "restore_parent_links",
    [
        *[
            ("stg_users", 1, "a", 0, "top"),
            ("stg_users", 1, "b", 1, "missing"),
            ("stg_users", 2, "c", 1, "same"),
        ],
        *[("stg_groups", 1, "d", None, "top"), ("stg_groups", 1, "e", 1, "other")],
    ],
    stg_users=rows(
        "planid objname parentid", (1, "a", 0), (1, "b", 1), (2, "c", 1), (None, "x", 1)
    ),
    stg_groups=rows("planid objname parentid", (1, "d", None), (1, "e", 1)),
    src_users=rows("objid objname", (1, "boss")),
    src_groups=rows("objid objname", (1, "hr")),
    tgt_users=rows("objid objname dbswitch", (1, "BOSS", A)),
    tgt_groups=rows("objid objname", (1, "it")),
)
case(
    "backup_group_ancestors",
    [(1, 2, "team", 0), (2, 3, "unit", 1), (2, 0, "twin", 1), (3, 1, "loop", 2)],
    src_users=users(("ann", A), ("cat", C)),
    src_memberships=memberships(("ann", "TEAM"), ("ann", "zero"), ("cat", "other")),
    src_groups=rows(
        "objid parentid objname",
        *[
            (1, 2, "team"),
            (2, 3, "unit"),
            (2, 0, "twin"),
            (3, 1, "loop"),
            (0, 4, "zero"),
            (4, 0, "other"),
        ],
    ),
)
case(
    "purge_stranded_users",
    [(2, 1, "child", Z, 1), (3, 2, "grandchild", None, 2), (2, 3, "loop", C, 3)],
    tgt_users=rows(
        "objid parentid objname dbswitch",
        *[
            (1, 0, "boss", A),
            (0, 1, "gone", B),
            (2, 1, "child", Z),
            (3, 2, "grandchild", None),
            (2, 3, "loop", C),
        ],
        (4, 0, "top", Z),
    ),
)
case(
    "migration_reconcile",
    [
        *[("users", A.lower(), 2, 2, 1, 1), ("users", B.lower(), 1, 0, 1, 0)],
        *[("memberships", "ann", 1, 2, 0, 1), ("memberships", "eve", 1, 0, 1, 0)],
    ],
    src_users=rows(
        "objid objname dbswitch",
        (1, "ann", A),
        (2, "bob", A),
        (3, "eve", B),
        (0, "root", A),
    ),
    src_memberships=rows("objid username", (1, "ann"), (2, "eve")),
    stg_users=staged_users((1, "ann", A), (1, "Bob", A)),
    stg_memberships=rows("planid username", (1, "ann")),
    tgt_memberships=single_column_rows("username", "ann"),
)


@pytest.mark.parametrize("name", CASES)
def test_audit_returns_expected_rows(spark, tmp_path, name):
    tables, expected = CASES[name]
    result = discover_queries()[name](spark, write_tables(tmp_path, tables))
    assert to_multiset(result, *result.columns) == Counter(expected)
