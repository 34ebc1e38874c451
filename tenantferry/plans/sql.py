"""Reference SQL for the expected results of the migration queries. A plain restore may assign new ids in any order."""

from tenantferry.schemas import (
    ACCOUNT_TABLES,
    HISTORY_TABLES,
    LIVE,
    LIVE_TABLES,
    NAME_COLUMN,
    STAGED,
)
from tenantferry.sql_terms import (
    MATCHES_TENANT_PATTERN,
    FRESH_BACKUP_CTES,
    TENANT_KEY,
    build_backup_ctes,
    build_restore_ctes,
    plan_covers,
    plan_covers_name,
    normalize_sql,
    group_is_missing,
    plan_needs_group,
    new_id,
    same,
    union,
    with_ctes,
)

_IS_REGISTERED = "planid IN (FROM plans)"
_RESTORE_CTES = build_restore_ctes("next_", 1)
_ALL_STAGING_ROWS = union(
    f"SELECT 'stg_{table}' AS table_name, * FROM staged_{table}"
    for table in ACCOUNT_TABLES
)


def staged_names(prefix: str) -> str:
    return union(
        f"SELECT 'stg_{table}' AS table_name, planid, {NAME_COLUMN[table]} AS name FROM {prefix}{table}"
        for table in ACCOUNT_TABLES
    )


def _with_new_ids(table: str) -> str:
    if table in HISTORY_TABLES:
        return f"FROM next_{table}"
    return f"""
        SELECT if(n.objid IS NULL, r.objid, NULL) AS objid, n.objid AS new_id, r.* EXCLUDE (objid)
        FROM next_{table} r LEFT JOIN next_new_{table} n ON n.objid = r.objid"""


def _size(table: str) -> str:
    return f"(SELECT count(*) FROM {table})"


_ALL_TARGET_ROWS = union(
    f"SELECT 'tgt_{table}' AS table_name, * FROM ({_with_new_ids(table)})"
    for table in LIVE_TABLES
)

PLAN_SCOPE = f"SELECT {TENANT_KEY} AS dbswitch FROM plan_tenants WHERE planid = 1 AND {MATCHES_TENANT_PATTERN}"

BACKUP_USERS = with_ctes("FROM fresh_users WHERE planid = 1", FRESH_BACKUP_CTES)
BACKUP_MEMBERSHIPS = with_ctes(
    "FROM fresh_memberships WHERE planid = 1", FRESH_BACKUP_CTES
)
BACKUP_GROUPS = with_ctes("FROM fresh_groups WHERE planid = 1", FRESH_BACKUP_CTES)
BACKUP_PLAN = with_ctes(_ALL_STAGING_ROWS, build_backup_ctes("staged_", "planid = 1"))
BACKUP_ALL_PLANS = with_ctes(
    _ALL_STAGING_ROWS, build_backup_ctes("staged_", _IS_REGISTERED)
)
REPLACE_PLAN_SLICE = with_ctes(
    "FROM staged_memberships", build_backup_ctes("staged_", "planid = 1")
)

BACKUP_RESTART = with_ctes(
    f"SELECT *, count(*) AS n_rows FROM ({staged_names('staged_')}) GROUP BY ALL",
    build_backup_ctes("staged_", "planid = 1"),
)

BACKUP_CONCURRENT_PLANS = with_ctes(
    f"""
    SELECT table_name, planid, count(*) AS n_rows, count(DISTINCT {normalize_sql("name")}) AS n_names
    FROM ({staged_names("staged_")}) WHERE planid IS NOT NULL GROUP BY ALL""",
    build_backup_ctes("staged_", "planid IN (2, 3, 4)"),
)

_SIGNED_ROWS = union(
    f"SELECT 'stg_{table}' AS table_name, *, {sign} AS sign FROM {prefix}{table} WHERE {_IS_REGISTERED}"
    for table in ACCOUNT_TABLES
    for prefix, sign in (("fresh_", 1), ("stg_", -1))
)
BACKUP_INCREMENTAL = with_ctes(
    f"SELECT * EXCLUDE (sign), sum(sign)::BIGINT AS delta FROM ({_SIGNED_ROWS}) GROUP BY ALL HAVING delta <> 0",
    FRESH_BACKUP_CTES,
)

CLEAR_RETIRED_PLANS = with_ctes(f"""
    SELECT table_name, planid, count(*) AS rows_before,
           count(*) FILTER (planid IS NULL OR planid IN (SELECT planid FROM plan_keys)) AS rows_after
    FROM ({staged_names("stg_")}) GROUP BY table_name, planid""")

PURGE_USERS = with_ctes(f"FROM tgt_users r WHERE NOT {plan_covers('1', 'r.dbswitch')}")
PURGE_MEMBERSHIPS = with_ctes(
    f"FROM tgt_memberships r WHERE NOT {plan_covers_name('1', 'r.username', 'tgt_users')}"
)
PURGE_TASK_RECORDS = with_ctes(
    f"FROM tgt_task_records r WHERE NOT {plan_covers_name('1', 'r.operator', 'tgt_users')}"
)
PURGE_TASK_FLOWS = with_ctes(
    f"FROM tgt_task_flows r WHERE NOT {plan_covers_name('1', 'r.starter', 'tgt_users')}"
)


def _is_purged(plan_id: str, table: str) -> str:
    return (
        plan_covers(plan_id, "r.dbswitch")
        if table == "users"
        else plan_covers_name(plan_id, f"r.{NAME_COLUMN[table]}", "tgt_users")
    )


PURGE_CLUSTERED = with_ctes(
    union(
        f"""SELECT 'tgt_{table}' AS table_name, * FROM tgt_{table} r
            WHERE NOT {_is_purged("1", table)} AND NOT {_is_purged("2", table)}"""
        for table in ("users", "memberships", *HISTORY_TABLES)
    )
)

# Neither the file layout nor a reverted purge affects the result.
PURGE_RECLUSTERED = PURGE_REVERTED = with_ctes(
    union(
        f"SELECT 'tgt_{table}' AS table_name, * FROM tgt_{table} r WHERE NOT {_is_purged('2', table)}"
        for table in ("users", "memberships", *HISTORY_TABLES)
    )
)

_DELETED_ROW_QUERIES = [
    f"""SELECT 'tgt_{table}' AS table_name, -count(*) AS delta, * FROM tgt_{table} r
        WHERE {_is_purged("1", table) if table != "groups" else "false"} GROUP BY ALL"""
    for table in LIVE_TABLES
]
_LOADED_ROW_QUERIES = [
    f"SELECT 'tgt_{table}' AS table_name, 1 AS delta, * RENAME (objid AS new_id) FROM next_new_{table}"
    for table in ACCOUNT_TABLES
]
RESTORE_CHANGE_FEED = with_ctes(
    union(_DELETED_ROW_QUERIES + _LOADED_ROW_QUERIES), _RESTORE_CTES
)

ARCHIVE_TASK_HISTORY = with_ctes(
    union(
        f"""SELECT 1 AS planid, 'tgt_{table}' AS table_name, * FROM tgt_{table} r
            WHERE {plan_covers_name("1", f"r.{NAME_COLUMN[table]}", "tgt_users")}"""
        for table in HISTORY_TABLES
    )
)

RELOAD_TASK_HISTORY = with_ctes(
    union(
        f"""SELECT 'tgt_{table}' AS table_name, * FROM tgt_{table} r
            WHERE NOT {plan_covers_name("1", f"r.{NAME_COLUMN[table]}", "tgt_users")}
               OR {plan_covers_name("1", f"r.{NAME_COLUMN[table]}", "next_users")}"""
        for table in HISTORY_TABLES
    ),
    _RESTORE_CTES,
)

RESTORE_USERS = with_ctes(_with_new_ids("users"), _RESTORE_CTES)
RESTORE_MEMBERSHIPS = with_ctes(_with_new_ids("memberships"), _RESTORE_CTES)
RESTORE_GROUPS = with_ctes(_with_new_ids("groups"), _RESTORE_CTES)
RESTORE_PLAN = with_ctes(_ALL_TARGET_ROWS, _RESTORE_CTES)
MIGRATE_PLAN = with_ctes(
    _ALL_TARGET_ROWS, FRESH_BACKUP_CTES, build_restore_ctes("next_", 1, staged="fresh_")
)


def _build_relink_query(table: str, tenant_expr: str) -> str:
    """Build the query that remaps parent ids. ``tenant_expr`` is the table's tenant key, or a constant if it has none."""
    select_keys = (
        f"SELECT objid, {normalize_sql('objname')} AS name, {tenant_expr} AS tenant"
    )
    matches_parent = (
        "h.name = r.parent_name AND h.tenant IS NOT DISTINCT FROM r.parent_tenant"
    )
    return with_ctes(
        f"""
        SELECT objname, parentid AS old_parentid, parent_name,
               CASE WHEN resident > 0 THEN 'target' WHEN inserted > 0 THEN 'inserted' ELSE 'none' END AS parent_from,
               objid AS new_id, coalesce(resident, inserted, 0) AS new_parentid
        FROM (SELECT *, (SELECT min(objid) FROM holders h WHERE {matches_parent} AND objid > 0 AND NOT is_new) AS resident,
                        (SELECT min(objid) FROM holders h WHERE {matches_parent} AND is_new) AS inserted
              FROM named r)""",
        _RESTORE_CTES,
        f"holders AS ({select_keys}, objid IN (SELECT objid FROM next_new_{table}) AS is_new FROM next_{table})",
        f"""parents AS ({select_keys} FROM src_{table} WHERE objid <> 0 AND objname IS NOT NULL
                        QUALIFY row_number() OVER (PARTITION BY objid ORDER BY name, tenant NULLS FIRST) = 1)""",
        f"""named AS (SELECT r.*, p.name AS parent_name, p.tenant AS parent_tenant
                      FROM next_new_{table} r LEFT JOIN parents p ON p.objid = r.parentid)""",
    )


RESTORE_RELINKED_GROUPS = _build_relink_query("groups", "''")
RESTORE_RELINKED_USERS = _build_relink_query("users", normalize_sql("dbswitch"))

_RETAINED_INSERT_PREDICATES = {
    "users": f"NOT EXISTS (FROM plan_keys k WHERE k.planid > s.planid AND k.key = {normalize_sql('s.dbswitch')})",
    "memberships": f"NOT EXISTS (FROM purges p WHERE p.planid > s.planid AND p.name = {normalize_sql('s.username')})",
    "groups": f"""{group_is_missing("s.objname")} AND NOT EXISTS (
        FROM stg_groups e WHERE e.planid < s.planid AND e.{_IS_REGISTERED} AND (
            {same("e.objname", "s.objname")} OR s.objname IS NULL
            OR e.objname IS NULL AND {_size("tgt_groups")} = 0
               AND e.planid = (SELECT min(planid) FROM stg_groups WHERE {_IS_REGISTERED})))""",
}
_RETAINED_TARGET_PREDICATES = {
    **{
        table: f"NOT EXISTS (FROM purges p WHERE p.planid IS NOT NULL AND p.name = {normalize_sql(f'r.{column}')})"
        for table, column in NAME_COLUMN.items()
    },
    "users": f"NOT EXISTS (FROM plan_keys k WHERE k.key = {normalize_sql('r.dbswitch')})",
    "groups": "true",
}
RESTORE_ALL_PLANS = with_ctes(
    "SELECT table_name, planid, objid, new_id, * EXCLUDE (table_name, planid, objid, new_id) FROM final",
    f"""purges AS (
        SELECT {normalize_sql("u.objname")} AS name, (
            SELECT min(k.planid) FROM plan_keys k
            WHERE k.key = {normalize_sql("u.dbswitch")} AND (u.arrival IS NULL OR k.planid > u.arrival)) AS planid
        FROM (SELECT objname, dbswitch, NULL AS arrival FROM tgt_users
              UNION ALL SELECT objname, dbswitch, planid FROM stg_users WHERE {_IS_REGISTERED}) u)""",
    "final AS ({})".format(
        union(
            [
                f"SELECT 'tgt_{table}' AS table_name, * FROM tgt_{table} r WHERE {predicate}"
                for table, predicate in _RETAINED_TARGET_PREDICATES.items()
            ]
            + [
                f"""SELECT 'tgt_{table}' AS table_name, {new_id(table)} AS new_id, {", ".join(STAGED[table].names)}
                    FROM stg_{table} s WHERE {_IS_REGISTERED} AND {predicate}"""
                for table, predicate in _RETAINED_INSERT_PREDICATES.items()
            ]
        )
    ),
)


def _inserted_count_sql(prefix: str, table: str) -> str:
    return _size(f"{prefix}new_{table}") if table in ACCOUNT_TABLES else "0"


def _call(
    call_no: int, plan_id: str, is_backup: str, before: str, after: str
) -> list[str]:
    """Build the per-table report queries for one migration call. Only the first call is a backup.

    ``before`` and ``after`` are the table prefixes of the target's state before and after the call.
    """
    select_clause = f"SELECT {call_no} AS call_no, {plan_id}::INT AS planid, {is_backup}::INT AS is_backup"
    staging = [
        (
            (
                f"stg_{table}",
                f"stg_{table}",
                _size(f"fresh_{table} WHERE planid = {plan_id}"),
                f"staged_{table}",
            )
            if call_no == 1
            else (f"stg_{table}", f"staged_{table}", "0", f"staged_{table}")
        )
        for table in ACCOUNT_TABLES
    ]
    target = [
        (
            f"tgt_{table}",
            before + table,
            _inserted_count_sql(after, table) if before != after else "0",
            after + table,
        )
        for table in LIVE_TABLES
    ]
    return [
        f"""{select_clause}, '{name}' AS table_name, {_size(old_table)} + {n_inserted} - {_size(new_table)} AS rows_deleted,
            {n_inserted}::BIGINT AS rows_inserted, {_size(new_table)} AS rows_after"""
        for name, old_table, n_inserted, new_table in staging + target
    ]


MIGRATE = with_ctes(
    union(
        _call(1, "2", "1", "tgt_", "tgt_")
        + _call(2, "2", "0", "tgt_", "second_")
        + _call(3, "3", "NULL", "second_", "third_")
        + _call(4, "11", "2", "third_", "fourth_")
        + _call(5, "NULL", "1", "fourth_", "fourth_")
    ),
    build_backup_ctes("staged_", "planid = 2"),
    build_restore_ctes("second_", 2, "staged_"),
    build_restore_ctes("third_", 3, "staged_", "second_"),
    build_restore_ctes("fourth_", 11, "staged_", "third_"),
)

RESTORE_RESTART = with_ctes(
    union(
        f"""SELECT '{phase}' AS phase, 'tgt_{table}' AS table_name, count(*) AS n_rows,
                   count(DISTINCT {normalize_sql(column)}) AS n_names FROM {prefix}{table}"""
        for phase, prefix in (("stopped", "tgt_"), ("finished", "next_"))
        for table, column in NAME_COLUMN.items()
    ),
    _RESTORE_CTES,
)

RESTORE_ROLLBACK = with_ctes(
    union(
        f"""SELECT 'tgt_{table}' AS table_name, {_size(f"tgt_{table}")} AS rows_before,
                   {_size(f"next_{table}")} AS rows_after_restore,
                   {_size(f"(FROM tgt_{table} EXCEPT ALL FROM next_{table})")} AS rows_put_back,
                   {_inserted_count_sql("next_", table)}::BIGINT AS rows_taken_out,
                   {_size(f"tgt_{table}")} AS rows_after_undo, 0::BIGINT AS rows_differing"""
        for table in LIVE_TABLES
    ),
    _RESTORE_CTES,
)

RESTORE_NAMED_TABLES = with_ctes(
    union(
        f"""SELECT '{phase}' AS phase, 'tgt_{table}' AS table_name, {column} AS name, count(*) AS n_rows,
                   count(DISTINCT {LIVE[table].names[0]}) AS n_ids FROM {prefix}{table} GROUP BY {column}"""
        for phase, prefix in (
            ("before", "tgt_"),
            ("restored", "next_"),
            ("undone", "tgt_"),
        )
        for table, column in NAME_COLUMN.items()
    ),
    _RESTORE_CTES,
)

_MEMBERSHIP_IS_COPIED = (
    f"m.objid <> 0 AND {plan_covers_name('1', 'm.username', 'src_users')}"
)
SOURCE_CLEANUP = with_ctes(f"""
    SELECT 'src_users' AS table_name, objid, objname AS name, NULL::VARCHAR AS groupname
    FROM src_users u WHERE objid <> 0 AND {plan_covers("1", "u.dbswitch")}
    UNION ALL
    SELECT 'src_memberships', objid, username, groupname FROM src_memberships m WHERE {_MEMBERSHIP_IS_COPIED}
    UNION ALL
    SELECT 'src_groups', objid, objname, NULL FROM src_groups g
    WHERE objid <> 0 AND {plan_needs_group("1", "g.objname")} AND NOT EXISTS (
        FROM (FROM src_memberships m WHERE ({_MEMBERSHIP_IS_COPIED}) IS NOT TRUE) kept
        WHERE {same("kept.groupname", "g.objname")})""")
