"""Reference SQL for the audit queries."""

from tenantferry.schemas import (
    DEPENDENT_TABLES,
    GROUP_ATTRIBUTES,
    LIVE_TABLES,
    NAME_COLUMN,
)
from tenantferry.sql_terms import (
    MATCHES_TENANT_PATTERN,
    FRESH_BACKUP_CTES,
    TENANT_KEY,
    build_restore_ctes,
    plan_covers,
    plan_covers_name,
    normalize_sql,
    group_is_missing,
    plan_needs_group,
    same,
    union,
    with_ctes,
)

REGISTRY_VALIDATION = f"""
    SELECT planid, sourceedb, CASE
        WHEN planid IS NULL THEN 'no_plan'
        WHEN sourceedb IS NULL THEN 'no_name'
        WHEN NOT {MATCHES_TENANT_PATTERN} THEN 'unfit'
        WHEN EXISTS (FROM plan_tenants o WHERE lower(o.sourceedb) = lower(e.sourceedb) AND o.planid <> e.planid)
            THEN 'several_plans'
        WHEN count(*) OVER (PARTITION BY planid, lower(sourceedb)) > 1 THEN 'repeated'
        WHEN NOT EXISTS (FROM src_users u WHERE {same("u.dbswitch", TENANT_KEY)}) THEN 'no_users'
        WHEN sourceedb[4] <> '_' THEN 'odd_name'
        ELSE 'ok' END AS verdict
    FROM plan_tenants e"""

USERS_LEFT_BEHIND = with_ctes(f"""
    SELECT objid, objname, dbswitch, CASE
        WHEN dbswitch IS NULL THEN 'no_key'
        WHEN covered THEN 'skipped_id'
        WHEN EXISTS (FROM plan_tenants WHERE planid IS NOT NULL AND {same("u.dbswitch", TENANT_KEY)})
            THEN 'unfit_tenant'
        ELSE 'unplanned' END AS reason
    FROM (SELECT *, EXISTS (FROM plan_keys WHERE key = {normalize_sql("dbswitch")}) AS covered FROM src_users) u
    WHERE NOT covered OR coalesce(objid, 0) = 0""")

ROUTING_KEY_NEAR_MISSES = with_ctes(f"""
    SELECT planid, tenant, objid, objname, dbswitch
    FROM (SELECT *, unnest(list_distinct([lower(trim(piece, ' ''.')) FOR piece IN string_split(dbswitch, ',')]))
                    AS tenant FROM src_users) u
    JOIN (SELECT DISTINCT planid, lower(sourceedb) AS tenant FROM plan_tenants WHERE {MATCHES_TENANT_PATTERN}) t USING (tenant)
    WHERE planid IS NOT NULL AND NOT {plan_covers("t.planid", "u.dbswitch")}""")

_PLAN_MEMBERS = f"""members AS (
    SELECT DISTINCT planid, {normalize_sql("username")} AS member, {normalize_sql("groupname")} AS group_name
    FROM plans p, src_memberships m
    WHERE groupname IS NOT NULL AND {plan_covers_name("p.planid", "m.username", "src_users")})"""

PLAN_OVERLAP = with_ctes(
    """
    SELECT a.planid AS plan_a, b.planid AS plan_b, count(*) FILTER (kind = 'tenant') AS shared_tenants,
           count(*) FILTER (kind = 'user') AS shared_user_names, count(*) FILTER (kind = 'group') AS shared_group_names
    FROM holdings a JOIN holdings b USING (kind, key) WHERE a.planid < b.planid GROUP BY ALL""",
    _PLAN_MEMBERS,
    f"""holdings AS (SELECT DISTINCT * FROM (
        SELECT 'tenant' AS kind, planid, key FROM plan_keys
        UNION ALL SELECT 'user', planid, {normalize_sql("objname")} FROM src_users JOIN plan_keys ON key = {normalize_sql("dbswitch")}
        UNION ALL SELECT 'group', planid, group_name FROM members))""",
)

SHARED_GROUPS = with_ctes(
    f"""
    SELECT group_name, count(DISTINCT planid) AS n_plans, min(planid) AS first_plan,
           count(DISTINCT member) AS n_members,
           EXISTS (FROM tgt_groups WHERE {normalize_sql("objname")} = group_name) AS on_target
    FROM members GROUP BY group_name HAVING n_plans > 1""",
    _PLAN_MEMBERS,
)

TENANT_MOVE_SETS = with_ctes(
    """
    SELECT tenant_key, set_key, count(*) OVER (PARTITION BY set_key) AS n_tenants,
           (SELECT count(DISTINCT planid) FROM labelled o JOIN plan_keys ON key = o.tenant_key
            WHERE o.set_key = t.set_key) AS n_plans
    FROM labelled t""",
    f"""accounts AS (
        SELECT DISTINCT {normalize_sql("dbswitch")} AS tenant_key, {normalize_sql("objname")} AS name
        FROM src_users WHERE dbswitch IS NOT NULL)""",
    """labelled(tenant_key, set_key) USING KEY (tenant_key) AS (
        SELECT DISTINCT tenant_key, tenant_key FROM accounts
        UNION ALL
        SELECT tenant_key, min(offer)
        FROM (SELECT name, min(set_key) AS offer FROM labelled JOIN accounts USING (tenant_key) GROUP BY name)
        JOIN accounts USING (name) JOIN recurring.labelled known USING (tenant_key)
        WHERE offer < known.set_key GROUP BY tenant_key)""",
)

ORPHAN_REFERENCES = union(
    f"""SELECT '{table}.{column}' AS link, {normalize_sql(column)} AS name, count(*) AS n_rows FROM {table} r
        WHERE {column} IS NOT NULL AND NOT EXISTS (FROM {parent} p WHERE {same("p.objname", f"r.{column}")})
        GROUP BY name"""
    for table, column, parent in (
        ("src_memberships", "username", "src_users"),
        ("src_memberships", "groupname", "src_groups"),
        ("tgt_memberships", "username", "tgt_users"),
        ("tgt_memberships", "groupname", "tgt_groups"),
        ("tgt_task_records", "operator", "tgt_users"),
        ("tgt_task_flows", "starter", "tgt_users"),
    )
)

DUPLICATE_NAMES = union(
    f"""SELECT '{prefix}{table}' AS table_name, {normalize_sql("objname")} AS name, count(*) AS n_rows,
               count(DISTINCT r) AS n_distinct_rows, {tenant_count_sql} AS n_tenants
        FROM {prefix}{table} r WHERE objname IS NOT NULL GROUP BY name HAVING n_rows > 1"""
    for prefix in ("src_", "tgt_")
    for table, tenant_count_sql in (
        ("users", f"count(DISTINCT {normalize_sql('dbswitch')})"),
        ("groups", "NULL::BIGINT"),
    )
)


def _staged_name_check_sql(
    rule: str, table: str, column: str, predicate: str, min_rows: int
) -> str:
    return f"""SELECT planid, '{rule}' AS rule, {normalize_sql(column)} AS name, count(*) AS n_rows FROM stg_{table} r
               WHERE planid IS NOT NULL AND {predicate} GROUP BY planid, name HAVING n_rows >= {min_rows}"""


def _orphan_check_sql(
    rule: str, table: str, column: str, ref_table: str, ref_column: str
) -> str:
    subquery = f"FROM stg_{ref_table} o WHERE o.planid = r.planid AND {same(f'o.{ref_column}', f'r.{column}')}"
    return _staged_name_check_sql(rule, table, column, f"NOT EXISTS ({subquery})", 1)


STAGING_VALIDATION = union(
    [
        _orphan_check_sql(
            "membership_without_user", "memberships", "username", "users", "objname"
        ),
        _orphan_check_sql(
            "membership_without_group", "memberships", "groupname", "groups", "objname"
        ),
        _orphan_check_sql(
            "group_without_member", "groups", "objname", "memberships", "groupname"
        ),
        _staged_name_check_sql(
            "user_name_repeated", "users", "objname", "objname IS NOT NULL", 2
        ),
        _staged_name_check_sql(
            "group_name_repeated", "groups", "objname", "objname IS NOT NULL", 2
        ),
    ]
)


def _staged_row_count_sql(table: str, predicate: str = "true") -> str:
    return f"(SELECT count(*) FROM stg_{table} s WHERE s.planid = p.planid AND {predicate})"


RESTORE_PRECHECK = with_ctes(
    """
    SELECT *, CASE
        WHEN n_keys = 0 THEN 'no_scope'
        WHEN staged_users + staged_memberships + staged_groups = 0 THEN 'no_backup'
        WHEN 0 IN (staged_users, staged_memberships, staged_groups) THEN 'partial'
        WHEN unstaged_keys + stray_users > 0 THEN 'outdated'
        ELSE 'ready' END AS verdict
    FROM counted""",
    f"""counted AS (
        SELECT planid, (SELECT count(*) FROM plan_keys k WHERE k.planid = p.planid) AS n_keys,
               {_staged_row_count_sql("users")} AS staged_users, {_staged_row_count_sql("memberships")} AS staged_memberships,
               {_staged_row_count_sql("groups")} AS staged_groups,
               (SELECT count(*) FROM plan_keys k WHERE k.planid = p.planid
                AND EXISTS (FROM tgt_users t WHERE {normalize_sql("t.dbswitch")} = k.key)
                AND NOT EXISTS (FROM stg_users s WHERE s.planid = k.planid AND {normalize_sql("s.dbswitch")} = k.key))
                   AS unstaged_keys,
               {_staged_row_count_sql("users", "NOT " + plan_covers("s.planid", "s.dbswitch"))} AS stray_users
        FROM (FROM plans UNION SELECT planid FROM stg_users UNION SELECT planid FROM stg_memberships
              UNION SELECT planid FROM stg_groups) p
        WHERE planid IS NOT NULL)""",
)

_DEPENDENTS = "dependents AS ({})".format(
    union(
        f"SELECT 'tgt_{table}' AS table_name, {normalize_sql(NAME_COLUMN[table])} AS name FROM tgt_{table}"
        for table in DEPENDENT_TABLES
    )
)

PURGE_COLLATERAL = with_ctes(
    "SELECT planid, table_name, name, count(*) AS n_rows FROM shared JOIN dependents USING (name) GROUP BY ALL",
    _DEPENDENTS,
    f"""shared AS (
        SELECT planid, name
        FROM (SELECT planid, {normalize_sql("objname")} AS name, {plan_covers("p.planid", "u.dbswitch")} AS covered
              FROM plans p, tgt_users u)
        GROUP BY ALL HAVING count(DISTINCT covered) = 2)""",
)

PURGE_SPLIT_FLOWS = with_ctes(
    "FROM flows JOIN records USING (flow_id) WHERE if(flow_kept, records_deleted, records_kept) > 0",
    f"""flows AS (
        SELECT flow_id, bool_or(NOT {plan_covers_name("1", "f.starter", "tgt_users")}) AS flow_kept
        FROM tgt_task_flows f GROUP BY flow_id)""",
    f"""records AS (
        SELECT flow_id, count(*) FILTER (deleted) AS records_deleted, count(*) FILTER (NOT deleted) AS records_kept
        FROM (SELECT flow_id, {plan_covers_name("1", "r.operator", "tgt_users")} AS deleted FROM tgt_task_records r)
        GROUP BY flow_id)""",
)

_IS_DELETED = {
    **{
        table: plan_covers_name("p.planid", f"r.{NAME_COLUMN[table]}", "tgt_users")
        for table in DEPENDENT_TABLES
    },
    "users": plan_covers("p.planid", "r.dbswitch"),
    "groups": "false",
}
_INSERTED_ROW_COUNTS = {
    "users": _staged_row_count_sql("users"),
    "memberships": _staged_row_count_sql("memberships"),
    "groups": _staged_row_count_sql("groups", group_is_missing("s.objname")),
}
RESTORE_DRY_RUN = with_ctes(
    union(f"""SELECT *, rows_before - rows_deleted + rows_inserted AS rows_after FROM (
                SELECT planid, 'tgt_{table}' AS table_name, (SELECT count(*) FROM tgt_{table}) AS rows_before,
                       (SELECT count(*) FROM tgt_{table} r WHERE {_IS_DELETED[table]}) AS rows_deleted,
                       {_INSERTED_ROW_COUNTS.get(table, "0::BIGINT")} AS rows_inserted
                FROM plans p)""" for table in LIVE_TABLES)
)

_STAGED_IN_TENANT = (
    f"FROM stg_users s WHERE s.planid = p.planid AND {same('s.dbswitch', 'u.dbswitch')}"
)
RESTORE_LOST_USERS = with_ctes(f"""
    SELECT planid, objid, objname, dbswitch, lastontime, CASE
        WHEN {_staged_row_count_sql("users")} = 0 THEN 'no_backup'
        WHEN NOT EXISTS ({_STAGED_IN_TENANT}) THEN 'tenant_not_staged'
        ELSE 'user_not_staged' END AS reason
    FROM plans p, tgt_users u
    WHERE {plan_covers("p.planid", "u.dbswitch")}
      AND NOT EXISTS ({_STAGED_IN_TENANT} AND {same("s.objname", "u.objname")})""")

_STAGED_USER_NAMES = f"""staged AS (
    SELECT planid, {normalize_sql("objname")} AS name, count(*) AS n_staged
    FROM stg_users WHERE planid IS NOT NULL GROUP BY ALL)"""

RESTORE_NAME_COLLISIONS = with_ctes(
    f"""
    SELECT planid, name, n_staged, count(*) AS n_resident, count(DISTINCT {normalize_sql("dbswitch")}) AS n_resident_tenants
    FROM staged s JOIN tgt_users u ON {normalize_sql("u.objname")} = s.name
    WHERE NOT {plan_covers("s.planid", "u.dbswitch")} GROUP BY ALL""",
    _STAGED_USER_NAMES,
)

RESTORE_INHERITED_ROWS = with_ctes(
    f"""
    SELECT planid, table_name, name, count(*) AS n_rows,
           EXISTS (FROM tgt_users WHERE {normalize_sql("objname")} = name) AS had_owner
    FROM staged s JOIN dependents USING (name)
    WHERE NOT {plan_covers_name("s.planid", "s.name", "tgt_users")} GROUP BY planid, table_name, name""",
    _STAGED_USER_NAMES,
    _DEPENDENTS,
)

RESTORE_GROUP_CONFLICTS = union(
    f"""SELECT DISTINCT planid, {normalize_sql("s.objname")} AS group_name, '{attribute}' AS attribute,
               s.{attribute}::VARCHAR AS staged_value, t.{attribute}::VARCHAR AS target_value
        FROM stg_groups s JOIN tgt_groups t ON {same("s.objname", "t.objname")}
        WHERE planid IS NOT NULL AND s.{attribute} IS DISTINCT FROM t.{attribute}"""
    for attribute in GROUP_ATTRIBUTES
)

RESTORE_STALE_OVERWRITES = with_ctes(
    """
    SELECT *, coalesce(target_password_time, '-infinity') > coalesce(staged_password_time, '-infinity')
              AS password_reverts
    FROM accounts WHERE password_reverts OR target_login > coalesce(staged_login, '-infinity')""",
    f"""accounts AS (
        SELECT planid, {normalize_sql("s.dbswitch")} AS tenant_key, {normalize_sql("s.objname")} AS name,
               max(s.lastontime) AS staged_login, max(t.lastontime) AS target_login,
               max(s.lastpwdtime) AS staged_password_time, max(t.lastpwdtime) AS target_password_time
        FROM (SELECT DISTINCT * FROM stg_users) s
        JOIN tgt_users t ON {same("s.dbswitch", "t.dbswitch")} AND {same("s.objname", "t.objname")}
        WHERE {plan_covers("s.planid", "t.dbswitch")} GROUP BY ALL)""",
)

_ACCESS = union(
    f"""SELECT {normalize_sql("username")} AS user_name, {normalize_sql("groupname")} AS group_name, '{change}' AS change
        FROM {prefix}memberships WHERE username IS NOT NULL AND groupname IS NOT NULL"""
    for prefix, change in (("tgt_", "lost"), ("next_", "gained"))
)
RESTORE_ACCESS_CHANGES = with_ctes(
    f"""
    SELECT user_name, group_name, min(change) AS change FROM ({_ACCESS}) a
    GROUP BY ALL HAVING count(DISTINCT a.change) = 1""",
    build_restore_ctes("next_", 1),
)

_NAMES_AFTER_EACH_RESTORE = union(
    f"SELECT 'tgt_{table}' AS table_name, {normalize_sql(column)} AS name, '{state}' AS state FROM {state}_{table}"
    for table, column in NAME_COLUMN.items()
    for state in ("first", "second")
)
RESTORE_REPEAT_EFFECT = with_ctes(
    f"""
    SELECT table_name, name, count(*) FILTER (state = 'first') AS rows_after_first,
           count(*) FILTER (state = 'second') AS rows_after_second
    FROM ({_NAMES_AFTER_EACH_RESTORE}) GROUP BY ALL HAVING rows_after_first <> rows_after_second""",
    build_restore_ctes("first_", 1),
    build_restore_ctes("second_", 1, target="first_"),
)

RESTORE_PARENT_LINKS = with_ctes(
    union(
        f"""SELECT 'stg_{table}' AS table_name, planid, objname, parentid, CASE
                WHEN parentid = 0 OR parentid IS NULL THEN 'top'
                WHEN NOT EXISTS (FROM tgt_{table} t WHERE t.objid = s.parentid AND {is_retained}) THEN 'missing'
                WHEN EXISTS (FROM tgt_{table} t JOIN src_{table} o USING (objid)
                             WHERE t.objid = s.parentid AND {is_retained} AND {same("t.objname", "o.objname")}) THEN 'same'
                ELSE 'other' END AS outcome
            FROM stg_{table} s WHERE planid IS NOT NULL"""
        for table, is_retained in (
            ("users", "NOT " + plan_covers("s.planid", "t.dbswitch")),
            ("groups", "true"),
        )
    )
)

# The recursive CTEs with USING KEY below keep one row per node, from the first (and thus shortest) path to reach it.
PARENT_TREE_CHECK = with_ctes(
    """
    SELECT table_name, objid,
           CASE WHEN depth IS NOT NULL THEN 'rooted' WHEN is_broken THEN 'broken' ELSE 'loop' END AS state,
           depth, top_id
    FROM (SELECT DISTINCT table_name, objid FROM nodes)
    LEFT JOIN rooted USING (table_name, objid) LEFT JOIN broken USING (table_name, objid)""",
    """nodes AS (
        FROM (SELECT 'src_users' AS table_name, objid, parentid FROM src_users
              UNION ALL SELECT 'src_groups', objid, parentid FROM src_groups) WHERE objid <> 0)""",
    """rooted(table_name, objid, depth, top_id) USING KEY (table_name, objid) AS (
        SELECT DISTINCT table_name, objid, 0, objid FROM nodes WHERE parentid = 0 OR parentid IS NULL
        UNION ALL
        SELECT n.table_name, n.objid, min(r.depth) + 1, min(r.top_id)
        FROM nodes n JOIN rooted r ON r.table_name = n.table_name AND r.objid = n.parentid
        ANTI JOIN recurring.rooted known ON known.table_name = n.table_name AND known.objid = n.objid
        GROUP BY n.table_name, n.objid)""",
    """broken(table_name, objid, is_broken) AS (
        SELECT table_name, objid, true FROM nodes n
        WHERE NOT EXISTS (FROM nodes p WHERE p.table_name = n.table_name AND p.objid = n.parentid)
        UNION
        SELECT n.table_name, n.objid, true
        FROM nodes n JOIN broken b ON b.table_name = n.table_name AND b.objid = n.parentid)""",
)

BACKUP_GROUP_ANCESTORS = with_ctes(
    "SELECT objid, parentid, objname, distance FROM numbered JOIN reached USING (row_no)",
    "numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM src_groups WHERE objid <> 0)",
    f"""reached(row_no, leads_to, distance) USING KEY (row_no) AS (
        SELECT row_no, parentid, 0 FROM numbered g WHERE {plan_needs_group("1", "g.objname")}
        UNION ALL
        SELECT DISTINCT g.row_no, g.parentid, r.distance + 1 FROM reached r JOIN numbered g ON g.objid = r.leads_to
        ANTI JOIN recurring.reached known ON known.row_no = g.row_no)""",
)

PURGE_STRANDED_USERS = with_ctes(
    "SELECT objid, parentid, objname, dbswitch, distance FROM numbered JOIN reached USING (row_no) WHERE distance > 0",
    "numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM tgt_users)",
    f"""reached(row_no, id, distance) USING KEY (row_no) AS (
        SELECT row_no, objid, 0 FROM numbered u WHERE {plan_covers("1", "u.dbswitch")}
        UNION ALL
        SELECT DISTINCT u.row_no, u.objid, r.distance + 1 FROM reached r JOIN numbered u ON nullif(u.parentid, 0) = r.id
        ANTI JOIN recurring.reached known ON known.row_no = u.row_no)""",
)


def _reconciliation_sql(table: str, column: str, predicate: str) -> str:
    source_sql = f"SELECT * EXCLUDE (planid) FROM fresh_{table} WHERE planid = 1"
    target_sql = f"SELECT * EXCLUDE (objid) FROM next_{table} r WHERE {predicate}"
    queries = {
        "source_rows": source_sql,
        "target_rows": target_sql,
        "missing_rows": f"{source_sql} EXCEPT ALL {target_sql}",
        "extra_rows": f"{target_sql} EXCEPT ALL {source_sql}",
    }
    union_sql = union(
        f"SELECT {normalize_sql(column)} AS name, '{label}' AS side FROM ({query})"
        for label, query in queries.items()
    )
    counts_sql = ", ".join(
        f"count(*) FILTER (side = '{label}') AS {label}" for label in queries
    )
    return (
        f"SELECT '{table}' AS kind, name, {counts_sql} FROM ({union_sql}) GROUP BY name"
    )


MIGRATION_RECONCILE = with_ctes(
    union(
        [
            _reconciliation_sql("users", "dbswitch", plan_covers("1", "r.dbswitch")),
            _reconciliation_sql(
                "memberships",
                "username",
                plan_covers_name("1", "r.username", "next_users"),
            ),
        ]
    ),
    FRESH_BACKUP_CTES,
    build_restore_ctes("next_", 1),
)
