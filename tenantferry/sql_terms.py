"""SQL fragments shared by the ``sql`` modules, which define each query's expected result in DuckDB SQL.

The statements read a data directory's tables through views of the same names. They favor readability over speed, and
the tests use them as the reference for the Spark jobs.
"""

from tenantferry.functions.routing import KEY_PREFIX, TENANT_PATTERN
from tenantferry.schemas import ACCOUNT_TABLES, HISTORY_TABLES, NAME_COLUMN, STAGED


def normalize_sql(value: str) -> str:
    return f"lower(rtrim({value}, ' '))"


def same(left: str, right: str) -> str:
    return f"{normalize_sql(left)} = {normalize_sql(right)}"


def plan_covers(plan_id: str, dbswitch: str) -> str:
    return f"EXISTS (FROM plan_keys pk WHERE pk.planid = {plan_id} AND pk.key = {normalize_sql(dbswitch)})"


def _covered_names_sql(users_table: str) -> str:
    return f"""(SELECT DISTINCT planid, {normalize_sql("objname")} AS covered_name
                FROM {users_table} JOIN plan_keys ON key = {normalize_sql("dbswitch")})"""


def plan_covers_name(plan_id: str, name: str, users_table: str) -> str:
    """Build a predicate that checks whether the plan covers a row of ``users_table`` with this name."""
    return f"EXISTS (FROM {_covered_names_sql(users_table)} cn WHERE cn.planid = {plan_id} AND cn.covered_name = {normalize_sql(name)})"


def plan_needs_group(plan_id: str, name: str) -> str:
    """Build a predicate that checks whether any of the plan's source users belongs to a group with this name."""
    return f"""EXISTS (FROM src_memberships nm
                       JOIN {_covered_names_sql("src_users")} cn ON cn.covered_name = {normalize_sql("nm.username")}
                       WHERE cn.planid = {plan_id} AND {same("nm.groupname", name)})"""


def union(queries) -> str:
    return "\nUNION ALL BY NAME\n".join(f"({query})" for query in queries)


def with_ctes(query: str, *ctes: str) -> str:
    """Prefix ``query`` with a WITH clause that defines ``plans``, ``plan_keys`` and the given CTEs."""
    return "WITH RECURSIVE " + ",\n".join([_PLAN_CTES, *ctes]) + "\n" + query


MATCHES_TENANT_PATTERN = f"sourceedb ILIKE '{TENANT_PATTERN}'"
TENANT_KEY = f"'''{KEY_PREFIX}.'',''' || sourceedb || '.'''"

_PLAN_CTES = f"""
plans AS (SELECT DISTINCT planid FROM plan_tenants WHERE planid IS NOT NULL),
plan_keys AS (SELECT DISTINCT planid, {normalize_sql(TENANT_KEY)} AS key FROM plan_tenants WHERE planid IS NOT NULL AND {MATCHES_TENANT_PATTERN})
"""

# Defines ``fresh_users``, ``fresh_memberships`` and ``fresh_groups``: the rows that each plan's backup copies.
FRESH_BACKUP_CTES = ",\n".join(
    f"fresh_{table} AS (SELECT p.planid, r.* EXCLUDE (objid) FROM plans p, src_{table} r WHERE r.objid <> 0 AND {predicate})"
    for table, predicate in {
        "users": plan_covers("p.planid", "r.dbswitch"),
        "memberships": plan_covers_name("p.planid", "r.username", "src_users"),
        "groups": plan_needs_group("p.planid", "r.objname"),
    }.items()
)


def build_backup_ctes(prefix: str, plan_filter: str) -> str:
    """Build CTEs (``<prefix>users`` etc.) for the staging tables after backing up plans that match ``plan_filter``."""
    ctes = (
        f"{prefix}{table} AS (FROM stg_{table} WHERE ({plan_filter}) IS NOT TRUE UNION ALL FROM fresh_{table} WHERE {plan_filter})"
        for table in ACCOUNT_TABLES
    )
    return ",\n".join([FRESH_BACKUP_CTES, *ctes])


def group_is_missing(name: str, groups_table: str = "tgt_groups") -> str:
    return f"NOT EXISTS (FROM {groups_table} mg WHERE ({same('mg.objname', name)}) IS NOT FALSE)"


def new_id(table: str, target: str = "tgt_") -> str:
    """Build the ID expression for an inserted row: the highest ID in use plus its row number ordered by all columns."""
    order_by = ", ".join(f"{column} NULLS FIRST" for column in STAGED[table].names)
    return f"(SELECT greatest(max(objid), 0) FROM {target}{table}) + row_number() OVER (ORDER BY {order_by})"


def build_restore_ctes(
    prefix: str, plan_id: int, staged: str = "stg_", target: str = "tgt_"
) -> str:
    """Build CTEs for the restored target (``<prefix>users`` etc.) and its inserts (``<prefix>new_users`` etc.)."""
    delete_filters = {
        table: plan_covers_name(str(plan_id), f"r.{column}", f"{target}users")
        for table, column in NAME_COLUMN.items()
    }
    delete_filters |= {
        "users": plan_covers(str(plan_id), "r.dbswitch"),
        "groups": "false",
    }
    ctes = [
        f"{prefix}{table} AS (FROM {target}{table} r WHERE NOT {delete_filters[table]})"
        for table in HISTORY_TABLES
    ]
    for table in ACCOUNT_TABLES:
        insert_filter = (
            group_is_missing("s.objname", f"{target}groups")
            if table == "groups"
            else "true"
        )
        ctes += [
            f"""{prefix}new_{table} AS (SELECT {new_id(table, target)} AS objid, * EXCLUDE (planid)
                                      FROM {staged}{table} s WHERE planid = {plan_id} AND {insert_filter})""",
            f"{prefix}{table} AS (FROM {target}{table} r WHERE NOT {delete_filters[table]} UNION ALL FROM {prefix}new_{table})",
        ]
    return ",\n".join(ctes)
