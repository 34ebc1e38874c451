"""Reference SQL for the column function queries."""

from tenantferry.functions.routing import TENANT_PATTERN
from tenantferry.sql_terms import (
    FRESH_BACKUP_CTES,
    TENANT_KEY,
    normalize_sql,
    union,
    with_ctes,
)

ROUTING_KEY = f"SELECT *, {TENANT_KEY} AS dbswitch FROM plan_tenants"

MATCH_KEY = f"""
    SELECT username, groupname, {normalize_sql("username")} AS user_key, {normalize_sql("groupname")} AS group_key
    FROM src_memberships"""

MATCH_KEY_MODES = with_ctes(
    union(
        f"""SELECT planid, 'src_{table}' AS table_name,
                   (SELECT count(*) FROM fresh_{table} f WHERE f.planid = p.planid) AS rows_ci,
                   (SELECT count(*) FROM src_{table} r JOIN {keys_cte} k ON k.key = r.{column}
                    WHERE r.objid <> 0 AND k.planid = p.planid) AS rows_exact
            FROM plans p"""
        for table, column, keys_cte in (
            ("users", "dbswitch", "exact_keys"),
            ("memberships", "username", "exact_names"),
            ("groups", "objname", "exact_groups"),
        )
    ),
    FRESH_BACKUP_CTES,
    f"""exact_keys AS (
        SELECT DISTINCT planid, {TENANT_KEY} AS key FROM plan_tenants WHERE sourceedb LIKE '{TENANT_PATTERN}')""",
    "exact_names AS (SELECT DISTINCT planid, objname AS key FROM src_users JOIN exact_keys k ON k.key = dbswitch)",
    """exact_groups AS (
        SELECT DISTINCT planid, groupname AS key FROM src_memberships JOIN exact_names k ON k.key = username)""",
)
