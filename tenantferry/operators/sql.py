"""Reference SQL that defines the expected results of the operator queries."""

from tenantferry.sql_terms import (
    MATCHES_TENANT_PATTERN,
    normalize_sql,
    new_id,
    same,
    union,
)

PROJECT_COLUMNS = "SELECT * EXCLUDE (objid) FROM src_groups"
STAMP_PLAN = "SELECT 1 AS planid, * EXCLUDE (objid) FROM src_memberships"
FILTER_PLAN = "SELECT * FROM stg_memberships WHERE planid = 1"
FILTER_SENTINEL = "SELECT * FROM src_memberships WHERE coalesce(objid, 0) <> 0"
FILTER_LIKE = f"SELECT * FROM plan_tenants WHERE {MATCHES_TENANT_PATTERN}"
FILTER_AND = f"SELECT * FROM plan_tenants WHERE planid = 1 AND {MATCHES_TENANT_PATTERN}"
DELETE_WHERE = "SELECT * FROM stg_memberships WHERE planid IS DISTINCT FROM 1"

APPEND_ROWS = """
    SELECT * FROM tgt_memberships
    UNION ALL SELECT NULL, username, groupname, mainduty FROM stg_memberships WHERE planid = 1"""

SEMI_JOIN = f"SELECT * FROM tgt_task_records r WHERE EXISTS (FROM tgt_users u WHERE {same('u.objname', 'r.operator')})"

NOT_IN_JOIN = union(
    f"""SELECT '{key_set}' AS key_set, planid, objname FROM stg_groups s
        WHERE {normalize_sql("s.objname")} NOT IN (SELECT {normalize_sql(f"k.{column}")} FROM {table} k WHERE {predicate})"""
    for key_set, table, column, predicate in (
        ("groups", "tgt_groups", "objname", "true"),
        ("memberships", "tgt_memberships", "groupname", "true"),
        (
            "named_memberships",
            "tgt_memberships",
            "groupname",
            "k.groupname IS NOT NULL",
        ),
        ("empty", "tgt_groups", "objname", "false"),
    )
)

ASSIGN_IDS = f"SELECT {new_id('memberships')} AS objid, * FROM stg_memberships"

_REGION = """
    WITH regional_customers AS (
        SELECT c_custkey FROM customer JOIN nation ON c_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
        WHERE r_name = 'ASIA'),
    regional_orders AS (SELECT o_orderkey FROM orders JOIN regional_customers ON o_custkey = c_custkey)"""


def _sales_keys(join_type: str) -> str:
    return f"""
        SELECT 'customer' AS table_name, c_custkey AS row_key, NULL::INT AS line_no
        FROM customer {join_type} JOIN regional_customers USING (c_custkey)
        UNION ALL SELECT 'orders', o_orderkey, NULL FROM orders {join_type} JOIN regional_customers ON o_custkey = c_custkey
        UNION ALL SELECT 'lineitem', l_orderkey, l_linenumber
        FROM lineitem {join_type} JOIN regional_orders ON l_orderkey = o_orderkey"""


SEMI_JOIN_CHAIN = f"""{_REGION} {_sales_keys("SEMI")}
    UNION ALL SELECT 'part', p_partkey, NULL FROM part
    WHERE p_partkey IN (SELECT l_partkey FROM lineitem JOIN regional_orders ON l_orderkey = o_orderkey)"""

DELETE_MATCHING = f"{_REGION} {_sales_keys('ANTI')}"
