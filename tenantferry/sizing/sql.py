"""Reference SQL for the exact values behind the sizing reports. Estimates and models are tested against these."""

from tenantferry.schemas import NAME_COLUMN
from tenantferry.sql_terms import (
    plan_covers,
    plan_covers_name,
    normalize_sql,
    union,
    with_ctes,
)


def _users(prefix: str) -> str:
    return f"(SELECT count(*) FROM {prefix}users u WHERE {normalize_sql('u.dbswitch')} = k.key)"


def _row_count_sql(prefix: str, table: str) -> str:
    return f"""(
        SELECT count(*) FROM {prefix}{table} r
        JOIN (SELECT DISTINCT {normalize_sql("dbswitch")} AS key, {normalize_sql("objname")} AS name FROM {prefix}users) a
          ON a.name = {normalize_sql(f"r.{NAME_COLUMN[table]}")}
        WHERE a.key = k.key)"""


TENANT_FOOTPRINT = with_ctes(f"""
    SELECT planid, key AS tenant_key,
           {_users("src_")} AS source_users, {_row_count_sql("src_", "memberships")} AS source_memberships,
           {_users("tgt_")} AS target_users, {_row_count_sql("tgt_", "memberships")} AS target_memberships,
           {_row_count_sql("tgt_", "task_records")} AS task_records, {_row_count_sql("tgt_", "task_flows")} AS task_flows
    FROM plan_keys k""")

TARGET_TENANT_SIZES = f"""
    SELECT key AS tenant_key, {_users("tgt_")} AS users, {_row_count_sql("tgt_", "memberships")} AS memberships,
           {_row_count_sql("tgt_", "task_records")} AS task_records
    FROM (SELECT DISTINCT {normalize_sql("dbswitch")} AS key FROM tgt_users WHERE dbswitch IS NOT NULL) k"""

COPIED_USERS_PER_TENANT = with_ctes(f"""
    SELECT planid, key AS tenant_key,
           (SELECT count(*) FROM src_users u WHERE objid <> 0 AND {normalize_sql("u.dbswitch")} = k.key) AS n_users
    FROM plan_keys k""")

EXACT_PLAN_SIZES = with_ctes(
    f"""
    SELECT planid,
           (SELECT count(DISTINCT {normalize_sql("objname")}) FROM src_users u WHERE {plan_covers("p.planid", "u.dbswitch")})
               AS user_names,
           (SELECT count(DISTINCT joined) FROM pairs m WHERE m.planid = p.planid) AS group_names,
           (SELECT count(*) FROM pairs m WHERE m.planid = p.planid) AS pairs
    FROM plans p""",
    f"""pairs AS (
        SELECT DISTINCT planid, {normalize_sql("username")} AS member, {normalize_sql("groupname")} AS joined
        FROM plans p, src_memberships m
        WHERE groupname IS NOT NULL AND {plan_covers_name("p.planid", "m.username", "src_users")})""",
)

EXACT_KEY_COUNTS = union(
    f"""SELECT '{table}.{column}' AS link, {normalize_sql(column)} AS name, count(*) AS n_rows,
               (SELECT count({column}) FROM {table}) AS total_rows
        FROM {table} WHERE {column} IS NOT NULL GROUP BY name"""
    for table, column in (
        ("src_users", "dbswitch"),
        ("src_memberships", "username"),
        ("src_memberships", "groupname"),
        ("tgt_task_records", "operator"),
        ("tgt_task_flows", "starter"),
    )
)

TAKEN_NAMES = with_ctes(
    f"""
    SELECT DISTINCT {normalize_sql("objname")} AS name, {normalize_sql("objname")} IN (FROM residents) AS taken
    FROM src_users u WHERE objname IS NOT NULL AND {plan_covers("1", "u.dbswitch")}""",
    f"""residents AS (
        SELECT {normalize_sql("objname")} FROM tgt_users t WHERE objname IS NOT NULL AND NOT {plan_covers("1", "t.dbswitch")})""",
)

SLOT_AVERAGE_FORECAST = with_ctes(
    """
    SELECT planid, weekday::INT AS weekday, hour_of_day::INT AS hour_of_day, count(*) FILTER (NOT earlier) AS actual,
           count(*) FILTER (earlier) * 28 / (SELECT split - first_day FROM span) AS predicted
    FROM (FROM (SELECT DISTINCT planid FROM worked WHERE earlier), range(1, 8) d(weekday), range(24) h(hour_of_day))
    LEFT JOIN worked USING (planid, weekday, hour_of_day)
    GROUP BY planid, weekday, hour_of_day""",
    "span AS (SELECT min(optime)::DATE AS first_day, max(optime)::DATE - 27 AS split FROM tgt_task_records)",
    f"""worked AS (
        SELECT planid, isodow(optime) AS weekday, hour(optime) AS hour_of_day, optime::DATE < split AS earlier
        FROM plans p, tgt_task_records r, span WHERE {plan_covers_name("p.planid", "r.operator", "tgt_users")})""",
)
