"""Reference SQL for the final results of the streaming queries, independent of how the input is batched."""

from tenantferry.plans.sql import staged_names
from tenantferry.sql_terms import FRESH_BACKUP_CTES, plan_covers_name, with_ctes

STREAM_BACKUP_USERS = with_ctes("FROM fresh_users", FRESH_BACKUP_CTES)
STREAM_BACKUP_MEMBERSHIPS = with_ctes("FROM fresh_memberships", FRESH_BACKUP_CTES)

STREAM_REGISTRY_BACKUP = with_ctes(
    f"SELECT *, count(*) AS n_rows FROM ({staged_names('fresh_')}) GROUP BY ALL",
    FRESH_BACKUP_CTES,
)

STREAM_PURGE_TASK_RECORDS = with_ctes(f"""
    SELECT if({plan_covers_name("1", "r.operator", "tgt_users")}, 'purged', 'kept') AS destination, *
    FROM tgt_task_records r""")

STREAM_PLAN_ACTIVITY = with_ctes(f"""
    SELECT planid, date_trunc('hour', optime) AS hour_start, count(*) AS n_records,
           count(DISTINCT lower(rtrim(operator, ' '))) AS n_operators, max(optime) AS last_optime
    FROM plans p, tgt_task_records r
    WHERE optime IS NOT NULL AND {plan_covers_name("p.planid", "r.operator", "tgt_users")}
    GROUP BY ALL""")
