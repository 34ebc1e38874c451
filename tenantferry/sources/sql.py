"""Reference SQL for the source and sink queries."""

from tenantferry.sql_terms import build_backup_ctes, plan_covers, with_ctes

SCAN_TABLE = "SELECT * FROM src_users"
SCAN_REMOTE = "SELECT * FROM stg_users WHERE planid = 1"
APPEND_REMOTE = with_ctes(
    "FROM staged_memberships", build_backup_ctes("staged_", "planid = 1")
)
MATERIALIZE_KEYS = with_ctes(
    f"SELECT objname FROM tgt_users u WHERE {plan_covers('1', 'u.dbswitch')}"
)
