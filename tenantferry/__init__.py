"""Migrate tenant accounts between stores, plan by plan, with Apache Spark."""

from tenantferry.functions.matching import EXACT, FOLDED, Matching, server_collation
from tenantferry.plans.backup import backup_all_plans, backup_plan
from tenantferry.plans.migrate import migrate
from tenantferry.plans.restore import (
    MissingBackupError,
    restore_all_plans,
    restore_plan,
)
from tenantferry.plans.scope import Registry
from tenantferry.session import build_session

__all__ = [
    "EXACT",
    "FOLDED",
    "Matching",
    "MissingBackupError",
    "Registry",
    "backup_all_plans",
    "backup_plan",
    "build_session",
    "migrate",
    "server_collation",
]
