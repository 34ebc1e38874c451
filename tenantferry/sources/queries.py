"""Queries that exercise each source and sink with the tables in a data directory.

The two database queries run against an embedded database, which requires a local-mode session.
"""

from pyspark.sql import DataFrame, SparkSession

from tenantferry.dataset import Dataset
from tenantferry.operators.rows import delete_where, in_plan
from tenantferry.plans.backup import extract
from tenantferry.plans.purge import purge_plan
from tenantferry.plans.scope import covered_users
from tenantferry.schemas import STAGED
from tenantferry.sources import scratch


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source users table with its declared schema."""
    return Dataset(spark, data_dir).source["users"]
