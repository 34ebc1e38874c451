"""Reconcile a restored target with the live source before cutover."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from tenantferry.operators.bags import count_row_occurrences
from tenantferry.operators.rows import project_columns, union_with_label
from tenantferry.plans.backup import extract, reached_rows
from tenantferry.plans.scope import PlanKeys
from tenantferry.sources.tables import Tables

# Users are reported per tenant, and memberships per user.
_GROUP_BY_COLUMNS = {"users": "dbswitch", "memberships": "username"}


def migration_reconcile(scope: PlanKeys, source: Tables, target: Tables) -> DataFrame:
    """Compare one plan's target rows with the rows a backup would copy now, per ``kind`` and ``name``.

    Rows are matched one-to-one on all columns except the id. ``missing_rows`` counts unmatched source rows, and
    ``extra_rows`` counts unmatched target rows.
    """
    expected = extract(scope, source)
    actual = reached_rows(scope, target)
    n_matched = least("old_copies", "new_copies")

    def reconcile_table(table: str) -> DataFrame:
        return (
            count_row_occurrences(
                project_columns(expected[table]), project_columns(actual[table])
            )
            .withColumn("name", scope.match.key(_GROUP_BY_COLUMNS[table]))
            .groupBy("name")
            .agg(
                F.sum("old_copies").alias("source_rows"),
                F.sum("new_copies").alias("target_rows"),
                F.sum(col("old_copies") - n_matched).alias("missing_rows"),
                F.sum(col("new_copies") - n_matched).alias("extra_rows"),
            )
        )

    return union_with_label(
        {table: reconcile_table(table) for table in _GROUP_BY_COLUMNS}, label="kind"
    )
