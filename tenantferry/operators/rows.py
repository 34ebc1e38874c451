"""Filters, projections and unions with multiset semantics. None of them deduplicates, duplicates or shuffles rows."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tenantferry.functions.matching import FOLDED, Matching
from tenantferry.functions.text import ColumnOrName, as_column


def is_valid_id(column: ColumnOrName = "objid") -> Column:
    """Check that the id is not 0, the sentinel for a placeholder row or tree root. A null id evaluates to null."""
    return as_column(column) != 0


def filter_sentinel(rows: DataFrame, id_column: str = "objid") -> DataFrame:
    """Return the rows whose id is neither 0 nor null."""
    return rows.filter(is_valid_id(id_column))


def in_plan(plan_id: int | None) -> Column:
    """Build a predicate for one plan's rows. A null ``plan_id`` matches nothing, not even a null ``planid``."""
    return col("planid") == lit(plan_id).cast("int")


def filter_plan(rows: DataFrame, plan_id: int | None) -> DataFrame:
    """Return the rows that belong to the given plan."""
    return rows.filter(in_plan(plan_id))


def filter_non_null_plan(rows: DataFrame) -> DataFrame:
    """Return the rows whose ``planid`` is not null."""
    return rows.filter(col("planid").isNotNull())


def filter_like(
    rows: DataFrame, column: str, pattern: str, match: Matching = FOLDED
) -> DataFrame:
    """Return the rows whose untrimmed value matches a LIKE pattern. Every ``_`` is a single-character wildcard."""
    return rows.filter(match.like(column, pattern))


def filter_and(rows: DataFrame, *predicates: Column) -> DataFrame:
    """Return the rows that satisfy every predicate. A predicate that evaluates to null excludes the row."""
    return rows.filter(reduce(and_, predicates)) if predicates else rows


def delete_where(rows: DataFrame, predicate: Column) -> DataFrame:
    """Apply SQL DELETE semantics: keep the rows for which the predicate is false or null."""
    return rows.filter(~predicate.eqNullSafe(True))


def project_columns(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Select the given columns. Defaults to the payload, i.e. everything except the row id and plan id."""
    return rows.drop("objid", "planid") if columns is None else rows.select(*columns)


def stamp_plan(rows: DataFrame, plan_id: int | None) -> DataFrame:
    """Prepend a ``planid`` column set to ``plan_id``."""
    return rows.select(lit(plan_id).cast("int").alias("planid"), "*")


def append_rows(
    target: DataFrame, rows: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Append ``rows`` to ``target`` by column name, like SQL INSERT. Missing or unlisted columns are null."""
    return target.unionByName(
        rows if columns is None else rows.select(*columns), allowMissingColumns=True
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(append_rows, dfs)


def union_with_label(
    tables: Mapping[str, DataFrame], prefix: str = "", label: str = "table_name"
) -> DataFrame:
    """Union the tables, adding a leading ``label`` column that holds ``prefix`` plus the table name."""
    return union_all(
        *(
            df.select(lit(prefix + name).alias(label), "*")
            for name, df in tables.items()
        )
    )
