"""Pre-aggregate counts before joins. Map-side partial aggregation reduces a hot key to one row per task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tenantferry.functions.text import ColumnOrName


def count_by(df: DataFrame, *columns: ColumnOrName, into: str = "n_rows") -> DataFrame:
    """Count the rows for each distinct combination of ``columns``, including nulls."""
    keys_df = df.select(*columns)
    return keys_df.groupBy(*keys_df.columns).agg(count("*").alias(into))


def total(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Return the :func:`total` of each column, aliased to the column name."""
    return [total(column).alias(column) for column in columns]


def zero_if_null(column: str) -> Column:
    """Replace null with 0, e.g. for a count that is missing after an outer join."""
    return coalesce(column, lit(0))
