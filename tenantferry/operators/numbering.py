"""Assign gapless row numbers without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tenantferry.functions.text import ColumnOrName
from tenantferry.operators.sizes import choose_partition_count
from tenantferry.operators.skew import deterministic_row_salt
from tenantferry.sources.scratch import freeze

_MAX_ID = 2**63 - 1


def add_row_numbers(
    df: DataFrame, column: str, order_by: Sequence[ColumnOrName] = (), after: int = 0
) -> DataFrame:
    """Prepend ``column`` with row numbers starting at ``after + 1``, sorted by ``order_by`` (default: all columns).

    Rows are range-partitioned with a tiebreaker, so even a very large group of equal rows spans many partitions.
    """
    order_by = order_by or df.columns
    # Set the partition count explicitly, or AQE would coalesce partitions of equal rows because they compress so well.
    n_partitions = choose_partition_count(df)
    partitioned_df = df.withColumn(
        "_tie", deterministic_row_salt(df)
    ).repartitionByRange(n_partitions, *order_by, "_tie")
    return add_row_numbers_unsorted(
        partitioned_df.sortWithinPartitions(*order_by).select(*df.columns),
        column,
        after,
    )


def add_row_numbers_unsorted(df: DataFrame, column: str, after: int = 0) -> DataFrame:
    """Prepend ``column`` with row numbers starting at ``after + 1``, in partition order, without shuffling the rows.

    Rows are numbered within each partition, then offset by the row counts of the preceding partitions. They are
    materialized first, so losing an executor cannot change the numbering.
    """
    indexed_df = freeze(
        df.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _place",
        )
    )
    # Collects only one row per partition.
    partition_stats = sorted(
        indexed_df.groupBy("_range").agg(F.min("_place"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    last_number = after
    for partition_id, min_monotonic_id, n_rows in partition_stats:
        offsets[partition_id] = last_number + 1 - min_monotonic_id
        last_number += n_rows
    if last_number > _MAX_ID:
        raise OverflowError(
            f"{last_number - after} new values of {column} do not fit above {after}"
        )
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
    return indexed_df.select((col("_place") + offset).alias(column), *df.columns)


def get_max_id(df: DataFrame, id_column: str = "objid") -> int:
    """Return the largest ID in use, or 0 if there are no positive IDs."""
    return max(df.agg(F.max(id_column)).first()[0] or 0, 0)


def assign_ids(
    df: DataFrame, target_df: DataFrame, id_column: str = "objid"
) -> DataFrame:
    """Assign sequential IDs to ``df`` after the largest ID in ``target_df``. IDs do not depend on partitioning."""
    return add_row_numbers(df, id_column, after=get_max_id(target_df, id_column))
