"""Diff and patch keyless tables as multisets (bags), where only the number of copies of each row matters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tenantferry.operators.joins import lookup_join
from tenantferry.operators.sizes import get_shuffle_partitions

_COPIES_PER_CHUNK = 10_000


def count_row_occurrences(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count each distinct row of either table as ``old_copies`` and ``new_copies``, using exact, null-safe equality."""
    combined_df = old_df.withColumn("_is_new", lit(False)).unionByName(
        new_df.withColumn("_is_new", lit(True))
    )
    return combined_df.groupBy(*old_df.columns).agg(
        count_if(~col("_is_new")).alias("old_copies"),
        count_if("_is_new").alias("new_copies"),
    )


def compute_change_set(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ, with ``new_copies`` and ``delta`` (new minus old)."""
    counts_df = count_row_occurrences(old_df, new_df).withColumn(
        "delta", col("new_copies") - col("old_copies")
    )
    return counts_df.filter("delta <> 0").drop("old_copies")


def repeat_rows(df: DataFrame, n_copies: Column) -> DataFrame:
    """Repeat each row ``n_copies`` times. Only rows with very high counts are shuffled, in chunks, to avoid skew."""
    chunk_size = lit(_COPIES_PER_CHUNK)
    counts_df = df.withColumn("_times", n_copies)
    chunks_df = (
        counts_df.filter(col("_times") > chunk_size)
        .withColumn("_done", explode(sequence(lit(0), col("_times") - 1, chunk_size)))
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "_done")
        .select(*df.columns, least(col("_times") - col("_done"), chunk_size))
    )
    combined_df = counts_df.filter(col("_times").between(1, chunk_size)).union(
        chunks_df
    )
    return combined_df.withColumn("_copy", explode(sequence(lit(1), "_times"))).select(
        *df.columns
    )


def get_added_rows(changes_df: DataFrame) -> DataFrame:
    """Return the rows that a change set inserts, one per added copy."""
    return repeat_rows(changes_df, col("delta")).drop("new_copies", "delta")


def apply_changes(old_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply a change set to ``old_df``.

    When a row's count decreases, all its copies are deleted and the remaining number reinserted. This avoids
    numbering every copy of a row in a single task.
    """
    decreased_df = changes_df.filter("delta < 0").select(
        struct(*old_df.columns).alias("row")
    )
    retained_df = lookup_join(
        old_df, decreased_df, "left_anti", row=struct(*old_df.columns)
    )
    n_inserts = when(col("delta") < 0, col("new_copies")).otherwise(col("delta"))
    return retained_df.unionByName(
        repeat_rows(changes_df, n_inserts).select(*old_df.columns)
    )
