"""Detect and salt hot join keys.

AQE measures skew in compressed bytes. Identical or near-identical rows compress so well that a large number of them
can go undetected and end up in a single task. This module detects hot keys by row count instead.
"""

from collections.abc import Iterator, Sequence
from contextlib import suppress
from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tenantferry.operators.sizes import (
    UNKNOWN_SIZE,
    input_bytes,
    is_file_scan,
    get_shuffle_partitions,
)

SALT = "_salt"

# Approximate sample size for counting keys, on the order of a hundred thousand rows.
_SAMPLE_BYTES = 16 << 20
# Approximate scan size when sampling a larger table, on the order of a thousand files.
_SCANNED_BYTES = 256 << 30
# Maximum number of salted keys, enough for every key with at least 0.1% of the rows. Milder skew is left to Spark.
_MAX_HOT_KEYS = 1000
# Salt bucket size as a fraction of an average shuffle partition. Only keys needing more than two buckets are salted.
_PIECE = 0.25


def deterministic_row_salt(rows: DataFrame) -> Column:
    """Return a salt that can differ between duplicate rows and is stable across task retries.

    File scans use the row position. After a shuffle, only the partition id is stable.
    """
    return monotonically_increasing_id() if is_file_scan(rows) else spark_partition_id()


def _iter_samples(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield samples for counting keys, cheapest first: from a subset of files if applicable, then from all rows."""
    size_bytes = input_bytes(rows)
    file_modulus = size_bytes // _SCANNED_BYTES
    if file_modulus > 1 and is_file_scan(rows):
        # File metadata is not available after a union.
        with suppress(AnalysisException):
            file_subset_df = rows.filter(
                xxhash64(rows.metadataColumn("_metadata").file_path) % file_modulus == 0
            )
            yield file_subset_df.sample(
                min(1.0, _SAMPLE_BYTES / _SCANNED_BYTES), seed=0
            )
    yield (
        rows.sample(_SAMPLE_BYTES / size_bytes, seed=0)
        if _SAMPLE_BYTES < size_bytes < UNKNOWN_SIZE
        else rows
    )


def estimate_salt_buckets(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map each hot key's hash to its number of salt buckets, most frequent key first.

    Reads only the key columns and shuffles only sketches. Sampling affects partitioning, never the join result.
    """
    for sample_df in _iter_samples(rows):
        keys_df = sample_df.select(key_hash.alias("key"))
        top_keys, n_rows = keys_df.selectExpr(
            f"approx_top_k(key, {_MAX_HOT_KEYS}, {10 * _MAX_HOT_KEYS})", "count(*)"
        ).first()
        if n_rows:
            rows_per_bucket = max(
                _PIECE * n_rows / get_shuffle_partitions(rows.sparkSession), 1
            )
            return {
                key: ceil(count / rows_per_bucket)
                for key, count in top_keys
                if count > 2 * rows_per_bucket
            }
    return {}


def salt_hot_keys(
    rows: DataFrame,
    keys: Sequence[Column],
    lookup_df: DataFrame,
    lookup_keys: Sequence[str],
) -> tuple[Column, DataFrame] | None:
    """Return a salt column for ``rows`` and ``lookup_df`` replicated per salt value, or None if no key is salted."""
    common_types = [
        field.dataType
        for field in rows.select(*keys).union(lookup_df.select(*lookup_keys)).schema
    ]
    if any("collate" in data_type.simpleString() for data_type in common_types):
        # Strings that are equal under a collation may have different hashes.
        return None

    def hash_key(columns: Sequence[Column]) -> Column:
        return xxhash64(
            *(
                column.cast(data_type)
                for column, data_type in zip(columns, common_types)
            )
        )

    hot_keys = estimate_salt_buckets(rows, hash_key(keys))
    if not hot_keys:
        return None
    buckets_by_hash = expr(
        f"map({', '.join(f'{key}L, {n_buckets}' for key, n_buckets in hot_keys.items())})"
    )

    def get_bucket_count(columns: Sequence[Column]) -> Column:
        # Map lookups are linear scans, so only run them for hot keys.
        key_hash = hash_key(columns)
        return when(key_hash.isin([*hot_keys]), buckets_by_hash[key_hash]).otherwise(1)

    salt_values = explode(
        sequence(lit(0), get_bucket_count([col(name) for name in lookup_keys]) - 1)
    )
    return (deterministic_row_salt(rows) % get_bucket_count(keys)).cast(
        "int"
    ), lookup_df.withColumn(SALT, salt_values)
