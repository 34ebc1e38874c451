"""Skew-tolerant joins against key sets.

Nothing here forces a broadcast. Spark broadcasts key sets it estimates to be under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles the rest. A lookup join also prevents Spark from broadcasting a
table that is under the threshold only when compressed.
"""

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, expr
from pyspark.sql.types import StringType

from tenantferry.functions.matching import FOLDED, Matching
from tenantferry.functions.text import ColumnOrName, as_column
from tenantferry.operators.broadcasts import is_unsafe_broadcast
from tenantferry.operators.sizes import (
    get_broadcast_threshold,
    is_file_scan,
    is_small,
    should_use_hash_join,
    will_be_broadcast,
)
from tenantferry.operators.skew import SALT, salt_hot_keys
from tenantferry.sources.scratch import freeze

_SKEW_SETTINGS = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, how: str = "inner", /, **keys: ColumnOrName
) -> DataFrame:
    """Join ``rows``, which may be heavily skewed, to a ``lookup`` table that has few rows per key.

    Each keyword maps a join key column of ``lookup`` to the expression over ``rows`` that must equal it. ``how``
    is inner, left, left_semi or left_anti. The result has the columns of ``rows`` and, for inner and left joins, the
    non-key columns of ``lookup``.

    Unless the lookup is tiny, this may trigger Spark jobs. The lookup is materialized and measured so that, if it is
    small in memory, it is broadcast and ``rows`` is not shuffled. Otherwise, if ``rows`` is large, its hot keys are
    detected and salted.
    """
    if rows.isStreaming:
        return adaptive_join(rows, lookup, how, **keys)
    is_size_underestimated = is_unsafe_broadcast(lookup)
    if will_be_broadcast(lookup) and not is_size_underestimated:
        return adaptive_join(rows, lookup, how, **keys)
    if not is_small(rows):
        if get_broadcast_threshold(rows.sparkSession) > 0 and not is_file_scan(lookup):
            return lookup_join(rows, freeze(lookup), how, **keys)
        if salted := salt_hot_keys(
            rows, [*map(as_column, keys.values())], lookup, [*keys]
        ):
            keys[SALT], lookup = salted
        if should_use_hash_join(lookup, rows):
            # A shuffle hash join avoids sorting the large side. A sort-merge join sorts both, which can spill to disk.
            return adaptive_join(rows, lookup.hint("shuffle_hash"), how, **keys)
    # In an inner join, Spark may broadcast either side.
    if is_size_underestimated or (how == "inner" and is_unsafe_broadcast(rows)):
        lookup = lookup.hint("merge")
    return adaptive_join(rows, lookup, how, **keys)


def adaptive_join(
    rows: DataFrame, lookup: DataFrame, how: str = "inner", /, **keys: ColumnOrName
) -> DataFrame:
    """Like :func:`lookup_join`, but relies on adaptive query execution (AQE) to split hot keys.

    This suits distinct rows produced by an aggregation: their skew is visible in the partition sizes, and detecting
    hot keys up front would compute them twice.

    AQE splits a skewed key only if both sides of the join read directly from a shuffle and no downstream operator
    relies on the join's partitioning. A lookup that was just grouped by its key violates the first condition, and a
    downstream aggregation the second. Joining on ``least(key, key)``, a different expression with the same value,
    forces dedicated shuffles for the join and satisfies both.
    """
    if any(
        rows.sparkSession.conf.get(setting).lower() != "true"
        for setting in _SKEW_SETTINGS
    ):
        warnings.warn(
            f"hot keys are not split unless {' and '.join(_SKEW_SETTINGS)} are on",
            stacklevel=1,
        )
    left_keys = {
        f"_probe_{name}": as_column(expression) for name, expression in keys.items()
    }
    right_keys = {name: f"_entry_{name}" for name in keys}
    left_df = rows.withColumns(left_keys)
    if how in ("inner", "left_semi"):
        left_df = left_df.filter(
            " AND ".join(f"{left_key} IS NOT NULL" for left_key in left_keys)
        )
    key_pairs = zip(left_keys, right_keys.values())
    condition = " AND ".join(
        f"least({left_key}, {left_key}) = least({right_key}, {right_key})"
        for left_key, right_key in key_pairs
    )
    return left_df.join(
        lookup.withColumnsRenamed(right_keys), expr(condition), how
    ).drop(*left_keys, *right_keys.values())


def comparison_key(rows: DataFrame, column: str, match: Matching) -> Column:
    """Return the column's comparison key: strings are normalized by ``match``, other types are unchanged."""
    return (
        match.key(column)
        if isinstance(rows.schema[column].dataType, StringType)
        else col(column)
    )


def distinct_keys(rows: DataFrame, column: str, match: Matching = FOLDED) -> DataFrame:
    """Return the distinct comparison keys of a column, including null, as ``key``."""
    return rows.select(comparison_key(rows, column, match).alias("key")).distinct()


def semi_join(
    rows: DataFrame,
    column: str,
    keys: DataFrame,
    key_column: str,
    match: Matching = FOLDED,
) -> DataFrame:
    """Return the rows where ``column IN (SELECT key_column ...)``. Duplicate keys do not duplicate rows."""
    key_set = distinct_keys(keys, key_column, match)
    return lookup_join(
        rows, key_set, "left_semi", key=comparison_key(rows, column, match)
    )


def delete_matching(
    rows: DataFrame,
    column: str,
    keys: DataFrame,
    key_column: str,
    match: Matching = FOLDED,
) -> DataFrame:
    """Return the rows left after ``DELETE ... WHERE column IN (SELECT key_column ...)``. Null-key rows are kept."""
    key_set = distinct_keys(keys, key_column, match)
    return lookup_join(
        rows, key_set, "left_anti", key=comparison_key(rows, column, match)
    )


def not_in_join(
    rows: DataFrame,
    column: str,
    keys: DataFrame,
    key_column: str,
    match: Matching = FOLDED,
) -> DataFrame:
    """Return the rows where ``column NOT IN (SELECT key_column ...)``, following SQL null semantics.

    An empty key set keeps every row, and a key set containing null keeps none. Otherwise a row is kept if its value
    is non-null and not in the set. Spark's built-in NOT IN broadcasts the keys regardless of size; this uses a regular
    anti join and a scalar subquery over the keys.
    """
    has_null_key = keys.agg(bool_or(col(key_column).isNull())).scalar()
    has_no_keys = has_null_key.isNull()
    passes_null_check = has_no_keys | (~has_null_key & col(column).isNotNull())
    return delete_matching(
        rows.filter(passes_null_check), column, keys, key_column, match
    )
