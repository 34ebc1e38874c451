"""Screen for name collisions between two servers by transferring a Bloom filter instead of the names."""

from math import ceil

from pyspark.sql import DataFrame

from tenantferry.operators.bloom import FILTER_SCHEMA, build_filter, probe_filter
from tenantferry.plans.scope import PlanKeys, covered_users

# About 100 MB of Bloom filter data per file.
_USERS_PER_FILE = 60_000_000


def write_name_bloom_filter(
    scope: PlanKeys, target_users: DataFrame, path: str
) -> None:
    """On the target, write a Bloom filter of the names that remain after the plan's purge (under 2 bytes per user)."""
    capacity = target_users.count()
    retained_names = scope.other_rows(target_users, "dbswitch").select(
        *scope.match.keys(name="objname")
    )
    n_files = max(ceil(capacity / _USERS_PER_FILE), 1)
    build_filter(retained_names, "name", capacity).repartition(
        n_files, "block"
    ).write.parquet(path)


def screen_names(scope: PlanKeys, source_users: DataFrame, path: str) -> DataFrame:
    """On the source, flag each of the plan's user names with ``maybe_taken``, using only the Bloom filter.

    Returns one row per ``name``. There are no false negatives, and the false positive rate is at most about 0.4%.
    """
    bloom_filter = source_users.sparkSession.read.schema(FILTER_SCHEMA).parquet(path)
    names = (
        covered_users(scope, source_users)
        .select(*scope.match.keys(name="objname"))
        .dropna()
        .distinct()
    )
    return probe_filter(names, "name", bloom_filter, "maybe_taken")
