"""Data quality checks on names, which are the join keys for every relationship that a migration follows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tenantferry.functions.matching import FOLDED, Matching
from tenantferry.functions.text import normalize_name
from tenantferry.operators.counts import count_by
from tenantferry.operators.joins import adaptive_join, distinct_keys
from tenantferry.operators.rows import union_with_label, union_all
from tenantferry.sources.tables import Tables

# For each parent table in a live store, the (table, column) pairs that reference it by name.
_REFERENCES = {
    "users": (
        ("memberships", "username"),
        ("task_records", "operator"),
        ("task_flows", "starter"),
    ),
    "groups": (("memberships", "groupname"),),
}


def _filter_unmatched_names(
    counts: DataFrame, parents: DataFrame, match: Matching
) -> DataFrame:
    return counts.join(
        distinct_keys(parents, "objname", match).toDF("name"), "name", "left_anti"
    )


def orphan_references(
    store: Tables, prefix: str = "", match: Matching = FOLDED
) -> DataFrame:
    """Count references to nonexistent users or groups as ``n_rows``, per ``link`` (table and column) and ``name``."""

    def find_orphans(parent_table: str) -> DataFrame:
        refs = {
            f"{table}.{column}": store[table].select(*match.keys(name=column))
            for table, column in _REFERENCES[parent_table]
            if table in store
        }
        return _filter_unmatched_names(
            count_by(union_with_label(refs, prefix, "link").dropna(), "link", "name"),
            store[parent_table],
            match,
        )

    return union_all(*map(find_orphans, _REFERENCES)).select("link", "name", "n_rows")


def name_near_misses(
    df: DataFrame, column: str, parents: DataFrame, match: Matching = FOLDED
) -> DataFrame:
    """Find names in ``column`` that match a ``candidate`` parent only after whitespace and Unicode normalization."""
    orphans = _filter_unmatched_names(
        count_by(df, *match.keys(name=column)), parents, match
    )
    candidates = (
        distinct_keys(parents, "objname", match)
        .toDF("candidate")
        .withColumn("loose", normalize_name("candidate"))
    )
    near_misses = adaptive_join(
        orphans, candidates.filter("loose <> ''"), loose=normalize_name("name")
    )
    return near_misses.select("name", "candidate", "n_rows")


def duplicate_names(df: DataFrame, match: Matching = FOLDED) -> DataFrame:
    """Return each ``name`` that occurs more than once in a user or group table.

    ``n_distinct_rows`` is 1 for exact duplicates. ``n_tenants`` counts distinct tenants and is null for groups.
    """
    has_tenants = "dbswitch" in df.columns
    tenant_col = "dbswitch" if has_tenants else lit(None).cast("string")
    variants = count_by(df.dropna(subset="objname"), "*").select(
        "n_rows", *match.keys(name="objname", tenant=tenant_col)
    )
    n_tenants = count_distinct("tenant") if has_tenants else lit(None).cast("long")
    return (
        variants.groupBy("name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_distinct_rows"),
            n_tenants.alias("n_tenants"),
        )
        .filter("n_rows > 1")
    )
