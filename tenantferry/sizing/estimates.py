"""Fast approximate statistics using fixed-size sketches, built per task and merged by Spark."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from tenantferry.functions.matching import FOLDED, Matching
from tenantferry.operators.rows import union_with_label, union_all, filter_non_null_plan
from tenantferry.plans.scope import Registry, get_covered_user_names
from tenantferry.sources.tables import Tables

# 2 ** 15 registers give a standard error of 0.6% in about 16 KB, and near-exact counts at low cardinality.
_HLL_LOG2_REGISTERS = 15
# The relative rank error of an approximate quantile is 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# A frequent-items sketch with m counters has a maximum error of 3.5 / m of the total row count.
_FREQUENT_ITEMS_ERROR = 3.5


def _distinct_estimate(*columns: str) -> Column:
    # Values are hashed first because the sketch would skip empty strings.
    value_hash = when(col(columns[-1]).isNotNull(), xxhash64(*columns))
    # Union the sketch with itself so the estimate depends only on the registers, not on row order.
    sketch = hll_sketch_agg(value_hash, _HLL_LOG2_REGISTERS)
    return hll_sketch_estimate(hll_union(sketch, sketch))


def approx_plan_sizes(registry: Registry, source: Tables) -> DataFrame:
    """Estimate the number of distinct ``user_names``, ``group_names`` and user-group ``pairs`` in each plan."""
    user_names = get_covered_user_names(registry.scope(), source["users"])
    memberships = user_names.rows_of(
        source["memberships"].select("username", "groupname"), "username"
    )
    pairs = memberships.select(
        "planid", *registry.match.keys(member="username", group="groupname")
    )
    return (
        union_all(
            filter_non_null_plan(registry.entries).select("planid"),
            user_names.named("user"),
            pairs,
        )
        .groupBy("planid")
        .agg(
            _distinct_estimate("user").alias("user_names"),
            _distinct_estimate("group").alias("group_names"),
            _distinct_estimate("member", "group").alias("pairs"),
        )
    )


def approx_size_quantiles(
    sizes: DataFrame, measures: list[str], percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate the tenant ``size`` for each ``measure`` and ``percentile``, with a rank error of at most 0.01%."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        sizes.unpivot([], measures, "measure", "size")
        .groupBy("measure")
        .agg(
            count("*").alias("n_tenants"),
            percentile_approx("size", fractions, _QUANTILE_ACCURACY).alias("size"),
        )
        .withColumn("percentile", lit(list(percentiles)))
        .select("measure", "n_tenants", inline(arrays_zip("percentile", "size")))
        .select("measure", "percentile", "n_tenants", "size")
    )


def find_hot_keys(
    key_tables: Tables, share: float = 0.01, match: Matching = FOLDED
) -> DataFrame:
    """Find names that account for a large share of the non-null rows in single-column tables keyed by ``link``.

    Every name with a frequency of at least ``share`` is returned, and none below ``share / 2``. ``est_rows`` has an
    error of at most ``share / 8 * total_rows``. Each column is scanned once, and only the sketches are shuffled.
    """
    top_k = ceil(2 / share)
    n_counters = ceil(_FREQUENT_ITEMS_ERROR / (share / 8))
    names = {
        link: df.select(*match.keys(name=df.columns[0])).dropna()
        for link, df in key_tables.items()
    }
    return (
        union_with_label(names, label="link")
        .groupBy("link")
        .agg(
            expr(f"approx_top_k(name, {top_k}, {n_counters})").alias("top"),
            count("*").alias("total_rows"),
        )
        .select("link", inline("top").alias("name", "est_rows"), "total_rows")
        .filter(col("est_rows") >= 0.75 * share * col("total_rows"))
    )
