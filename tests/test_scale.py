"""Scalability tests that simulate large-cluster behavior on small data by lowering Spark's thresholds."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    format_string,
    input_file_name,
    lit,
    nullif,
    raise_error,
    spark_partition_id,
    xxhash64,
)

from tenantferry.audits.hierarchy import parent_tree_check
from tenantferry.audits.overlap import tenant_move_sets
from tenantferry.catalog import discover_queries
from tenantferry.dataset import Dataset
from tenantferry.functions.routing import routing_key
from tenantferry.operators import graphs, skew
from tenantferry.operators.bags import repeat_rows
from tenantferry.operators.broadcasts import estimate_in_memory_bytes
from tenantferry.operators.joins import adaptive_join, lookup_join, not_in_join
from tenantferry.operators.numbering import add_row_numbers
from tenantferry.operators.sizes import input_bytes
from tenantferry.plans import queries
from tenantferry.plans.backup import extract
from tenantferry.plans.layout import cluster_by_plan
from tenantferry.plans.purge import Purge, purge_plan
from tenantferry.plans.scope import Registry
from tenantferry.sources.scratch import freeze
from tests.compare import assert_matches_sql, to_multiset, get_executed_plan, sql_of
from tests.samples import generate_edge_case_tables, write_tables

NUM_ROWS = 120_000


@pytest.fixture
def nothing_is_small(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def everything_is_large(settings, nothing_is_small):
    settings(
        {
            "spark.sql.shuffle.partitions": "48",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
        }
    )


@pytest.fixture
def written(spark, monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written during the test."""
    written_dfs, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: written_dfs.append(df) or get_writer(df))
    )
    return written_dfs


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("tangled"), generate_edge_case_tables(seed=4)
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


UNPARTITIONED_WINDOW_PATTERN = (
    r"Window \[\S+ windowspecdefinition\((?:specifiedwindowframe|\S+ (?:ASC|DESC))"
)
UNSCALABLE_PLAN_PATTERN = re.compile(
    f"Broadcast|CartesianProduct|Python|Pandas|{UNPARTITIONED_WINDOW_PATTERN}"
)


@pytest.mark.parametrize("name", ["backup_all_plans", "semi_join_chain"])
def test_jobs_match_sql_with_broadcast_and_shuffled_hash_joins(
    spark, data_dirs, settings, written, name
):
    query = discover_queries()[name]
    strategies = set()
    for threshold in ("3k", "12k"):
        settings(
            {
                "spark.sql.autoBroadcastJoinThreshold": threshold,
                "spark.sql.shuffle.partitions": "32",
            }
        )
        result = query(spark, data_dirs["medium"])
        strategies |= {
            kind
            for df in (result, *written)
            for kind in re.findall(r"(\w+)HashJoin", get_physical_plan(df))
        }
        assert_matches_sql(result, sql_of(query), data_dirs["medium"])
    assert strategies == {"Broadcast", "Shuffled"}


def test_unscalable_plan_pattern_detects_unpartitioned_windows(spark):
    for window_expr in ("row_number() OVER (ORDER BY id)", "sum(id) OVER ()"):
        assert UNSCALABLE_PLAN_PATTERN.search(
            get_physical_plan(spark.range(1).selectExpr(window_expr))
        )


@pytest.fixture
def hot(spark):
    """Return a scope and a skewed store: one tenant has a third of the users, one name a third of the other rows."""
    df = spark.range(1, NUM_ROWS + 1, numPartitions=24).toDF("objid")
    skewed_id = expr("if(objid % 3 = 0, 2, objid)")
    tenant = format_string("edb_a%05d", skewed_id % 50_000)
    store = {
        "users": df.withColumns(
            {"objname": col("objid").cast("string"), "dbswitch": routing_key(tenant)}
        ),
        "memberships": df.withColumn("username", skewed_id.cast("string")),
        "task_records": df.withColumn(
            "operator", nullif(skewed_id, lit(2)).cast("string")
        ),
    }
    entries = (
        spark.range(0, 50_000, 2)
        .select(lit(1), format_string("edb_a%05d", "id"))
        .toDF("planid", "sourceedb")
    )
    return Registry(entries).scope(), store


def max_partition_size(df: DataFrame, partition_col=None) -> int:
    tagged_df = df.withColumn(
        "part", spark_partition_id() if partition_col is None else partition_col
    )
    return max(to_multiset(tagged_df, "part").values(), default=0)


@pytest.mark.parametrize("table", ["users", "memberships"])
def test_backup_splits_hot_key(everything_is_large, hot, table):
    assert max_partition_size(extract(*hot)[table]) < NUM_ROWS / 12


def test_purge_handles_null_key_skew(everything_is_large, hot):
    assert max_partition_size(Purge(*hot).kept("task_records")) < NUM_ROWS / 12


def test_not_in_join_splits_hot_key(everything_is_large, hot):
    _, store = hot
    unmatched_df = not_in_join(
        store["memberships"],
        "username",
        store["users"].where("objid > 50000"),
        "objname",
    )
    assert max_partition_size(unmatched_df) < NUM_ROWS / 12


@pytest.fixture
def largest_join_tasks(monkeypatch) -> list[int]:
    """Record the maximum rows per task on the large side of each graph operator join."""
    sizes = []

    def lookup_join_spy(df, lookup_df, how="inner", **join_keys):
        sizes.append(
            max_partition_size(
                lookup_join(
                    df, lookup_df.dropDuplicates([*join_keys]), "left", **join_keys
                )
            )
        )
        return lookup_join(df, lookup_df, how, **join_keys)

    monkeypatch.setattr(graphs, "lookup_join", lookup_join_spy)
    return sizes


def test_tree_traversal_splits_hot_parent_key(
    spark, everything_is_large, largest_join_tasks
):
    parent_expr = "CASE WHEN id = 1 THEN 0 WHEN id % 3 = 0 THEN 1 WHEN id % 3 = 1 THEN id - 1 ELSE 0 END AS parentid"
    tree_df = freeze(
        spark.range(1, NUM_ROWS + 1, numPartitions=24).selectExpr(
            "id AS objid", parent_expr
        )
    )
    depth_counts = to_multiset(parent_tree_check(tree_df), "depth")
    assert depth_counts == {
        0: NUM_ROWS // 3 + 1,
        1: NUM_ROWS // 3,
        2: NUM_ROWS // 3 - 1,
    }
    assert 0 < max(largest_join_tasks) < NUM_ROWS / 12


def test_move_sets_handle_skew_from_hub_tenant(
    spark, everything_is_large, largest_join_tasks, hot
):
    owners_df = spark.range(NUM_ROWS, numPartitions=24).selectExpr(
        "string(id) AS objname", "string(id) AS dbswitch"
    )
    users_df = freeze(
        owners_df.union(
            owners_df.where("objname % 3 = 0").withColumn("dbswitch", lit("hub"))
        )
    )
    move_sets_df = tenant_move_sets(hot[0], users_df)
    assert to_multiset(move_sets_df, "n_tenants") == {
        1: 2 * NUM_ROWS // 3,
        NUM_ROWS // 3 + 1: NUM_ROWS // 3 + 1,
    }
    assert (
        0 < max(largest_join_tasks) < NUM_ROWS / 12
        and max_partition_size(move_sets_df) < NUM_ROWS / 12
    )


def test_adaptive_join_splits_hot_key_unlike_plain_join(everything_is_large, hot):
    _, store = hot
    df = store["memberships"]
    lookup_df = store["users"].groupBy(col("objname").alias("username")).count()
    joins = df.join(lookup_df, "username"), adaptive_join(
        df, lookup_df, username="username"
    )
    assert [
        "skew=true" in get_executed_plan(join.groupBy("username").sum())
        for join in joins
    ] == [False, True]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_distributes_duplicate_rows_and_preserves_result(
    spark, everything_is_large, how
):
    df = spark.range(NUM_ROWS, numPartitions=24).selectExpr(
        "int(if(id % 3 = 0, id % 2, nullif(id, 5))) AS n"
    )
    lookup_df = spark.range(NUM_ROWS // 2).selectExpr(
        "id - id % 2 AS key", "id AS value"
    )
    salted_df = lookup_join(df, lookup_df, how, key="n")
    assert max_partition_size(salted_df) < NUM_ROWS / 12
    assert to_multiset(salted_df) == to_multiset(
        df.join(lookup_df, expr("n = key"), how).drop("key")
    )


def test_join_with_small_lookup_triggers_no_spark_job(spark):
    failing_df = spark.range(10**12).select(
        raise_error("read too early").cast("long").alias("id")
    )
    lookup_join(failing_df, spark.range(10), id="id")


def test_lookup_is_broadcast_when_measured_size_is_small(spark):
    df = spark.range(10**12)
    lookup_df = spark.range(10**7).selectExpr("id % 3 AS key").distinct()
    assert "Broadcast" not in get_physical_plan(adaptive_join(df, lookup_df, key="id"))
    assert "Broadcast" in get_physical_plan(lookup_join(df, lookup_df, key="id"))


@pytest.mark.parametrize(
    ("limit", "join"), [(1, "BroadcastHash"), (0.5, "ShuffledHash"), (0.1, "SortMerge")]
)
def test_join_strategy_depends_on_measured_lookup_size(spark, settings, limit, join):
    df = spark.range(NUM_ROWS).selectExpr("if(id % 3 = 0, 0, id) AS n")
    lookup_df = freeze(spark.range(1000))
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": str(
                int(limit * input_bytes(lookup_df))
            )
        }
    )
    joined_df = lookup_join(df, lookup_df, "left_anti", id="n")
    assert join in get_physical_plan(joined_df)
    assert joined_df.count() == df.where("n >= 1000").count()


@pytest.fixture
def a_megabyte_is_small(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1m"})


@pytest.mark.parametrize("n_rows", [10**5, 10**6])
def test_lookup_small_on_disk_but_large_in_memory_is_not_broadcast(
    spark, a_megabyte_is_small, n_rows
):
    name_expr = "concat(repeat('x', 60), xxhash64(id)) AS name"
    df = spark.range(n_rows).selectExpr(name_expr)
    lookup_df = freeze(spark.range(50_000).selectExpr(name_expr))
    assert input_bytes(lookup_df) < 2**20 < estimate_in_memory_bytes(lookup_df)
    for how, expected_count in {
        "inner": 50_000,
        "left": n_rows,
        "left_anti": n_rows - 50_000,
    }.items():
        count_df = (
            lookup_join(df, lookup_df, how, name="name").groupBy().agg(count("name"))
        )
        assert "Broadcast" not in get_executed_plan(count_df)
        assert count_df.collect() == [(expected_count,)]


def test_tree_small_on_disk_but_large_in_memory_is_not_broadcast(
    spark, a_megabyte_is_small, written
):
    parent_expr = "if(id % 2 = 0, 0, xxhash64(id - 1)) AS parentid"
    result = parent_tree_check(
        freeze(spark.range(100_000).selectExpr("xxhash64(id) AS objid", parent_expr))
    )
    assert not any("Broadcast" in get_physical_plan(df) for df in (result, *written))
    assert to_multiset(result, "depth") == {0: 50_000, 1: 50_000}


def test_memory_estimate_accounts_for_nested_and_null_values(spark):
    text_expr = "if(id = 0, null, repeat('x', 1000))"
    df = spark.range(11).selectExpr(
        text_expr,
        f"struct({text_expr})",
        f"array({text_expr})",
        f"map(1, binary({text_expr}))",
    )
    assert 40_000 < estimate_in_memory_bytes(df) < 42_000
    assert estimate_in_memory_bytes(df.limit(0)) == 0


def test_salt_uses_row_position_only_when_order_is_stable_across_retries(spark):
    materialized_df = freeze(spark.range(4))
    assert "monotonically" in str(
        skew.deterministic_row_salt(
            materialized_df.where("id > 0").union(materialized_df)
        )
    )
    for df in (
        materialized_df.repartition(2),
        materialized_df.distinct(),
        materialized_df.join(materialized_df, "id"),
    ):
        assert "monotonically" not in str(skew.deterministic_row_salt(df))


def test_hot_keys_in_large_table_are_detected_by_sampling_files(
    everything_is_large, hot, monkeypatch
):
    materialized_df = freeze(hot[1]["memberships"])
    monkeypatch.setattr(skew, "_SCANNED_BYTES", input_bytes(materialized_df) // 2)
    assert 0 < next(skew._iter_samples(materialized_df)).count() < NUM_ROWS
    for df in (
        materialized_df,
        materialized_df.union(materialized_df),
        freeze(materialized_df.coalesce(1)),
    ):
        (n_buckets,) = skew.estimate_salt_buckets(df, xxhash64("username")).values()
        assert n_buckets == pytest.approx(4 * 48 / 3, abs=2)


def test_lookup_join_warns_when_skew_join_is_disabled(spark, settings):
    settings({"spark.sql.adaptive.skewJoin.enabled": "false"})
    with pytest.warns(UserWarning, match="hot keys"):
        lookup_join(spark.range(1), spark.range(1), id="id")


def test_row_numbering_distributes_duplicates_regardless_of_partitioning(
    everything_is_large, hot
):
    df = hot[1]["memberships"].select("username")
    expected = list(enumerate(sorted(to_multiset(df, "username").elements()), start=11))
    for input_df in (df, df.repartition(13)):
        numbered_df = add_row_numbers(input_df, "n", after=10)
        assert sorted(to_multiset(numbered_df, "n", "username").elements()) == expected
        assert max_partition_size(numbered_df, input_file_name()) < NUM_ROWS / 12


def test_repeat_rows_distributes_copies_across_partitions(spark, everything_is_large):
    assert max_partition_size(repeat_rows(spark.range(1), lit(400_000))) < 400_000 / 6


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(queries.backup_groups(spark, data_dir))
    assert "ReadSchema: struct<objname:string,dbswitch:string>" in plan
    assert "ReadSchema: struct<username:string,groupname:string>" in plan
    assert "EqualTo(planid,1)" in plan
    assert "Not(EqualTo(objid,0))" in plan


def test_id_filter_is_pushed_down_with_collation(spark, data_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    dataset = Dataset(spark, data_dir, "CI_AS")
    backup_dfs = extract(dataset.registry.scope(), dataset.source)
    assert all(
        "Not(EqualTo(objid,0))" in get_physical_plan(df) for df in backup_dfs.values()
    )
