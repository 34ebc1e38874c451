from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tenantferry.functions.matching import EXACT
from tenantferry.operators.bags import (
    get_added_rows,
    apply_changes,
    compute_change_set,
    repeat_rows,
)
from tenantferry.operators.bloom import build_filter, probe_filter
from tenantferry.operators.cascade import CascadeStep, cascade_delete, semi_join_chain
from tenantferry.operators.joins import delete_matching, not_in_join, semi_join
from tenantferry.operators.numbering import assign_ids
from tenantferry.operators.rows import (
    append_rows,
    delete_where,
    filter_and,
    filter_plan,
)
from tests.compare import to_multiset, records
from tests.model import folded
from tests.samples import create_df

few_examples = settings(max_examples=12, deadline=None, derandomize=True, database=None)
name_lists = st.lists(
    st.sampled_from([None, "", " ", "a", "A ", " a", "b", "é"]), max_size=8
)


def names(spark, values):
    return create_df(spark, "name STRING", [(value,) for value in values])


@few_examples
@given(name_lists, name_lists)
def test_semi_join_and_delete_matching_are_complementary(spark, values, keys):
    normalized_keys = {folded(key) for key in keys if key is not None}
    expected_matches = Counter(
        value
        for value in values
        if value is not None and folded(value) in normalized_keys
    )
    join_args = names(spark, values), "name", names(spark, keys), "name"
    assert to_multiset(semi_join(*join_args), "name") == expected_matches
    assert (
        to_multiset(delete_matching(*join_args), "name")
        == Counter(values) - expected_matches
    )


@pytest.mark.parametrize(
    ("keys", "passing"),
    [
        ([], ["a", "b", "b", None]),
        (["A ", "a"], ["b", "b"]),
        (["c"], ["a", "b", "b"]),
        (["c", None], []),
        ([None], []),
    ],
)
def test_not_in_join_follows_sql_null_semantics(spark, keys, passing):
    result = not_in_join(
        names(spark, ["a", "b", "b", None]), "name", names(spark, keys), "name"
    )
    assert to_multiset(result, "name") == Counter(passing)


def test_semi_join_supports_self_joins(spark):
    people = create_df(
        spark,
        "name STRING, boss STRING",
        [("ann", None), ("bob", "ANN"), ("cat", "bob")],
    )
    assert to_multiset(semi_join(people, "name", people, "boss"), "name") == Counter(
        ["ann", "bob"]
    )
    assert to_multiset(
        semi_join(people, "name", people, "boss", EXACT), "name"
    ) == Counter(["bob"])


def test_null_predicates_neither_select_nor_delete_rows(spark):
    plans = create_df(spark, "planid INT", [(1,), (2,), (None,)])
    assert to_multiset(delete_where(plans, col("planid") == 1), "planid") == Counter(
        [2, None]
    )
    assert to_multiset(
        filter_and(plans, col("planid") > 0, col("planid") < 2), "planid"
    ) == Counter([1])
    assert filter_plan(plans, None).isEmpty()


def test_append_fills_unlisted_columns_with_null(spark):
    target = create_df(spark, "id INT, name STRING", [(1, "a")])
    appended = append_rows(
        target, create_df(spark, "name STRING, id INT", [("a", 7)]), ["name"]
    )
    assert to_multiset(appended, "id", "name") == Counter([(1, "a"), (None, "a")])


def test_semi_join_chain_and_cascade_delete_are_complementary(spark):
    teams = create_df(
        spark,
        "owner STRING, id INT",
        [("ANN", 1), ("ann", 1), ("bob", 2), (None, 3), ("ann", None)],
    )
    tasks = create_df(spark, "team INT", [(1,), (1,), (2,), (3,), (9,), (None,)])
    cascade_args = (
        names(spark, ["ann", None]),
        "name",
        {
            "teams": CascadeStep(teams, "owner", "id"),
            "tasks": CascadeStep(tasks, "team"),
        },
    )
    matched = semi_join_chain(*cascade_args)
    remaining = cascade_delete(*cascade_args)
    assert to_multiset(matched["tasks"], "team") == Counter([1, 1])
    assert to_multiset(matched["teams"]) + to_multiset(
        remaining["teams"]
    ) == to_multiset(teams)
    assert to_multiset(matched["tasks"]) + to_multiset(
        remaining["tasks"]
    ) == to_multiset(tasks)


@pytest.mark.parametrize(
    ("taken", "first_id"), [([], 1), ([None], 1), ([-7, 0], 1), ([5, 41, None], 42)]
)
def test_assign_ids_continues_from_max_existing_id(spark, taken, first_id):
    target = create_df(spark, "objid LONG", [(objid,) for objid in taken])
    sorted_names = [None, "", "B", "a", "a", "a ", "ｚ", "😀"]
    result = assign_ids(names(spark, sorted_names[::-1]), target)
    assert to_multiset(result, "objid", "name") == Counter(
        enumerate(sorted_names, start=first_id)
    )


def test_assign_ids_raises_on_overflow(spark):
    with pytest.raises(OverflowError):
        assign_ids(
            names(spark, ["a", "b"]), create_df(spark, "objid LONG", [(2**63 - 2,)])
        )


@few_examples
@given(name_lists, name_lists)
def test_applying_change_set_produces_new_multiset(spark, old, new):
    changes = compute_change_set(names(spark, old), names(spark, new))
    assert to_multiset(apply_changes(names(spark, old), changes), "name") == Counter(
        new
    )
    assert to_multiset(get_added_rows(changes), "name") == Counter(new) - Counter(old)


def test_repeat_rows_produces_exact_counts_across_chunk_boundaries(spark):
    counts = [-1, 0, 1, 9_999, 10_000, 10_001, 25_000]
    repeated = repeat_rows(create_df(spark, "n LONG", [(n,) for n in counts]), col("n"))
    assert to_multiset(repeated, "n") == Counter({n: n for n in counts if n > 0})


def test_bloom_filter_at_capacity_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(60_000).selectExpr(
        "id < 20000 AS member", "concat('user', id) AS name"
    )
    bloom_filter = build_filter(keys.filter("member"), "name", capacity=20_000)
    confusion_matrix = to_multiset(
        probe_filter(keys, "name", bloom_filter, "found"), "member", "found"
    )
    assert confusion_matrix[True, True] == 20_000
    assert confusion_matrix[False, True] < 0.006 * 40_000


def test_empty_bloom_filter_matches_no_keys(spark):
    probed = probe_filter(
        names(spark, ["", None]),
        "name",
        build_filter(names(spark, [None]), "name", 500),
        "found",
    )
    assert [row["found"] for row in records(probed)] == [False, False]
