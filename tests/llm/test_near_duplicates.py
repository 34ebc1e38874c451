import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tenantferry.llm import sql, voronoi_join
from tenantferry.llm.jaccard import Threshold
from tenantferry.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tenantferry.llm.queries import near_duplicate_components
from tenantferry.sources.scratch import freeze
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_word_edits,
    generate_text,
    add_conflicting_columns,
    words,
)


def shingles(text, width: int) -> set:
    tokens = words(text)
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def label_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            labels
            if low == high
            else [low if label == high else label for label in labels]
        )
    return labels


def find_similar_pairs(sets, similarity: Fraction) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if x and len(x & y) >= similarity * len(x | y)
    ]


def brute_force_clusters(sets, similarity: Fraction) -> list[int]:
    return label_components(len(sets), find_similar_pairs(sets, similarity))


def brute_force_counts(
    sets, similarity: Fraction, weight=lambda number: 1
) -> list[int]:
    counts = [0] * len(sets)
    for a, b in find_similar_pairs(sets, similarity):
        counts[a] += weight(b)
        counts[b] += weight(a)
    return counts


def generate_near_duplicates(seed: int) -> list:
    """Generate near-duplicate clusters around the threshold, a transitive chain, and texts sharing only a passage."""
    rng = random.Random(seed)
    originals = [
        generate_text(rng, length) for length in (2, 4, 9, 20, 40, 40, 80, 80, 150, 400)
    ]
    texts = [
        apply_word_edits(rng, text, rng.randrange(2 + len(text) // 60))
        for text in rng.choices(originals, k=200)
    ]
    for _ in range(40):
        texts.append(
            apply_word_edits(
                rng, texts[-1] if len(texts) > 200 else generate_text(rng, 120), 2
            )
        )
    texts += [
        f"{originals[6]} {generate_text(rng, rng.randint(0, 30))}" for _ in range(30)
    ]
    long_text = generate_text(rng, 20_000)
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_word_edits(rng, long_text, 50),
        *(generate_text(rng, 50) for _ in range(30)),
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "width, similarity, task_shingles", [(3, "0.9", 10**6), (5, "0.8", 1500)]
)
def test_clusters_match_brute_force(spark, width, similarity, task_shingles):
    texts = generate_near_duplicates(width)
    sets = [shingles(text, width) for text in texts]
    docs = add_conflicting_columns(documents(spark, enumerate(texts)))
    rows = (
        cluster_near_duplicates(docs, width, float(similarity), task_shingles)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_shingles for row in rows] == [*map(len, sets)]
    assert [row.component_id for row in rows] == brute_force_clusters(
        sets, Fraction(similarity)
    )
    assert all(row.is_first == (row.component_id == row.doc_id) for row in rows)


def test_edge_counts_match_brute_force(spark):
    rows = [*enumerate(generate_near_duplicates(7))]
    rows += rows[:20]
    expected = brute_force_counts(
        [shingles(text, 5) for _, text in rows], Fraction("0.8")
    )
    result = cluster_near_duplicates(
        add_conflicting_columns(documents(spark, rows)), count_links=True
    ).select("doc_id", "n_links")
    assert Counter(result.collect()) == Counter(
        (doc_id, n_links) for (doc_id, _), n_links in zip(rows, expected)
    )


def n_rows(number: int) -> int:
    return 1 + number % 3


def to_members_table(sets) -> pa.Table:
    rows = [
        dict(id=set_id, n_rows=n_rows(set_id), elements=[*elements])
        for set_id, elements in enumerate(sets)
    ]
    return pa.Table.from_pylist(
        [dict(region=0, eccentricity=0.0, is_core=False, **row) for row in rows]
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 60), st.integers(1, 25)), min_size=1, max_size=120
    ),
    st.sampled_from(["0.5", "0.8", "0.9"]),
)
def test_windows_find_edges_across_cell_boundaries_exactly_once(intervals, similarity):
    sets = [set(range(start, start + size)) for start, size in intervals]
    edges = voronoi_join._join_region(
        Threshold.of(float(similarity)), to_members_table(sets)
    ).to_pydict()
    assert label_components(
        len(sets), zip(edges["a"], edges["b"])
    ) == brute_force_clusters(sets, Fraction(similarity))
    unmarked = to_members_table(sets).append_column(
        "marks", pa.array([[]] * len(sets), pa.list_(pa.int64()))
    )
    counts = voronoi_join._count_region_links(Threshold.of(float(similarity)), unmarked)
    assert counts["n_links"].to_pylist() == brute_force_counts(
        sets, Fraction(similarity), n_rows
    )


def test_oversized_region_is_partitioned_recursively(spark):
    rng = random.Random(3)
    interval_sets = [
        set(range(start, start + rng.randint(36, 44)))
        for start in rng.choices(range(200), k=90)
    ]
    equidistant_sets = [{*range(1000, 1020), -n, -n - 500} for n in range(1, 40)]
    sets = interval_sets + equidistant_sets + [equidistant_sets[-1] | {999}]
    members = freeze(spark.createDataFrame(to_members_table(sets)))
    edges = voronoi_join.spanning_links(
        members, Threshold.of(0.9), task_elements=1500
    ).collect()
    assert label_components(len(sets), edges) == brute_force_clusters(
        sets, Fraction("0.9")
    )


def test_edges_are_counted_once_across_cells_and_blocks(spark):
    rng = random.Random(8)
    interval_sets = [
        set(range(start, start + rng.randint(36, 44)))
        for start in rng.choices(range(60), k=60)
    ]
    clique_sets = [{*range(1000, 1040), -n} for n in range(1, 70)]
    sets = interval_sets + clique_sets
    members = freeze(
        spark.createDataFrame(to_members_table(sets)).withColumn(
            "region", (col("id") >= 60).cast("long")
        )
    )
    counts = dict(
        voronoi_join.link_counts(
            members, Threshold.of(0.9), task_elements=3000
        ).collect()
    )
    assert [counts.get(n, 0) for n in range(len(sets))] == brute_force_counts(
        sets, Fraction("0.9"), n_rows
    )


def test_keeps_one_row_per_cluster(spark):
    rng = random.Random(4)
    text, other, third = (generate_text(rng, 200) for _ in range(3))
    expected = [(5, text), (5, other), (None, third), (8, None), (9, "")]
    docs = add_conflicting_columns(
        documents(spark, [*expected, (5, text), (None, text), (7, text + " more")])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(expected)


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_input(spark, count_links):
    assert (
        cluster_near_duplicates(documents(spark, []), count_links=count_links).collect()
        == []
    )


def test_matches_reference_sql(spark, data_dirs):
    data_dir = data_dirs["medium"]
    assert_matches_sql(
        near_duplicate_components(spark, data_dir),
        sql.NEAR_DUPLICATE_COMPONENTS,
        data_dir,
    )
