import math
import random
from collections import Counter

import numpy as np
import pytest

from tenantferry.llm import sql, top_k
from tenantferry.llm.queries import best_inner_products
from tenantferry.llm.top_k import top_k_inner_products
from tests.compare import assert_matches_sql
from tests.llm.corpora import add_conflicting_columns


def create_vectors_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def brute_force_top_k(queries, rows, k: int) -> Counter:
    def score(left, right):
        return sum(
            math.floor(1024 * x) * math.floor(1024 * y) for x, y in zip(left, right)
        )

    results = Counter()
    for query_id, query in queries:
        top_matches = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )[:k]
        results.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_matches, start=1)
        )
    return results


@pytest.mark.parametrize(
    "size, sharding",
    [(1.0, {}), (1.0, {"shard_rows": 70, "block_rows": 20}), (3e5, {})],
)
def test_matches_brute_force(spark, size, sharding):
    rng = random.Random(1)
    embeddings = [[size * rng.uniform(-1, 1) for _ in range(6)] for _ in range(450)]
    embeddings += [embeddings[0]] * 250 + [[0.0] * 6, [], [0.5], [-0.25] * 9]
    rows = [*zip(rng.sample(range(-100, 900), len(embeddings)), embeddings)]
    rows += [rows[0], rows[-1]]
    invalid_rows = [
        (1000, None),
        (1010, [None, 1.0]),
        (1020, [math.nan]),
        (1030, [-math.inf]),
    ]
    invalid_rows.append((None, [1.0]))
    queries = rows[::12] + rows[-6:]
    actual = top_k_inner_products(
        create_vectors_df(spark, queries + invalid_rows),
        create_vectors_df(spark, rows + invalid_rows),
        10,
        **sharding
    )
    assert Counter(actual.collect()) == brute_force_top_k(queries, rows, 10)


def test_fewer_than_k_candidates_or_empty_input(spark):
    rows = [(1, [1.0]), (2, [-1.0]), (3, [0.5])]
    vectors_df = create_vectors_df(spark, rows)
    empty_df = create_vectors_df(spark, [])
    assert Counter(
        top_k_inner_products(vectors_df, vectors_df).collect()
    ) == brute_force_top_k(rows, rows, 10)
    assert (
        top_k_inner_products(vectors_df, empty_df).collect()
        == top_k_inner_products(empty_df, vectors_df).collect()
        == []
    )


def test_large_magnitude_vectors_are_ranked_unless_result_overflows(spark):
    queries = [(0, [1.0]), (9, [1.0, 1.0, 1.0])]
    rows = [
        (1, [4e6]),
        (2, [8e12]),
        (3, [0.5, 1e30, -1e30]),
        (4, [-1e30]),
        (5, [-1e300]),
        (6, [2.0]),
    ]
    actual = top_k_inner_products(
        create_vectors_df(spark, queries), create_vectors_df(spark, rows), k=4
    )
    assert Counter(actual.collect()) == brute_force_top_k(queries, rows, 4)
    for k, extra_rows in ((5, []), (1, [(7, [1e30])])):
        with pytest.raises(OverflowError):
            top_k_inner_products(
                create_vectors_df(spark, queries),
                create_vectors_df(spark, rows + extra_rows),
                k,
            )


def test_score_lower_bound_prunes_most_of_a_clustered_shard():
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(32, 16))
    points = np.repeat(centroids, 128, axis=0) + rng.normal(scale=0.02, size=(4096, 16))
    lower_bound = np.sort(points @ centroids[0])[-10:-9]
    leaves = top_k._iter_candidate_leaves(
        top_k._build_ball_tree(points, np.arange(4096)), centroids[:1], lower_bound
    )
    visited = np.concatenate([rows for rows, _ in leaves])
    assert (points[visited] @ centroids[0] >= lower_bound - 1e-9).sum() == 10 and len(
        visited
    ) < 600


def test_matches_sql(spark, data_dirs):
    result = best_inner_products(spark, data_dirs["large"])
    assert (
        result.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:bigint>"
    )
    assert_matches_sql(result, sql.BEST_INNER_PRODUCTS, data_dirs["large"])
