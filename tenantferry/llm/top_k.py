"""Exact top-k search by inner product: branch and bound over a ball tree in each shard.

No vector in a ball scores more than ``query . centre + |query| * radius`` (Ram and Gray, "Maximum inner-product
search using cone trees", 2012). Nodes are visited best-first by that upper bound and pruned for queries whose k-th
best score exceeds it. Shards are searched in batches of increasing size, each seeded with the k-th best scores so far.
"""

import heapq
from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from tenantferry.llm.arrays import from_lists, lengths_to_run_ids, concat_ranges
from tenantferry.llm.tables import settled
from tenantferry.sources.scratch import freeze

_LEAF_SIZE = 64
_BATCH_GROWTH_FACTOR = 8
_NO_SCORE = -(2**63) + 1
# Out-of-range scores are clamped to these sentinels, and raise an error only if they appear in the final result.
_TOO_LOW, _TOO_HIGH = _NO_SCORE + 1, 2**63 - 1
# Bounds are computed in floating point, so they are widened by this relative tolerance, far above any rounding error.
_BOUND_TOLERANCE = 1e-9


class _Ball(NamedTuple):
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: tuple["_Ball", ...]


def _build_ball_tree(points: np.ndarray, rows: np.ndarray) -> _Ball:
    """Build a ball tree by median splits along the axis between two distant points, so duplicates stay balanced too."""
    vectors = points[rows]
    centre = vectors.mean(axis=0)
    distances = np.linalg.norm(vectors - centre, axis=1)
    radius = distances.max() + _BOUND_TOLERANCE * (
        distances.max() + np.linalg.norm(centre)
    )
    if len(rows) <= _LEAF_SIZE:
        return _Ball(centre, radius, rows, ())
    left_pivot = vectors[distances.argmax()]
    right_pivot = vectors[np.linalg.norm(vectors - left_pivot, axis=1).argmax()]
    halves = np.array_split(rows[np.argsort(vectors @ (right_pivot - left_pivot))], 2)
    return _Ball(
        centre, radius, rows, tuple(_build_ball_tree(points, half) for half in halves)
    )


def _iter_candidate_leaves(
    root: _Ball, queries: np.ndarray, min_scores: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each leaf's rows, highest bound first, with the indices of queries whose minimum score it could reach.

    The caller increases ``min_scores`` in place as it finds better matches, which prunes nodes still on the heap.
    """
    norms = np.linalg.norm(queries, axis=1)
    query_indices = np.arange(len(queries))
    heap = [(0.0, 0, root, query_indices, np.full(len(queries), np.inf))]
    while heap:
        _, _, node, active, bounds = heapq.heappop(heap)
        # A bound that overflowed to NaN must not prune anything.
        active = active[~(np.maximum(bounds, _TOO_LOW) < min_scores[active])]
        if len(active) and not node.children:
            yield node.rows, active
        elif len(active):
            vectors = queries[active]
            for child in node.children:
                bounds = vectors @ child.centre + norms[active] * child.radius
                heapq.heappush(
                    heap, (-bounds.mean(), child.rows[0], child, active, bounds)
                )


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix, rounded down and zero-padded to a common width."""
    ragged = [from_lists(table["vector"]) for table in tables]
    width = max(lengths.max() for _, lengths in ragged)
    matrices = [np.zeros((len(lengths), width)) for _, lengths in ragged]
    for matrix, (values, lengths) in zip(matrices, ragged):
        matrix[lengths_to_run_ids(lengths), concat_ranges(0, lengths)] = np.floor(
            np.nan_to_num(values)
        )
    return matrices


def _exact_inner_products(
    queries: np.ndarray, points: np.ndarray, bound: float
) -> np.ndarray:
    """Compute inner products in the fastest exact dtype, given that no partial sum exceeds ``bound``."""
    if bound < 2**52:
        return (queries @ points.T).astype(np.int64)
    if bound < 2**62:
        return queries.astype(np.int64) @ points.astype(np.int64).T
    to_python_int = np.frompyfunc(int, 1, 1)
    return (
        (to_python_int(queries) @ to_python_int(points).T)
        .clip(_TOO_LOW, _TOO_HIGH)
        .astype(np.int64)
    )


def _search_shard(k: int, block: pa.Table, shard: pa.Table) -> pa.Table:
    """Return the shard's top k rows for each query in the block, ignoring scores below the query's ``floor``."""
    query_ids = block["id"].to_numpy()
    scores = np.full((len(block), k), _NO_SCORE)
    ids = np.zeros((len(block), k), np.int64)
    if len(block) and len(shard):
        queries, points = _to_padded_matrices(block, shard)
        query_norms = np.linalg.norm(queries, axis=1)
        point_norms = np.linalg.norm(points, axis=1)
        point_ids = shard["id"].to_numpy()
        min_scores = block["floor"].fill_null(_NO_SCORE).to_numpy().copy()
        for rows, active in _iter_candidate_leaves(
            _build_ball_tree(points, np.arange(len(shard))), queries, min_scores
        ):
            leaf_scores = _exact_inner_products(
                queries[active],
                points[rows],
                query_norms[active].max() * point_norms[rows].max(),
            )
            leaf_scores[
                (leaf_scores < min_scores[active, None])
                | (point_ids[rows] == query_ids[active, None])
            ] = _NO_SCORE
            has_candidates = (leaf_scores > _NO_SCORE).any(axis=1)
            active = active[has_candidates]
            leaf_scores = leaf_scores[has_candidates]
            all_scores = np.hstack([scores[active], leaf_scores])
            all_ids = np.hstack(
                [ids[active], np.broadcast_to(point_ids[rows], leaf_scores.shape)]
            )
            top_k = np.lexsort((all_ids, -all_scores))[:, :k]
            scores[active], ids[active] = np.take_along_axis(
                all_scores, top_k, 1
            ), np.take_along_axis(all_ids, top_k, 1)
            min_scores[active] = np.maximum(min_scores[active], scores[active, -1])
    query_idx, rank_idx = np.nonzero(scores > _NO_SCORE)
    columns = [
        block["row"].to_numpy()[query_idx],
        query_ids[query_idx],
        ids[query_idx, rank_idx],
        scores[query_idx, rank_idx],
    ]
    return pa.table(columns, ["row", "query_id", "vec_id", "score"])


def _scale_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Scale and materialize the valid vectors, adding a unique ``row`` id that distinguishes duplicate rows."""
    is_finite = forall(
        "embedding", lambda component: F.abs(component.cast("double")) < float("inf")
    )
    valid_vectors = vectors.filter(col("vec_id").isNotNull() & is_finite)
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    columns = monotonically_increasing_id(), col("vec_id").cast("long"), scaled
    return freeze(valid_vectors.select(*columns).toDF("row", "id", "vector"))


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("row"), lit(n_partitions)).cast("int")


def _explode_partition_ids(partition_ids: range) -> Column:
    return explode(sequence(lit(partition_ids[0]), lit(partition_ids[-1])))


def _merge_shard_results(
    best: DataFrame | None, queries: DataFrame, points: DataFrame, shards: range, k: int
) -> DataFrame:
    """Search ``shards``, merge the matches with the previous ``best`` results and return the top k per query."""
    if best is None:
        queries = queries.withColumn("floor", lit(None).cast("long"))
    else:
        queries = queries.join(
            best.filter(col("rank") == k).selectExpr("row", "score AS floor"),
            "row",
            "left",
        )
    grouped_queries = queries.withColumn(
        "shard", _explode_partition_ids(shards)
    ).groupBy("shard", "block")
    grouped_points = points.filter(col("shard").between(shards[0], shards[-1])).groupBy(
        "shard", "block"
    )
    matches = grouped_queries.cogroup(grouped_points).applyInArrow(
        lambda block, shard: _search_shard(k, block, shard),
        "row long, query_id long, vec_id long, score long",
    )
    if best is not None:
        matches = matches.unionByName(best.drop("rank"))
    rank = row_number().over(Window.partitionBy("row").orderBy(desc("score"), "vec_id"))
    return matches.withColumn("rank", rank).filter(col("rank") <= k)


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: int = 1024,
    shard_rows: int = 16_384,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` candidates for each query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component x is quantized to
    ``floor(scale * x)``, so scores are exact integers. Ties go to the smaller id. A query never matches a row with its
    own id, and returns all other rows if there are fewer than ``k``. Neither input is deduplicated.

    Shorter vectors are zero-padded. Rows with a null id or vector, or a null or non-finite component, are skipped.
    Raises ``OverflowError`` if a score in the result does not fit in a long. Empty inputs produce no rows.

    Each task processes one shard of about ``shard_rows`` candidates and one block of about ``block_rows`` queries.
    Both are hash-partitioned on a generated row id, so duplicate vectors do not cause skew.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = candidates.sparkSession

    def search() -> DataFrame:
        query_vectors = _scale_vectors(queries, scale)
        points = _scale_vectors(candidates, scale)
        n_blocks = max(1, ceil(query_vectors.count() / block_rows))
        n_shards = max(1, ceil(points.count() / shard_rows))
        query_vectors = query_vectors.withColumn("block", _hash_partition_id(n_blocks))
        points = points.withColumn("shard", _hash_partition_id(n_shards)).withColumn(
            "block", _explode_partition_ids(range(n_blocks))
        )
        best, shard_batch = None, range(1)
        while shard_batch.stop < n_shards:
            best = settled(
                spark,
                partial(
                    _merge_shard_results, best, query_vectors, points, shard_batch, k
                ),
            )
            shard_batch = range(
                shard_batch.stop, min(n_shards, shard_batch.stop * _BATCH_GROWTH_FACTOR)
            )
        return _merge_shard_results(best, query_vectors, points, shard_batch, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    ranked = settled(spark, search)
    if overflow_row := ranked.filter(col("score").isin(_TOO_LOW, _TOO_HIGH)).first():
        raise OverflowError(
            f"the score of {overflow_row.vec_id} for query {overflow_row.query_id} does not fit a long"
        )
    return ranked
