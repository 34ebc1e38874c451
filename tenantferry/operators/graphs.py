"""Hierarchy traversal and connected components, to any depth, in a logarithmic number of iterations.

Each iteration is a join and an aggregation whose result is materialized, so query plans stay short and a lost
executor costs at most the current iteration. High-degree nodes are salted, and intermediate tables from completed
iterations are released.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct

from tenantferry.operators.joins import lookup_join
from tenantferry.session import run_in_parallel
from tenantferry.sources.scratch import IterationCheckpoint, freeze, materialize_result

# Unless it converges first, a round runs at least this many iterations before merging its updates into the labels.
_MIN_PASSES = 8


def distances_to_descendants(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Propagate ``seeds`` (node, distance, origin) down ``links`` (child, parent), adding 1 to the distance per edge.

    Returns one row per reachable node with its minimum distance, breaking ties by the smallest origin. Nodes may
    have multiple parents, and the graph may contain cycles.
    """
    return _propagate_distances(seeds, links, start="parent", end="child")


def distances_to_ancestors(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Like :func:`distances_to_descendants`, but propagates from child to parent."""
    return _propagate_distances(seeds, links, start="child", end="parent")


def _propagate_distances(
    seeds: DataFrame, links: DataFrame, start: str, end: str
) -> DataFrame:
    """Relax distances until convergence, over the edges and over shortcuts that double in length every iteration.

    Shortcuts (pointer jumping) only pass through single-parent nodes, so there is at most one per node. The original
    edges stay in use, which keeps the result exact where a path branches; each branch can cost an extra round.
    """
    spark = links.sparkSession
    links = links.filter("child <> parent")
    one_step = lit(1).cast("long").alias("steps")
    parents = links.groupBy("child").agg(
        F.min("parent").alias("parent"), F.max("parent").alias("last_parent")
    )
    initial_dfs = [
        _get_min_labels(
            seeds.select(
                "node", col("distance").cast("long"), "origin", lit(True).alias("fresh")
            )
        ),
        links.select("child", "parent", one_step).distinct(),
        parents.filter("parent = last_parent").select("child", "parent", one_step),
    ]

    def run_until_converged() -> DataFrame:
        labels, edges, single_parent_edges = run_in_parallel(spark, freeze, initial_dfs)
        # A shortcut longer than the number of edges could only repeat a cycle.
        n_doublings = single_parent_edges.count().bit_length() - 1
        checkpoint = IterationCheckpoint(spark)
        while True:
            labels = checkpoint.fill(
                partial(
                    _run_doubling_round,
                    labels,
                    edges,
                    single_parent_edges,
                    n_doublings,
                    start,
                    end,
                )
            )
            if labels.filter("fresh").isEmpty():
                return labels.drop("fresh")

    return materialize_result(spark, run_until_converged)


def _run_doubling_round(
    labels: DataFrame,
    steps: DataFrame,
    shortcuts: DataFrame,
    n_doublings: int,
    start: str,
    end: str,
) -> DataFrame:
    """Return the labels after one round of pointer jumping. Labels marked ``fresh`` still need to be propagated.

    Each iteration propagates all labels updated in this round, uses only the latest shortcuts, and materializes
    only its own updates.
    """
    spark, routes = labels.sparkSession, steps
    updates = [labels.filter("fresh")]
    checkpoint = IterationCheckpoint(spark)
    for iteration in range(max(_MIN_PASSES, n_doublings + 2)):
        if 0 < iteration <= n_doublings:
            shortcuts = checkpoint.fill(partial(_double_shortcuts, shortcuts))
            routes = steps.union(shortcuts)
        active_labels = reduce(DataFrame.union, updates)
        known_labels = labels.union(active_labels).withColumn("fresh", lit(False))
        updates.append(
            materialize_result(
                spark,
                partial(_improvements, known_labels, active_labels, routes, start, end),
            )
        )
        if updates[-1].isEmpty():
            break
    return _get_min_labels(known_labels.union(updates[-1]))


def _improvements(
    known: DataFrame, moving: DataFrame, routes: DataFrame, start: str, end: str
) -> DataFrame:
    candidates = lookup_join(routes, moving, node=start).selectExpr(
        end, "distance + steps", "origin", "true"
    )
    return _get_min_labels(known.union(candidates)).filter("fresh")


def _get_min_labels(labels: DataFrame) -> DataFrame:
    """Return each node's minimum label. Ties keep the existing label, so ``fresh`` marks only strict improvements."""
    min_labels = labels.groupBy("node").agg(
        F.min(struct("distance", "origin", "fresh")).alias("best")
    )
    return min_labels.select("node", "best.*")


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    next_hops = shortcuts.selectExpr("child AS via", "parent AS beyond")
    return lookup_join(shortcuts, next_hops, via="parent").selectExpr(
        "child", "beyond AS parent", "2 * steps AS steps"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of undirected ``edges`` (a, b) with ``component``, the smallest node it is connected to.

    The smallest node of each component is omitted. Implements the alternating star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which never increases the number of edges.
    """
    oriented_edges = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    checkpoint = IterationCheckpoint(edges.sparkSession)
    edges = checkpoint.fill(oriented_edges.distinct)
    while not _is_star_forest(edges):
        edges = checkpoint.fill(lambda: _small_star(freeze(_large_star(edges))))
    return edges.selectExpr("high AS node", "low AS component")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup_join(edges, _get_min_neighbours(edges), "left", node="low")
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = lookup_join(edges, _get_min_neighbours(edges), node="high")
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or("is_high").alias("is_high")
    )
    return degrees.filter("is_high AND degree > 1").isEmpty()
