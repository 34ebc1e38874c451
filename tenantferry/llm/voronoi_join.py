"""An exact similarity self-join on Jaccard distance, using recursive Voronoi partitioning.

Pivots partition a region into cells, with each set assigned to its nearest pivot. If two sets within distance e fall
into different cells, the triangle inequality puts each at most 2e farther from the other's pivot than from its own.
Replicating the sets in that window to the lower-numbered cell co-locates every such pair, and the cells are then
joined recursively (Jacox and Samet, "Metric space similarity joins", 2008; Silva and Reed, "Exploiting
MapReduce-based similarity joins", 2012). Large regions are partitioned by Spark, and small ones within a task.

A link is a pair of sets that meets the similarity threshold. When only connectivity is needed, sets already known to
be connected (a region's core) are not compared with each other, so a large cluster of near-duplicates costs one pivot
comparison per set.

When counting links, a pair must be counted in exactly one of the cells that contain both sets. Sets replicated into a
cell are therefore tagged with a mark, and pairs that share a mark are skipped because they are counted elsewhere.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    getbit,
    greatest,
    least,
    lit,
    row_number,
    size,
    when,
    xxhash64,
)

from tenantferry.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from tenantferry.llm.jaccard import Threshold
from tenantferry.operators.joins import lookup_join
from tenantferry.sources.scratch import freeze

# Subsets of pivots are stored as one-byte bitmasks.
_N_PIVOTS = 8
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
# Fixed overhead per set, measured in elements. This also bounds the number of sets in a task.
_SET_OVERHEAD_ELEMENTS = 64
# A split is accepted only if its cells contain at most this fraction of the region's candidate pairs.
_MAX_SPLIT_RATIO = 0.9
_MEMBER_COLUMNS = ["region", "id", "eccentricity", "is_core", "elements"]
_ECCENTRICITY_SORT_KEYS = [("eccentricity", "ascending"), ("id", "ascending")]


class _EncodedSets:
    """The sets of one task, with their elements dictionary-encoded as dense integers."""

    def __init__(self, members: pa.Table, threshold: Threshold):
        elements, self.sizes = from_lists(members["elements"])
        self.codes, unique_elements = pd.factorize(elements)
        self.offsets = lengths_to_offsets(self.sizes)
        self.threshold = threshold
        self.holders = np.zeros(len(unique_elements), np.uint8)

    def divide(
        self, rows: np.ndarray, pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two row-by-pivot masks: whether the pair is linked, and whether the row is in the pivot's cell."""
        pivot_codes = [
            self.codes[self.offsets[pivot] : self.offsets[pivot + 1]]
            for pivot in pivots
        ]
        for bit, codes in enumerate(pivot_codes):
            self.holders[codes] |= 1 << bit
        sizes = self.sizes[rows]
        pivot_masks = self.holders[self.codes[concat_ranges(self.offsets[rows], sizes)]]
        self.holders[np.concatenate(pivot_codes)] = 0
        mask_counts = np.bincount(
            lengths_to_run_ids(sizes) << 8 | pivot_masks, minlength=len(rows) << 8
        ).reshape(-1, 256)
        overlaps = (mask_counts @ _BITS_OF_BYTE[:, : len(pivots)]).astype(np.int64)

        distances = 1 - overlaps / (sizes[:, None] + self.sizes[pivots] - overlaps)
        in_window = (
            distances
            <= distances.min(axis=1, keepdims=True) + 2 * self.threshold.distance + 1e-9
        )
        in_cell = in_window & (
            np.arange(len(pivots)) <= distances.argmin(axis=1, keepdims=True)
        )
        return (
            self.threshold.is_met(overlaps, sizes[:, None], self.sizes[pivots]),
            in_cell,
        )


def _get_non_core_rows(labels: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the rows outside the largest known connected component. Only pairs involving them need comparing."""
    if len(rows) < 2:
        return rows[:0]
    components, sizes = np.unique(labels[rows], return_counts=True)
    return rows[labels[rows] != components[sizes == sizes.max()][-1]]


def _join_region(threshold: Threshold, members: pa.Table) -> pa.Table:
    """Return pairs (a, b) that form the same connected components as all of the region's links."""
    members = members.sort_by(_ECCENTRICITY_SORT_KEYS)
    sets = _EncodedSets(members, threshold)
    is_core = members["is_core"].to_numpy()
    all_rows = np.arange(len(members))
    labels = np.where(is_core, is_core.argmax(), all_rows)
    regions = [all_rows]

    def count_candidate_pairs(rows: np.ndarray) -> int:
        return len(rows) * len(_get_non_core_rows(labels, rows))

    while regions:
        rows = regions.pop()
        if not len(pivots := _get_non_core_rows(labels, rows)[:_N_PIVOTS]):
            continue
        linked, in_cell = sets.divide(rows, pivots)
        for linked_to_pivot in linked.T:
            if len(linked_labels := np.unique(labels[rows[linked_to_pivot]])) > 1:
                labels[np.isin(labels, linked_labels)] = linked_labels[0]
        # Drop the pivots, which have been compared with every row. If the cells overlap too much, skip the split.
        non_pivot = ~np.isin(rows, pivots)
        cells = [rows[non_pivot & cell_mask] for cell_mask in in_cell.T]
        regions += (
            cells
            if sum(map(count_candidate_pairs, cells))
            <= _MAX_SPLIT_RATIO * count_candidate_pairs(rows[non_pivot])
            else [rows[non_pivot]]
        )
    ids = members["id"].to_numpy()
    non_root = labels != all_rows
    return pa.table({"a": ids[non_root], "b": ids[labels[non_root]]})


def _count_region_links(threshold: Threshold, members: pa.Table) -> pa.Table:
    """For each set in a region, sum ``n_rows`` over the linked sets that share no mark with it."""
    members = members.sort_by(_ECCENTRICITY_SORT_KEYS)
    sets = _EncodedSets(members, threshold)
    n_rows = members["n_rows"].to_numpy()
    flat_marks, n_marks = from_lists(members["marks"])
    codes, unique_marks = pd.factorize(flat_marks)
    marks = np.zeros((len(members), len(unique_marks)), bool)
    marks[lengths_to_run_ids(n_marks), codes] = True

    n_links = np.zeros(len(members), np.int64)
    regions = [(np.arange(len(members)), marks)]
    while regions:
        rows, marks = regions.pop()
        if len(rows) < 2:
            continue
        pivots = rows[:_N_PIVOTS]
        linked, in_cell = sets.divide(rows, pivots)
        should_count = np.tril(linked & ~(marks @ marks[:_N_PIVOTS].T), -1)
        n_links[rows] += should_count @ n_rows[pivots]
        n_links[pivots] += n_rows[rows] @ should_count
        rows = rows[_N_PIVOTS:]
        marks = marks[_N_PIVOTS:]
        in_cell = in_cell[_N_PIVOTS:]
        if (in_cell.sum(axis=0) ** 2).sum() > _MAX_SPLIT_RATIO * len(rows) ** 2:
            regions.append((rows, marks))
            continue
        for cell_idx, cell_mask in enumerate(in_cell.T):
            # A set's primary cell is the highest-numbered cell that contains it.
            is_replica = in_cell[cell_mask, cell_idx + 1 :].any(axis=1)
            regions.append(
                (rows[cell_mask], np.column_stack([marks[cell_mask], is_replica]))
            )
    return pa.table({"id": members["id"], "n_links": n_links})


def _assign_chunk_to_cells(threshold: Threshold, members: pa.Table) -> pa.Table:
    """Given a chunk of a region and all its pivots, add bitmasks of each set's ``linked`` pivots and ``cells``."""
    members = members.sort_by("pivot")
    pivots, rows = np.split(
        np.arange(len(members)), [len(members) - members["pivot"].null_count]
    )
    linked, in_cell = _EncodedSets(members, threshold).divide(rows, pivots)
    ids = members["id"].to_numpy()
    in_cell[np.isin(ids[rows], ids[pivots])] = False
    assignments = members.take(rows).drop_columns(["piece", "pivot"])
    for name, bits in (("linked", linked), ("cells", in_cell)):
        assignments = assignments.append_column(
            name,
            [np.packbits(bits, axis=1, bitorder="little").ravel().astype(np.int32)],
        )
    return assignments


def _set_weight() -> Column:
    return size("elements") + _SET_OVERHEAD_ELEMENTS


def _explode_bit_positions(bitmask_col: str) -> Column:
    return explode(
        expr(
            f"filter(sequence(0, {_N_PIVOTS - 1}), number -> getbit({bitmask_col}, number) = 1)"
        )
    )


def _assign_to_cells(
    members: DataFrame, columns: list[str], threshold: Threshold
) -> tuple[DataFrame, DataFrame]:
    """Select pivots for large regions and assign the remaining sets to cells in chunks, keeping ``columns``.

    Returns the assignments and the links (a, b) to the pivots. ``counts_here`` flags links not counted elsewhere.
    """
    rank = row_number().over(
        Window.partitionBy("region").orderBy(
            "eccentricity", F.hash("region", "id"), "id"
        )
    )
    pivots = (
        members.where("NOT is_core")
        .withColumn("number", rank)
        .where(col("number") <= _N_PIVOTS)
    )
    pivots = freeze(
        pivots.select(*columns, "n_pieces", (col("number") - 1).alias("pivot"))
    )
    chunks = members.select(
        *columns, expr("pmod(hash(id), n_pieces) AS piece")
    ).unionByName(
        pivots.select(
            *columns, "pivot", expr("explode(sequence(0, n_pieces - 1)) AS piece")
        ),
        True,
    )
    schema = members.select(
        *columns, expr("int(null) AS linked"), expr("int(null) AS cells")
    ).schema
    chunks = chunks.groupBy("region", "piece")
    assignments = freeze(
        chunks.applyInArrow(
            lambda chunk: _assign_chunk_to_cells(threshold, chunk), schema
        )
    )
    links = assignments.select(
        "region",
        "cells",
        "marks",
        col("id").alias("a"),
        _explode_bit_positions("linked").alias("pivot"),
    )
    pivot_lookup = pivots.selectExpr(
        "region", "pivot", "id AS b", "marks AS pivot_marks"
    )
    should_count = "(cells <> 0 OR a < b) AND NOT arrays_overlap(marks, pivot_marks) AS counts_here"
    links = lookup_join(links, pivot_lookup, region="region", pivot="pivot").selectExpr(
        "a", "b", should_count
    )
    return assignments.where("cells <> 0"), links


def _append_mark_if(condition: Column, mark: Column) -> Column:
    return when(condition, array_append("marks", mark)).otherwise(col("marks"))


def _cells_to_regions(assignments: DataFrame, with_cores: bool) -> DataFrame:
    """Convert each cell to a new region. If ``with_cores`` is set, the sets linked to its pivot form the core."""
    exploded = assignments.select(
        "*",
        col("region").alias("parent"),
        _explode_bit_positions("cells").alias("cell"),
    )
    region = xxhash64("region", "cell")
    is_replica = expr("shiftright(cells, cell) > 1")
    is_core = lit(with_cores) & (getbit("linked", "cell") == 1)
    return exploded.withColumns(
        {
            "region": region,
            "is_core": is_core,
            "marks": _append_mark_if(is_replica, region),
        }
    )


def _split_into_block_pairs(members: DataFrame) -> DataFrame:
    """Pair each non-core block with every block, as a fallback for regions that pivots cannot split."""
    block_expr = "if(is_core, n_open + pmod(hash(id), n_pieces - n_open), pmod(hash(id), n_open)) AS own"
    paired = members.selectExpr(
        "*",
        block_expr,
        "explode(sequence(0, if(is_core, n_open, n_pieces) - 1)) AS other",
    )
    region = xxhash64("region", least("own", "other"), greatest("own", "other"))
    return paired.withColumns(
        {
            "region": region,
            "marks": _append_mark_if(expr("own <> other"), xxhash64("region", "own")),
        }
    )


def _joined(
    members: DataFrame,
    threshold: Threshold,
    task_elements: int,
    join_small_regions: Callable[[DataFrame], DataFrame],
    transform_pivot_links: Callable[[DataFrame], DataFrame],
    with_cores: bool,
) -> DataFrame:
    """Partition regions until each fits in a task, then union the task results with the transformed pivot links."""

    def count_chunks(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, _set_weight()).otherwise(0)) / task_elements
        ).cast("int")

    is_core = col("is_core")
    n_candidate_pairs = (count("*").cast("double") * count_if(~is_core)).alias("pairs")
    size_aggs = (
        n_candidate_pairs,
        count_chunks(~is_core).alias("n_open"),
        (count_chunks(~is_core) + count_chunks(is_core)).alias("n_pieces"),
    )
    members = members.withColumns(
        {"is_core": lit(False), "marks": array().cast("array<long>")}
    )
    columns, results = members.columns, []
    while True:
        region_stats = members.groupBy("region").agg(
            F.sum(_set_weight()).alias("weight"), *size_aggs
        )
        large_regions = freeze(region_stats.where(col("weight") > task_elements))
        if large_regions.isEmpty():
            return reduce(DataFrame.union, [*results, join_small_regions(members)])
        results.append(
            freeze(
                join_small_regions(
                    lookup_join(members, large_regions, "left_anti", region="region")
                )
            )
        )
        large_regions = large_regions.where("pairs > 0")
        assignments, pivot_links = _assign_to_cells(
            lookup_join(members, large_regions, region="region"), columns, threshold
        )
        pair_counts = (
            _cells_to_regions(assignments, with_cores)
            .groupBy("parent", "region")
            .agg(n_candidate_pairs)
        )
        pair_counts = pair_counts.groupBy(col("parent").alias("region")).agg(
            F.sum("pairs").alias("in_cells")
        )
        unsplittable = freeze(
            large_regions.join(pair_counts, "region").where(
                col("in_cells") > _MAX_SPLIT_RATIO * col("pairs")
            )
        )
        block_pairs = _split_into_block_pairs(
            lookup_join(assignments, unsplittable, region="region")
        )
        results += [
            transform_pivot_links(pivot_links),
            freeze(join_small_regions(block_pairs)),
        ]
        members = freeze(
            _cells_to_regions(
                lookup_join(assignments, unsplittable, "left_anti", region="region"),
                with_cores,
            ).select(columns)
        )


def spanning_links(
    members: DataFrame, threshold: Threshold, task_elements: int
) -> DataFrame:
    """Return id pairs (a, b) that form the same connected components in each region as all links at ``threshold``.

    ``members`` is a materialized table of ``region``, ``id``, ``elements`` (distinct, non-empty) and ``eccentricity``.
    Sets with lower eccentricity are preferred as pivots. A task holds about ``task_elements`` elements plus the pivots.
    """

    def join_small_regions(df: DataFrame) -> DataFrame:
        grouped = df.select(_MEMBER_COLUMNS).groupBy("region")
        return grouped.applyInArrow(
            lambda table: _join_region(threshold, table), "a long, b long"
        )

    return _joined(
        members,
        threshold,
        task_elements,
        join_small_regions,
        lambda links: links["a", "b"],
        with_cores=True,
    )


def link_counts(
    members: DataFrame, threshold: Threshold, task_elements: int
) -> DataFrame:
    """Return the ``id`` of each set that has links, with ``n_links``: the sum of ``n_rows`` over its neighbours.

    ``members`` is the same as for :func:`spanning_links`, plus an ``n_rows`` column. Tasks emit partial sums rather
    than pairs, but every link is still verified, so runtime grows with the number of links.
    """

    def count_small_region_links(df: DataFrame) -> DataFrame:
        grouped = df.select(*_MEMBER_COLUMNS, "n_rows", "marks").groupBy("region")
        return grouped.applyInArrow(
            lambda table: _count_region_links(threshold, table), "id long, n_links long"
        )

    def count_pivot_links(links: DataFrame) -> DataFrame:
        directed_links = links.where("counts_here").selectExpr(
            "stack(2, a, b, b, a) AS (id, other)"
        )
        weights = members.selectExpr("id AS other", "n_rows AS n_links")
        return lookup_join(freeze(directed_links), weights, other="other").select(
            "id", "n_links"
        )

    partial_counts = _joined(
        members,
        threshold,
        task_elements,
        count_small_region_links,
        count_pivot_links,
        with_cores=False,
    )
    return (
        partial_counts.where("n_links > 0")
        .groupBy("id")
        .agg(F.sum("n_links").alias("n_links"))
    )
