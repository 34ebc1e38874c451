"""Exact counts of the symbols that follow each hashed context, in a table that grows with the corpus.

A cell is a (context, symbol) pair. The table is sharded by context and never collected: text blocks send their
distinct cells to the shards, first for counting and later for lookups. Cells for the same shard are packed into one
shuffle row, called a message. Messages are sliced from whole columns and are never empty, so they never outnumber
the cells. Contexts are run-length encoded, and most counts fit in one byte.

A context has at most one cell per symbol. Frequently queried contexts are replicated across several shards.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, sequence, shiftright

from tenantferry.llm.arrays import (
    firsts,
    from_blobs,
    mix64,
    lengths_to_offsets,
    stable_argsort,
    concat_ranges,
    run_sums,
    to_blobs,
)
from tenantferry.llm.tables import settled
from tenantferry.operators.rows import union_all
from tenantferry.operators.sizes import get_shuffle_partitions

SHARD_CELLS = 1 << 20
# Blocks whose IDs differ only in this many low bits form a run, which a single task reads in order.
RUN_SHIFT = 16
_SHARDS_PER_TASK = 16
# Requests and responses are several times the size of their text, so lookups are split into up to this many passes.
_NUM_PASSES = 4
_PACKED_DTYPES = {
    "contexts": np.uint64,
    "symbols": np.int32,
    "counts": np.uint8,
    "large_counts": np.int64,
}
_CELLS_SCHEMA = ", ".join(f"{name} binary" for name in _PACKED_DTYPES)
_MESSAGE_SCHEMA = f"shard int, block long, {_CELLS_SCHEMA}"
_LARGE_COUNT = 255


class Cells(NamedTuple):
    contexts: np.ndarray
    symbols: np.ndarray
    counts: np.ndarray

    def take(self, indices: np.ndarray) -> "Cells":
        return Cells(*(values.take(indices) for values in self))


# Maps a block's symbols to its cells, each with a count of 1. The high bits of each context are a hash.
CellExtractor = Callable[[np.ndarray], Cells]
# Maps cells and the indices of the requested ones to their concatenated results and the byte length of each result.
LookupFn = Callable[[Cells, np.ndarray], tuple[np.ndarray, np.ndarray]]
# A block's row, its cells, and their concatenated lookup results.
LookupResult = tuple[pa.RecordBatch, Cells, np.ndarray]


def pack_symbols(symbols: np.ndarray) -> pa.Array:
    """Serialize a block for storage and shuffling. Symbols are split into byte planes, which compress quickly."""
    planes = symbols.astype("<i4", copy=False).view(np.uint8).reshape(-1, 4).T.ravel()
    return pa.array([pa.compress(planes, "zstd", asbytes=True)])


def unpack_symbols(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Deserialize each block's ``symbols`` into an array of length ``n_symbols``."""
    for batch in batches:
        for n_symbols, packed in zip(batch["n_symbols"].to_pylist(), batch["symbols"]):
            planes = np.frombuffer(
                pa.decompress(packed.as_buffer(), 4 * n_symbols, "zstd"), np.uint8
            )
            yield np.stack(planes.reshape(4, -1), axis=1).view("<i4").ravel()


def _find_runs(is_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run."""
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(is_first))


class _SortOrder(NamedTuple):
    """A sort permutation of cells, with a mask of the sorted cells that differ from their predecessor."""

    order: np.ndarray
    is_first: np.ndarray

    def places(self) -> np.ndarray:
        """Return the index of each input cell among the deduplicated cells."""
        inverse = np.empty(len(self.order), np.int32)
        inverse[self.order] = self.is_first.cumsum(dtype=np.int32) - 1
        return inverse


def _aggregate_cells(cells: Cells) -> tuple[Cells, _SortOrder]:
    """Sum counts by context and symbol. Return the distinct cells and the sort order of the input."""
    starts, sizes = _find_runs(firsts(cells.contexts))
    context_keys = (
        pd.factorize(cells.contexts.take(starts))[0]
        << int(cells.symbols.max(initial=0)).bit_length()
    )
    keys = context_keys.repeat(sizes) | cells.symbols
    order = stable_argsort(keys)
    starts = np.flatnonzero(is_first := firsts(keys.take(order)))
    prefix_sums = lengths_to_offsets(cells.counts.take(order))
    first_idx = order.take(starts)
    counts = np.diff(prefix_sums.take(starts), append=prefix_sums[-1])
    return Cells(
        cells.contexts.take(first_idx), cells.symbols.take(first_idx), counts
    ), _SortOrder(order, is_first)


def _sort_cells_by_shard(cells: Cells, shards: np.ndarray) -> _SortOrder:
    """Order a block's cells by shard, context and symbol with a single sort.

    The sort key holds only part of the context. In the rare case that two contexts collide on that part, a cell may be
    sent more than once, and its shard sums the duplicates.
    """
    shard_bits, symbol_bits = (
        int(values.max(initial=0)).bit_length() for values in (shards, cells.symbols)
    )
    context_bits = max(1, 63 - len(shards).bit_length() - shard_bits - symbol_bits)
    keys = (cells.contexts << shard_bits >> 64 - context_bits).view(np.int64)
    keys |= shards << context_bits
    keys <<= symbol_bits
    keys |= cells.symbols
    order = stable_argsort(keys)
    return _SortOrder(
        order, firsts(cells.contexts.take(order)) | firsts(cells.symbols.take(order))
    )


def _pack_messages(
    cells: Cells, shards: np.ndarray, block_id: int = -1
) -> pa.RecordBatch:
    """Pack shard-sorted cells into messages. Lookup requests omit counts; table data uses a block ID of -1."""
    starts, sizes = _find_runs(is_message_start := firsts(shards))
    is_context_start = firsts(cells.contexts) | is_message_start
    counts, n_counts = (
        (cells.counts, sizes) if block_id < 0 else (cells.counts[:0], 0 * sizes)
    )

    def pack_masked(values: np.ndarray, mask: np.ndarray) -> pa.Array:
        indices = np.flatnonzero(mask)
        return to_blobs(
            values.take(indices),
            np.diff(np.searchsorted(indices, starts), append=len(indices)),
        )

    return pa.record_batch(
        {
            "shard": shards.take(starts).astype(np.int32),
            "block": np.full(len(starts), block_id),
            "contexts": pack_masked(cells.contexts, is_context_start),
            "symbols": to_blobs(cells.symbols << 1 | is_context_start, sizes),
            "counts": to_blobs(
                np.minimum(counts, _LARGE_COUNT).astype(np.uint8), n_counts
            ),
            "large_counts": pack_masked(counts, counts >= _LARGE_COUNT),
        }
    )


def _build_block_messages(
    cells: Cells, shards: np.ndarray, block_id: int = -1
) -> pa.RecordBatch:
    """Build the messages for one block, merging duplicate cells."""
    order, is_first = _sort_cells_by_shard(cells, shards)
    starts, counts = _find_runs(is_first)
    idx = order.take(starts)
    return _pack_messages(
        Cells(cells.contexts.take(idx), cells.symbols.take(idx), counts),
        shards.take(idx),
        block_id,
    )


def _unpack_cells(messages: Iterable[pa.RecordBatch]) -> tuple[Cells, np.ndarray]:
    """Return the unpacked cells and the number per message. Requests must come last; their cells get a count of 0."""
    columns = map(
        from_blobs,
        pa.Table.from_batches(messages).select([*_PACKED_DTYPES]).columns,
        _PACKED_DTYPES.values(),
    )
    (contexts, _), (tagged, sizes), (small_counts, _), (large_counts, _) = columns
    tagged, counts = tagged.astype(np.int32), np.zeros(len(tagged), np.int64)
    counts[: len(small_counts)] = small_counts
    counts[np.flatnonzero(small_counts == _LARGE_COUNT)] = large_counts
    return (
        Cells(
            contexts.astype(np.uint64).repeat(_find_runs(tagged & 1 == 1)[1]),
            tagged >> 1,
            counts,
        ),
        sizes,
    )


def _group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Split a stream of batches sorted by ``key`` into one group per key value."""
    batch_bounds = (
        (batch, [*np.flatnonzero(firsts(batch[key].to_numpy())), len(batch)])
        for batch in batches
    )
    runs = (
        batch[start:stop]
        for batch, bounds in batch_bounds
        for start, stop in pairwise(bounds)
    )
    return (group for _, group in groupby(runs, lambda run: run[key][0].as_py()))


def iter_shard_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[Cells]:
    """Yield the aggregated cells of each shard in a partition."""
    return (
        _aggregate_cells(_unpack_cells(messages)[0])[0]
        for messages in _group_sorted_batches(batches, "shard")
    )


def _repartition_by_group(df: DataFrame, n_groups: int, group_id: Column) -> DataFrame:
    n_partitions = max(
        min(n_groups, get_shuffle_partitions(df.sparkSession)),
        n_groups // _SHARDS_PER_TASK,
        1,
    )
    return df.repartitionById(n_partitions, group_id)


class _Shards(NamedTuple):
    """Assigns contexts to shards. Each has one shard, but ``hot`` contexts span ``n_pieces`` consecutive shards."""

    count: int
    hot: np.ndarray = np.zeros(0, np.int64)
    n_pieces: np.ndarray = np.zeros(0, np.int64)

    @classmethod
    def sized(cls, n_cells: int, loads: pa.Table, shard_cells: int) -> "_Shards":
        n_pieces = -(-2 * loads["load"].to_numpy() // shard_cells)
        return cls(n_cells // shard_cells + 1, loads["context"].to_numpy(), n_pieces)

    def pieces(self, contexts: np.ndarray) -> np.ndarray:
        hot_idx = pd.Index(self.hot).get_indexer(contexts.view(np.int64))
        return np.append(np.minimum(self.n_pieces, self.count), 1).astype(np.int32)[
            hot_idx
        ]

    def of(self, contexts: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
        shards = ((contexts >> 32) * self.count >> 32).view(np.int64)
        shards += np.fmod(salts, self.pieces(contexts))
        shards[shards >= self.count] -= self.count
        return shards

    def asked_by(self, block_id: int, contexts: np.ndarray) -> np.ndarray:
        return self.of(contexts, int(mix64(np.array([block_id]))[0] >> 33))


def _partition_by_shard(shards: _Shards, messages: DataFrame) -> DataFrame:
    return _repartition_by_group(
        messages, shards.count, col("shard")
    ).sortWithinPartitions("shard", "block")


def _estimate_context_counts(
    blocks: DataFrame, extract_cells: CellExtractor, min_count: int
) -> pa.Table:
    """Sample each block to estimate which contexts occur at least ``min_count`` times. This only affects sharding."""

    def estimate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for symbols in unpack_symbols(batches):
            contexts, counts = np.unique(
                extract_cells(symbols[: 1 << 15]).contexts, return_counts=True
            )
            loads = counts * len(symbols) // max(1, counts.sum())
            yield pa.record_batch(
                {
                    "context": contexts.view(np.int64)[counts > 1],
                    "load": loads[counts > 1],
                }
            )

    loads = (
        blocks.mapInArrow(estimate, "context long, load long")
        .groupBy("context")
        .agg(F.sum("load").alias("load"))
    )
    return (
        loads.where(col("load") >= min_count)
        .orderBy(desc("load"))
        .limit(1 << 16)
        .toArrow()
    )


def _total(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def count_cells(
    blocks: DataFrame, extract_cells: CellExtractor, shard_cells: int
) -> DataFrame:
    """Count the cells in materialized ``blocks`` (``symbols``, ``n_symbols``). Return one row per non-empty shard."""
    shards = _Shards.sized(
        _total(blocks, "n_symbols"),
        _estimate_context_counts(blocks, extract_cells, shard_cells // 2),
        shard_cells,
    )

    def count_per_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for symbols in unpack_symbols(batches):
            cells = extract_cells(symbols)
            yield _build_block_messages(
                cells, shards.of(cells.contexts, salts=cells.symbols)
            )

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in iter_shard_cells(batches):
            n_cells = len(cells.counts)
            yield _pack_messages(cells, np.zeros(n_cells, np.int8)).select(
                [*_PACKED_DTYPES]
            ).append_column("n", [n_cells])

    return _partition_by_shard(
        shards, blocks.mapInArrow(count_per_block, _MESSAGE_SCHEMA)
    ).mapInArrow(merge_counts, f"{_CELLS_SCHEMA}, n long")


def _build_responses(
    messages: list[pa.RecordBatch], lookup_fn: LookupFn
) -> pa.RecordBatch:
    """Build a response for each request to a shard, containing the lookup results and their lengths."""
    cells, sizes = _unpack_cells(messages)
    headers = pa.concat_batches(
        [batch.select(["shard", "block"]) for batch in messages]
    )
    is_request = headers["block"].to_numpy() >= 0
    cells, sort_order = _aggregate_cells(cells)
    results, lengths = lookup_fn(cells, sort_order.places()[sizes[~is_request].sum() :])
    responses = headers.filter(is_request).append_column(
        "answers", to_blobs(results, run_sums(lengths, sizes[is_request], np.int64))
    )
    return responses.append_column(
        "lengths", to_blobs(lengths.astype(np.uint8), sizes[is_request])
    )


def _merge_responses(
    batches: Iterable[pa.RecordBatch], extract_cells: CellExtractor, shards: _Shards
) -> Iterator[LookupResult]:
    """Merge each block with the responses that follow it. The request order is recomputed to avoid shuffling it."""
    for first, *rest in _group_sorted_batches(batches, "block"):
        cells = extract_cells(next(unpack_symbols([first])))
        result_idx = _sort_cells_by_shard(
            cells, shards.asked_by(first["block"][0].as_py(), cells.contexts)
        ).places()
        responses = pa.Table.from_batches([first[1:], *rest])
        results, lengths = (
            from_blobs(responses[column], np.uint8)[0]
            for column in ("answers", "lengths")
        )
        yield first[:1], cells, from_blobs(
            to_blobs(results, lengths).take(result_idx), np.uint8
        )[0]


def _split_into_passes(blocks: DataFrame, n_passes: int) -> list[DataFrame]:
    """Split blocks into similarly sized passes of whole runs. Each is an ID range, so it scans only its own files."""
    if n_passes == 1:
        return [blocks]
    size_weighted = blocks.select(
        "block", explode(sequence(lit(0), shiftright("n_symbols", 14)))
    )
    quantiles = size_weighted.approxQuantile(
        "block", [i / n_passes for i in range(1, n_passes)], 0.001
    )
    bounds = [
        0,
        *(int(quantile) >> RUN_SHIFT << RUN_SHIFT for quantile in quantiles),
        1 << 63,
    ]
    return [
        blocks.where(col("block").between(start, stop - 1))
        for start, stop in pairwise(bounds)
        if start < stop
    ]


@dataclass(frozen=True)
class ContextTable:
    """The materialized result of :func:`count_cells`. Each task processes about ``shard_cells`` cells at a time."""

    pieces: DataFrame
    shard_cells: int

    def _sent_to(self, shards: _Shards) -> DataFrame:
        def route_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for cells, _ in (
                _unpack_cells([batch.slice(row, 1)])
                for batch in batches
                for row in range(len(batch))
            ):
                starts, sizes = _find_runs(firsts(cells.contexts))
                contexts = cells.contexts.take(starts)
                runs = np.arange(len(starts))
                n_replicas = shards.pieces(contexts)
                for salt in range(n_replicas.max()):
                    runs = runs[n_replicas[runs] > salt]
                    order = stable_argsort(targets := shards.of(contexts[runs], salt))
                    runs = runs[order]
                    targets = targets[order].astype(np.int32)
                    yield _pack_messages(
                        cells.take(concat_ranges(starts[runs], sizes[runs])),
                        targets.repeat(sizes[runs]),
                    )

        return self.pieces.mapInArrow(route_cells, _MESSAGE_SCHEMA)

    def by_context(self) -> DataFrame:
        """Repartition the table by context so that :func:`iter_shard_cells` can read each partition."""
        shards = _Shards(_total(self.pieces, "n") // self.shard_cells + 1)
        return _partition_by_shard(shards, self._sent_to(shards))

    def map_blocks(
        self,
        blocks: DataFrame,
        extract_cells: CellExtractor,
        lookup_fn: LookupFn,
        map_fn: Callable[[Iterable[LookupResult]], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply ``map_fn`` to the materialized ``blocks`` and their lookup results. ``block`` must be a unique ID."""
        n_blocks = blocks.count()
        n_symbols = _total(blocks, "n_symbols")
        n_passes = min(
            _NUM_PASSES, n_symbols // (_SHARDS_PER_TASK * self.shard_cells) + 1
        )
        loads = _estimate_context_counts(
            blocks, extract_cells, n_passes * self.shard_cells // 2
        )
        shards = _Shards.sized(
            n_passes * _total(self.pieces, "n") + n_symbols,
            loads,
            n_passes * self.shard_cells,
        )
        run_id = shiftright("block", RUN_SHIFT)

        def build_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, symbols in zip(
                    batch["block"].to_pylist(), unpack_symbols([batch])
                ):
                    cells = extract_cells(symbols)
                    yield _build_block_messages(
                        cells, shards.asked_by(block_id, cells.contexts), block_id
                    )

        def handle_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _build_responses([*messages], lookup_fn)
                for messages in _group_sorted_batches(batches, "shard")
            )

        def run_pass(subset: DataFrame) -> DataFrame:
            shard_inputs = _partition_by_shard(
                shards,
                subset.mapInArrow(build_requests, _MESSAGE_SCHEMA).union(
                    self._sent_to(shards)
                ),
            )
            responses = shard_inputs.mapInArrow(
                handle_requests, "shard int, block long, answers binary, lengths binary"
            )
            by_run = _repartition_by_group(
                union_all(subset, responses), n_blocks // n_passes, F.hash(run_id)
            )
            sorted_df = by_run.sortWithinPartitions("block", "shard")
            return sorted_df.mapInArrow(
                lambda batches: map_fn(
                    _merge_responses(batches, extract_cells, shards)
                ),
                schema,
            )

        passes = [
            settled(blocks.sparkSession, partial(run_pass, subset))
            for subset in _split_into_passes(blocks, n_passes)
        ]
        return reduce(DataFrame.union, passes)
