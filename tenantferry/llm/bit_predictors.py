"""Prefix codes for symbols, and per-bit predictions from the counts of four contexts.

Symbols are the leaves of two binary code trees, one for word-internal and one for word-initial symbols. Each node
splits its training count roughly in half and the leaves stay in alphabetical order, so frequent symbols get short
codes, and words with a common prefix share their leading bits and the statistics for those bits.

Three predictors use fixed-size, directly indexed tables: order 0 (no context), order 2 (the last two letters) and
order 3 (the last three). Orders 2 and 3 predict only the leading bits of a symbol. The fourth predictor uses the
hashed word context, whose counts grow with the corpus and are stored in a sharded table.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from tenantferry.llm.arrays import (
    firsts,
    lengths_to_offsets,
    concat_row_prefixes,
    slices_by_weight,
)
from tenantferry.llm.mixer import (
    N_GATES,
    N_LEVELS,
    N_LEVEL_COMBINATIONS,
    TOP_LEVEL,
    quantize_log_odds,
)
from tenantferry.llm.spelling import SUFFIX_BITS, N_INNER

# For orders 2 and 3: the number of suffix bits used as context, and the number of leading code bits predicted.
_ORDERS = ((SUFFIX_BITS - 5, 11), (SUFFIX_BITS, 7))
_FIRST_SLOTS = lengths_to_offsets([1 << width + depth for width, depth in _ORDERS])
N_SLOTS = int(_FIRST_SLOTS[-1])

_PATH_BITS = 32
# Predictions for this many consecutive branches are packed into one table entry, so one lookup fetches them all.
_BRANCHES_PER_ENTRY, _LEVEL_BITS = 3, 5
# Number of symbols processed per chunk, sized to fit in the CPU cache.
_PIECE = 1 << 13
# For each depth and byte value, a row filled with that byte from that depth onward.
_TAILS = (
    np.triu(np.ones(_PATH_BITS, np.uint8))[:, None]
    * np.arange(256, dtype=np.uint8)[:, None]
)


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Map each count to a log-scale bucket index that preserves its five most significant bits."""
    return np.maximum((counts.astype(np.float32).view(np.int32) >> 19) - (126 << 4), 0)


def _verdicts() -> np.ndarray:
    """Build a lookup table from the quantized counts for and against a bit to its confidence and log-odds level."""
    n_same = (np.arange(1024, dtype=np.int32) + (126 << 4) << 19).view(
        np.float32
    ).astype(np.float64)[:, None] // 1
    total = n_same + n_same.T
    is_deterministic = n_same * n_same.T == 0
    confidence = np.where(
        is_deterministic, np.digitize(total, [1, 2, 4]), 4 + np.digitize(total, [6, 32])
    )
    return (
        confidence * N_LEVELS
        + TOP_LEVEL
        + quantize_log_odds(np.log(n_same + 0.4) - np.log(n_same.T + 0.4))
    ).astype(np.uint8)


def _build_code_tree(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the path to each leaf, most significant bit first, and its length."""
    # Smooth the weights so that no path overflows its integer.
    edges = np.append(0, np.cumsum(counts + max(0.25, counts.sum() / 2**25)))
    midpoints = (edges[:-1] + edges[1:]) / 2
    leaves = np.arange(len(counts))
    paths = np.zeros(len(counts), np.uint32)
    lengths = np.zeros(len(counts), np.uint8)
    bounds = leaves[[0, -1]] + [0, 1]
    for depth in range(_PATH_BITS):
        sizes = np.diff(bounds)
        if sizes.max() == 1:
            break
        low = bounds[:-1][sizes > 1]
        high = bounds[1:][sizes > 1]
        splits = np.searchsorted(midpoints, (edges[low] + edges[high]) / 2).clip(
            low + 1, high - 1
        )
        active_leaves = np.flatnonzero((sizes > 1).repeat(sizes))
        paths[active_leaves[active_leaves >= splits.repeat(high - low)]] |= (
            1 << _PATH_BITS - 1 - depth
        )
        lengths[active_leaves] += 1
        bounds = np.sort(np.append(bounds, splits))
    return paths, lengths


def _find_branch_nodes(
    is_first: np.ndarray, paths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
    """Return the nodes where each context's sorted paths diverge, and the slice of those nodes at each depth.

    The cells under a node form a contiguous range. Each node is returned as the start of that range, the start of its
    second branch, and the end of the range.
    """
    depths = np.full(len(paths), _PATH_BITS, np.uint8)
    depths[1:] = _PATH_BITS - np.frexp((paths[1:] ^ paths[:-1]) * ~is_first[1:])[1]
    order = np.argsort(depths, kind="stable")
    bounds = np.searchsorted(
        depths, np.arange(_PATH_BITS + 1, dtype=np.uint8), sorter=order
    ).tolist()
    by_depth = [
        (depth, slice(start, stop))
        for depth, (start, stop) in enumerate(pairwise(bounds))
        if start < stop
    ]
    middle = order[: bounds[-1]]
    other_end = np.arange(len(paths))
    low, last = middle - 1, middle.copy()
    for _, nodes in reversed(by_depth):
        low[nodes], last[nodes] = starts, ends = other_end.take(
            low[nodes]
        ), other_end.take(last[nodes])
        other_end[starts], other_end[ends] = ends, starts
    return low, middle, last + 1, by_depth


class SymbolCode:
    """A prefix code for all symbols, built from their training frequencies."""

    def __init__(self, counts: np.ndarray):
        trees = map(_build_code_tree, np.split(counts.astype(np.float64), [N_INNER]))
        self.paths, self.lengths = map(np.concatenate, zip(*trees))
        self._verdicts = _verdicts()

    def verdict(self, n_same: np.ndarray, n_other: np.ndarray) -> np.ndarray:
        """Return a one-byte prediction (confidence and log-odds level) from the counts for and against a bit."""
        return self._verdicts.take(
            _quantize_counts(n_same) << 10 | _quantize_counts(n_other)
        )

    def verdicts(
        self,
        contexts: np.ndarray,
        symbols: np.ndarray,
        counts: np.ndarray,
        wanted: np.ndarray,
        left_out: int = 0,
    ) -> np.ndarray:
        """Predict every bit of the cells indexed by ``wanted``, holding out ``left_out`` occurrences of that cell.

        Cells must be distinct, grouped by context and sorted by symbol within each context. ``wanted`` may be
        unsorted and may contain duplicates.
        """
        is_first = firsts(contexts)
        predictions = np.empty((len(contexts), _PATH_BITS), np.uint8)
        bounds = np.append(np.flatnonzero(is_first), len(contexts))
        for chunk in slices_by_weight(np.diff(bounds), 4 * _PIECE):
            cells = slice(bounds[chunk.start], bounds[chunk.stop])
            self._judge(
                predictions[cells],
                is_first[cells],
                self.paths.take(symbols[cells]),
                counts[cells],
                left_out,
            )
        return concat_row_prefixes(predictions, self.lengths.take(symbols), wanted)

    def _judge(
        self,
        out: np.ndarray,
        is_first: np.ndarray,
        paths: np.ndarray,
        counts: np.ndarray,
        left_out: int,
    ) -> None:
        """Write one row of bit predictions per cell to ``out``. The cells must cover complete contexts.

        A prediction changes only at a branch node, and there are fewer of those than cells. Working down from the root,
        each node copies its row to the first cell of both branches, with the prediction that holds until the next node.
        """
        low, middle, high, by_depth = _find_branch_nodes(is_first, paths)
        prefix_sums = lengths_to_offsets(counts)
        roots = np.flatnonzero(is_first)
        deterministic_lookup = self._verdicts[:, 0].copy()
        row_view = out.view(f"V{_PATH_BITS}").ravel()
        root_buckets = _quantize_counts(
            np.diff(prefix_sums.take(roots), append=prefix_sums[-1]) - left_out
        )
        row_view[roots] = (
            _TAILS[0]
            .take(deterministic_lookup.take(root_buckets), axis=0)
            .view(row_view.dtype)
            .ravel()
        )

        branch_counts = np.diff(prefix_sums.take([low, middle, high]), axis=0)
        node_predictions = self.verdict(branch_counts - left_out, branch_counts[::-1])
        tail_predictions = deterministic_lookup.take(
            _quantize_counts(branch_counts - left_out)
        )
        for depth, nodes in by_depth:
            rows = out.take(low[nodes], axis=0)
            for branch, first_cells in enumerate((low, middle)):
                rows ^= _TAILS[depth].take(
                    rows[:, -1] ^ tail_predictions[branch, nodes], axis=0
                )
                rows[:, depth] = node_predictions[branch, nodes]
                row_view[first_cells[nodes]] = rows.view(row_view.dtype).ravel()

    def slots(self, suffixes: np.ndarray, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the counter slots for orders 2 and 3, indexed by preceding suffix and the symbol's leading bits."""
        paths = self.paths.take(symbols)
        for offset, (width, depth) in zip(_FIRST_SLOTS, _ORDERS):
            yield offset + (
                (suffixes.astype(np.int64) & (1 << width) - 1) << depth
                | paths >> _PATH_BITS - depth
            )


class Predictors:
    """Lookup tables for the three fixed-size predictors, holding out ``left_out`` occurrences of each symbol."""

    def __init__(
        self,
        code: SymbolCode,
        symbol_counts: np.ndarray,
        slot_counts: np.ndarray,
        left_out: int = 0,
    ):
        self.code = code
        symbols = np.arange(len(symbol_counts))
        width = max(code.lengths.max(), *(depth for _, depth in _ORDERS))
        self._plain = np.zeros((len(symbols), width), np.uint8)
        predictions = code.verdicts(
            symbols < N_INNER,
            symbols,
            symbol_counts.astype(np.int64),
            symbols,
            left_out,
        )
        self._plain[np.arange(width) < code.lengths[:, None]] = predictions % N_LEVELS
        # Offset the levels of word-internal symbols above all others so their bits can be identified later.
        self._plain[:N_INNER] += N_LEVELS

        # For each tree height above the slots, compute the log-odds level of the branch leading to each node.
        levels_by_height, counts = [], slot_counts
        for _ in range(max(depth for _, depth in _ORDERS)):
            parent_counts = counts[0::2] + counts[1::2]
            nodes, levels = np.flatnonzero((parent_counts > 0).repeat(2)), np.full(
                len(counts), TOP_LEVEL, np.uint8
            )
            levels[nodes] = (
                code.verdict(counts[nodes] - left_out, counts[nodes ^ 1]) % N_LEVELS
            )
            levels_by_height.append(levels)
            counts = parent_counts
        self._entries = [
            levels.astype(np.int16)
            for levels in levels_by_height[::_BRANCHES_PER_ENTRY]
        ]
        for height, levels in enumerate(levels_by_height):
            table_index, field_index = divmod(height, _BRANCHES_PER_ENTRY)
            if field_index:
                subtree_entries = self._entries[table_index].reshape(len(levels), -1)
                subtree_entries |= np.left_shift(
                    levels, _LEVEL_BITS * field_index, dtype=np.int16
                )[:, None]

    def _letters(self, suffixes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the order-2 and order-3 levels packed into one integer, indexed by depth and symbol."""
        packed_levels = np.zeros(
            (max(depth for _, depth in _ORDERS), len(symbols)), np.int16
        )
        for slots, (_, depth) in zip(self.code.slots(suffixes, symbols), _ORDERS):
            packed_levels *= N_LEVELS
            packed_levels[depth:] += TOP_LEVEL
            for height in range(depth):
                if height % _BRANCHES_PER_ENTRY == 0:
                    entries = self._entries[height // _BRANCHES_PER_ENTRY].take(
                        slots >> height
                    )
                packed_levels[depth - 1 - height] += entries & (1 << _LEVEL_BITS) - 1
                entries >>= _LEVEL_BITS
        return packed_levels

    def situations(
        self, suffixes: np.ndarray, symbols: np.ndarray, word_predictions: np.ndarray
    ) -> np.ndarray:
        """Return the packed mixer input for every bit of the symbols, given the hashed word context's predictions.

        The gate is selected by the confidence of the word prediction and by whether the symbol is word-internal.
        """
        mixer_inputs = np.empty(len(word_predictions), np.int32)
        offset = 0
        letter_levels = np.full(
            (min(_PIECE, len(symbols)), self._plain.shape[1]),
            N_LEVELS**2 // 2,
            np.int16,
        )
        for start in range(0, len(symbols), _PIECE):
            chunk = symbols[start : start + _PIECE].astype(np.intp)
            for depth, levels in enumerate(
                self._letters(suffixes[start : start + _PIECE], chunk)
            ):
                letter_levels[: len(chunk), depth] = levels
            rows = self._plain.take(chunk, axis=0).astype(np.int16)
            rows *= N_LEVELS**2
            rows += letter_levels[: len(chunk)]
            lower = concat_row_prefixes(
                rows, self.code.lengths.take(chunk), np.arange(len(chunk))
            )
            bit_slice = slice(offset, offset := offset + len(lower))
            upper = (lower >= N_LEVELS**3) * np.int16(
                N_GATES // 2 * N_LEVELS - 1
            ) + word_predictions[bit_slice]
            np.multiply(upper, N_LEVELS**3, out=mixer_inputs[bit_slice], dtype=np.int32)
            mixer_inputs[bit_slice] += lower
        return mixer_inputs
