"""Find exact and approximate matches of benchmark passages in documents using the q-gram lemma.

A passage of n characters that occurs with at most k edits keeps at least ``n + 1 - q * (k + 1)`` of its q-grams, and
they lie on k + 1 adjacent diagonals of the alignment. Shared q-grams are therefore counted in overlapping bands of
diagonals, and only bands that reach this threshold are verified by banded alignment. The filter has no false negatives
(Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches over a given length", 2006).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    collect_list,
    explode,
    ifnull,
    make_valid_utf8,
    size,
    sort_array,
    struct,
)

from tenantferry.llm.arrays import (
    firsts,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    slices_by_weight,
    to_lists,
)
from tenantferry.llm.tables import (
    document_key,
    split_item_blocks,
    settled,
    unpack_row,
    join_document_results,
)
from tenantferry.llm.words import iter_text_chunks

_MATCHES = "array<struct<item_id: long, start: long, end: long, n_passages: long, edits: long>>"
_SPACE = 0x20
_SLOT_BITS = 22
# Number of q-gram hits, or alignment matrix cells, that a task holds in memory at once.
_WORK_ITEMS = 1 << 19
# One alignment gives a lower bound on the edit distance of this many neighbouring passages.
_NEIGHBOURS = 48


@dataclass(frozen=True)
class MatchRule:
    """Defines a leak: a match of one of an item's passages with at most ``edit_rate`` edits per character.

    A passage is any ``passage_chars`` consecutive characters of an item. A shorter item is a single passage with a
    smaller edit budget. Matching is case-insensitive and collapses runs of whitespace and punctuation to one space. All
    items are searched by default; raise ``min_chars`` to exclude short ones like "yes". ``q`` only affects performance.
    """

    passage_chars: int = 80
    min_chars: int = 1
    edit_rate: float = 0.1
    q: int = 8

    def __post_init__(self):
        if self.q < 1 or not 1 <= self.min_chars <= self.passage_chars:
            raise ValueError("need q >= 1 and 1 <= min_chars <= passage_chars")
        if self.gram_chars(self.passage_chars) < self.q:
            raise ValueError(
                "so many edits could leave no q-gram intact; lower q or edit_rate"
            )

    def edits(self, length: np.ndarray | int) -> np.ndarray:
        return np.floor(length * self.edit_rate + 1e-9).astype(np.int64)

    def gram_chars(self, length: np.ndarray | int) -> np.ndarray:
        """Return ``q``, reduced for passages so short that the allowed edits could leave no q-gram intact."""
        return np.minimum(self.q, length // (self.edits(length) + 1))

    def shared_grams(self, length: np.ndarray) -> np.ndarray:
        return length + 1 - self.gram_chars(length) * (self.edits(length) + 1)

    @property
    def bin_width(self) -> int:
        """Diagonals per bin. Bands span two bins and overlap by one, so every match fits entirely within some band."""
        return int(self.edits(self.passage_chars)) + 1


class _NormalizedTexts(NamedTuple):
    """Concatenated normalized texts: code points, per-text offsets, and the mapping back to raw text positions."""

    chars: np.ndarray
    offsets: np.ndarray
    raw_positions: np.ndarray
    raw_offsets: np.ndarray

    def owner(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1


def _build_normalization_table() -> np.ndarray:
    """Build a lookup table that lowercases BMP alphanumerics and maps all other BMP characters to spaces."""
    table = np.arange(0x110000, dtype=np.uint32)
    table[:0x10000] = [
        ord(char.lower()[0]) if char.isalnum() else _SPACE
        for char in map(chr, range(0x10000))
    ]
    return table


def _normalize_texts(texts: list[str], table: np.ndarray) -> _NormalizedTexts:
    """Each text without leading spaces, with single ones inside, and with one at its end if it has any other."""
    chars = table.take(
        np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    )
    keep_mask = chars != _SPACE
    keep_mask[1:] |= chars[:-1] != _SPACE
    positions = np.flatnonzero(keep_mask)
    raw_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    return _NormalizedTexts(
        chars[positions],
        np.searchsorted(positions, raw_offsets),
        positions,
        raw_offsets,
    )


def _hash_qgrams(chars: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions only inflate the hit counts, so no matches are missed."""
    slots = np.zeros(max(0, len(chars) - q + 1), np.uint32)
    for shift in range(q):
        slots += chars[shift : shift + len(slots)]
        slots *= 0x9E3779B1
    return slots >> (32 - _SLOT_BITS)


class _Benchmark:
    """A block of benchmark items, with one index per required q-gram length."""

    def __init__(self, items: pa.Table, rule: MatchRule):
        self.item_ids = items["item_id"].combine_chunks()
        self.table = _build_normalization_table()
        text = _normalize_texts(items["text"].to_pylist(), self.table)
        lengths = np.minimum(np.diff(text.offsets) - 1, rule.passage_chars)
        gram_lengths = np.unique(rule.gram_chars(lengths[lengths >= rule.min_chars]))
        self.indexes = [_QGramIndex(text, rule, q) for q in gram_lengths.tolist()]

    def matches(self, texts: list[str]) -> pa.ListArray:
        """For each text, return the benchmark items that have a matching passage."""
        docs = _normalize_texts(texts, self.table)
        leaks = np.hstack(
            [np.zeros((6, 0), np.int64), *(index.leaks(docs) for index in self.indexes)]
        )
        doc, item, *details = leaks.take(np.argsort(leaks[0], kind="stable"), axis=1)
        names = ["item_id", "start", "end", "n_passages", "edits"]
        rows = pa.StructArray.from_arrays([self.item_ids.take(item), *details], names)
        return to_lists(rows, np.bincount(doc, minlength=len(texts)))


class _QGramIndex:
    """The passages and inverted q-gram index for items searched with gram length ``q``."""

    def __init__(self, text: _NormalizedTexts, rule: MatchRule, q: int):
        self.text = text
        self.rule = rule
        self.q = q
        self.width = rule.bin_width
        lengths = np.diff(self.text.offsets) - 1
        passage_chars = lengths.clip(0, rule.passage_chars)
        is_indexed = (lengths >= rule.min_chars) & (rule.gram_chars(passage_chars) == q)
        n_passages = np.where(is_indexed, lengths - passage_chars + 1, 0)
        self.item = lengths_to_run_ids(n_passages)
        self.start, self.length = (
            concat_ranges(self.text.offsets[:-1], n_passages),
            passage_chars[self.item],
        )
        self.end = self.start + self.length
        self.item_bound = rule.shared_grams(passage_chars)

        positions = concat_ranges(
            self.text.offsets[:-1], np.where(n_passages > 0, lengths - q + 1, 0)
        )
        slots = _hash_qgrams(self.text.chars, q)[positions]
        self.postings = positions[np.argsort(slots)]
        self.posting_item = self.text.owner(self.postings)
        self.slot_offsets = lengths_to_offsets(
            np.bincount(slots, minlength=1 << _SLOT_BITS)
        ).astype(np.int32)
        self.slot_used = np.diff(self.slot_offsets) > 0

    def leaks(self, docs: _NormalizedTexts) -> np.ndarray:
        """Return one column per matching document-item pair: (doc, item, start, end, passage count, minimum edits)."""
        regions = np.unique(
            np.concatenate([np.zeros((0, 3), np.int64), *self._regions(docs)]), axis=0
        )
        aligned = np.column_stack([regions[:, :2], self._alignments(docs, regions)])
        doc, passage, edits, end = aligned[
            aligned[:, 2] <= self.rule.edits(self.length[aligned[:, 1]])
        ].T
        match_start = np.maximum(end - self.length[passage], docs.offsets[doc])
        group_starts = np.flatnonzero(firsts(doc) | firsts(self.item[passage]))
        fields = [
            np.minimum.reduceat(
                docs.raw_positions[match_start] - docs.raw_offsets[doc], group_starts
            ),
            np.maximum.reduceat(
                docs.raw_positions[end - 1] + 1 - docs.raw_offsets[doc], group_starts
            ),
            np.add.reduceat(
                firsts(doc) | firsts(passage), group_starts, dtype=np.int64
            ),
            np.minimum.reduceat(edits, group_starts),
        ]
        return np.array([doc[group_starts], self.item[passage[group_starts]], *fields])

    def _grid_shift(
        self, docs: _NormalizedTexts, doc: np.ndarray, item: np.ndarray
    ) -> np.ndarray:
        """Return the shift that makes a document-item pair's diagonals positive and its binning offset-independent."""
        return (
            len(self.text.chars)
            + (self.text.offsets[item] - docs.offsets[doc] - len(self.text.chars))
            % self.width
        )

    def _regions(self, docs: _NormalizedTexts) -> Iterator[np.ndarray]:
        """Yield candidate (document, passage, band) rows whose shared q-gram count reaches the lemma's threshold."""
        slots = _hash_qgrams(docs.chars, self.q)
        hit_pos = np.flatnonzero(self.slot_used.take(slots))
        hit_docs = lengths_to_run_ids(np.diff(np.searchsorted(hit_pos, docs.offsets)))
        in_bounds = hit_pos + self.q < docs.offsets[hit_docs + 1]
        hit_pos = hit_pos[in_bounds]
        hit_docs = hit_docs[in_bounds]
        posting_starts = self.slot_offsets[slots[hit_pos]]
        n_hits = self.slot_offsets[slots[hit_pos] + 1] - posting_starts
        for chunk in slices_by_weight(n_hits, _WORK_ITEMS):
            # Extend the chunk by one region length so that it fully contains any region that starts in it.
            chunk = slice(
                chunk.start, chunk.stop + self.rule.passage_chars + 2 * self.width
            )
            doc = hit_docs[chunk].repeat(n_hits[chunk])
            doc_pos = hit_pos[chunk].repeat(n_hits[chunk])
            posting = concat_ranges(posting_starts[chunk], n_hits[chunk])
            item = self.posting_item[posting]
            item_pos = self.postings[posting]
            bins = (
                doc_pos - item_pos + self._grid_shift(docs, doc, item)
            ) // self.width + 1
            candidates = self._in_crowded_band(item, bins)
            yield self._within_reach(
                docs,
                self._count_by_passage(
                    doc[candidates], item_pos[candidates], bins[candidates]
                ),
            )

    def _in_crowded_band(self, item: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Return indices of hits in bands that reach the threshold item-wide, dropping nearly all spurious hits."""
        keys = item << 32 | bins
        unique_keys, counts = np.unique(keys, return_counts=True)
        band_counts = counts + np.append(counts[1:] * (np.diff(unique_keys) == 1), 0)
        bands = unique_keys[band_counts >= self.item_bound[unique_keys >> 32]]
        return np.flatnonzero(pc.is_in(keys, pa.array(np.union1d(bands, bands + 1))))

    def _count_by_passage(
        self, doc: np.ndarray, item_pos: np.ndarray, bins: np.ndarray
    ) -> np.ndarray:
        """Count hits per passage with a sliding window along each band. Return the regions that reach the threshold."""
        starts = np.searchsorted(self.end, item_pos + self.q)
        stops = np.searchsorted(self.start, item_pos, side="right")
        passage = np.concatenate([starts, starts, stops, stops])
        band = np.tile(np.append(bins - 1, bins), 2)
        order = np.lexsort((passage, band, doc := np.tile(doc, 4)))
        doc = doc[order]
        passage = passage[order]
        band = band[order]
        # The running count is constant between events and returns to 0 at the end of each band.
        counts = np.cumsum(np.where(order < 2 * len(bins), 1, -1))
        runs = np.flatnonzero(counts[:-1] * np.diff(passage))
        runs = runs[counts[runs] >= self.item_bound[self.item[passage[runs]]]]
        lengths = passage[runs + 1] - passage[runs]
        return np.column_stack(
            [
                doc[runs].repeat(lengths),
                concat_ranges(passage[runs], lengths),
                band[runs].repeat(lengths),
            ]
        )

    def _within_reach(self, docs: _NormalizedTexts, regions: np.ndarray) -> np.ndarray:
        """Prune regions using a neighbour's edit distance: a one-character shift saves at most one edit in a band."""
        doc, passage, band = regions.T
        starts = np.flatnonzero(
            firsts(doc)
            | firsts(band)
            | firsts(self.item[passage] + passage // _NEIGHBOURS)
        )
        sizes = np.diff(starts, append=len(regions))
        midpoints = starts + sizes // 2
        edits = self._alignments(docs, regions[midpoints])[:, 0]
        lower_bounds = edits.repeat(sizes) - abs(
            passage - passage[midpoints].repeat(sizes)
        )
        return regions[lower_bounds <= self.rule.edits(self.length[passage])]

    def _alignments(self, docs: _NormalizedTexts, regions: np.ndarray) -> np.ndarray:
        chunks = slices_by_weight(np.full(len(regions), 4 * self.width), _WORK_ITEMS)
        return np.concatenate(
            [
                np.zeros((0, 2), np.int64),
                *(self._aligned(docs, regions[chunk]) for chunk in chunks),
            ]
        )

    def _aligned(self, docs: _NormalizedTexts, regions: np.ndarray) -> np.ndarray:
        """Run a vectorized banded alignment of all regions. Return the edit distance and end position of each."""
        doc, passage, band = regions.T
        start = self.start[passage]
        length = self.length[passage]
        margin = self.width - 1
        # An alignment can deviate from the diagonals of its intact q-grams by up to one diagonal per edit.
        diagonals = np.arange(2 * self.width + 2 * margin, dtype=np.int32)[:, None]
        origin = (
            start
            + (band - 1) * self.width
            - self._grid_shift(docs, doc, self.item[passage])
            - margin
        )
        positions = origin + np.arange(len(diagonals) + length.max())[:, None]
        in_bounds = (positions >= docs.offsets[doc]) & (
            positions < docs.offsets[doc + 1] - 1
        )
        window = np.where(in_bounds, docs.chars.take(positions, mode="clip"), 0)
        costs = np.zeros(
            (len(diagonals), len(regions)),
            np.min_scalar_type(self.rule.passage_chars + 1),
        )
        for row in range(length.max()):
            new_costs = costs + (
                window[row : row + len(diagonals)]
                != self.text.chars.take(start + row, mode="clip")
            )
            np.minimum(new_costs[:-1], costs[1:] + 1, out=new_costs[:-1])
            for diagonal in range(1, len(diagonals)):
                np.minimum(
                    new_costs[diagonal],
                    new_costs[diagonal - 1] + 1,
                    out=new_costs[diagonal],
                )
            np.copyto(costs, new_costs, where=row < length)
        # Clamp to the end of the document: aligning past it costs the same as stopping there.
        end = np.minimum(
            origin + length + costs.argmin(axis=0), docs.offsets[doc + 1] - 1
        )
        return np.column_stack([costs.min(axis=0), end])


def _find_block_matches(block: DataFrame, rule: MatchRule) -> Column:
    broadcast_items = block.sparkSession.sparkContext.broadcast(block.toArrow())

    @arrow_udf(_MATCHES)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        benchmark = _Benchmark(broadcast_items.value, rule)
        for texts in iter_text_chunks(batches):
            yield benchmark.matches(texts.to_pylist())

    return search(make_valid_utf8("text"))


def _find_block_leaks(docs: DataFrame, block: DataFrame, rule: MatchRule) -> DataFrame:
    return docs.select(
        document_key(), explode(_find_block_matches(block, rule)).alias("leak")
    ).distinct()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Add a ``leaks`` column with one entry per ``benchmark`` item (item_id, text) that has a passage in ``text``.

    Each entry contains ``item_id``, the matched span from ``start`` to ``end`` in code points (accurate to within the
    edit budget), the number of matching passages (``n_passages``), and their minimum edit distance (``edits``).
    Entries are sorted by item.

    Each document is searched in full and independently, so duplicate rows are preserved, other columns pass through,
    and an existing ``leaks`` column is replaced. Null and empty texts on either side never match, duplicate items count
    once, an empty benchmark produces empty arrays, and empty input produces empty output.

    The benchmark is broadcast in blocks of about ``block_chars`` characters, with one pass per block. A single block
    needs no shuffle. With multiple blocks, only the leaks are materialized, then joined to the documents once.
    """
    blocks = split_item_blocks(benchmark, block_chars)
    if len(blocks) == 1:
        return docs.withColumn(
            "leaks", sort_array(_find_block_matches(blocks[0], rule))
        )
    passes = [
        settled(docs.sparkSession, partial(_find_block_leaks, docs, block, rule))
        for block in blocks
    ]
    leaks = (
        reduce(DataFrame.union, passes)
        .groupBy("document")
        .agg(sort_array(collect_list("leak")).alias("leaks"))
    )
    return unpack_row(
        join_document_results(docs, leaks), {"leaks": ifnull("leaks", array())}
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which :func:`find_leaks` finds no matches."""
    packed = docs.select("text", struct("*").alias("row"))
    return (
        find_leaks(packed, benchmark, rule).filter(size("leaks") == 0).select("row.*")
    )
