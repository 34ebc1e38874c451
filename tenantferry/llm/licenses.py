"""Detect license notices, including wrapped or reworded ones, with an exact containment join against templates.

A token is a word bigram. Each text is split into blocks with 50% overlap, sized per template so that any passage up
to 1.5 times the template's length fits entirely within one block. A block matches if it contains at least a given
fraction of the template's distinct tokens.

All token sets are sorted by ascending corpus frequency. A match must then pass the prefix, length and positional
filters: it must share a token with the template's prefix, be large enough, and have enough tokens remaining after the
shared ones (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008). The filters
produce no false negatives, and the remaining candidates are verified. Tokens that appear in no template cannot
contribute to the overlap, so they are dropped before the blocks are built.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    lit,
    sort_array,
)

from tenantferry.llm.arrays import (
    firsts,
    from_blobs,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    to_blobs,
    to_lists,
)
from tenantferry.llm.license_notices import PHRASES, TEMPLATES
from tenantferry.llm.tables import broadcast, settled, text_or_empty
from tenantferry.llm.terms import LETTERS_AND_DIGITS, lookup_term_ids, split_terms
from tenantferry.llm.words import iter_row_chunks
from tenantferry.sources.scratch import freeze

# Limits the size of the template broadcast. All commonly used license texts combined are well below this.
MAX_TEMPLATE_CHARS = 1 << 25

_MENTIONS = (
    "doc_id long, n_words long, mentions array<struct<label: string, word: long>>"
)
_MATCHES = "array<struct<label: string, template: long, start: long, end: long, containment: double, outdone: boolean>>"
_SLACK = 1.5
# Number of document tokens a task joins per chunk.
_JOINED_TOKENS = 1 << 17


class _TemplateCatalog:
    """Vocabulary of all templates and phrases, with each template encoded as a set of token IDs."""

    def __init__(
        self, templates: Sequence[tuple[str, str]], phrases: Mapping[str, str]
    ):
        texts = [*(text for _, text in templates), *phrases]
        if sum(map(len, texts)) > MAX_TEMPLATE_CHARS:
            raise ValueError(
                f"scan for at most {MAX_TEMPLATE_CHARS} characters of templates at a time"
            )
        words, n_words = split_terms(pa.array(texts, pa.string()), LETTERS_AND_DIGITS)
        if min(n_words[: len(templates)], default=0) < 2 or n_words.min() < 1:
            raise ValueError(
                "there must be a template; each needs two words, and a phrase one"
            )
        self.vocabulary = words.unique()
        words = np.split(lookup_term_ids(self.vocabulary, words), np.cumsum(n_words))
        self.phrases = words[len(templates) : len(texts)]
        self.phrase_labels = pa.array(phrases.values(), pa.string())
        self.labels = pa.array([label for label, _ in templates], pa.string())
        bigrams = [
            np.unique(word_ids[:-1] << 32 | word_ids[1:])
            for word_ids in words[: len(templates)]
        ]
        self.sizes = np.array([*map(len, bigrams)])
        self.pairs, self.tokens = np.unique(
            np.concatenate(bigrams), return_inverse=True
        )
        self.strides = 1 << np.ceil(np.log2(_SLACK * n_words[: len(templates)])).astype(
            np.int64
        )

    def read(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Extract each document's phrase mentions, its template ``tokens`` and their word offsets (``places``)."""
        words, n_words = split_terms(docs["text"], LETTERS_AND_DIGITS)
        # Insert an out-of-vocabulary sentinel after each document so phrases and bigrams cannot span documents.
        words = np.insert(
            lookup_term_ids(self.vocabulary, words), np.cumsum(n_words), -1
        )
        doc_starts = lengths_to_offsets(n_words + 1)

        def to_doc_offsets(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            counts = np.diff(np.searchsorted(positions, doc_starts))
            return positions - doc_starts[:-1].repeat(counts), counts

        phrase_ids, positions = self._mentions(words)
        mention_offsets, n_mentions = to_doc_offsets(positions)
        mentions = pa.StructArray.from_arrays(
            [self.phrase_labels.take(phrase_ids), mention_offsets], ["label", "word"]
        )
        positions = np.flatnonzero((words[:-1] | words[1:]) >= 0)
        tokens = lookup_term_ids(
            pa.array(self.pairs),
            pa.array(words[positions] << 32 | words[positions + 1]),
        )
        token_offsets, n_tokens = to_doc_offsets(positions[tokens >= 0])
        tokens, token_offsets = (
            to_blobs(values.astype(np.int32), n_tokens)
            for values in (tokens[tokens >= 0], token_offsets)
        )
        columns = {
            "doc_id": docs["doc_id"],
            "n_words": n_words,
            "mentions": to_lists(mentions, n_mentions),
        }
        return pa.record_batch(columns | {"tokens": tokens, "places": token_offsets})

    def _mentions(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the phrase ID and position of every mention, sorted by position."""
        mentions = [np.zeros((2, 0), np.int64)]
        for phrase_id, phrase in enumerate(self.phrases):
            positions = np.flatnonzero(word_ids == phrase[0])
            for offset, word_id in enumerate(phrase):
                positions = positions[word_ids[positions + offset] == word_id]
            mentions.append(np.stack([np.full_like(positions, phrase_id), positions]))
        mentions = np.concatenate(mentions, axis=1)
        return mentions[:, np.lexsort(mentions)]


class _Blocks(NamedTuple):
    """Text blocks as token sets sorted by ascending corpus frequency.

    Each entry packs a block index and a token rank. ``hit`` indexes the token's first occurrence in that block.
    """

    doc: np.ndarray
    start: np.ndarray
    sizes: np.ndarray
    entries: np.ndarray
    hit: np.ndarray

    @classmethod
    def of(
        cls, doc_idx: np.ndarray, places: np.ndarray, ranks: np.ndarray, stride: int
    ) -> "_Blocks":
        token_idx = np.concatenate(
            [np.flatnonzero(places >= stride), np.arange(len(places))]
        )
        stride_idx = places[token_idx] // stride - (
            np.arange(len(token_idx)) < len(token_idx) - len(places)
        )
        block_keys, block_idx = np.unique(
            doc_idx[token_idx] << 32 | stride_idx, return_inverse=True
        )
        entries = block_idx << 32 | ranks[token_idx]
        order = np.lexsort((token_idx, entries))
        order = order[firsts(entries[order])]
        return cls(
            block_keys >> 32,
            (block_keys & 0xFFFFFFFF) * stride,
            np.bincount(block_idx[order]),
            entries[order],
            token_idx[order],
        )


class _TemplatePrefixIndex:
    """Template token sets sorted by ascending corpus frequency, with one prefix index per block size."""

    def __init__(
        self, catalog: _TemplateCatalog, frequencies: np.ndarray, containment: float
    ):
        self.labels = catalog.labels
        self.sizes = catalog.sizes
        self.offsets = lengths_to_offsets(catalog.sizes)
        self.rank_of = np.argsort(np.argsort(frequencies, kind="stable"))
        self.needed = np.ceil(containment * self.sizes - 1e-9).astype(np.int64).clip(1)
        self.template, self.place = lengths_to_run_ids(self.sizes), concat_ranges(
            0, self.sizes
        )
        self.ranks = (
            np.sort(self.template << 32 | self.rank_of[catalog.tokens]) & 0xFFFFFFFF
        )
        prefixes = np.flatnonzero(
            self.place <= (self.sizes - self.needed)[self.template]
        )
        prefixes = prefixes[np.argsort(self.ranks[prefixes])]
        strides = catalog.strides[self.template[prefixes]]
        self.prefixes = {
            stride: prefixes[strides == stride]
            for stride in np.unique(strides).tolist()
        }

    def candidates(
        self, blocks: _Blocks, prefixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (block, template) pairs that pass the prefix, length and positional filters."""
        prefix_ranks = self.ranks[prefixes]
        block_ranks = blocks.entries & 0xFFFFFFFF
        posting_starts = np.searchsorted(prefix_ranks, block_ranks)
        n_postings = (
            np.searchsorted(prefix_ranks, block_ranks, side="right") - posting_starts
        )
        entry_idx = lengths_to_run_ids(n_postings)
        postings = prefixes[concat_ranges(posting_starts, n_postings)]
        block_idx = blocks.entries[entry_idx] >> 32
        template_idx = self.template[postings]
        remaining_in_block = (
            lengths_to_offsets(blocks.sizes)[block_idx + 1] - entry_idx - 1
        )
        is_large_enough = blocks.sizes[block_idx] >= self.needed[template_idx]
        prefix_hits = np.flatnonzero(
            is_large_enough & (remaining_in_block + 1 >= self.needed[template_idx])
        )[::-1]
        _, last_hit, n_shared = np.unique(
            block_idx[prefix_hits] << 32 | template_idx[prefix_hits],
            return_index=True,
            return_counts=True,
        )
        last_hit = prefix_hits[last_hit]
        n_remaining = np.minimum(
            remaining_in_block[last_hit],
            self.sizes[template_idx[last_hit]] - self.place[postings[last_hit]] - 1,
        )
        last_hit = last_hit[
            n_shared + n_remaining >= self.needed[template_idx[last_hit]]
        ]
        return block_idx[last_hit], template_idx[last_hit]

    def _verified(self, blocks: _Blocks, stride: int) -> tuple[np.ndarray, ...]:
        """Verify candidates and return each match's document, start, end, template, overlap and shared token indices."""
        block_idx, template_idx = self.candidates(blocks, self.prefixes[stride])
        pair_idx = lengths_to_run_ids(self.sizes[template_idx])
        lookup_keys = (
            block_idx[pair_idx] << 32
            | self.ranks[
                concat_ranges(self.offsets[template_idx], self.sizes[template_idx])
            ]
        )
        entry_idx = np.searchsorted(blocks.entries, lookup_keys)
        is_shared = blocks.entries.take(entry_idx, mode="clip") == lookup_keys
        overlap = np.bincount(pair_idx[is_shared], minlength=len(block_idx))
        is_match = overlap >= self.needed[template_idx]
        columns = (
            blocks.doc[block_idx],
            blocks.start[block_idx],
            blocks.start[block_idx] + 2 * stride + 1,
            template_idx,
            overlap,
        )
        return (
            *(values[is_match] for values in columns),
            blocks.hit[entry_idx[is_shared & is_match[pair_idx]]],
        )

    def _joined(
        self, doc_idx: np.ndarray, places: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Join tokens to templates and return each match's document, start, end, template, containment and ``outdone``."""
        matches_by_stride = (
            self._verified(_Blocks.of(doc_idx, places, ranks, stride), stride)
            for stride in self.prefixes
        )
        *span_columns, template_idx, overlap, token_idx = map(
            np.concatenate, zip(*matches_by_stride)
        )
        containment = overlap / self.sizes[template_idx]
        match_idx = lengths_to_run_ids(overlap)
        max_containment = np.zeros(len(ranks))
        np.maximum.at(max_containment, token_idx, containment[match_idx])
        n_dominated = np.bincount(
            match_idx[max_containment[token_idx] > containment[match_idx]],
            minlength=len(template_idx),
        )
        return *span_columns, template_idx, containment, 2 * n_dominated > overlap

    def _by_stretch(
        self, docs: pa.RecordBatch, stretch: int
    ) -> Iterator[list[np.ndarray]]:
        """Yield the matches that start in each chunk of ``stretch`` tokens. A chunk may end mid-document.

        Each chunk is joined with enough surrounding context to cover its blocks and all blocks that overlap them.
        """
        (tokens, n_tokens), (token_offsets, _) = from_blobs(
            docs["tokens"], np.int32
        ), from_blobs(docs["places"], np.int32)
        positions = lengths_to_run_ids(n_tokens) << 32 | token_offsets
        max_block_size = 2 * max(self.prefixes)
        for low, high in pairwise([0, *positions[stretch::stretch], len(docs) << 32]):
            window = slice(
                *np.searchsorted(
                    positions, [low - max_block_size, high + 2 * max_block_size]
                )
            )
            columns = self._joined(
                positions[window] >> 32,
                positions[window] & 0xFFFFFFFF,
                self.rank_of[tokens[window]],
            )
            starts = columns[0] << 32 | columns[1]
            yield [values[(low <= starts) & (starts < high)] for values in columns]

    def matches(self, docs: pa.RecordBatch, stretch: int) -> pa.ListArray:
        doc_idx, start, end, template_idx, containment, is_dominated = map(
            np.concatenate, zip(*self._by_stretch(docs, stretch))
        )
        fields = {
            "label": self.labels.take(template_idx),
            "template": template_idx,
            "start": start,
            "end": np.minimum(end, docs["n_words"].to_numpy()[doc_idx]),
            "containment": containment,
            "outdone": is_dominated,
        }
        rows = pa.StructArray.from_arrays([*fields.values()], [*fields]).take(
            np.lexsort((template_idx, start, doc_idx))
        )
        return to_lists(rows, np.bincount(doc_idx, minlength=len(docs)))


def _count_template_tokens(tokenized_df: DataFrame, n_tokens: int) -> np.ndarray:
    """Return the corpus frequency of each template token."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids, counts = np.unique(
                from_blobs(batch["tokens"], np.int32)[0].astype(np.int64),
                return_counts=True,
            )
            yield pa.record_batch({"token": token_ids, "n": counts})

    token_counts = (
        tokenized_df.select("tokens")
        .mapInArrow(count_tokens, "token long, n long")
        .groupBy("token")
        .sum("n")
        .toArrow()
    )
    frequencies = np.zeros(n_tokens, np.int64)
    frequencies[token_counts[0].to_numpy()] = token_counts[1].to_numpy()
    return frequencies


def _distinct_labels(*array_cols: Column) -> Column:
    return sort_array(
        array_distinct(concat(*(array_col["label"] for array_col in array_cols)))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    containment: float = 0.8,
) -> DataFrame:
    """Detect the licenses mentioned or quoted in each row of ``docs``.

    Words are runs of letters and digits, and word offsets are zero-based. Returns ``doc_id``, ``n_words`` and:

    - ``mentions``: the ``label`` and starting ``word`` offset of every occurrence of one of the ``phrases``.
    - ``matches``: every block, from word ``start`` to ``end`` (exclusive), that meets the ``containment`` threshold
      for one of the ``templates`` (label, text). Because license texts are similar, a match is flagged ``outdone`` if
      most of its tokens also belong to a match with higher containment.
    - ``mentioned``: the distinct labels of the mentions.
    - ``labels``: the distinct labels of the mentions and of the matches not flagged ``outdone``.
    - ``score``: the highest containment of any match, or 0 if there are none.

    Texts are read once, in full, and are never shuffled. Very long texts are joined in chunks, which does not affect
    the result. Null and empty texts have no words or labels. Duplicate rows are preserved, matches tied on containment
    are all kept, other columns are ignored, and an empty input produces an empty result.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    spark = docs.sparkSession
    catalog_bc = broadcast(spark, _TemplateCatalog(templates, phrases))

    def scan() -> DataFrame:
        texts_df = docs.select(
            col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        schema = f"{_MENTIONS}, tokens binary, places binary"
        tokenized_df = freeze(
            texts_df.mapInArrow(
                lambda batches: map(catalog_bc.value.read, iter_row_chunks(batches)),
                schema,
            )
        )
        prefix_index_bc = broadcast(
            spark,
            _TemplatePrefixIndex(
                catalog_bc.value,
                _count_template_tokens(tokenized_df, len(catalog_bc.value.pairs)),
                containment,
            ),
        )

        def match_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matches = prefix_index_bc.value.matches(batch, _JOINED_TOKENS)
                yield batch.drop_columns(["tokens", "places"]).append_column(
                    "matches", matches
                )

        mentions = col("mentions")
        best_matches = F.filter("matches", lambda match: ~match.outdone)
        score = coalesce(array_max("matches.containment"), lit(0.0))
        summary_columns = {
            "mentioned": _distinct_labels(mentions),
            "labels": _distinct_labels(mentions, best_matches),
            "score": score,
        }
        return tokenized_df.mapInArrow(
            match_partition, f"{_MENTIONS}, matches {_MATCHES}"
        ).withColumns(summary_columns)

    return settled(spark, scan)
