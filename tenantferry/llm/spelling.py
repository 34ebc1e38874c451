"""Encode texts as the symbols that the language model predicts, and compute the context of each symbol.

A text is encoded as its words followed by an end-of-text symbol. A dictionary word is a single symbol, as in the
word-replacing transforms of text compressors. Any other word falls back to bytes: a word-initial symbol for its first
byte, a continuation symbol for each further byte, and a continuation space. Any text can therefore be encoded, and
typical text takes a third as many bits as its raw bytes.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantferry.llm.arrays import mix64, lengths_to_offsets, concat_ranges
from tenantferry.llm.gram_sums import build_most_frequent_filter
from tenantferry.llm.tables import settled
from tenantferry.llm.words import (
    END_OF_TEXT,
    word_byte_mask,
    to_lowercase_bytes,
    iter_text_chunks,
    find_word_spans,
)

DICTIONARY_WORDS = 1 << 20
# Continuation (inner) symbols are the byte values. Word-initial symbols follow, in alphabetical order.
N_INNER = 256
# Maximum context length in symbols, and maximum length of a dictionary word in bytes.
CONTEXT_WINDOW = 32
# The low bits of a context: the five letter-identifying bits of each of the word's last three bytes, most recent
# lowest, followed by a flag for whether the word continues.
SUFFIX_BITS = 16

_SPACE = 0x20
_LETTERS_MASK = (1 << 15) - 1
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Number of words that a task pre-aggregates at a time before the shuffle.
_COUNT_BATCH_SIZE = 1 << 22


class _TextChunk(NamedTuple):
    """A contiguous byte range of concatenated texts, with its word spans and end-of-text offsets."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    ends: np.ndarray
    begins_in_word: bool


def _iter_text_chunks(texts: pa.Array, limit: int) -> Iterator[_TextChunk]:
    """Yield chunks of about ``limit`` bytes. A word is split only if both parts are too long for the dictionary."""
    data, offsets = to_lowercase_bytes(texts)
    start = 0
    while start < len(data):
        split_candidates = (
            start
            + limit
            + np.flatnonzero(
                ~word_byte_mask(
                    data[start + limit : start + limit + 2 * CONTEXT_WINDOW + 2]
                )
            )
        )
        stop = min(
            len(data),
            (
                split_candidates[0] + 1
                if len(split_candidates)
                else start + limit + CONTEXT_WINDOW + 1
            ),
        )
        ends = offsets[(offsets > start) & (offsets <= stop)] - start
        yield _TextChunk(
            data[start:stop],
            *find_word_spans(data[start:stop]),
            ends,
            word_byte_mask(data[[start - 1]])[0],
        )
        start = stop


def _pack_word_features(chunk: _TextChunk, word_indices: np.ndarray) -> np.ndarray:
    """Pack each selected word's dictionary features into one integer: first five bytes, length, last three letters."""
    starts = chunk.starts[word_indices]
    lengths = chunk.lengths[word_indices]
    features = np.zeros(len(word_indices), np.int64)
    for offset in range(5):
        features = features << 8 | chunk.data.take(starts + offset, mode="clip") * (
            offset < lengths
        )
    features = features << 8 | np.minimum(lengths, 255)
    for end_offset in (3, 2, 1):
        features = features << 5 | (
            chunk.data.take(starts + lengths - end_offset, mode="clip") & 31
        ) * (end_offset <= lengths)
    return features


def _partial_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_pending() -> pa.RecordBatch:
        grams, features, counts = map(np.concatenate, zip(*pending))
        codes, unique_grams = pd.factorize(grams)
        gram_features = np.empty(len(unique_grams), np.int64)
        frequency = np.bincount(codes, counts).astype(np.int64)
        gram_features[codes] = features
        return pa.record_batch(
            {
                "gram": unique_grams.view(np.int64),
                "outline": gram_features,
                "frequency": frequency,
            }
        )

    pending, n_pending = [], 0
    for texts in iter_text_chunks(batch["text"] for batch in batches):
        (chunk,) = _iter_text_chunks(texts, limit=1 << 40)
        codes, grams = pd.factorize(chunk.hashes)
        word_indices = np.empty(len(grams), np.int64)
        word_indices[codes] = np.arange(len(codes))
        pending += [
            (grams, _pack_word_features(chunk, word_indices), np.bincount(codes)),
            ([END_OF_TEXT], [0], [len(texts)]),
        ]
        if (n_pending := n_pending + len(codes) + len(texts)) >= _COUNT_BATCH_SIZE:
            yield aggregate_pending()
            pending, n_pending = [], 0
    if pending:
        yield aggregate_pending()


def count_words(docs: DataFrame) -> DataFrame:
    """Return the ``frequency`` of each word in ``text``, and of the end-of-text marker, keyed by hash in ``gram``."""
    partial_counts = docs.select("text").mapInArrow(
        _partial_counts, "gram long, outline long, frequency long"
    )
    counts = partial_counts.groupBy("gram").agg(
        F.min("outline").alias("outline"), F.sum("frequency").alias("frequency")
    )
    return settled(docs.sparkSession, lambda: counts)


class Dictionary:
    """The symbol vocabulary of a corpus, with up to ``size`` of the most frequent words from :func:`count_words`.

    Words that occur only once are always excluded, so that the model learns from them how unseen words are spelled.
    """

    def __init__(self, word_counts: DataFrame, size: int = DICTIONARY_WORDS):
        word_counts = word_counts.where(
            f"frequency > 1 AND shiftright(outline, 15) & 255 BETWEEN 1 AND {CONTEXT_WINDOW}"
        )
        top_words = (
            word_counts.where(build_most_frequent_filter(word_counts, size))
            .select("gram", "outline")
            .toArrow()
        )
        grams, features = (column.to_numpy() for column in top_words.columns)
        byte_values = np.arange(256)
        features = np.concatenate([byte_values << 55 | byte_values & 31, features])
        order = np.lexsort((np.concatenate([byte_values, grams]), features))
        symbols = (N_INNER + np.argsort(order)).astype(np.int32)
        self._words = pd.Index(grams)
        self._of_first_byte = symbols[:256]
        self._of_word = np.append(symbols[256:], 0)
        self._letters = (
            np.concatenate([byte_values & 31, features[order]]) & _LETTERS_MASK
        ).astype(np.uint16)
        self.end = int(self._of_first_byte[_SPACE])
        self.n_bytes = 1 + np.pad(
            (features[order] >> 15).astype(np.uint8), (N_INNER, 0)
        )

    def spell(self, texts: pa.Array, limit: int) -> Iterator[np.ndarray]:
        """Yield symbol blocks for about ``limit`` bytes each, prefixed with the previous ``CONTEXT_WINDOW`` symbols."""
        symbols = np.full(CONTEXT_WINDOW, self.end, np.int32)
        for data, starts, lengths, hashes, ends, begins_in_word in _iter_text_chunks(
            texts, limit
        ):
            vocab_indices = self._words.get_indexer(hashes.view(np.int64))
            oov_indices = np.flatnonzero(vocab_indices < 0)
            n_symbols = np.ones(len(vocab_indices), np.int64)
            n_symbols[oov_indices] = oov_lengths = np.minimum(
                lengths[oov_indices] + 1, len(data) - starts[oov_indices]
            )
            encoded = self._of_word[vocab_indices].repeat(n_symbols)
            offsets = lengths_to_offsets(n_symbols)
            oov_bytes = data[concat_ranges(starts[oov_indices], oov_lengths)]
            encoded[concat_ranges(offsets[oov_indices], oov_lengths)] = np.where(
                word_byte_mask(oov_bytes), oov_bytes, _SPACE
            )
            new_oov_indices = oov_indices[int(begins_in_word) :]
            encoded[offsets[new_oov_indices]] = self._of_first_byte[
                data[starts[new_oov_indices]]
            ]
            encoded = np.insert(
                encoded, offsets[np.searchsorted(starts, ends)], self.end
            )
            yield (
                symbols := np.concatenate(
                    [symbols[-CONTEXT_WINDOW:], encoded], dtype=np.int32
                )
            )

    def contexts(self, block: np.ndarray) -> np.ndarray:
        """For each symbol in a block, hash the preceding part of its word, or the previous word if it starts one."""
        hashes = mix64(block + 1)
        is_continuation = block < N_INNER
        oov_indices = np.flatnonzero(
            is_continuation | np.append(is_continuation[1:], False)
        )
        positions = np.arange(len(oov_indices))
        window_starts = np.maximum(
            np.maximum.accumulate(positions * ~is_continuation.take(oov_indices)),
            positions - (CONTEXT_WINDOW - 1),
        )
        # The polynomial hash of any range of symbols is a difference of prefix sums.
        powers, inverses = (
            np.full(len(positions), base, np.uint64).cumprod()
            for base in (_HASH_MULTIPLIER, pow(_HASH_MULTIPLIER, -1, 1 << 64))
        )
        terms = hashes.take(oov_indices) * inverses
        prefix_sums = terms.cumsum()
        hashes[oov_indices] = (
            prefix_sums - (prefix_sums - terms).take(window_starts)
        ) * powers
        hashes = hashes[CONTEXT_WINDOW - 1 : -1]
        hashes &= (1 << 64) - (1 << SUFFIX_BITS)
        hashes |= self.endings(block)
        return hashes

    def endings(self, block: np.ndarray) -> np.ndarray:
        """Return only the low ``SUFFIX_BITS`` bits of each context."""
        letters = self._letters.take(block)
        continuations = 1 + np.flatnonzero(block[1:] < N_INNER)
        non_spaces = continuations[block[continuations] != _SPACE]
        spaces = continuations[block[continuations] == _SPACE]
        for _ in range(2):
            letters[non_spaces] = (
                letters[non_spaces - 1] << 5 & _LETTERS_MASK | block[non_spaces] & 31
            )
        letters[spaces] = letters[spaces - 1]
        return letters[CONTEXT_WINDOW - 1 : -1] << 1 | (
            block[CONTEXT_WINDOW:] < N_INNER
        )
