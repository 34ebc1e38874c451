"""Word tokenization shared by Spark SQL and Python tasks: split on ASCII whitespace and lowercase A-Z.

Tasks represent words and n-grams as 64-bit hashes and ignore hash collisions.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, ltrim

from tenantferry.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
    slices_by_weight,
)

_WHITE_SPACE = " \t\n\v\f\r"

# Arbitrary sentinel values that mark the start and end of a text in a sequence of word hashes.
START_OF_TEXT = np.uint64(0x243F6A8885A308D3)
END_OF_TEXT = np.uint64(0x13198A2E03707344)

# Texts are processed in chunks of this size to keep a task's arrays small regardless of batch size.
CHUNK_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only ASCII whitespace."""
    return ltrim(text, lit(_WHITE_SPACE)) == ""


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def iter_text_chunks(
    batches: Iterable[pa.Array], limit: int = CHUNK_BYTES, overhead: int = 1
) -> Iterator[pa.Array]:
    """Yield the texts in order, in arrays of about ``limit`` bytes, counting ``overhead`` extra bytes per text.

    Texts are never split, and nulls become empty strings.
    """
    for texts in batches:
        for chunk_slice in slices_by_weight(_byte_lengths(texts) + overhead, limit):
            yield texts[chunk_slice].fill_null("")


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Like :func:`iter_text_chunks`, but for whole rows with a non-null ``text`` column."""
    for batch in batches:
        for chunk_slice in slices_by_weight(_byte_lengths(batch["text"]) + 1, limit):
            yield batch[chunk_slice]


def to_lowercase_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the ASCII-lowercased, newline-terminated texts, and their offsets."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts), pa.scalar("", texts.type), pa.scalar("\n", texts.type)
    )
    offsets = lengths_to_offsets(_byte_lengths(terminated))
    return np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets


def word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the non-whitespace bytes."""
    return (data != 0x20) & (data - np.uint8(0x09) > 4)


def find_word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, length and hash of every word in a byte array."""
    boundaries = np.flatnonzero(
        np.diff(word_byte_mask(data), prepend=False, append=False)
    )
    starts = boundaries[0::2].copy()
    lengths = boundaries[1::2] - starts
    # Read words in 8-byte blocks through a strided view with a uint64 at every byte offset.
    blocks = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    hashes = (
        blocks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    ) + lengths.view(np.uint64) * _HASH_MULTIPLIER
    long_words = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_words] - 1) >> 3
    word_indices = np.repeat(long_words, n_tail_blocks)
    offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail_blocks = blocks[starts[word_indices] + offsets] & _LOW_BYTE_MASKS.take(
        lengths[word_indices] - offsets, mode="clip"
    )
    hashes[long_words] += run_sums(
        mix64(tail_blocks + offsets.view(np.uint64) * _HASH_MULTIPLIER),
        n_tail_blocks,
        np.uint64,
    )
    return starts, lengths, mix64(hashes)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and the word count of each text."""
    data, offsets = to_lowercase_bytes(texts)
    starts, _, hashes = find_word_spans(data)
    return hashes, np.diff(np.searchsorted(starts, offsets))


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Return the hashes of the (n+1)-grams formed by appending each word to the corresponding n-gram."""
    return mix64(ngram_hashes * _HASH_MULTIPLIER + word_hashes)
