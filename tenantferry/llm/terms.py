"""Tokenize texts into terms: runs of letters, or of letters and digits, with A-Z lowercased.

Every non-ASCII character counts as a letter. Terms are kept as strings rather than hashed, so they never collide.
"""

from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenantferry.llm.arrays import lengths_to_offsets
from tenantferry.llm.words import to_lowercase_bytes

# Large enough to amortize the cost of building a hash table for each chunk.
TERM_CHUNK_BYTES = 1 << 22


def _build_alphabet_table(ascii_chars: str) -> bytes:
    return bytes(byte > 0x7F or chr(byte) in ascii_chars for byte in range(256))


LETTERS = _build_alphabet_table(ascii_lowercase)
LETTERS_AND_DIGITS = _build_alphabet_table(ascii_lowercase + digits)


def split_terms(texts: pa.Array, alphabet: bytes) -> tuple[pa.Array, np.ndarray]:
    """Return the terms of all texts as one flat array, in order, and the term count of each text."""
    data, offsets = to_lowercase_bytes(texts)
    is_term_byte = np.frombuffer(data.tobytes().translate(alphabet), bool)
    boundaries = np.flatnonzero(np.diff(is_term_byte, prepend=False))
    starts = boundaries[0::2].copy()
    term_offsets = lengths_to_offsets(boundaries[1::2] - starts).astype(np.int32)
    terms = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(term_offsets), pa.py_buffer(data[is_term_byte])
    )
    return terms, np.diff(np.searchsorted(starts, offsets))


def lookup_term_ids(vocabulary: pa.Array, terms: pa.Array) -> np.ndarray:
    """Return the vocabulary index of each term, or -1 for out-of-vocabulary terms."""
    return pc.index_in(terms, vocabulary).fill_null(-1).to_numpy().astype(np.int64)
