"""Bounded-size Bloom filters that drop most non-matching rows before a join's shuffle.

Each key sets three bits in one 64-bit word. There are no false negatives. Exceeding a filter's capacity only raises
its false positive rate, so it affects the cost of a join but never the result.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    lit,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

_KEYS_PER_WORD = 3
# Caps the filter at 8 MiB.
_MAX_WORDS = 1 << 20
_BIT_SHIFTS = (0, 6, 12)
_WORD_SHIFT = 18


def _word_index(key: Column, n_words: int) -> Column:
    return shiftright(key, _WORD_SHIFT).bitwiseAND(n_words - 1).cast("int")


def _bits(key: Column) -> Column:
    bit_positions = [
        shiftright(key, shift).bitwiseAND(63).cast("int") for shift in _BIT_SHIFTS
    ]
    first, second, third = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)


def _build_bloom_words(keys: DataFrame, key: Column) -> tuple[DataFrame, int]:
    """Return every ``word`` index of the filter with its ``bits``, and the number of words (a power of two)."""
    n_words = min(_MAX_WORDS, 1 << (keys.count() // _KEYS_PER_WORD).bit_length())
    zero_words = keys.sparkSession.range(n_words, numPartitions=1).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    bit_masks = zero_words.union(keys.select(_word_index(key, n_words), _bits(key)))
    return bit_masks.groupBy("word").agg(bit_or("bits").alias("bits")), n_words


def apply_bloom_filter(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Return the rows whose ``column`` value occurs in the materialized table ``keys``, plus some false positives."""
    key = xxhash64(column)
    words, n_words = _build_bloom_words(keys, key)
    bloom_filter = words.agg(
        sort_array(collect_list(struct("word", "bits")))["bits"]
    ).scalar()
    return df.filter(
        bloom_filter[_word_index(key, n_words)]
        .bitwiseAND(_bits(key))
        .eqNullSafe(_bits(key))
    )


def build_bloom_filter(keys: DataFrame, column: str) -> np.ndarray:
    """Build a Bloom filter of the 64-bit hashes in ``column``, for tasks to probe with :func:`might_contain`."""
    words, n_words = _build_bloom_words(keys, col(column))
    collected = words.toArrow()
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[collected["word"].to_numpy()] = collected["bits"].to_numpy()
    return bloom_filter


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the signed 64-bit ``hashes`` that may be in the filter."""
    words = bloom_filter.take((hashes >> _WORD_SHIFT) & (len(bloom_filter) - 1))
    first, second, third = (words >> ((hashes >> shift) & 63) for shift in _BIT_SHIFTS)
    return (first & second & third & 1).astype(bool)
