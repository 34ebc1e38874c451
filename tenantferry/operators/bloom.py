"""A blocked Bloom filter backed by a DataFrame, so it can be built, stored and probed in parallel at any size.

Each key hashes to one block of eight 64-bit words and sets one bit in each word (Putze et al., "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). The filter is built by aggregating by block and probed by joining on block.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_or,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from tenantferry.operators.joins import adaptive_join

FILTER_SCHEMA = "block BIGINT, words ARRAY<BIGINT>"

_WORDS_PER_BLOCK = 8
# A stored block takes 72 bytes including its index. This load gives 1.7 bytes per key and a 0.4% false positive rate.
_KEYS_PER_BLOCK = 42


def _block_index(column: str, n_blocks: int) -> Column:
    return pmod(xxhash64(column), lit(n_blocks))


def _bit_mask(word: int) -> Column:
    """Return a key's single-bit mask for the given word, selected by six bits of its second hash."""
    return expr(f"shiftleft(1L, int(shiftright(_bits, {6 * word}) & 63))")


def _add_bit_hash(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn("_bits", xxhash64(lit("bits"), column))


def build_filter(df: DataFrame, column: str, capacity: int) -> DataFrame:
    """Build a Bloom filter from the non-null values of ``column``, sized for ``capacity`` distinct values.

    Empty blocks are omitted, except the last one, whose index tells readers the size of the filter.
    """
    n_blocks = capacity // _KEYS_PER_BLOCK + 1
    word_columns = [f"word_{word}" for word in range(_WORDS_PER_BLOCK)]
    masks_df = _add_bit_hash(df.dropna(subset=column), column).select(
        _block_index(column, n_blocks), *map(_bit_mask, range(_WORDS_PER_BLOCK))
    )
    last_block_df = df.sparkSession.range(
        n_blocks - 1, n_blocks, numPartitions=1
    ).selectExpr("id", *["0L"] * _WORDS_PER_BLOCK)
    by_block = (
        masks_df.union(last_block_df).toDF("block", *word_columns).groupBy("block")
    )
    return by_block.agg(array(*map(bit_or, word_columns)).alias("words"))


def probe_filter(
    df: DataFrame, column: str, bloom_filter: DataFrame, output_column: str
) -> DataFrame:
    """Add a boolean ``output_column`` that is false only if the value of ``column`` is definitely not in the filter."""
    n_blocks = bloom_filter.agg(F.max("block")).first()[0] + 1
    joined_df = _add_bit_hash(
        adaptive_join(df, bloom_filter, "left", block=_block_index(column, n_blocks)),
        column,
    )
    masked_words = array(
        *(
            col("words")[word].bitwiseAND(_bit_mask(word))
            for word in range(_WORDS_PER_BLOCK)
        )
    )
    might_contain = (
        col(column).isNotNull()
        & col("words").isNotNull()
        & ~array_contains(masked_words, 0)
    )
    return joined_df.select(*df.columns, might_contain.alias(output_column))
