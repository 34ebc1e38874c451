"""Sum the weights of each text's n-grams, using a weight table of any size.

Count-based language models score texts this way. The table stays distributed and is joined to the texts' n-grams. Two
broadcast structures of bounded size keep that join small and avoid skew from the hot keys of natural language: the
table's most frequent entries are looked up map-side, and a Bloom filter drops most n-grams that are not in the table.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    rint,
)
from pyspark.sql.types import StructType

from tenantferry.llm.arrays import lengths_to_offsets, run_sums, to_lists
from tenantferry.llm.screens import build_bloom_filter, might_contain
from tenantferry.llm.words import iter_row_chunks
from tenantferry.operators.joins import lookup_join
from tenantferry.sources.scratch import freeze

# Default number of most frequent entries to broadcast (32 MB).
HEAD_ENTRIES = 2_000_000

# Weights are rounded to multiples of 1 / scale, so their sums are exact regardless of summation order.
_FIXED_POINT_SCALE = float(2**34)
_TIE_BREAK_BUCKETS = 1024


def build_most_frequent_filter(table: DataFrame, n_entries: int) -> Column:
    """Build a predicate that selects at most ``n_entries`` of the most frequent rows, without sorting the table."""
    bucket = floor(log2(col("frequency") + 1) + 0.5) * _TIE_BREAK_BUCKETS + pmod(
        "gram", lit(_TIE_BREAK_BUCKETS)
    )
    for bucket_id, n_rows in sorted(
        table.groupBy(bucket).count().collect(), reverse=True
    ):
        if (n_entries := n_entries - n_rows) < 0:
            return bucket > bucket_id
    return lit(True)


def sum_gram_weights(
    texts: DataFrame,
    extract_grams: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    table: DataFrame,
    head_entries: int = HEAD_ENTRIES,
) -> DataFrame:
    """Replace the non-null ``text`` column with ``n_grams``, ``n_found`` and the total ``weight`` of matched n-grams.

    ``extract_grams`` returns the hashed n-grams of a batch of texts as a flat array, plus the n-gram count per text.
    The materialized ``table`` has one row per ``gram``, with its ``weight`` and ``frequency``. Up to ``head_entries``
    of these rows are broadcast, which does not affect the result.
    """
    table = table.withColumn(
        "weight", rint(col("weight") * _FIXED_POINT_SCALE) / _FIXED_POINT_SCALE
    )
    in_head = build_most_frequent_filter(table, head_entries)
    head = table.where(in_head).select("gram", "weight").toArrow()
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        (
            build_bloom_filter(table, "gram"),
            pd.Index(head["gram"].to_numpy()),
            head["weight"].to_numpy(),
        )
    )

    def sum_head_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches):
            bloom_filter, head_grams, head_weights = broadcast_lookup.value
            grams, n_grams = extract_grams(chunk["text"])
            candidates = np.flatnonzero(
                might_contain(bloom_filter, grams.view(np.int64))
            )
            grams = grams.view(np.int64)[candidates]
            n_candidates = np.diff(
                np.searchsorted(candidates, lengths_to_offsets(n_grams))
            )
            head_indices = head_grams.get_indexer(grams)
            found = head_indices >= 0
            n_found = run_sums(found, n_candidates, np.int64)
            weight = run_sums(head_weights[head_indices[found]], n_found, np.float64)
            passthrough = chunk.drop_columns("text")
            added_columns = [
                n_grams,
                n_found,
                weight,
                to_lists(grams[~found], n_candidates - n_found),
            ]
            yield pa.record_batch([*passthrough.columns, *added_columns], schema.names)

    added_fields = StructType.fromDDL(
        "n_grams long, n_found long, weight double, rest array<long>"
    )
    schema = StructType([*texts.drop("text").schema, *added_fields])
    head_sums = freeze(
        texts.mapInArrow(sum_head_weights, schema).withColumn(
            "number", monotonically_increasing_id()
        )
    )
    tail_grams = head_sums.select("number", explode("rest").alias("gram"))
    tail_matches = lookup_join(
        tail_grams, table.where(~in_head).select("gram", "weight"), gram="gram"
    )
    tail_sums = tail_matches.groupBy("number").agg(
        count("*").alias("n_rest"), F.sum("weight").alias("rest_weight")
    )
    totals = {
        "n_found": expr("n_found + ifnull(n_rest, 0)"),
        "weight": expr("weight + ifnull(rest_weight, 0)"),
    }
    return (
        head_sums.join(tail_sums, "number", "left")
        .withColumns(totals)
        .drop("number", "rest", "n_rest", "rest_weight")
    )
