"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), trained and applied using joins.

The model is a single distributed table. Interpolation gives a seen n-gram the probability
``discounted + backoff * lower`` and an unseen one ``backoff * lower``, where ``lower`` is the probability at the next
lower order. In log space, a text's probability therefore telescopes into a sum over its n-grams of every order: each
seen n-gram adds its gain over backing off, plus its own backoff weight as the context of the next word. Scoring takes
one join and one sum.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tenantferry.llm.arrays import (
    firsts,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from tenantferry.llm.gram_sums import HEAD_ENTRIES, sum_gram_weights
from tenantferry.llm.tables import settled
from tenantferry.llm.words import (
    END_OF_TEXT,
    START_OF_TEXT,
    extend_ngram_hashes,
    iter_text_chunks,
    hash_words,
)
from tenantferry.operators.joins import adaptive_join, lookup_join
from tenantferry.sources.scratch import freeze

# Discounts for n-grams with counts of 1, 2 and 3+, used when there is too little text to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_NO_WORD = np.uint64(1)


def _hash_ngrams(
    order: int, words: np.ndarray, n_words: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """For each order, hash the n-gram ending at each text position: the start token, every word and the end token."""
    offsets = lengths_to_offsets(order + n_words + 1)
    tokens = np.full(offsets[-1], START_OF_TEXT)
    tokens[concat_ranges(offsets[:-1] + order, n_words)], tokens[offsets[1:] - 1] = (
        words,
        END_OF_TEXT,
    )
    positions = concat_ranges(offsets[:-1] + order - 1, n_words + 2)
    grams = [tokens[positions]]
    for lag in range(1, order):
        grams.append(extend_ngram_hashes(grams[-1], tokens[positions - lag]))
    return grams, n_words + 2


def _hash_ngrams_by_text(
    order: int, longest_run: int | None, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    words, n_words = hash_words(texts)
    if longest_run:
        run_lengths = np.diff(
            np.flatnonzero(firsts(words) | firsts(lengths_to_run_ids(n_words))),
            append=len(words),
        )
        words[concat_ranges(0, run_lengths) >= longest_run] = _NO_WORD
    grams, n_positions = _hash_ngrams(order, words, n_words)
    return np.column_stack(grams).ravel(), order * n_positions


def _key_columns(order: int) -> list[str]:
    """Return the key columns of an n-gram: the hashes of the n-gram, its suffixes and their contexts."""
    return [f"gram_{n}" for n in range(1, order + 1)] + [
        f"context_{n}" for n in range(2, order + 1)
    ]


def _extract_ngram_occurrences(texts: DataFrame, order: int) -> DataFrame:
    def extract_occurrences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batch["text"] for batch in batches):
            grams, n_positions = _hash_ngrams(order, *hash_words(chunk))
            targets = concat_ranges(
                lengths_to_offsets(n_positions)[:-1] + 1, n_positions - 1
            )
            columns = [hashes[targets] for hashes in grams] + [
                hashes[targets - 1] for hashes in grams[:-1]
            ]
            yield pa.record_batch(
                [column.view(np.int64) for column in columns], _key_columns(order)
            )

    return texts.select("text").mapInArrow(
        extract_occurrences, ", ".join(f"{key} long" for key in _key_columns(order))
    )


def estimate_discounts(counts_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the three discounts for one order from the number of n-grams with each count from 1 to 4."""
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return _FALLBACK_DISCOUNTS
    estimates = tuple(
        count - (count + 1) * n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
        for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def _compute_discounted_counts(texts: DataFrame, order: int) -> list[DataFrame]:
    """Return n-gram counts and discounts for each order from 1 up. Lower orders use continuation counts."""
    counts_by_order = []
    grams = _extract_ngram_occurrences(texts, order).withColumn("frequency", lit(1))
    for n in range(order, 0, -1):
        counts = grams.groupBy(_key_columns(n)).agg(
            F.count("*").alias("count"), F.sum("frequency").alias("frequency")
        )
        grams = freeze(counts)
        counts_of_counts = dict(
            grams.filter("count <= 4")
            .groupBy(col("count").alias("value"))
            .count()
            .collect()
        )
        discount = lit([*estimate_discounts(counts_of_counts)])[
            expr("int(least(count, 3)) - 1")
        ]
        counts_by_order.insert(0, grams.withColumn("discount", discount))
    return counts_by_order


def _interpolate_order(
    grams: DataFrame, n: int, lower_order: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the n-grams of order ``n`` with their ``probability`` and gain, and their contexts with backoff weights."""
    totals = (
        F.sum("count").alias("total"),
        F.sum("discount").alias("spared"),
        F.sum("frequency").alias("frequency"),
    )
    contexts = freeze(grams.groupBy(col(f"context_{n}").alias("gram")).agg(*totals))
    grams = lookup_join(grams, contexts.drop("frequency"), gram=f"context_{n}")
    grams = adaptive_join(
        grams,
        lower_order.selectExpr("gram", "probability AS lower"),
        gram=f"gram_{n - 1}",
    )
    grams = grams.selectExpr(
        f"gram_{n} AS gram",
        "frequency",
        "log10(1 + (count - discount) / (spared * lower)) AS weight",
        "(count - discount + spared * lower) / total AS probability",
    )
    return freeze(grams), contexts.selectExpr(
        "gram", "frequency", "log10(spared / total) AS weight"
    )


@dataclass(frozen=True)
class KneserNeyModel:
    """``weights`` has a row per hashed n-gram. ``unknown`` is the log10 unigram probability of an out-of-vocabulary word."""

    weights: DataFrame
    order: int
    unknown: float

    @classmethod
    def train(cls, texts: DataFrame, order: int = 3) -> "KneserNeyModel":
        """Train a model on the ``text`` column, treating each text as one word sequence with start and end tokens.

        Null texts are treated as empty, and duplicate rows are counted each time. With no input, every probability is 1.
        """
        if order < 1:
            raise ValueError("order must be positive")
        oov_probability = 1.0

        def estimate_weights() -> DataFrame:
            nonlocal oov_probability
            unigrams, *higher_orders = _compute_discounted_counts(texts, order)
            total, discount_mass, vocab_size = unigrams.selectExpr(
                "sum(count)", "sum(discount)", "count(*)"
            ).first()
            if vocab_size:
                oov_probability = discount_mass / total / (vocab_size + 1)
            probability = (col("count") - col("discount")) / (
                total or 1
            ) + oov_probability
            grams = unigrams.select(
                col("gram_1").alias("gram"),
                "frequency",
                probability.alias("probability"),
            )
            parts = [
                grams.withColumn(
                    "weight", F.log10(col("probability") / oov_probability)
                )
            ]
            for n, counts in enumerate(higher_orders, start=2):
                grams, contexts = _interpolate_order(counts, n, grams)
                parts += [grams, contexts]
            combined = reduce(
                DataFrame.union,
                (part.select("gram", "frequency", "weight") for part in parts),
            )
            return combined.groupBy("gram").agg(
                F.max("frequency").alias("frequency"), F.sum("weight").alias("weight")
            )

        weights = settled(texts.sparkSession, estimate_weights)
        return cls(weights, order, log10(oov_probability))

    def log_probabilities(
        self,
        texts: DataFrame,
        head_entries: int = HEAD_ENTRIES,
        longest_run: int | None = None,
    ) -> DataFrame:
        """Replace the non-null ``text`` column with ``n_tokens`` (words plus the end token) and ``log10_probability``.

        If ``longest_run`` is set, consecutive occurrences of a word beyond that limit are treated as out-of-vocabulary.
        """
        sums = sum_gram_weights(
            texts,
            partial(_hash_ngrams_by_text, self.order, longest_run),
            self.weights,
            head_entries,
        )
        n_tokens = expr(f"n_grams div {self.order} - 1")
        scores = {
            "n_tokens": n_tokens,
            "log10_probability": col("weight") + n_tokens * self.unknown,
        }
        return sums.withColumns(scores).drop("n_grams", "n_found", "weight")
