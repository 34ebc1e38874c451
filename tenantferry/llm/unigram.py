"""A word unigram model with add-half smoothing, used as a baseline for language model scores."""

from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tenantferry.llm.gram_sums import HEAD_ENTRIES, sum_gram_weights
from tenantferry.llm.tables import document_key, settled, text_or_empty
from tenantferry.llm.words import END_OF_TEXT, hash_words


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, n_words = hash_words(texts)
    return np.insert(word_hashes, np.cumsum(n_words), END_OF_TEXT), n_words + 1


def unigram_scores(
    docs: DataFrame, counts: DataFrame, head_entries: int = HEAD_ENTRIES
) -> DataFrame:
    """Score each row of ``docs`` using the word ``counts`` from ``spelling.count_words``.

    Returns the ``document`` key, ``n_tokens``, the number of those seen in training (``n_known``), the training token
    count N (``train_tokens``), and ``base_score``: the sum of log10((count + 0.5) / (N + 0.5 * (V + 1))) over the
    tokens, where V is the training vocabulary size.

    A text's tokens are its words plus an end-of-text token. Null text is treated as empty and has one token.
    Duplicate rows are counted and scored independently. With no training rows, every score is 0.
    """

    def compute_scores() -> DataFrame:
        n_train_tokens, vocab_size = counts.selectExpr(
            "ifnull(sum(frequency), 0)", "count(*)"
        ).first()
        oov_log_prob = log10(0.5 / (n_train_tokens + 0.5 * (vocab_size + 1)))
        weights = counts.withColumn("weight", F.log10(2 * col("frequency") + 1))
        sums = sum_gram_weights(
            docs.select(document_key(), text_or_empty().alias("text")),
            _tokenize,
            weights,
            head_entries,
        )
        return sums.select(
            "document",
            col("n_grams").alias("n_tokens"),
            col("n_found").alias("n_known"),
            lit(n_train_tokens).cast("long").alias("train_tokens"),
            (col("weight") + col("n_grams") * oov_log_prob).alias("base_score"),
        )

    return settled(docs.sparkSession, compute_scores)
