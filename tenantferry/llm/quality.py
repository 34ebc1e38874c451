"""Perplexity-based quality filter, with the language model and its thresholds both fitted on trusted text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    expr,
    grouping,
    lit,
    struct,
    xxhash64,
)

from tenantferry.llm.kneser_ney import KneserNeyModel
from tenantferry.llm.screens import apply_bloom_filter
from tenantferry.llm.tables import document_key, settled, unpack_row, text_or_empty
from tenantferry.operators.joins import adaptive_join, lookup_join
from tenantferry.sources.scratch import freeze

# Quantiles are exact on a grid of this many steps per power of ten, which bounds the size of each histogram.
_QUANTIZATION_STEPS = 1000
# Repeating a common word yields low n-gram perplexity, so repeats beyond this run length are scored as unknown.
_LONGEST_RUN = 2


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ``doc_id``s whose labels are all good and non-toxic. A null label counts as untrusted."""
    is_trusted = expr("quality <=> 1 AND toxic <=> 0")
    return (
        labels.groupBy("doc_id")
        .agg(bool_and(is_trusted).alias("trusted"))
        .filter("trusted")
        .select("doc_id")
    )


def _sample_training_texts(
    docs: DataFrame, trusted: DataFrame, training_docs: int
) -> DataFrame:
    """Return the distinct texts of the ``training_docs`` trusted ids with the lowest hashes, capped at half the ids."""
    n_trusted = trusted.count()
    sample_size = min(training_docs, (n_trusted + 1) // 2)
    hash_fraction = xxhash64("doc_id") / 2.0**64 + 0.5
    # Pre-filter to somewhat more ids than needed, so that nearly all ids skip the sort.
    sampled_ids = (
        trusted.filter(hash_fraction < (2 * sample_size + 100) / max(1, n_trusted))
        .orderBy(hash_fraction)
        .limit(sample_size)
    )
    sampled_ids = freeze(sampled_ids)
    return freeze(
        apply_bloom_filter(docs, sampled_ids, "doc_id")
        .distinct()
        .join(sampled_ids, "doc_id")
        .select("text")
        .distinct()
    )


def _compute_thresholds(
    held_out: DataFrame, quantile: float, pooled_docs: float
) -> tuple[DataFrame, int | None]:
    """Return the ``step`` quantile per ``lang`` as ``limit``, shrunk towards the pooled one, and the pooled one."""
    step_quantile = expr(
        f"bigint(percentile_disc({quantile:f}) WITHIN GROUP (ORDER BY step)) AS limit"
    )
    quantiles = freeze(
        held_out.rollup("lang").agg(
            step_quantile, count("*").alias("n"), grouping("lang").alias("pooled")
        )
    )
    pooled_limit = quantiles.filter("pooled = 1").agg(F.max("limit")).first()[0]
    lang_weight = col("n") / (col("n") + pooled_docs)
    smoothed_limit = lang_weight * col("limit") + (1 - lang_weight) * lit(pooled_limit)
    return (
        quantiles.select("lang", smoothed_limit.alias("limit")).dropna(),
        pooled_limit,
    )


def classify_quality(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = 3,
    quantile: float = 0.995,
    margin: float = 1.25,
    training_docs: int = 4000,
    pooled_docs: float = 50,
) -> DataFrame:
    """Return ``n_tokens``, ``perplexity``, ``threshold`` and ``keep`` for each row of ``docs`` (doc_id, lang, text).

    ``trusted`` lists the ``doc_id``s of good documents. A Kneser-Ney model of the given ``order`` is trained on at
    most ``training_docs`` of them, and at most half. The rest are held out to calibrate per-language thresholds:
    ``margin`` times the ``quantile`` of their perplexities. Each language uses a weighted geometric mean of its own
    quantile, weighted by its number of held-out documents, and the quantile pooled over all languages, weighted by
    ``pooled_docs``. A null language, or one without held-out documents, uses only the pooled quantile.

    A document is kept if it has at least one word and its perplexity does not exceed its threshold. If there is too
    little trusted text for calibration, the threshold is null and only documents without words are rejected. Null
    texts are treated as empty. Duplicate rows each produce an output row, whose only other columns are the
    ``document`` key, ``doc_id`` and ``lang``. Texts are scored without truncation, and empty input returns no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(
        col("doc_id").cast("long"),
        col("lang").cast("string"),
        text_or_empty().alias("text"),
    )

    def classify() -> DataFrame:
        trusted_ids = freeze(
            trusted.select(col("doc_id").cast("long")).dropna().distinct()
        )
        training = _sample_training_texts(
            texts.drop("lang"), trusted_ids, training_docs
        )
        model = KneserNeyModel.train(training, order)
        keyed = texts.select(document_key(), "*")
        scored = settled(
            spark, lambda: model.log_probabilities(keyed, longest_run=_LONGEST_RUN)
        )
        log_perplexity = -col("log10_probability") / col("n_tokens")

        training_hashes = training.select(xxhash64("text").alias("seen"))
        step = ceil(log_perplexity * _QUANTIZATION_STEPS).alias("step")
        held_out = (
            scored.filter("n_tokens > 1").select("document", "lang", step).distinct()
        )
        held_out = held_out.join(
            trusted_ids, col("document.doc_id") == col("doc_id"), "left_semi"
        )
        held_out = adaptive_join(
            held_out, training_hashes, "left_anti", seen="document.text_hash"
        )
        lang_limits, pooled_limit = _compute_thresholds(held_out, quantile, pooled_docs)

        threshold = margin * F.pow(
            10.0, coalesce("limit", lit(pooled_limit)) / _QUANTIZATION_STEPS
        )
        with_thresholds = lookup_join(
            scored, lang_limits, "left", lang="lang"
        ).withColumns(
            {"perplexity": F.pow(10.0, log_perplexity), "threshold": threshold}
        )
        keep = expr("n_tokens > 1 AND ifnull(perplexity <= threshold, true)")
        return with_thresholds.select(
            "document",
            "doc_id",
            "lang",
            "n_tokens",
            "perplexity",
            "threshold",
            keep.alias("keep"),
        )

    return settled(spark, classify)


def drop_low_quality(docs: DataFrame, trusted: DataFrame, **settings) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`classify_quality` keeps with ``settings``, leaving them unchanged."""
    # Use a struct join key so that rows with a null language also match.
    rejected = classify_quality(docs, trusted, **settings).filter("NOT keep")
    rejected = rejected.select(struct("document", "lang").alias("key")).distinct()
    join_key = struct(document_key(), col("lang").cast("string").alias("lang"))
    packed = docs.select(join_key.alias("key"), struct("*").alias("row"))
    return unpack_row(lookup_join(packed, rejected, "left_anti", key="key"), {})
