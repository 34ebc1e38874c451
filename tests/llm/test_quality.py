import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, col, xxhash64

from tenantferry.llm.kneser_ney import KneserNeyModel, estimate_discounts
from tenantferry.llm.quality import classify_quality, drop_low_quality, get_trusted_ids
from tenantferry.llm.queries import quality_verdicts
from tenantferry.llm.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    words,
)


def build_reference_kneser_ney(texts, order):
    """Train a reference recursive Kneser-Ney model and return a function giving a text's log10 probability."""

    def extract_ngrams(text):
        tokens = ["<s> "] * (order - 1) + words(text) + ["</s> "]
        return [
            tuple(tokens[start : start + order])
            for start in range(len(tokens) - order + 1)
        ]

    counts = {order: Counter(ngram for text in texts for ngram in extract_ngrams(text))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
    discounts = {
        n: (0, *estimate_discounts(Counter(level.values())))
        for n, level in counts.items()
    }
    totals = defaultdict(int)
    backoff_mass = defaultdict(float)
    for n, level in counts.items():
        for ngram, count in level.items():
            totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += discounts[n][min(count, 3)]

    def probability(ngram):
        if not ngram:
            return 1 / (len(counts[1]) + 1)
        if not totals.get(ngram[:-1]):
            return probability(ngram[1:])
        count = counts[len(ngram)][ngram]
        return (
            count
            - discounts[len(ngram)][min(count, 3)]
            + backoff_mass[ngram[:-1]] * probability(ngram[1:])
        ) / totals[ngram[:-1]]

    context = next(iter(counts[order]))[1:]
    assert sum(
        probability(context + word) for word in [*counts[1], ("unknown word",)]
    ) == pytest.approx(1)
    return lambda text: sum(
        math.log10(probability(ngram)) for ngram in extract_ngrams(text)
    )


def test_discounts_are_estimated_from_counts_of_counts():
    assert estimate_discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert (
        estimate_discounts({1: 5})
        == estimate_discounts({1: 1, 2: 1, 3: 50, 4: 1})
        == (0.5, 1.0, 1.5)
    )


@pytest.mark.parametrize("order, head_entries", [(1, 10**6), (3, 300), (4, 0)])
def test_log_probabilities_match_reference_model(spark, order, head_entries):
    rng = random.Random(order)
    train_texts = [
        *(generate_text(rng, rng.randint(1, 200)) for _ in range(80)),
        *EDGE_CASE_TEXTS[:5],
    ]
    eval_texts = [
        *train_texts[:5],
        *(generate_text(rng, 100) for _ in range(10)),
        *EDGE_CASE_TEXTS[1:],
        generate_text(rng, 20_000),
    ]
    model = KneserNeyModel.train(documents(spark, enumerate(train_texts)), order)
    rows = (
        model.log_probabilities(documents(spark, enumerate(eval_texts)), head_entries)
        .orderBy("doc_id")
        .collect()
    )
    reference_model = build_reference_kneser_ney(train_texts, order)
    assert [row.n_tokens for row in rows] == [
        len(words(text)) + 1 for text in eval_texts
    ]
    assert [row.log10_probability for row in rows] == pytest.approx(
        [*map(reference_model, eval_texts)], rel=1e-8
    )


def test_held_out_accuracy(spark, data_dirs):
    docs, labels = (
        read_table(spark, data_dirs["large"], name) for name in ("documents", "labels")
    )
    predictions = classify_quality(
        docs, get_trusted_ids(labels.filter("doc_id % 2 = 0"))
    )
    held_out = predictions.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1
    thresholds = predictions.select("lang", "threshold").distinct().collect()
    assert (
        len(thresholds)
        == len(set(dict(thresholds).values()))
        == docs.select("lang").distinct().count()
    )


def test_quality_verdicts_match_brute_force_across_language_sample_sizes(
    spark, tmp_path
):
    rng = random.Random(6)
    langs = ["aa"] * 130 + ["bb"] * 100 + ["cc"] * 6 + [None] * 6
    rows = [
        (doc_id, lang, generate_text(rng, rng.randint(20, 80)))
        for doc_id, lang in enumerate(langs)
    ]
    # Add synthetic low-quality documents and a language without labels.
    rows += [
        (900, "aa", "ka " * 40),
        (901, "bb", "ka ka lo lo lo"),
        (902, "cc", None),
        (903, "dd", generate_text(rng, 50)),
    ]
    spark.createDataFrame(rows, "doc_id long, lang string, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = spark.range(len(langs)).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    train_ids = [
        row.doc_id for row in labels.orderBy(xxhash64("doc_id")).take(len(langs) // 2)
    ]
    reference_model = build_reference_kneser_ney(
        [rows[doc_id][2] for doc_id in train_ids], order=3
    )

    def log_perplexity(text) -> float:
        tokens = words(text)
        masked_tokens = [
            "?" if tokens[max(0, i - 2) : i] == [word] * 2 else word
            for i, word in enumerate(tokens)
        ]
        return -reference_model(" ".join(masked_tokens)) / (len(tokens) + 1)

    def quantile(sample_rows: list) -> float:
        buckets = sorted(
            math.ceil(1000 * log_perplexity(text)) for *_, text in sample_rows
        )
        return buckets[math.ceil(0.995 * len(buckets)) - 1] / 1000 if buckets else 0

    held_out = [row for row in rows[: len(langs)] if row[0] not in train_ids]
    thresholds = {}
    for lang in {row[1] for row in rows}:
        lang_rows = [row for row in held_out if lang and row[1] == lang]
        thresholds[lang] = 1.25 * 10 ** (
            (len(lang_rows) * quantile(lang_rows) + 50 * quantile(held_out))
            / (len(lang_rows) + 50)
        )
    actual = quality_verdicts(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.perplexity for row in actual] == pytest.approx(
        [10 ** log_perplexity(text) for *_, text in rows]
    )
    assert [row.threshold for row in actual] == pytest.approx(
        [thresholds[lang] for _, lang, _ in rows]
    )
    expected_keep = [
        bool(text) and 10 ** log_perplexity(text) <= thresholds[lang]
        for _, lang, text in rows
    ]
    assert [row.keep for row in actual] == expected_keep and not expected_keep[
        len(langs)
    ]


def test_only_unanimously_good_labels_are_trusted(spark):
    rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 0),
        (2, 0, 0),
        (3, 1, 1),
        (4, None, 0),
        (5, 1, None),
    ]
    assert get_trusted_ids(
        spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    ).collect() == [(1,)]


def test_drop_low_quality_handles_edge_case_rows(spark):
    rng = random.Random(5)
    good_rows = [(doc_id, "aa", generate_text(rng, 150)) for doc_id in range(140)]
    good_rows += [
        good_rows[0],
        (None, "aa", generate_text(rng, 150)),
        (200, None, generate_text(rng, 150)),
        (201, "bb", generate_text(rng, 20_000)),
    ]
    # Synthetic low-quality documents, one of which shares its ID with a good document.
    bad_rows = [
        (300, "aa", "### $$$ " * 50),
        (200, None, "%%% | " * 50),
        (301, "aa", None),
        (302, None, " "),
    ]
    bad_rows.append((303, "aa", "ka " * 80))
    docs = add_conflicting_columns(
        spark.createDataFrame(
            good_rows + bad_rows, "doc_id long, lang string, text string"
        )
    )
    filtered_docs = drop_low_quality(docs, spark.range(140).toDF("doc_id"))
    assert filtered_docs.columns == docs.columns
    assert Counter(row[:3] for row in filtered_docs.collect()) == Counter(good_rows)


@pytest.mark.parametrize("rows", [[], [(1, "aa", "some words"), (2, "aa", None)]])
def test_only_blank_documents_are_dropped_without_trusted_text(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    predictions = classify_quality(docs, docs.filter("false")).select(
        "doc_id", "threshold", "keep"
    )
    assert sorted(predictions.collect()) == [
        (doc_id, None, text is not None) for doc_id, _, text in rows
    ]
