import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tenantferry.llm import divergence, sql
from tenantferry.llm.divergence import compute_source_divergences, build_term_stripes
from tenantferry.llm.queries import source_divergence_report
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    letter_runs,
    generate_text,
    add_conflicting_columns,
)

RNG = random.Random(1)
SOURCES = ["web"] * 4 + ["wiki", "Wiki", "é", "\U0001f600", "～", "", None]
ROWS = [
    (
        generate_text(RNG, RNG.randint(1, 60)),
        RNG.choice(["en", "en", "", None]),
        RNG.choice(SOURCES),
    )
    for _ in range(300)
]
ROWS += [
    (text, "en", "odd")
    for text in [*EDGE_CASE_TEXTS, "Ka1lo_MI-ne", generate_text(RNG, 40_000)]
] * 3
ROWS += [
    (None, "en", "silent"),
    ("rare words", "xx", "a"),
    ("42", "xx", "b"),
    *[("just one source", "yy", "a")] * 3,
]


def corpus(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "text string, lang string, source string").coalesce(
            3
        )
    )


def brute_force_divergence(rows, min_documents: int, top_terms: int) -> Counter:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    result = Counter()
    for text, lang, source in rows:
        term_counts[lang or ""][source or ""].update(letter_runs(text))
        doc_freqs[lang or ""].update(set(letter_runs(text)))

    def compute_smoothed_freqs(
        counts: Counter, vocabulary: list[str]
    ) -> dict[str, int]:
        total = sum(counts[term] + 1 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}

    for lang, counts_by_source in term_counts.items():
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        lang_freqs = compute_smoothed_freqs(
            sum(counts_by_source.values(), Counter()), vocabulary
        )
        freqs_by_source = {
            source: compute_smoothed_freqs(counts, vocabulary)
            for source, counts in counts_by_source.items()
        }
        for source, p in freqs_by_source.items():
            other_sources = (
                (other, q) for other, q in freqs_by_source.items() if other != source
            )
            pair_scores = {
                other: sum((p[term] - q[term]) ** 2 // q[term] for term in vocabulary)
                for other, q in other_sources
            }
            overrepresented_terms = (
                term
                for term in vocabulary
                if counts_by_source[source][term] and p[term] > lang_freqs[term]
            )
            term_scores = {
                term: (p[term] - lang_freqs[term]) ** 2 // lang_freqs[term]
                for term in overrepresented_terms
            }
            for part, scores, limit in (
                ("pair", pair_scores, None),
                ("term", term_scores, top_terms),
            ):
                ranked_items = sorted(
                    scores, key=lambda item: (-scores[item], item.encode())
                )[:limit]
                result.update(
                    (lang, source, part, item, scores[item], rank)
                    for rank, item in enumerate(ranked_items, 1)
                )
    return result


@pytest.mark.parametrize(
    "min_documents, top_terms, table_entries", [(3, 200, 1 << 20), (1, 7, 400)]
)
def test_matches_brute_force(
    spark, settings, monkeypatch, min_documents, top_terms, table_entries
):
    settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(
                min(10_000, table_entries // 10)
            )
        }
    )
    monkeypatch.setattr(divergence, "_DENSE_CELLS", table_entries)
    result_df = compute_source_divergences(
        corpus(spark, ROWS), min_documents, top_terms, table_entries
    )
    assert Counter(result_df.collect()) == brute_force_divergence(
        ROWS, min_documents, top_terms
    )


def test_many_sources_are_split_into_bounded_blocks(spark, monkeypatch):
    def size_checked_pair_sums(*args):
        sums = original_pair_sums(*args)
        assert sums.size <= 600
        return sums

    rng = random.Random(2)
    original_pair_sums = divergence._pair_sums
    monkeypatch.setattr(divergence, "_pair_sums", size_checked_pair_sums)
    rows = [(generate_text(rng, 8), "en", f"site{n % 40}") for n in range(100)] + ROWS[
        -5:
    ]
    result_df = compute_source_divergences(
        corpus(spark, rows), min_documents=2, top_terms=3, table_entries=600
    )
    assert Counter(result_df.collect()) == brute_force_divergence(rows, 2, 3)


def test_term_stripes_count_documents_and_occurrences(spark):
    rows = [
        ("ka KA lo", "en", "a"),
        ("ka", "en", "b"),
        ("ka", "en", "b"),
        ("ka", "de", "a"),
    ]
    stripes = {
        row[:3]: dict(zip(row.sources, row.counts))
        for row in build_term_stripes(corpus(spark, rows), 1).collect()
    }
    assert stripes == {
        ("en", "ka", 3): {"a": 2, "b": 2},
        ("en", "lo", 1): {"a": 1},
        ("de", "ka", 1): {"a": 1},
    }


def test_partition_emits_hot_term_once_per_spill():
    docs = pa.record_batch(
        {
            "lang": ["en"] * 900,
            "source": ["web"] * 900,
            "text": [row[0] for row in ROWS[:300]] * 3,
        }
    )
    (single_batch,), spills = (
        [*divergence._aggregate_partition([docs], max_entries)]
        for max_entries in (10_000, 500)
    )
    assert single_batch["term"].to_pylist().count("ka") == 1
    assert len(spills) > 3 and all(
        len(spill) < 1000 and spill["term"].to_pylist().count("ka") == 1
        for spill in spills
    )


def test_probabilities_are_exact_for_trillions_of_tokens():
    counts = [0, 9_223_372_037, 10**13 + 7, 3 * 10**14]
    total = 3 * 10**14 + 1
    assert divergence._smoothed_frequencies_ppb(np.array(counts), total).tolist() == [
        1 + 10**9 * (n + 1) // total for n in counts
    ]


@pytest.mark.parametrize("rows", [[], [(None, None, None), ("", None, "a")]])
def test_handles_empty_corpus_or_vocabulary(spark, rows):
    assert Counter(
        compute_source_divergences(corpus(spark, rows)).collect()
    ) == brute_force_divergence(rows, 3, 200)


def test_matches_reference_sql(spark, data_dirs):
    result_df = source_divergence_report(spark, data_dirs["medium"])
    assert [dtype for _, dtype in result_df.dtypes] == ["string"] * 4 + [
        "bigint",
        "int",
    ]
    assert_matches_sql(result_df, sql.SOURCE_DIVERGENCE_REPORT, data_dirs["medium"])
