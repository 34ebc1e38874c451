import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest

from tenantferry.llm import line_dedup
from tenantferry.llm.jaccard import Threshold
from tenantferry.llm.line_dedup import dedup_lines
from tenantferry.llm.queries import deduplicated_lines
from tenantferry.llm.words import hash_words
from tenantferry.sources.scratch import freeze
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_word_edits,
    generate_text,
    add_conflicting_columns,
    words,
)


def brute_force_line_dedup(rows, similarity: Fraction):
    seen, results = [], {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        retained_lines, n_lines, n_removed = [], 0, 0
        for line in (text or "").split("\n"):
            tokens = set(words(line))
            is_duplicate = bool(tokens) and any(
                len(tokens & prev) >= similarity * len(tokens | prev) for prev in seen
            )
            seen.append(tokens)
            n_lines = n_lines + bool(tokens)
            n_removed = n_removed + is_duplicate
            retained_lines += [] if is_duplicate else [line]
        results[doc_id] = (
            doc_id,
            None if text is None else "\n".join(retained_lines),
            n_lines,
            n_removed,
        )
    return Counter(results[doc_id] for doc_id, _ in rows)


def generate_overlapping_documents(seed: int):
    rng = random.Random(seed)
    originals = [
        generate_text(rng, length)
        for length in (1, 2, 3, 5, 5, 8, 10, 12, 20, 20, 40, 90, 250, 600)
    ]
    lines = [
        apply_word_edits(rng, line, rng.randrange(2 + len(line) // 12))
        for line in rng.choices(originals, k=700)
    ]
    texts = [
        "\n".join([*lines[start : start + 4], "", lines[start + 4]])
        for start in range(0, 700, 5)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        generate_text(rng, 20_000) + "\r\n",
    ]
    rows = [*zip(rng.sample(range(-100, 100), len(texts)), texts)]
    return [*rows, rows[0], (None, texts[1] + "\nonly here")]


@pytest.mark.parametrize(
    "similarity, costs",
    [
        ("0.8", {}),
        ("0.6", {"counter_bits": 3, "list_rows": 6}),
        ("1", {"counter_bits": 10}),
    ],
)
def test_matches_brute_force(spark, similarity, costs):
    rows = generate_overlapping_documents(len(costs))
    docs = add_conflicting_columns(documents(spark, rows))
    result = dedup_lines(docs, float(similarity), **costs)
    assert result.columns == [*docs.columns, "n_lines", "n_removed"]
    actual = result.collect()
    assert {value for row in actual for value in row[2:-2]} == {"mine"}
    assert Counter(row[:2] + row[-2:] for row in actual) == brute_force_line_dedup(
        rows, Fraction(similarity)
    )


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    rows = [
        (1, "a b c d"),
        (2, "D c b a e\na b c x"),
        (3, "b c d e\n\nb c d e"),
        (4, "twin"),
        (4, "twin "),
    ]
    texts = (
        dedup_lines(documents(spark, rows))
        .orderBy("doc_id", "text")
        .select("text")
        .collect()
    )
    assert [row.text.strip(" ") for row in texts] == [
        "a b c d",
        "a b c x",
        "",
        "",
        "twin",
    ]


def test_truncated_hash_collisions_do_not_cause_false_duplicates(spark, tmp_path):
    texts = ["id2170163", "id837925", "ID837925", "id2170163"]
    assert len(set(hash_words(pa.array(texts))[0] >> 64 - line_dedup._HASH_BITS)) == 1
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = deduplicated_lines(spark, str(tmp_path)).collect()
    assert sorted(rows) == [
        (0, texts[0], 1, 0),
        (1, texts[1], 1, 0),
        (2, "", 1, 1),
        (3, "", 1, 1),
    ]


def test_near_duplicate_cluster_is_split_to_avoid_quadratic_pairs(spark):
    common = " ".join(f"w{i}" for i in range(30))
    threshold = Threshold.of(0.8)
    docs = documents(
        spark, ((doc_id, f"{common} own{doc_id}") for doc_id in range(3000))
    )
    word_sets = freeze(line_dedup._build_word_sets(docs, threshold, 16, list_rows=100))
    postings = line_dedup._split_long_lists(
        line_dedup._build_postings(word_sets, True, True), quota=4, list_rows=100
    )
    assert postings.groupBy("list").count().groupBy().max("count").first()[0] < 300
    assert (
        line_dedup._find_candidate_pairs(
            word_sets, None, threshold, quota=4, list_rows=100
        ).count()
        < 20 * 3000
    )


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
