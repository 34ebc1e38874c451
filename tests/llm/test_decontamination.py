import random

import numpy as np
import pyarrow as pa
import pytest

from tenantferry.llm import decontamination
from tenantferry.llm.decontamination import MatchRule, decontaminate, find_leaks
from tenantferry.llm.queries import benchmark_leaks
from tenantferry.llm.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def normalize_text(text) -> str:
    return " ".join(
        "".join(char.lower() if char.isalnum() else " " for char in text or "").split()
    )


def min_edit_distances(passages: list[str], text: str) -> np.ndarray:
    """Return each equal-length passage's minimum edit distance to any substring of ``text``, using the full DP table."""
    chars = np.array([*map(ord, text)], np.int32)
    offsets = np.arange(len(text) + 1, dtype=np.int32)
    costs = np.zeros((len(passages), len(text) + 1), np.int32)
    for column in np.array(passages).view(np.int32).reshape(len(passages), -1).T:
        costs = np.hstack(
            [
                costs[:, :1] + 1,
                np.minimum(
                    costs[:, 1:] + 1, costs[:, :-1] + (chars != column[:, None])
                ),
            ]
        )
        costs = np.minimum.accumulate(costs - offsets, axis=1) + offsets
    return costs.min(axis=1)


def brute_force_matches(text, item, rule: MatchRule = MatchRule()) -> list[int]:
    text, item = normalize_text(text), normalize_text(item)
    if (length := min(len(item), rule.passage_chars)) < rule.min_chars:
        return []
    edits = min_edit_distances(
        [item[start : start + length] for start in range(len(item) - length + 1)], text
    )
    return edits[edits <= rule.edits(length)].tolist()


def add_typos(rng: random.Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", "x", "é"])
            + text[position + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize(
    "rule, block_chars, work_items",
    [(MatchRule(), 10**6, 1 << 19), (MatchRule(40, 12, 0.2, 3), 300, 2000)],
)
def test_matches_brute_force(spark, monkeypatch, rule, block_chars, work_items):
    monkeypatch.setattr(decontamination, "_WORK_ITEMS", work_items)
    rng = random.Random(block_chars)
    items = [generate_text(rng, length) for length in (2, 5, 9, 14, 20, 35, 50)]
    texts = [*EDGE_CASE_TEXTS[:-1]]
    for item in rng.choices(items, k=240):
        excerpt = add_typos(
            rng,
            item[rng.choice([0, len(item) // 3]) :],
            rng.randrange(2 + len(item) // 3),
        )
        texts.append(
            f"{generate_text(rng, rng.choice([0, 20]))} {excerpt} {generate_text(rng, rng.choice([0, 20]))}"
        )
    result_df = find_leaks(
        documents(spark, enumerate(texts)),
        benchmark(spark, enumerate(items)),
        rule,
        block_chars,
    )
    expected = {
        (doc_id, item_id, len(edits), min(edits))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := brute_force_matches(text, item, rule))
    }
    leaks = {
        (row.doc_id, leak.item_id, leak.n_passages, leak.edits)
        for row in result_df.collect()
        for leak in row.leaks
    }
    assert leaks == expected and len(expected) > 30


def test_full_edit_budget_applies_at_every_excerpt_offset(spark):
    # Synthetic test data: random letters and corrupted excerpts of them.
    item = "".join(random.Random(3).choices("abcdefghijklmnop", k=130))

    def make_excerpt(start: int, n_edits: int) -> str:
        chars = [*item[start : start + 80]]
        chars[7 : 8 * n_edits : 8] = "x" * n_edits
        return "z" * 40 + "".join(chars) + "z" * 40

    docs = documents(
        spark,
        [
            (n_edits, make_excerpt(start, n_edits))
            for n_edits in (8, 9)
            for start in range(51)
        ],
    )
    rows = find_leaks(docs, benchmark(spark, [(0, item)])).orderBy("doc_id").collect()
    assert [[leak.edits for leak in row.leaks] for row in rows] == [[8]] * 51 + [
        []
    ] * 51


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    item = generate_text(rng, 40)
    long_text = generate_text(rng, 200_000)
    reformatted_item = item.upper().replace(" ", ",\n ")
    # An item split across adjacent rows must not match any of them.
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        *((20, item[start : start + 45]) for start in range(0, 135, 45)),
    ]
    contaminated_rows = [
        (30, f"{long_text} ... {reformatted_item}!"),
        (None, item),
        (31, item),
        (31, item),
    ]
    docs = add_conflicting_columns(
        documents(spark, clean_rows + contaminated_rows, partitions=1)
    )
    items = benchmark(
        spark, [(None, item), (None, item), (1, None), (2, ""), (3, "?!")]
    )
    leaks = find_leaks(docs, items).filter("doc_id = 30").first().leaks
    assert [leak[:3] for leak in leaks] == [
        (None, len(long_text) + 5, len(long_text) + 5 + len(reformatted_item))
    ]
    assert decontaminate(docs, items).collect() == docs.collect()[: len(clean_rows)]
    assert decontaminate(docs, items.limit(0)).count() == docs.count()
    assert decontaminate(docs.limit(0), items).collect() == []


def find_matches(
    items: list[str], texts: list[str], rule: MatchRule = MatchRule()
) -> list[list[dict]]:
    block = decontamination._Benchmark(
        pa.table({"item_id": items, "text": items}), rule
    )
    return [sorted(leaks, key=str) for leaks in block.matches(texts).to_pylist()]


def test_periodic_texts_and_short_items_match_brute_force_regardless_of_batching():
    rng = random.Random(4)
    items = ["Find the rank of the matrix " + "0 " * 40, "ab" * 30, "0 0 1 " * 20]
    items += sorted({generate_text(rng, 12)[:length] for length in range(1, 36)})
    texts = [unit * n for unit in ("0 ", "ab", "0 0 1 ") for n in (3, 13, 28, 37, 60)]
    texts += [
        generate_text(rng, 3) + add_typos(rng, item, rng.randrange(4))
        for item in items * 2
    ]
    batch_matches = find_matches(items, texts)
    assert batch_matches == find_matches(items[::-1], texts[::-1])[::-1]
    assert batch_matches[4:5] == find_matches(items, texts[4:5])
    for text, leaks in zip(texts, batch_matches):
        expected = {
            item: (len(edits), min(edits))
            for item in items
            if (edits := brute_force_matches(text, item))
        }
        assert {
            leak["item_id"]: (leak["n_passages"], leak["edits"]) for leak in leaks
        } == expected
        assert all(0 <= leak["start"] < leak["end"] <= len(text) for leak in leaks)


def test_short_questions_match_unless_below_min_chars():
    items = ["Who wrote the novel Moby Dick?", "中国的首都是哪里？"]
    texts = [
        "Quiz: who wrote teh novel Moby-Dick",
        "请问中国的首都是哪里呢",
        "Who wrote the play Hamlet?",
    ]
    assert [
        [leak["item_id"] for leak in leaks] for leaks in find_matches(items, texts)
    ] == [items[:1], items[1:], []]
    assert find_matches(items, texts, MatchRule(min_chars=32)) == [[], [], []]


def test_multiple_blocks_do_not_materialize_document_text(spark, monkeypatch):
    materialized_dfs = []
    original_settled = decontamination.settled
    monkeypatch.setattr(
        decontamination,
        "settled",
        lambda *args: materialized_dfs.append(original_settled(*args))
        or materialized_dfs[-1],
    )
    items = [
        (item_id, generate_text(random.Random(item_id), 40)[:99])
        for item_id in range(10)
    ]
    docs = add_conflicting_columns(
        documents(
            spark, [(1, items[3][1] + items[7][1])] * 2 + [(None, None)], partitions=1
        )
    )
    result_df = find_leaks(docs, benchmark(spark, items).coalesce(1), block_chars=100)
    assert result_df.columns == docs.columns
    assert sorted(
        [leak.item_id for leak in row.leaks] for row in result_df.collect()
    ) == [[], [3, 7], [3, 7]]
    assert [df.columns for df in materialized_dfs] == [["document", "leak"]] * 10


def test_rejects_rule_without_positive_qgram_bound():
    with pytest.raises(ValueError, match="q-gram"):
        MatchRule(edit_rate=0.2)


def test_flags_verbatim_leaks_in_medium_dataset(spark, data_dirs):
    items = [
        row.text
        for row in read_table(spark, data_dirs["medium"], "benchmark").collect()
    ]
    docs = read_table(spark, data_dirs["medium"], "documents").collect()
    verbatim_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_leaks(spark, data_dirs["medium"])
        .filter("contaminated")
        .collect()
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )
