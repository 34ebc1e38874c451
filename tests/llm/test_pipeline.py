import random
from collections import Counter

import pytest

import corpus_pipeline
from tenantferry.llm.bpe import ByteBpe
from tests.llm.corpora import generate_text, add_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(1)
CLEAN_TEXTS = {
    doc_id: f"{generate_text(RNG, 90)}\n{generate_text(RNG, 90)}"
    for doc_id in range(120)
}
ITEM = generate_text(RNG, 40)
FOOTER = generate_text(RNG, 25)
OWN = generate_text(RNG, 150)
LONG = generate_text(RNG, 20_000)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    texts = [
        *CLEAN_TEXTS.items(),
        (3, CLEAN_TEXTS[3]),
        (200, f"{OWN}\n{FOOTER}"),
        (None, f"{FOOTER} x\n{LONG}"),
    ]
    # Synthetic low-quality rows, an exact duplicate, one differing only in line breaks, and benchmark contamination.
    texts += [(300, "### $$$ " * 60), (301, None), (302, ""), (303, CLEAN_TEXTS[1])]
    texts += [
        (304, CLEAN_TEXTS[2].replace("\n", " ")),
        (305, f"{generate_text(RNG, 90)} {ITEM}"),
    ]
    rows = [
        (doc_id, text, "aa" if doc_id else None, None, text and len(text) or None)
        for doc_id, text in texts
    ]
    tables = {
        "documents": add_conflicting_columns(
            spark.createDataFrame(rows, DOCUMENT_SCHEMA)
        ),
        "labels": spark.range(120).selectExpr(
            "id AS doc_id", "1 AS quality", "0 AS toxic"
        ),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        table.coalesce(2).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    rows = ByteBpe(spark).decode(corpus_pipeline.run(spark, folder)).collect()
    expected = {**CLEAN_TEXTS, 200: f"{OWN}\n{FOOTER}", None: LONG}
    assert Counter((row.doc_id, row.decoded.decode()) for row in rows) == Counter(
        expected.items()
    )
    assert all(row.is_lossless for row in rows)


def test_line_dedup_updates_length_and_drops_only_emptied_documents(spark, folder):
    rows = [
        (1, "a b\nc", None, "s", 5),
        (2, "c\né", "aa", None, 3),
        (3, "A B", "aa", "s", 3),
    ]
    rows.append((4, None, "aa", "s", None))
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    ).selectExpr("*", "7 AS n_lines")
    cleaned = (
        corpus_pipeline.remove_repeated_lines(spark, docs, folder)
        .orderBy("doc_id")
        .collect()
    )
    assert [row[:5] for row in cleaned] == [rows[0], (2, "é", "aa", None, 1), rows[3]]
    assert {row[5:] for row in cleaned} == {docs.first()[5:]}


def test_near_duplicate_with_one_rewritten_line_is_dropped_entirely(spark, folder):
    texts = [
        f"{CLEAN_TEXTS[1]}\n{FOOTER}",
        f"{CLEAN_TEXTS[1]}\n{ITEM[:100]}",
        f"{OWN}\n{FOOTER}",
    ]
    docs = spark.createDataFrame(
        [(doc_id, text, "aa", "s", len(text)) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
    cleaned = corpus_pipeline.remove_repeated_lines(spark, docs, folder)
    assert sorted(row[:2] for row in cleaned.collect()) == [(0, texts[0]), (2, OWN)]


@pytest.mark.parametrize("order", [1, -1])
def test_dedup_breaks_ties_on_id_and_text_deterministically(spark, folder, order):
    rows = [
        (1, OWN, lang, source, len(OWN))
        for lang, source in (("aa", "s"), ("aa", "t"), ("bb", "s"), (None, "s"))
    ]
    docs = spark.createDataFrame(rows[::order], DOCUMENT_SCHEMA).coalesce(1)
    assert (
        corpus_pipeline.keep_one_of_each_class(spark, docs, folder).collect()
        == rows[:1]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_preserves_schema(spark, folder, name, stage):
    docs = add_conflicting_columns(spark.createDataFrame([], DOCUMENT_SCHEMA))
    result = stage(spark, docs, folder)
    assert result.collect() == []
    assert result.dtypes == docs.dtypes or stage is corpus_pipeline.encode_tokens
