import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from tenantferry.llm import screens
from tenantferry.llm.words import is_blank, iter_text_chunks, hash_words
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, words


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé\x00\x1c  \t\n\r", max_size=40), min_size=1))
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, n_words = hash_words(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in words(text)]
    assert n_words.tolist() == [len(words(text)) for text in texts]
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_chunking_preserves_text_boundaries_and_order():
    chunks = iter_text_chunks(
        [
            pa.array(EDGE_CASE_TEXTS),
            pa.array([], pa.string()),
            pa.array(EDGE_CASE_TEXTS),
        ],
        limit=10,
    )
    assert [text for chunk in chunks for text in chunk.to_pylist()] == [
        text or "" for text in 2 * EDGE_CASE_TEXTS
    ]


def test_is_blank_detects_texts_without_words(spark):
    actual = (
        documents(spark, enumerate(EDGE_CASE_TEXTS[1:]))
        .select(is_blank(col("text")))
        .collect()
    )
    assert [row[0] for row in actual] == [
        not words(text) for text in EDGE_CASE_TEXTS[1:]
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).select("id", xxhash64("id").alias("hash"))
    keys_df = df.filter("id < 1000")
    matched_ids = {
        row.id for row in screens.apply_bloom_filter(df, keys_df, "id").collect()
    }
    match_mask = screens.might_contain(
        screens.build_bloom_filter(keys_df, "hash"), df.toArrow()["hash"].to_numpy()
    )
    assert matched_ids >= set(range(1000)) and len(matched_ids) < 1200
    assert match_mask[:1000].all() and match_mask.sum() < 1200
