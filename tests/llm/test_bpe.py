import hashlib
import random
from collections import Counter

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tenantferry.llm.bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    read_ranks,
    split_at_safe_boundaries,
)
from tenantferry.llm.queries import token_round_trip
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "it's <|endoftext|>  we'll\n\n 42",
    generate_text(random.Random(1), 60_000),
    "中文。" * 30_000,
]


@pytest.fixture(scope="module")
def plain():
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(), special_tokens={}
    )


@settings(deadline=None, max_examples=1000)
@given(st.text("ast'1 \n\r\t.,é中。\x1c\x85\xa0", max_size=30), st.integers(1, 4))
def test_split_at_safe_boundaries_preserves_token_ids(plain, text, piece_chars):
    chunks = list(split_at_safe_boundaries(text, piece_chars))
    assert "".join(chunks) == text
    assert [
        token for chunk in chunks for token in plain.encode_ordinary(chunk)
    ] == plain.encode_ordinary(text)


def test_encode_decode_round_trip(spark, plain):
    tokenizer = ByteBpe(spark)
    docs = add_conflicting_columns(documents(spark, enumerate(TEXTS)))
    rows = tokenizer.decode(tokenizer.encode(docs, piece_chars=50)).collect()
    assert [row.token_ids for row in rows] == [
        plain.encode_ordinary(text or "") for text in TEXTS
    ]
    assert [bytes(row.decoded) for row in rows] == [
        (text or "").encode() for text in TEXTS
    ]
    assert all(row.n_tokens == len(row.token_ids) and row.key == "mine" for row in rows)
    assert tokenizer.decode(tokenizer.encode(docs.limit(0))).collect() == []


def test_encodes_very_long_whitespace_runs(spark):
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 2_000_000]
    encoded_df = ByteBpe(spark).encode(
        documents(spark, enumerate(texts)), round_trip=True
    )
    assert encoded_df.selectExpr("n_tokens", "string(decoded) = text").collect() == [
        (2_000_001, True),
        (1_000_000, True),
    ]


def test_decode_returns_raw_bytes_or_null(spark, plain):
    partial_utf8_token = plain.encode_single_token(b"\xc3")
    token_id_lists = [[partial_utf8_token], None, [], [0, None], [-1], [10**6]]
    decoded_df = ByteBpe(spark).decode(
        spark.createDataFrame(
            [(ids,) for ids in token_id_lists], "token_ids array<int>"
        )
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"\xc3",
        b"",
        b"",
        None,
        None,
        None,
    ]


def test_round_trip_digests_match_reference(spark, plain, tmp_path):
    rows = [*enumerate(TEXTS), (None, "twice"), (None, "twice")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def build_expected_row(doc_id, text):
        ids = plain.encode_ordinary(text or "")
        digest_inputs = " ".join(map(str, ids)), text or ""
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in digest_inputs),
        )

    assert Counter(token_round_trip(spark, str(tmp_path)).collect()) == Counter(
        build_expected_row(*row) for row in rows
    )
