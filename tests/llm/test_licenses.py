import random
import re
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tenantferry.llm import licenses
from tenantferry.llm.arrays import from_blobs, lengths_to_run_ids
from tenantferry.llm.license_notices import PHRASES, TEMPLATES
from tenantferry.llm.licenses import scan_licenses
from tenantferry.llm.queries import license_labels
from tenantferry.llm.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    alphanumeric_runs,
    documents,
    apply_word_edits,
    generate_text,
    add_conflicting_columns,
)


def brute_force_matches(text, templates, min_containment: Fraction) -> list[tuple]:
    words, matches = alphanumeric_runs(text), []
    for template_id, (_, template) in enumerate(templates):
        bigrams = set(pairwise(alphanumeric_runs(template)))
        stride = next(
            2**power
            for power in range(20)
            if 2**power >= 1.5 * len(alphanumeric_runs(template))
        )
        for start in range(0, len(words), stride):
            block = words[start : start + 2 * stride + 1]
            if (
                overlap := len(bigrams.intersection(pairwise(block)))
            ) >= min_containment * len(bigrams):
                matches.append(
                    (start, template_id, start + len(block), overlap / len(bigrams))
                )
    return sorted(matches)


def brute_force_base_stats(text) -> tuple:
    words = alphanumeric_runs(text)
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize(
    "share, joined_tokens",
    [(Fraction(4, 5), 1 << 17), (Fraction(3, 10), 100), (1, 900)],
)
def test_containment_join_matches_brute_force(spark, monkeypatch, share, joined_tokens):
    monkeypatch.setattr(licenses, "_JOINED_TOKENS", joined_tokens)
    rng = random.Random(joined_tokens)
    templates = [
        (f"own-{n_words}", generate_text(rng, n_words))
        for n_words in (2, 3, 5, 6, 11, 30, 90, 400)
    ]
    templates += [("echo", "ka ka ka"), *TEMPLATES]
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 5000)]
    for _, template in rng.choices(templates[:20], k=200):
        variant = apply_word_edits(
            rng, template, rng.randrange(2 + len(template) // 30)
        )
        texts.append(
            f"{generate_text(rng, rng.randrange(70))} {variant} {generate_text(rng, rng.randrange(30))}"
        )
    result = scan_licenses(
        documents(spark, enumerate(texts)), templates, containment=float(share)
    ).orderBy("doc_id")
    rows = result.collect()
    expected = [brute_force_matches(text, templates, share) for text in texts]
    assert [
        [(m.start, m.template, m.end, m.containment) for m in row.matches]
        for row in rows
    ] == expected
    assert [row.score for row in rows] == [
        max((match[3] for match in matches), default=0) for matches in expected
    ]
    assert sum(map(bool, expected)) > 50


def test_filters_prune_most_candidate_pairs():
    rng = random.Random(1)
    catalog = licenses._TemplateCatalog(
        [("own", generate_text(rng, 40)) for _ in range(300)], {}
    )
    batch = catalog.read(
        pa.record_batch({"doc_id": [1], "text": [generate_text(rng, 50_000)]})
    )
    (tokens, n_tokens), (positions, _) = from_blobs(
        batch["tokens"], np.int32
    ), from_blobs(batch["places"], np.int32)
    index = licenses._TemplatePrefixIndex(
        catalog, np.bincount(tokens, minlength=len(catalog.pairs)), 0.8
    )
    blocks = licenses._Blocks.of(
        lengths_to_run_ids(n_tokens),
        positions.astype(np.int64),
        index.rank_of[tokens],
        64,
    )
    assert (blocks.sizes >= index.needed.max()).mean() > 0.5
    assert len(index.candidates(blocks, index.prefixes[64])[0]) < 0.02 * 300 * len(
        blocks.sizes
    )


def test_chunked_join_of_long_text_matches_unchunked_join(monkeypatch):
    rng = random.Random(3)
    catalog = licenses._TemplateCatalog(TEMPLATES, PHRASES)
    sizes = []
    notices = [
        f"{text} {generate_text(rng, rng.randrange(5))}"
        for _, text in rng.choices(TEMPLATES, k=400)
    ]
    batch = catalog.read(
        pa.record_batch(
            {"doc_id": range(4), "text": ["", " ".join(notices), "none", notices[0]]}
        )
    )
    index = licenses._TemplatePrefixIndex(catalog, np.ones(len(catalog.pairs)), 0.8)
    unchunked = index.matches(batch, stretch=1 << 30)
    original_join = index._joined
    monkeypatch.setattr(
        index,
        "_joined",
        lambda *tokens: sizes.append(len(tokens[0])) or original_join(*tokens),
    )
    assert all(
        index.matches(batch, chunk_size) == unchunked for chunk_size in (37, 100)
    )
    assert max(sizes) < 600 and set(unchunked.values.field("outdone").to_pylist()) == {
        False,
        True,
    }


def test_distinguishes_notices_of_similar_licenses(spark):
    expected = {
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International": [
            "cc-by-nc-sa"
        ],
        "# SPDX-License-Identifier: BSD-3-Clause\n# All rights reserved.": [
            "all-rights-reserved",
            "bsd",
        ],
        "under the terms of the GNU General Public License as published by the Free Software Foundation": [
            "gpl"
        ],
        " * Permission is hereby granted, free of charge, to every person\n * obtaining a copy of this software and\n"
        ' * associated documentation files (the "Software"), to deal in the Software without restriction': [
            "mit"
        ],
        "All seats are reserved, and the rights of the public under the license are not.": [],
    }
    rows = (
        scan_licenses(documents(spark, enumerate(expected))).orderBy("doc_id").collect()
    )
    assert [row.labels for row in rows] == [*expected.values()]
    assert {match.label for match in rows[3].matches if match.outdone} >= {
        "agpl",
        "lgpl",
    }
    assert 0.8 < rows[4].score < 1 and rows[4].mentioned == [] and rows[5].score == 0


def test_edge_case_rows(spark, tmp_path):
    long_text = f"{generate_text(random.Random(1), 300_000)} All rights reserved"
    texts = [
        *EDGE_CASE_TEXTS,
        "the MIT",
        "License of apache",
        "MIT-LICENSE, Apache\nlicense; mit license",
        "ämit license",
    ]
    rows = [
        *enumerate([*texts, "general public"]),
        (None, "General Public License"),
        (20, long_text),
        (20, long_text),
        (20, "x"),
    ]
    add_conflicting_columns(documents(spark, rows, 1)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = license_labels(spark, str(tmp_path))
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
        "base_labels:string,labels:string,score:double>"
    )
    actual = result.collect()
    assert Counter(row[:6] for row in actual) == Counter(
        (doc_id, *brute_force_base_stats(text)) for doc_id, text in rows
    )
    assert [row[6:] for row in actual if row.labels != row.base_labels] == [
        ("all-rights-reserved", 1.0)
    ] * 2
    assert scan_licenses(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "settings", [{"templates": []}, {"templates": [("x", "word")]}, {"containment": 0}]
)
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), **settings)


def test_labels_match_reference_on_medium_dataset(spark, data_dirs):
    texts = {
        row.doc_id: row.text
        for row in read_table(spark, data_dirs["medium"], "documents").collect()
    }
    rows = license_labels(spark, data_dirs["medium"]).collect()
    assert {row.doc_id: row[1:6] for row in rows} == {
        key: brute_force_base_stats(text) for key, text in texts.items()
    }
    notice_pattern = re.compile(
        "(mit|apache|public) license|cc by nc 4 0|all rights reserved"
    )
    expected_ids = {
        key
        for key, text in texts.items()
        if notice_pattern.search(" ".join(alphanumeric_runs(text)))
    }
    assert expected_ids and {row.doc_id for row in rows if row.labels} == expected_ids
