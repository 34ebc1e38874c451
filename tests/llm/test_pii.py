"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

from tenantferry.llm import pii
from tenantferry.llm.pii import DisclosureRule, find_personal_data, sanitise
from tenantferry.llm.queries import personal_data_spans
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, add_conflicting_columns

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *(
        "a@b.example",
        "x.y+z@mail-1.example.org",
        "@",
        "10.0.0.255",
        "1.2.3.256",
        "0001.02.3.4",
        "4111 1111 1111 1111",
    ),
    *(
        "4111-1111-1111-1112",
        "000000000000",
        "+1 (555) 010-0199",
        "+12345678",
        "+",
        "7",
        "é\U0001f600",
        "word",
    ),
    *" \n.-_(" * 2,
]


def is_valid(kind: str, value: str) -> bool:
    digits = [int(char) for char in value if char in "0123456789"]
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def find_entity_spans(text) -> list[str]:
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern) in enumerate(REFERENCE_PATTERNS.items())
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return [span for *_, span in sorted(matches)]


def test_entities_match_reference_patterns(spark, tmp_path):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        " or ".join(FRAGMENTS * 500),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (1, "a@b.c"), (None, "see 10.0.0.1")]
    add_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def build_expected_row(doc_id, text):
        spans = find_entity_spans(text)
        counts = (
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_PATTERNS
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
            tuple(spans),
        )

    def filter_entity_spans(spans: str):
        return tuple(
            span
            for span in spans.split(",")
            if span.startswith(tuple(REFERENCE_PATTERNS))
        )

    result = personal_data_spans(spark, str(tmp_path))
    assert result.columns == [
        "doc_id",
        "n_email",
        "n_ip",
        "n_card",
        "n_phone",
        "base_sha256",
        "spans",
    ]
    actual = Counter(
        (*row[:-1], filter_entity_spans(row.spans)) for row in result.collect()
    )
    assert actual == Counter(build_expected_row(*row) for row in rows)


def test_quasi_identifiers_are_removed_or_generalised(spark):
    def make_padded_row(doc_id: int, text: str) -> tuple[int, str]:
        return doc_id, f"{text} | " + " ".join(
            f"own{doc_id}x{position}" for position in range(200)
        )

    rows = [
        make_padded_row(i, "Write to Quill of Marrow at q@a.example") for i in range(6)
    ]
    rows += [
        make_padded_row(6, "é Marrow is near"),
        *(make_padded_row(i, "Write to us at one of these") for i in range(7, 40)),
    ]
    # Duplicate texts are not independent evidence that "rarity" identifies the IP address.
    rows += [(i, "a rarity at 10.0.0.1") for i in range(40, 50)] + [
        make_padded_row(50, "a rarity")
    ]
    rows += [
        (51, "+4111 1111 1111 1111 to 1.2.3.4@a.example"),
        (52, None),
        (None, ""),
        rows[0],
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    result = sanitise(docs, DisclosureRule())
    assert result.columns == docs.columns and result.count() == len(rows)
    texts = {
        row.doc_id: row.text and row.text.split(" |")[0] for row in result.collect()
    }
    assert texts[1] == "Write to  of [NAME] at [EMAIL]"
    assert texts[6] == "é [NAME] is near"
    assert texts[7] == "Write to us at one of these"
    assert (texts[40], texts[50]) == ("a rarity at [IP]", "a rarity")
    assert (texts[51], texts[52], texts[None]) == ("+[CARD] to [EMAIL]", None, "")


def get_span_kinds(spark, texts: list[str], *terms: str) -> list[set]:
    """Return each term's set of span kinds across the texts containing it, with None where it is not flagged."""
    texts = [*texts, *(f"filler{i}" for i in range(60))]
    rows = find_personal_data(documents(spark, enumerate(texts))).collect()
    kinds = {
        row.doc_id: {
            texts[row.doc_id][span.start : span.end]: span.kind for span in row.spans
        }
        for row in rows
    }
    return [
        {kinds[doc_id].get(term) for doc_id, text in enumerate(texts) if term in text}
        for term in terms
    ]


def test_overlapping_documents_count_separately_and_duplicates_count_once(spark):
    common = " ".join(f"common{i}" for i in range(300))
    texts = [f"Marrow q@a.example {common} own{i}" for i in range(10)]
    texts += [f"Marrow alone{i}" for i in range(3)] * 5
    texts += ["Thistle at 10.0.0.1", "Thistle  AT 10.0.0.1!"] * 2
    assert get_span_kinds(spark, texts, "Marrow", "Thistle") == [
        {"generalised"},
        {None},
    ]


def test_cooccurrence_ignores_distance_between_term_and_entity(spark):
    def make_body(doc_id: int) -> str:
        return " ".join(f"own{doc_id}x{position}" for position in range(300))

    texts = [f"Quill writes {make_body(i)} q@a.example" for i in range(3)]
    texts += [f"Marrow {make_body(i)} m@b.example" for i in (3, 4)]
    texts += [f"{make_body(i)} Marrow m@b.example" for i in (5, 6)]
    texts += [f"Thistle once{i}@c.example t@c.example" for i in range(3)]
    # Remaining uncertainty is log2(7/5) = 0.49 bits for "Fennel" and log2(8/5) = 0.68 bits for "Sorrel".
    texts += [f"Fennel Sorrel {make_body(i)} 10.0.0.1" for i in range(7, 12)]
    texts += ["Fennel Sorrel here", "Fennel Sorrel there", "Sorrel"]
    actual = get_span_kinds(
        spark, texts, "Quill", "Marrow", "Thistle", "Fennel", "Sorrel"
    )
    assert actual == [{"removed"}, {"removed"}, {"removed"}, {"generalised"}, {None}]


def brute_force_term_spans(texts: list[str], rule: DisclosureRule) -> list[list[tuple]]:
    docs_by_term = defaultdict(set)
    docs_by_entity = defaultdict(set)
    for text in texts:
        terms = frozenset(re.findall("[a-z0-9]+", text.lower()))
        for term in terms:
            docs_by_term[term].add(terms)
        for kind, start, end in (span.split(":") for span in find_entity_spans(text)):
            docs_by_entity[kind, text[int(start) : int(end)].lower()].add(terms)
    n_docs = len(set().union(*docs_by_term.values()))
    kinds = {}
    for term, term_docs in docs_by_term.items():
        counts = [
            (len(term_docs & docs), len(docs))
            for docs in docs_by_entity.values()
            if len(term_docs & docs) >= rule.min_support
        ]
        high_pmi_counts = [
            n_joint
            for n_joint, n_entity in counts
            if n_docs * n_joint >= 2**rule.min_bits * n_entity * len(term_docs)
        ]
        if (
            high_pmi_counts
            and (residual_bits := math.log2(len(term_docs) / max(high_pmi_counts)))
            <= rule.generalise_below
        ):
            kinds[term] = (
                "removed" if residual_bits <= rule.remove_below else "generalised"
            )
    occurrences = (re.finditer("[a-z0-9]+", text.lower()) for text in texts)
    return [
        [(kinds[term[0]], *term.span()) for term in terms if term[0] in kinds]
        for terms in occurrences
    ]


def test_term_spans_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pii, "_ENTITIES_PER_PIECE", 2)
    rng = random.Random(2)
    people = [
        [f"Name{n}", f"twin{n // 2}", f"town{n % 7}", f"box{n}@a.example 10.0.{n}.1"]
        for n in range(60)
    ]
    groups = (rng.sample(people, rng.choice([1, 1, 1, 2, 12])) for _ in range(120))
    texts = [
        ", ".join(field for person in group for field in person if rng.random() < 0.7)
        for group in groups
    ]
    texts += texts[:10]
    rows = sorted(find_personal_data(documents(spark, enumerate(texts))).collect())
    expected = brute_force_term_spans(texts, DisclosureRule())
    assert [
        [span for span in row.spans if span.kind not in REFERENCE_PATTERNS]
        for row in rows
    ] == expected
    assert (
        min(
            Counter(kind for spans in expected for kind, *_ in spans)[kind]
            for kind in pii.KINDS[-2:]
        )
        >= 50
    )


def test_two_versions_of_long_contact_list_produce_one_pair_each(spark, monkeypatch):
    n_pairs, build_pairs = [], pii._together
    monkeypatch.setattr(
        pii,
        "_together",
        lambda *args: n_pairs.append(build_pairs(*args).count()) or build_pairs(*args),
    )
    contacts = "\n".join(f"Name{i} box{i}@a.example" for i in range(20_000))
    texts = [f"old {contacts}", f"new {contacts}", *(f"filler{i}" for i in range(20))]
    spans = (
        find_personal_data(documents(spark, enumerate(texts)))
        .filter("doc_id = 0")
        .first()
        .spans
    )
    assert Counter(span.kind for span in spans) == {"email": 20_000, "removed": 80_000}
    assert n_pairs == [2]


def test_empty_input(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
