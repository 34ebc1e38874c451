"""Redact personal data, and the terms that indirectly disclose it, using only built-in Spark SQL functions.

The protected entities are the e-mail addresses, IP addresses, card numbers and phone numbers in the corpus. An entity
c has information content IC(c) = -log2 p(c), and a term t discloses PMI(c; t) = log2(p(c, t) / (p(c) p(t))) bits of
it (Sanchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization", 2016). Both are
estimated from co-occurrence across all documents. A term that fully discloses an entity is removed, and one that
nearly does is generalised, even in documents that do not mention the entity.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_position,
    arrays_zip,
    bit_xor,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    forall,
    ifnull,
    inline,
    length,
    lit,
    log2,
    lower,
    pmod,
    posexplode,
    printf,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from tenantferry.llm.screens import apply_bloom_filter
from tenantferry.llm.tables import (
    document_key,
    settled,
    unpack_row,
    text_or_empty,
    join_document_results,
)
from tenantferry.operators.joins import adaptive_join, lookup_join
from tenantferry.sources.scratch import freeze

# Regex for each entity kind. Quantifiers are possessive and matches are anchored to the start of a run of matching
# characters, so that a long run neither overflows the regex engine's stack nor takes quadratic time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENERALISED, REMOVED = "generalised", "removed"
KINDS = [*PATTERNS, GENERALISED, REMOVED]

_TERM_CHARACTERS = r"\p{L}\p{N}\p{M}"
_SPAN_FIELDS = ("kind", "start", "end")
# Approximate number of a document's entities per salted join key in the term-entity join.
_ENTITIES_PER_PIECE = 128


@dataclass(frozen=True)
class DisclosureRule:
    """Thresholds that determine when a term discloses an entity.

    A term and an entity co-occur if both appear anywhere in the same document. They must co-occur in at least
    ``min_support`` documents, and the term must disclose at least ``min_bits``. The term is then removed if it leaves
    at most ``remove_below`` bits of the entity's information undisclosed, and generalised if it leaves at most
    ``generalise_below``. Documents with the same set of terms are treated as duplicates and counted once.
    """

    min_support: int = 2
    min_bits: float = 1.0
    remove_below: float = 0.0
    generalise_below: float = 0.5


def _extract_terms(text: Column) -> Column:
    return array_distinct(
        regexp_extract_all(lower(text), lit(f"[{_TERM_CHARACTERS}]+"), 0)
    )


def _term_set(text: Column) -> Column:
    """Return a text's sorted distinct terms as a canonical string that is identical for duplicates."""
    return array_join(sort_array(_extract_terms(text)), " ")


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    return (
        aggregate(
            transform(split(reverse(digits), ""), luhn_value),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _is_valid(kind: Column, value: Column) -> Column:
    n_digits = length(_extract_digits(value))
    return (
        when(
            kind == "ip",
            forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255),
        )
        .when(
            kind == "card",
            when(n_digits.between(12, 19), _passes_luhn(_extract_digits(value))),
        )
        .when(kind == "phone", n_digits.between(9, 15))
        .otherwise(True)
    )


def _with_positions(matches: DataFrame, *partition_cols: str) -> DataFrame:
    """Add ``start`` and ``end`` offsets from each match's ``number``, ``value`` and preceding ``gap`` length."""
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_end = matches.withColumn(
        "end", F.sum(col("gap") + length("value")).over(running_window)
    )
    return with_end.withColumn("start", col("end") - length("value"))


def _mentions(texts: DataFrame) -> DataFrame:
    """Return every valid entity mention in each document, with its offsets."""

    def extract_matches(kind: str) -> Column:
        values = regexp_extract_all("text", lit(PATTERNS[kind]), 0)
        gaps = split("text", PATTERNS[kind])
        return struct(
            lit(kind).alias("kind"), values.alias("value"), gaps.alias("before")
        )

    match_arrays = texts.filter(col("text").rlike("[0-9@]")).select(
        "document", inline(array(*map(extract_matches, PATTERNS)))
    )
    matches = match_arrays.select(
        "document",
        "kind",
        posexplode(arrays_zip("value", "before")).alias("number", "match"),
    )
    gap = length("match.before").alias("gap")
    matches = matches.filter("match.value IS NOT NULL")
    distinct_matches = matches.select(
        "document", "kind", "number", "match.value", gap
    ).distinct()
    with_offsets = _with_positions(distinct_matches, "document", "kind")

    kind, value = col("kind"), col("value")
    entity = xxhash64(
        kind,
        when(kind.isin("card", "phone"), _extract_digits(value)).otherwise(
            lower(value)
        ),
    )
    return with_offsets.filter(_is_valid(kind, value)).select(
        "document", "kind", "start", "end", entity.alias("entity")
    )


def _document_set_signature(name: str, size: Column) -> Column:
    """Return an aggregate hash that is equal for terms, or entities, with the same ``size`` and document set."""
    return xxhash64(size, bit_xor("digest"), bit_xor(xxhash64("digest"))).alias(name)


def _together(held: DataFrame, named: DataFrame) -> DataFrame:
    """Join terms (``held``) to entities (``named``) by document, salting the key of documents with many entities."""
    salt_counts = freeze(
        named.groupBy("digest").agg(
            ceil(count("*") / _ENTITIES_PER_PIECE).alias("n_pieces")
        )
    )
    held, named = (
        adaptive_join(side, salt_counts, digest="digest") for side in (held, named)
    )
    held = held.withColumn("piece", expr("explode(sequence(0, n_pieces - 1))")).drop(
        "n_pieces"
    )
    named = named.withColumn("piece", pmod("entities", "n_pieces"))
    return adaptive_join(held, named, digest="digest", piece="piece")


def _find_disclosing_terms(
    texts: DataFrame, mentions: DataFrame, rule: DisclosureRule
) -> DataFrame:
    """Return each ``term`` that discloses an entity under ``rule``, with the ``kind`` of span it produces.

    Duplicate texts are not independent evidence for or against a term, so all counts are over distinct term sets.

    A term leaves log2(n_holding / n_together) bits of an entity undisclosed, and n_together is at most n_entity. A
    term that is much more frequent than an entity therefore cannot disclose it, and such pairs are pruned.

    Terms that occur in exactly the same documents have identical counts, as do such entities. Only these equivalence
    classes are paired, so a few versions of a list with thousands of names and addresses produce only a few pairs.
    """
    n_entity_docs = col("n_entity")
    n_term_docs = col("n_holding")
    n_shared_docs = col("n_together")
    can_disclose = n_term_docs <= n_entity_docs * F.pow(
        lit(2.0), max(rule.remove_below, rule.generalise_below) + 1e-6
    )
    term = explode(split("terms", " ")).alias("term")

    normalised = freeze(
        texts.select("document.text_hash", _term_set(col("text")).alias("terms"))
    )
    digests = normalised.select(
        "text_hash", xxhash64("terms").alias("digest")
    ).distinct()
    doc_entities = adaptive_join(
        mentions.select("document.text_hash", "entity").distinct(),
        digests,
        text_hash="text_hash",
    )
    doc_entities = freeze(doc_entities.select("digest", "entity").distinct())
    n_rows = count("*")
    entity_counts = doc_entities.groupBy("entity").agg(
        n_rows.alias("n_entity"), _document_set_signature("entities", n_rows)
    )
    doc_entities = adaptive_join(
        doc_entities,
        entity_counts.filter(n_entity_docs >= rule.min_support),
        entity="entity",
    )
    doc_entities = freeze(doc_entities.drop("entity").distinct())

    term_sets = freeze(
        normalised.select("terms").distinct().withColumn("digest", xxhash64("terms"))
    )
    term_counts = (
        term_sets.select(term).groupBy("term").agg(count("*").alias("n_holding"))
    )
    term_counts = freeze(term_counts.filter(n_term_docs >= rule.min_support))

    # Prune each document's terms against its most frequent entity before the join fans them out to all its entities.
    max_entity_counts = freeze(
        doc_entities.groupBy("digest").agg(F.max(n_entity_docs).alias("n_entity"))
    )
    doc_terms = lookup_join(term_sets, max_entity_counts, digest="digest").select(
        "digest", "n_entity", term
    )
    doc_terms = freeze(
        lookup_join(doc_terms, term_counts, term="term")
        .filter(can_disclose)
        .drop("n_entity")
    )
    term_classes = freeze(
        doc_terms.groupBy("term").agg(
            _document_set_signature("terms", F.max(n_term_docs))
        )
    )
    doc_terms = adaptive_join(
        doc_terms,
        term_classes.groupBy("terms").agg(F.min("term").alias("term")),
        term="term",
    ).drop("term")
    pairs = _together(doc_terms, doc_entities).filter(can_disclose)
    pairs = pairs.groupBy("entities", "terms", "n_entity", "n_holding").agg(
        n_rows.alias("n_together")
    )

    n_docs = lit(float(term_sets.count()))
    information_content = log2(n_docs / n_entity_docs)
    pmi = log2(n_docs * n_shared_docs / n_entity_docs / n_term_docs)
    risks = pairs.filter((n_shared_docs >= rule.min_support) & (pmi >= rule.min_bits))
    risks = risks.groupBy("terms").agg(
        (F.min(information_content - pmi) - 1e-9).alias("left")
    )
    kind = when(col("left") <= rule.remove_below, REMOVED).when(
        col("left") <= rule.generalise_below, GENERALISED
    )
    return adaptive_join(
        term_classes, risks.select("terms", kind.alias("kind")).dropna(), terms="terms"
    ).drop("terms")


def _find_term_spans(texts: DataFrame, disclosing_terms: DataFrame) -> DataFrame:
    """Return the spans of the disclosing terms. Token offsets are computed only for documents that contain one."""
    occurrences = apply_bloom_filter(
        texts.select("document", explode(_extract_terms(col("text"))).alias("term")),
        disclosing_terms,
        "term",
    )
    matched_docs = freeze(
        adaptive_join(occurrences, disclosing_terms, "left_semi", term="term")
        .select("document")
        .distinct()
    )
    texts = (
        apply_bloom_filter(texts, matched_docs, "document")
        .dropDuplicates(["document"])
        .join(matched_docs, "document", "left_semi")
    )
    token_array = regexp_extract_all(
        "text", lit(f"[{_TERM_CHARACTERS}]+|[^{_TERM_CHARACTERS}]+"), 0
    )
    tokens = texts.select(
        "document",
        lit(0).alias("gap"),
        posexplode(token_array).alias("number", "value"),
    )
    tokens = _with_positions(tokens, "document").withColumn("term", lower("value"))
    return adaptive_join(
        apply_bloom_filter(tokens, disclosing_terms, "term"),
        disclosing_terms,
        term="term",
    )


def _spans_by_document(docs: DataFrame, rule: DisclosureRule) -> DataFrame:
    texts = docs.select(document_key(), text_or_empty().alias("text"))

    def find_spans() -> DataFrame:
        mentions = freeze(_mentions(texts))
        term_spans = _find_term_spans(
            texts, freeze(_find_disclosing_terms(texts, mentions, rule))
        )
        span = struct(
            "start",
            array_position(lit(KINDS), col("kind")).alias("rank"),
            "kind",
            "end",
        )
        spans = mentions.select("document", span.alias("span")).union(
            term_spans.select("document", span)
        )
        sorted_spans = sort_array(collect_list("span"))
        output_spans = transform(
            sorted_spans,
            lambda span: struct(*(span[name].alias(name) for name in _SPAN_FIELDS)),
        )
        return spans.groupBy("document").agg(output_spans.alias("spans"))

    return settled(docs.sparkSession, find_spans)


def find_personal_data(
    docs: DataFrame, rule: DisclosureRule = DisclosureRule()
) -> DataFrame:
    """Return ``doc_id`` and its PII ``spans`` (``kind``, ``start``, ``end``) for each row of ``docs`` (doc_id, text).

    Offsets are zero-based code points, and the end is exclusive. Spans are sorted by start and then in ``KINDS``
    order, and spans of different kinds may overlap. For each entity kind the leftmost matches are extracted, and
    invalid ones are then dropped: IP addresses with an octet over 255, card numbers that do not have 12 to 19 digits
    or fail the Luhn check, and phone numbers that do not have 9 to 15 digits.

    A null or empty text has no spans. Duplicate rows are counted once but each produces an output row. Different texts
    with the same id, or a null id, are separate documents. Texts are scanned in full, regardless of their length or
    number of entities. Other columns are ignored, and empty input returns no rows.
    """
    docs_with_spans = lookup_join(
        docs.select(document_key()),
        _spans_by_document(docs, rule),
        "left",
        document="document",
    )
    return docs_with_spans.select(
        "document.doc_id", ifnull("spans", array()).alias("spans")
    )


def _replacement_text(kind: Column, value: Column) -> Column:
    """Return a span's placeholder: an entity's kind, a generalised term's word class, or empty for a removed term."""
    word_class = (
        when(value.rlike(r"\p{N}"), "[NUMBER]")
        .when(value.rlike(r"^\p{Lu}"), "[NAME]")
        .otherwise("[WORD]")
    )
    return (
        when(kind == REMOVED, "")
        .when(kind == GENERALISED, word_class)
        .otherwise(printf(lit("[%S]"), kind))
    )


def sanitise(docs: DataFrame, rule: DisclosureRule = DisclosureRule()) -> DataFrame:
    """Redact what :func:`find_personal_data` detects in each ``text``, and add the ``spans`` of the original text.

    A span contained in an earlier one gets no placeholder of its own. A null text stays null. Other columns pass
    through, except that an existing ``spans`` column is overwritten.
    """
    text = col("row.text")

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = substring(
            text, (acc["end"] + 1).cast("int"), (span["start"] - acc["end"]).cast("int")
        )
        value = substring(
            text,
            (span["start"] + 1).cast("int"),
            (span["end"] - span["start"]).cast("int"),
        )
        redacted_text = concat(
            acc["text"], preceding_text, _replacement_text(span["kind"], value)
        ).alias("text")
        return when(
            span["end"] > acc["end"], struct(redacted_text, span["end"].alias("end"))
        ).otherwise(acc)

    def append_remainder(acc: Column) -> Column:
        return concat(acc["text"], substr(text, (acc["end"] + 1).cast("int")))

    spans = ifnull("spans", array())
    initial_acc = expr("named_struct('text', '', 'end', 0L)")
    docs_with_spans = join_document_results(docs, _spans_by_document(docs, rule))
    return unpack_row(
        docs_with_spans,
        {
            "text": aggregate(spans, initial_acc, redact_span, append_remainder),
            "spans": spans,
        },
    )
