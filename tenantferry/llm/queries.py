"""Predefined corpus queries. Each applies one operator to a full table in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from tenantferry.llm import pii, warc
from tenantferry.llm.bpe import ByteBpe
from tenantferry.llm.context_mixing import ContextMixingModel
from tenantferry.llm.decontamination import find_leaks
from tenantferry.llm.divergence import compute_source_divergences
from tenantferry.llm.html_text import extract_main_text
from tenantferry.llm.lexical_search import rank_documents
from tenantferry.llm.licenses import scan_licenses
from tenantferry.llm.line_dedup import dedup_lines
from tenantferry.llm.near_duplicates import cluster_near_duplicates
from tenantferry.llm.quality import classify_quality, get_trusted_ids
from tenantferry.llm.spelling import count_words
from tenantferry.llm.tables import document_key, read_table
from tenantferry.llm.top_k import top_k_inner_products
from tenantferry.llm.unigram import unigram_scores
from tenantferry.operators.joins import lookup_join
from tenantferry.sources.scratch import new_scratch_path


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a context-mixing model and a unigram baseline.

    A fifth of the documents, selected by the CRC-32 of their id, is held out from training both models. Rows with a
    null id go to the training set.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    training = docs.filter(~is_held_out)
    word_counts = count_words(training)
    mixing_scores = ContextMixingModel.train(training, word_counts).score(
        docs.select(document_key(), "text")
    )
    mixing_scores = mixing_scores.groupBy("document").agg(
        F.max("score").alias("score"), F.min("bits_per_byte").alias("bits_per_byte")
    )
    scores = lookup_join(
        unigram_scores(docs, word_counts), mixing_scores, document="document"
    )
    score_cols = scores.drop("document").columns
    return scores.select("document.doc_id", *score_cols).select(
        "doc_id", is_held_out.alias("held_out"), *score_cols
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a connected component, linking documents that share 90% of their three-word shingles."""
    clusters = cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), width=3, similarity=0.9
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on trusted documents, and whether to keep it."""
    trusted_ids = get_trusted_ids(read_table(spark, data_dir, "labels"))
    return classify_quality(read_table(spark, data_dir, "documents"), trusted_ids).drop(
        "document"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that share 80% of their words with an earlier line."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's entity counts by kind, a digest of its entity spans, and all spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return pii.find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.PATTERNS
        ),
        sha2(_format_spans(filter_spans(*pii.PATTERNS)), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and which items it matches."""
    docs = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = size("leaks").cast("long")
    return docs.select(
        "doc_id", (n_items > 0).alias("contaminated"), n_items.alias("n_items"), "leaks"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and of the decoded bytes."""
    docs = ByteBpe(spark).encode(
        read_table(spark, data_dir, "documents"), round_trip=True
    )
    return docs.select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with duplicate payloads as revisits, and read them with the fault-tolerant reader."""
    archive_dir = new_scratch_path(spark, "archives")
    files = warc.write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    max_record_bytes = files.agg(F.max("max_record_bytes")).first()[0] or 0
    return warc.get_records_or_fail(
        warc.read_warc(spark, archive_dir, max_record_bytes=max_record_bytes)
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to_page_id AS refers_to",
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence mention positions, their labels, and all labels including quoted notices."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        array_join("mentioned", ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def source_divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per language, each source's divergence from every other source and its top 200 overrepresented terms."""
    return compute_source_divergences(
        read_table(spark, data_dir, "documents"), min_documents=3, top_terms=200
    )


def best_lexical_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    return rank_documents(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        k=20,
    )
