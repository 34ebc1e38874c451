"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Each stage takes the previous stage's output and the data directory, which also contains ``labels`` and
``benchmark``. All stages except the last preserve the input columns. Empty input produces empty output.
No stage truncates its input text, regardless of length.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, struct

from tenantferry.llm.bpe import ByteBpe
from tenantferry.llm.decontamination import decontaminate
from tenantferry.llm.line_dedup import dedup_lines
from tenantferry.llm.near_duplicates import drop_near_duplicates
from tenantferry.llm.quality import drop_low_quality, get_trusted_ids
from tenantferry.llm.tables import read_table, settled


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null or blank text, or with high perplexity under a model trained on trusted documents.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs, get_trusted_ids(read_table(spark, sf_dir, "labels")))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line, and recompute ``n_chars``.

    A document is dropped if it loses all its lines or at least 80% of its characters: it was a near-duplicate, and
    too little text remains for the next stage to detect that. Documents with no lines pass through unchanged.
    Duplicate rows are not deduplicated against each other, and are either all kept or all dropped.
    """
    metadata = struct("*").dropFields("text").alias("others")
    cleaned = dedup_lines(
        docs.select("doc_id", "text", length("text").alias("n_before"), metadata)
    )
    cleaned = cleaned.filter(
        "n_removed = 0 OR n_removed < n_lines AND length(text) > 0.2 * n_before"
    )
    updated_cols = {"text": col("text"), "n_chars": length("text").cast("long")}
    return cleaned.select(
        *(
            updated_cols.get(name, col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents that share 80% of their five-word shingles, and keep one row with the lowest id per cluster.

    Documents without words match nothing, so each is kept once. Ties between rows with the same id and text are
    broken by the sort order of their remaining columns serialized as JSON.
    """
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows that contain a benchmark passage, including duplicates. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row's text as ``token_ids`` and flag whether the round trip is lossless.

    Null text produces no tokens. Duplicate rows are preserved.
    """
    encoded = ByteBpe(spark).encode(
        docs.select("doc_id", "lang", "source", "text"), round_trip=True
    )
    is_lossless = expr("decoded = binary(ifnull(text, ''))").alias("is_lossless")
    return encoded.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", is_lossless
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each stage's output as Parquet in the checkpoint directory."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        *filter_stages, (_, final_stage) = STAGES
        for _, stage in filter_stages:
            docs = settled(spark, partial(stage, spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return settled(spark, run_stages)
