"""Cluster near-duplicate documents into connected components by the Jaccard similarity of their word shingles.

All matches are found by the metric-space join in :mod:`voronoi_join`. However, pivots cannot separate unrelated texts,
since all of them lie at a distance of nearly 1 from every pivot. The initial regions therefore come from a lossless
blocking step, which rules out impossible matches without any pairwise comparison:

1. A set with a match must share a minimum number of its sampled shingles with other sets. Most documents do not.
2. Two matching sets must share one of their rarest shingles. Sets connected by these shingles form a region.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from tenantferry.llm.arrays import (
    firsts,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_sums,
    to_lists,
)
from tenantferry.llm.jaccard import Threshold
from tenantferry.llm.screens import apply_bloom_filter
from tenantferry.llm.tables import document_key, settled, unpack_row
from tenantferry.llm.voronoi_join import link_counts, spanning_links
from tenantferry.llm.words import (
    END_OF_TEXT,
    extend_ngram_hashes,
    iter_text_chunks,
    hash_words,
)
from tenantferry.operators.graphs import connected_components
from tenantferry.operators.joins import lookup_join
from tenantferry.sources.scratch import freeze

# The sample size is the number of a set's shingles that a match may lack, plus one per this many shingles in the set.
_SHINGLES_PER_PREFIX_EXTENSION = 10


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and their count. A short text yields a single shingle."""
    words, n_words = hash_words(texts)
    padded = np.insert(words, np.repeat(np.cumsum(n_words), width - 1), END_OF_TEXT)
    shingles = padded[: len(padded) - width + 1]
    for shift in range(1, width):
        shingles = extend_ngram_hashes(shingles, padded[shift : shift + len(shingles)])
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    shingles = shingles[
        concat_ranges(lengths_to_offsets(n_words + width - 1)[:-1], n_shingles)
    ].view(np.int64)
    for text_shingles in np.split(shingles, np.cumsum(n_shingles)):
        text_shingles.sort()
    is_first = firsts(shingles) | firsts(lengths_to_run_ids(n_shingles))
    return shingles[is_first], run_sums(is_first, n_shingles, np.int64)


def _compute_sketches(
    texts: pa.Array, width: int, threshold: Threshold
) -> pa.StructArray:
    """Compute each shingle set's digest, size, sample and limit on shingles unique to that sample (``max_lonely``).

    The sample is a prefix of the sorted set. If a match may lack d of a set's shingles, their first j shared shingles
    lie within its first d + j positions. They are therefore in both samples, for every j up to the prefix extension
    of the smallest possible match.
    """
    shingles, sizes = build_shingle_sets(texts, width)
    min_overlap = threshold.least_overlap(sizes)
    n_sampled = np.minimum(
        sizes, sizes - min_overlap - (-sizes // _SHINGLES_PER_PREFIX_EXTENSION)
    )
    digests = [
        hashlib.blake2b(text_shingles, digest_size=16).digest()
        for text_shingles in np.split(shingles, np.cumsum(sizes))
    ]
    fields = {
        "digest": pa.array(digests[:-1], pa.binary()),
        "n_shingles": sizes,
        "sample": to_lists(
            shingles[concat_ranges(lengths_to_offsets(sizes)[:-1], n_sampled)],
            n_sampled,
        ),
        "max_lonely": n_sampled + (-min_overlap // _SHINGLES_PER_PREFIX_EXTENSION),
    }
    return pa.StructArray.from_arrays([*fields.values()], [*fields])


def _find_candidate_sets(sketches: DataFrame) -> DataFrame:
    """Return the ``id``, ``digest`` and minimum ``document`` key of each distinct set that may have a match."""
    set_hash = xxhash64("digest").alias("owner")
    shingle_owners = sketches.select(set_hash, "sample").select(
        "owner", explode("sample").alias("shingle")
    )
    shingle_owners = shingle_owners.groupBy("shingle").agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last_owner")
    )
    unshared_counts = (
        shingle_owners.filter("owner = last_owner")
        .groupBy("owner")
        .agg(count("*").alias("n_lonely"))
    )
    sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "max_lonely")
        .agg(F.min("document").alias("document"))
    )
    sets = (
        sets.select("*", set_hash)
        .join(unshared_counts, "owner", "left")
        .filter("ifnull(n_lonely, 0) <= max_lonely")
    )
    return sets.select(monotonically_increasing_id().alias("id"), "digest", "document")


def _regions(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Return the ``region`` and ``eccentricity`` of each set (id, elements) that may have a match.

    Eccentricity is the fraction of a set's shingles that appear in no other set. These sort first by ascending
    frequency, and a match must share one of the first ``size - min_overlap + 1`` shingles in that order.
    """
    postings = sets.select(
        "id",
        size("elements").cast("long").alias("size"),
        explode("elements").alias("shingle"),
    )
    shared = (
        postings.groupBy("shingle").agg(count("*").alias("n_sets")).filter("n_sets > 1")
    )
    by_frequency = sort_array(collect_list(struct("n_sets", "shingle")))[
        "shingle"
    ].alias("shared")
    ordered = (
        lookup_join(postings, shared, shingle="shingle")
        .groupBy("id", "size")
        .agg(by_frequency)
    )
    min_overlap = (
        f"(size * {threshold.part} + {threshold.whole - 1}) div {threshold.whole}"
    )
    prefix = f"slice(shared, 1, int(greatest(0, size(shared) - {min_overlap} + 1))) AS prefix"
    prefixes = freeze(
        ordered.selectExpr("id", "1 - size(shared) / size AS eccentricity", prefix)
    )

    prefix_postings = prefixes.select(
        col("id").alias("a"), explode("prefix").alias("shingle")
    )
    edges = lookup_join(
        prefix_postings,
        prefix_postings.groupBy("shingle").agg(F.min("a").alias("b")),
        shingle="shingle",
    )
    regions = connected_components(edges).selectExpr(
        "explode(array(node, component)) AS id", "component AS region"
    )
    return regions.distinct().join(prefixes.drop("prefix"), "id")


def _find_representatives(
    docs: DataFrame,
    sketches: DataFrame,
    width: int,
    threshold: Threshold,
    task_shingles: int,
    count_links: bool,
) -> DataFrame:
    """Map each non-empty set's ``digest`` to its cluster's minimum document (``leader``) and, optionally, ``n_links``."""
    spark = docs.sparkSession

    @arrow_udf("array<long>")
    def shingle_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield to_lists(*build_shingle_sets(texts, width))

    candidates = freeze(_find_candidate_sets(sketches))
    texts = apply_bloom_filter(
        docs.select(document_key(), "text"), candidates, "document"
    ).dropDuplicates(["document"])
    sets = freeze(
        texts.join(candidates, "document").select(
            "id", shingle_udf("text").alias("elements")
        )
    )
    region_members = settled(spark, lambda: sets.join(_regions(sets, threshold), "id"))
    clusters = connected_components(
        settled(
            spark, partial(spanning_links, region_members, threshold, task_shingles)
        )
    )

    clusters = candidates.join(clusters.toDF("id", "root"), "id", "left").withColumn(
        "root", coalesce("root", "id")
    )
    clusters = freeze(clusters)
    assignments = lookup_join(
        clusters,
        clusters.groupBy("root").agg(F.min("document").alias("leader")),
        root="root",
    )
    representative_candidates = assignments.select("digest", "leader").union(
        sketches.filter("n_shingles > 0").select("digest", "document")
    )
    representatives = representative_candidates.groupBy("digest").agg(
        F.min("leader").alias("leader")
    )
    if not count_links:
        return representatives

    row_counts = sketches.groupBy("digest").agg(count("*").alias("n_rows"))
    weighted_members = freeze(
        region_members.join(
            candidates.join(row_counts, "digest").select("id", "n_rows"), "id"
        )
    )
    cross_set_links = candidates.join(
        link_counts(weighted_members, threshold, task_shingles), "id"
    )
    with_counts = representatives.join(row_counts, "digest").join(
        cross_set_links, "digest", "left"
    )
    return with_counts.selectExpr(
        "digest", "leader", "n_rows - 1 + ifnull(n_links, 0) AS n_links"
    )


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    task_shingles: int = 1_000_000,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``is_first`` for each row of ``docs`` (doc_id, text).

    Each document is represented by its set of ``width``-word shingles, or a single shingle if it has fewer words. Two
    documents are linked if the Jaccard similarity of their sets is at least ``similarity``. ``component_id`` is the
    minimum id in the connected component, and ``is_first`` marks the document with that id. There are no false
    negatives or false positives, barring 64-bit hash collisions.

    Null and blank texts are never linked. Null ids sort last, so ``component_id`` is null only if every id in the
    cluster is null. Different texts with the same id are separate documents, and duplicate rows get the same result.
    The output also includes the ``document`` key, but no other input columns. Texts are never truncated, and empty
    input gives empty output.

    ``count_links`` adds ``n_links``, the number of other rows linked to each row, including its exact duplicates.
    Identical sets are counted as a group, but near duplicates must then be compared pairwise, which clustering alone
    does not require.

    Regions with more than ``task_shingles`` shingles are split across tasks, which does not affect the result.
    """
    if width < 1:
        raise ValueError("a shingle has at least one word")
    spark = docs.sparkSession
    threshold = Threshold.of(similarity)

    @arrow_udf("digest binary, n_shingles long, sample array<long>, max_lonely long")
    def sketch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield _compute_sketches(texts, width, threshold)

    def assign_clusters() -> DataFrame:
        sketches = freeze(
            docs.select(document_key(), sketch_udf("text").alias("sketch")).select(
                "document", "sketch.*"
            )
        )
        representatives = settled(
            spark,
            partial(
                _find_representatives,
                docs,
                sketches,
                width,
                threshold,
                task_shingles,
                count_links,
            ),
        )
        assignments = lookup_join(
            sketches.select("document", "digest", "n_shingles"),
            representatives,
            "left",
            digest="digest",
        )
        representative = coalesce("leader", "document")
        cluster_cols = representative["doc_id"].alias("component_id"), (
            representative == col("document")
        ).alias("is_first")
        count_cols = [expr("ifnull(n_links, 0) AS n_links")] if count_links else []
        return assignments.select(
            "document", "document.doc_id", "n_shingles", *cluster_cols, *count_cols
        )

    return settled(spark, assign_clusters)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep one unchanged row for the first document of each cluster from :func:`cluster_near_duplicates`.

    Ties between rows with the same id and text are broken by the sort order of their other columns serialized as JSON.
    """
    representatives = (
        cluster_near_duplicates(docs, width, similarity)
        .filter("is_first")
        .select("document")
        .distinct()
    )
    first_row = min_by("row", to_json(col("row").dropFields("text"))).alias("row")
    distinct_docs = (
        docs.select(document_key(), struct("*").alias("row"))
        .groupBy("document")
        .agg(first_row)
    )
    return unpack_row(distinct_docs.join(representatives, "document", "left_semi"), {})
