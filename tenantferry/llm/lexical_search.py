"""Exact top-k BM25 ranking of a corpus for a set of queries, using term-presence bitmasks for pruning.

For each query, every document gets a bitmask of the query terms it contains. Documents with the same mask form a
group whose score upper bound is the sum of those terms' maximum scores. Groups are scored in descending order of
upper bound, and the search stops once the bound falls below the current k-th score. Most documents share only common
words with a query, so they are never scored.

Each task searches its own documents and maintains a running top-k across blocks. Only these results and the document
frequencies of the query terms are shuffled, so neither common terms nor heavily duplicated documents create hot keys.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, length, row_number

from tenantferry.llm.arrays import (
    from_blobs,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    slices_by_weight,
    to_blobs,
)
from tenantferry.llm.tables import broadcast, split_item_blocks, settled, text_or_empty
from tenantferry.llm.terms import (
    LETTERS_AND_DIGITS,
    TERM_CHUNK_BYTES,
    lookup_term_ids,
    split_terms,
)
from tenantferry.llm.words import iter_row_chunks
from tenantferry.sources.scratch import freeze

_INDEX_SCHEMA = "doc_id long, n_terms long, terms binary, counts binary"
_HITS_SCHEMA = "item int, item_id long, doc_id long, score long"
# Number of mask bits to unpack per scoring batch.
_SCORED_BITS = 1 << 22
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[None], axis=0, bitorder="little"
).astype(np.int64)
# Ascending sort key that ranks documents best first: negated score, null ID flag, document ID.
_RANK_KEY_DTYPE = np.dtype(
    [("deficit", np.int64), ("unnamed", bool), ("doc_id", np.int64)]
)


class Bm25(NamedTuple):
    """Fixed-point BM25 parameters: term frequency saturation k1 in tenths, length normalization b in hundredths."""

    k1_tenths: int = 12
    b_hundredths: int = 25


class _Queries(NamedTuple):
    """A block of queries, each with its distinct ``terms`` (vocabulary indices) and their counts (``repeats``)."""

    item_ids: pa.Array
    vocabulary: pa.Array
    terms: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, queries: pa.Table) -> "_Queries":
        terms, n_terms = split_terms(
            queries["text"].combine_chunks(), LETTERS_AND_DIGITS
        )
        terms = terms.dictionary_encode()
        query_term_keys, query_freqs = np.unique(
            lengths_to_run_ids(n_terms) << 32 | terms.indices.to_numpy(),
            return_counts=True,
        )
        ends = np.searchsorted(
            query_term_keys >> 32, np.arange(len(queries)), side="right"
        )
        per_query = (
            np.split(values, ends)[:-1]
            for values in (query_term_keys.astype(np.int32), query_freqs)
        )
        return cls(queries["item_id"].combine_chunks(), terms.dictionary, *per_query)


class _CorpusStats(NamedTuple):
    """Number of documents with at least one term, total term count, and the IDF weight of each vocabulary term."""

    n_documents: int
    n_terms: int
    weights: np.ndarray


def _index_documents(docs: pa.RecordBatch, vocabulary: pa.Array) -> pa.RecordBatch:
    """Compute each document's length and its term frequencies for the query vocabulary."""
    terms, n_terms = split_terms(docs["text"], LETTERS_AND_DIGITS)
    term_ids = lookup_term_ids(vocabulary, terms)
    doc_term_keys, counts = np.unique(
        (lengths_to_run_ids(n_terms) << 32 | term_ids)[term_ids >= 0],
        return_counts=True,
    )
    n_postings = np.bincount(doc_term_keys >> 32, minlength=len(docs))
    terms, counts = (
        to_blobs(values.astype(np.int32), n_postings)
        for values in (doc_term_keys, counts)
    )
    return pa.record_batch(
        {"doc_id": docs["doc_id"], "n_terms": n_terms, "terms": terms, "counts": counts}
    )


def _compute_corpus_stats(index_df: DataFrame, vocab_size: int) -> _CorpusStats:
    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(vocab_size, np.int64)
        for batch in batches:
            doc_freqs += np.bincount(
                from_blobs(batch["terms"], np.int32)[0], minlength=vocab_size
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    n_documents, n_terms = index_df.selectExpr(
        "count_if(n_terms > 0)", "ifnull(sum(n_terms), 0)"
    ).first()
    doc_freqs_df = (
        index_df.select("terms")
        .mapInArrow(count_doc_freqs, "term long, holders long")
        .groupBy("term")
        .sum("holders")
    )
    idf_weights = np.zeros(vocab_size, np.int64)
    for term_id, doc_freq in doc_freqs_df.collect():
        idf_weights[term_id] = floor(
            1000 * log((2 * n_documents + 2) / (2 * doc_freq + 1))
        )
    return _CorpusStats(n_documents, n_terms, idf_weights)


class _InvertedIndexBlock:
    """Inverted index over a block of documents: each term's postings, their BM25 scores, and its maximum score."""

    def __init__(self, batch: pa.RecordBatch, corpus_stats: _CorpusStats, bm25: Bm25):
        (term_ids, n_postings), (term_freqs, _) = from_blobs(
            batch["terms"], np.int32
        ), from_blobs(batch["counts"], np.int32)
        postings = term_ids.astype(np.int64) << 32 | lengths_to_run_ids(n_postings)
        order = np.argsort(postings)
        self.postings = postings[order]
        term_freqs = term_freqs[order].astype(np.int64)
        term_ids = self.postings >> 32
        self.holders = self.postings & 0xFFFFFFFF
        self.offsets = lengths_to_offsets(
            np.bincount(term_ids, minlength=len(corpus_stats.weights))
        )

        k1, b = bm25
        norms = np.array(
            [
                100 - b + b * n * corpus_stats.n_documents // corpus_stats.n_terms
                for n in batch["n_terms"].to_pylist()
            ]
        )
        self.gains = corpus_stats.weights[term_ids] * (
            10**9 * term_freqs // (1000 * term_freqs + k1 * norms[self.holders])
        )
        self.ceilings = np.zeros_like(corpus_stats.weights)
        np.maximum.at(self.ceilings, term_ids, self.gains)

        self.standings = np.zeros(len(batch), _RANK_KEY_DTYPE)
        self.standings["unnamed"] = (
            batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
        )
        self.standings["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()

    def masks(self, term_ids: np.ndarray) -> np.ndarray:
        """Build term-presence bitmasks, with one column of bytes per document and one bit per term."""
        masks = np.zeros((-(-len(term_ids) // 8), len(self.standings)), np.uint8)
        for bit, (start, end) in enumerate(
            zip(self.offsets[term_ids].tolist(), self.offsets[term_ids + 1].tolist())
        ):
            masks[bit >> 3][self.holders[start:end]] |= 1 << (bit & 7)
        return masks

    def scored(
        self,
        candidates: np.ndarray,
        masks: np.ndarray,
        term_ids: np.ndarray,
        query_freqs: np.ndarray,
    ) -> np.ndarray:
        term_idx, candidate_idx = np.nonzero(
            np.unpackbits(masks[:, candidates], axis=0, bitorder="little")
        )
        term_scores = self.gains[
            np.searchsorted(
                self.postings,
                term_ids[term_idx].astype(np.int64) << 32 | candidates[candidate_idx],
            )
        ]
        rank_keys = self.standings[candidates]
        negated_scores = np.zeros(len(candidates), np.int64)
        np.subtract.at(
            negated_scores, candidate_idx, term_scores * query_freqs[term_idx]
        )
        rank_keys["deficit"] = negated_scores
        return rank_keys

    def search(
        self, term_ids: np.ndarray, query_freqs: np.ndarray, top_k: np.ndarray, k: int
    ) -> np.ndarray:
        """Merge this block's hits into the running ``top_k`` and return the best ``k``."""
        has_score = self.ceilings[term_ids] > 0
        if not has_score.any():
            return top_k
        term_ids = term_ids[has_score]
        query_freqs = query_freqs[has_score]
        masks = self.masks(term_ids)
        candidates, upper_bounds = _sort_by_upper_bound(
            masks,
            self.ceilings[term_ids] * query_freqs,
            _min_competitive_score(top_k, k),
        )
        start, batch_size = 0, k
        # An upper bound equal to the k-th score cannot be pruned: the document could still win the tie-break.
        while start < len(candidates) and upper_bounds[start] >= (
            min_score := _min_competitive_score(top_k, k)
        ):
            rank_keys = self.scored(
                candidates[start : start + batch_size], masks, term_ids, query_freqs
            )
            top_k = np.concatenate(
                [top_k, rank_keys[rank_keys["deficit"] <= -min_score]]
            )
            top_k = top_k[
                np.lexsort([top_k[field] for field in reversed(_RANK_KEY_DTYPE.names)])[
                    :k
                ]
            ]
            start = start + batch_size
            batch_size = min(2 * batch_size, 1 + _SCORED_BITS // len(term_ids))
        return top_k


def _min_competitive_score(top_k: np.ndarray, k: int) -> int:
    """Return the minimum score a document needs to enter the top k."""
    return -top_k["deficit"][-1] if len(top_k) == k else 1


def _sort_by_upper_bound(
    masks: np.ndarray, max_term_scores: np.ndarray, min_score: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return documents that can reach ``min_score`` and their upper bounds, grouped by mask, highest bound first."""
    order = np.lexsort(masks)
    sorted_masks = masks.take(order, axis=1)
    starts = np.flatnonzero(
        np.append(True, (sorted_masks[:, 1:] ^ sorted_masks[:, :-1]).any(axis=0))
    )
    byte_score_tables = (
        np.pad(max_term_scores, (0, -len(max_term_scores) % 8)).reshape(-1, 8)
        @ _BYTE_TO_BITS
    )
    upper_bounds = sum(
        table.take(row.take(starts))
        for table, row in zip(byte_score_tables, sorted_masks)
    )
    groups = np.flatnonzero(upper_bounds >= min_score)
    groups = groups[np.argsort(-upper_bounds[groups])]
    sizes = np.diff(starts, append=len(order))[groups]
    return order[concat_ranges(starts[groups], sizes)], upper_bounds[groups].repeat(
        sizes
    )


def _rank_query_block(
    docs: DataFrame, query_table: pa.Table, k: int, bm25: Bm25, block_postings: int
) -> DataFrame:
    queries_bc = broadcast(docs.sparkSession, _Queries.of(query_table))

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _index_documents(chunk, queries_bc.value.vocabulary)
            for chunk in iter_row_chunks(batches, TERM_CHUNK_BYTES)
        )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, _, term_ids, query_freqs = queries_bc.value
        empty_keys = np.zeros(0, _RANK_KEY_DTYPE)
        top_k = [empty_keys] * len(term_ids)
        for batch in batches:
            for row_slice in slices_by_weight(
                from_blobs(batch["terms"], np.int32)[1], block_postings
            ):
                block = _InvertedIndexBlock(
                    batch[row_slice], corpus_stats_bc.value, bm25
                )
                top_k = [
                    block.search(*query, k)
                    for query in zip(term_ids, query_freqs, top_k)
                ]
        query_idx = lengths_to_run_ids(np.array([*map(len, top_k)], np.int64))
        rank_keys = np.concatenate([empty_keys, *top_k])
        doc_ids = pa.array(rank_keys["doc_id"].copy(), mask=rank_keys["unnamed"].copy())
        hits = {
            "item": query_idx.astype(np.int32),
            "item_id": item_ids.take(query_idx),
            "doc_id": doc_ids,
        }
        yield pa.record_batch(hits | {"score": -rank_keys["deficit"]})

    index_df = freeze(
        docs.select(
            col("doc_id").cast("long"), text_or_empty().alias("text")
        ).mapInArrow(index_partition, _INDEX_SCHEMA)
    )
    corpus_stats_bc = broadcast(
        docs.sparkSession,
        _compute_corpus_stats(index_df, len(queries_bc.value.vocabulary)),
    )
    hits_df = index_df.filter(length("terms") > 0).mapInArrow(
        search_partition, _HITS_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("score"), asc_nulls_last("doc_id"))
    )
    return (
        hits_df.withColumn("rank", rank)
        .filter(col("rank") <= k)
        .select("item_id", "rank", "doc_id", "score")
    )


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    bm25: Bm25 = Bm25(),
    block_chars: int = 2_000_000,
    block_postings: int = 1 << 21,
) -> DataFrame:
    """Return the top ``k`` documents for each query (item_id, text) as rows of item_id, rank, doc_id and score.

    Terms are runs of letters and digits, and each occurrence of a query term contributes to the score. Only positive
    scores are returned. Ties are broken by ascending doc_id, nulls last.

    Null and empty texts have no terms: such queries return no hits, and such documents are excluded from the corpus
    statistics. Every other row of ``docs`` is a separate document, so duplicates can occupy several ranks. Queries
    are deduplicated, but different texts with the same item_id are ranked separately. Texts are never truncated,
    other columns are ignored, and the result is empty if either input is empty.

    Queries are broadcast in blocks of about ``block_chars`` characters, and each block requires one corpus scan.
    A task indexes ``block_postings`` (document, term) pairs at a time. Neither setting affects the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rankings = [
        settled(
            docs.sparkSession,
            lambda: _rank_query_block(docs, block.toArrow(), k, bm25, block_postings),
        )
        for block in split_item_blocks(queries, block_chars)
    ]
    return reduce(DataFrame.union, rankings)
