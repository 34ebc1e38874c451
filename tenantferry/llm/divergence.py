"""Vocabulary divergence between the sources of a corpus, and between each source and its language as a whole.

Terms are counted with the stripes pattern (Lin and Dyer, "Data-Intensive Text Processing with MapReduce", 2010). A
stripe is keyed by language and term, and holds the term's document frequency and its count in each source. Each task
pre-aggregates whole documents into a table of stripes and flushes it to the shuffle when it is full. This avoids
skew: even the most frequent term and the largest source cost only one stripe per flush. A merged stripe holds all the
statistics of its term, so the term's contribution to every divergence is computed without a join between sources.

Probabilities are integer parts per billion and all arithmetic is on integers, so results do not depend on partitioning.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
)

from tenantferry.llm.arrays import (
    firsts,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    to_lists,
)
from tenantferry.llm.tables import settled, text_or_empty
from tenantferry.llm.terms import (
    LETTERS,
    TERM_CHUNK_BYTES,
    lookup_term_ids,
    split_terms,
)
from tenantferry.llm.words import iter_row_chunks
from tenantferry.operators.sizes import get_shuffle_partitions
from tenantferry.sources.scratch import freeze

_STRIPES = "lang string, term string, n_documents long, sources array<string>, counts array<long>"
_SHARES = "lang string, source string, part string, item string, value long"
# Maximum number of cells of the dense term-by-source matrix that a task holds at once.
_DENSE_CELLS = 1 << 19
# A language is sharded across all partitions, unless that would leave a shard with fewer count entries than this.
_LEAST_SHARD = 4096


def _aggregate_stripes(
    keys: list[pa.DictionaryArray], n_documents: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Aggregate count entries into stripes. ``keys`` holds the language, term and source of each entry."""
    flat_keys = np.ravel_multi_index(
        [key.indices.to_numpy() for key in keys], [len(key.dictionary) for key in keys]
    )
    order = np.argsort(flat_keys)
    flat_keys = flat_keys[order]
    lang, term, source = keys
    entry_starts = np.flatnonzero(firsts(flat_keys))
    first_entries = np.flatnonzero(
        firsts(flat_keys[entry_starts] // len(source.dictionary))
    )
    stripe_starts = entry_starts[first_entries]
    widths = np.diff(first_entries, append=len(entry_starts))
    return pa.record_batch(
        {
            "lang": lang.take(order[stripe_starts]).dictionary_decode(),
            "term": term.take(order[stripe_starts]).dictionary_decode(),
            "n_documents": np.add.reduceat(n_documents[order], stripe_starts),
            "sources": to_lists(
                source.take(order[entry_starts]).dictionary_decode(), widths
            ),
            "counts": to_lists(np.add.reduceat(counts[order], entry_starts), widths),
        }
    )


def _build_stripes(docs: pa.RecordBatch) -> pa.RecordBatch | None:
    terms, n_terms = split_terms(docs["text"], LETTERS)
    if not len(terms):
        return None
    terms = terms.dictionary_encode()
    doc_term_keys, counts = np.unique(
        lengths_to_run_ids(n_terms) << 32 | terms.indices.to_numpy(), return_counts=True
    )
    lang, source = (
        docs[column].dictionary_encode().take(doc_term_keys >> 32)
        for column in ("lang", "source")
    )
    term = pa.DictionaryArray.from_arrays(
        doc_term_keys.astype(np.int32), terms.dictionary
    )
    return _aggregate_stripes([lang, term, source], np.ones_like(counts), counts)


def _merge_stripes(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Merge batches into one stripe per language and term."""
    lang, term, n_documents, sources, counts = (
        pa.concat_arrays([part.cast(parts[0].type) for part in parts])
        for parts in zip(*(b.columns for b in batches))
    )
    stripe_ids = sources.value_parent_indices().to_numpy()
    keys = [
        *(key.dictionary_encode().take(stripe_ids) for key in (lang, term)),
        sources.flatten().dictionary_encode(),
    ]
    return _aggregate_stripes(
        keys,
        n_documents.to_numpy()[stripe_ids] * firsts(stripe_ids),
        counts.flatten().to_numpy(),
    )


def _aggregate_partition(
    batches: Iterable[pa.RecordBatch], table_entries: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for docs in iter_row_chunks(batches, min(TERM_CHUNK_BYTES, 4 * table_entries)):
        if stripes := _build_stripes(docs):
            buffer = _merge_stripes([buffer, stripes]) if buffer else stripes
            if len(buffer["counts"].values) >= table_entries:
                yield buffer
                buffer = None
    if buffer:
        yield buffer


def _merge_sorted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a stream of stripes that is sorted by key. Only the last key of a batch is carried over to the next."""
    pending = []
    for batch in filter(len, batches):
        merged = _merge_stripes([*pending, batch])
        is_last_key = pc.and_(
            *(pc.equal(merged[key], batch[key][-1]) for key in ("lang", "term"))
        )
        pending = [merged.filter(is_last_key)]
        yield merged.filter(pc.invert(is_last_key))
    yield from pending


def _plain(docs: DataFrame) -> DataFrame:
    return docs.select(
        *(text_or_empty(column).alias(column) for column in ("lang", "source", "text"))
    )


def build_term_stripes(docs: DataFrame, table_entries: int = 1 << 20) -> DataFrame:
    """Return one row per ``lang`` and ``term``, with its document frequency, ``sources`` and per-source ``counts``.

    A task flushes its stripes once they hold ``table_entries`` count entries. This limit does not affect the result.
    """
    partials = _plain(docs).mapInArrow(
        partial(_aggregate_partition, table_entries=table_entries), _STRIPES
    )
    return (
        partials.repartition("lang", "term")
        .sortWithinPartitions("term", "lang")
        .mapInArrow(_merge_sorted, _STRIPES)
    )


def _smoothed_frequencies_ppb(
    counts: np.ndarray | int, totals: np.ndarray | int
) -> np.ndarray:
    """Compute ``1 + 10**9 * (counts + 1) // totals`` by long division, since the product may overflow 64 bits."""
    quotient, remainder = 0, counts + 1
    for _ in range(3):
        digits, remainder = np.divmod(1000 * remainder, totals)
        quotient = 1000 * quotient + digits
    return quotient + 1


def _chi_square(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _pair_sums(
    widths: np.ndarray,
    source: np.ndarray,
    p: np.ndarray,
    unseen: np.ndarray,
    panel: range,
) -> np.ndarray:
    """Compute the divergence of each source in ``panel`` from every source, over the given stripes.

    Starts from a baseline in which every term is unseen in every source, then applies a correction for each observed
    count. The cost therefore scales with the number of nonzero counts rather than with terms times source pairs.
    """
    panel_unseen = unseen[panel]
    sums = len(widths) * _chi_square(panel_unseen[:, None], unseen)
    offsets = lengths_to_offsets(widths)
    chunk_size = max(1, _DENSE_CELLS // len(unseen))
    for start in range(0, len(widths), chunk_size):
        chunk_widths = widths[start : start + chunk_size]
        entries = slice(offsets[start], offsets[start + len(chunk_widths)])
        term_ids = lengths_to_run_ids(chunk_widths)
        source_ids = source[entries]
        matrix = np.tile(unseen, (len(chunk_widths), 1))
        matrix[term_ids, source_ids] = p[entries]
        for source_id in np.unique(source_ids).tolist():
            source_terms = term_ids[source_ids == source_id]
            seen = matrix[source_terms, source_id, None]
            sums[:, source_id] += (
                _chi_square(panel_unseen, seen)
                - _chi_square(panel_unseen, unseen[source_id])
            ).sum(axis=0)
            if source_id in panel:
                rows = matrix[source_terms]
                sums[panel.index(source_id)] += (
                    _chi_square(seen, rows) - _chi_square(unseen[source_id], rows)
                ).sum(axis=0)
    return sums


def _compute_partial_divergences(
    stripes: pa.Table, groups: pa.Table, top_terms: int
) -> pa.Table:
    """Compute partial pairwise divergences and top overused terms for one shard of stripes and one panel of sources."""
    stripes, groups = stripes.sort_by("term"), groups.sort_by("source")
    panel = range(
        groups["panel"][0].as_py(), len(groups), groups["n_panels"][0].as_py()
    )
    terms, sources, counts = (
        stripes[column].combine_chunks() for column in ("term", "sources", "counts")
    )
    source_names = groups["source"].combine_chunks()
    n_tokens = groups["n_tokens"].to_numpy()
    vocab_size = groups["n_kept"][0]
    widths = sources.value_lengths().to_numpy()
    source_ids = lookup_term_ids(source_names, sources.flatten())
    counts = counts.flatten()
    term_ids = lengths_to_run_ids(widths)
    totals = np.maximum(n_tokens + vocab_size.as_py(), 1)
    p = _smoothed_frequencies_ppb(counts.to_numpy(), totals[source_ids])
    lang_counts = np.diff(
        lengths_to_offsets(counts.to_numpy())[lengths_to_offsets(widths)]
    )
    q = _smoothed_frequencies_ppb(lang_counts, n_tokens.sum() + vocab_size.as_py())[
        term_ids
    ]

    def build_rows(
        part: str, source_ids: np.ndarray, item: pa.Array, value: np.ndarray
    ) -> pa.Table:
        lang, part = (
            pa.repeat(constant, len(value)) for constant in (groups["lang"][0], part)
        )
        return pa.table(
            {
                "lang": lang,
                "source": source_names.take(source_ids),
                "part": part,
                "item": item,
                "value": value,
            }
        )

    scores = _chi_square(p, q)
    overused = np.flatnonzero((p > q) & (source_ids % panel.step == panel.start))
    ranked = overused[np.lexsort((-scores[overused], source_ids[overused]))]
    top = ranked[concat_ranges(0, np.bincount(source_ids[ranked])) < top_terms]
    panel_sources = np.array(panel, np.int64)
    left, right = np.nonzero(panel_sources[:, None] != np.arange(len(source_names)))
    sums = _pair_sums(
        widths, source_ids, p, _smoothed_frequencies_ppb(0, totals), panel
    )[left, right]
    pairs = build_rows("pair", panel_sources[left], source_names.take(right), sums)
    return pa.concat_tables(
        [
            pairs,
            build_rows("term", source_ids[top], terms.take(term_ids[top]), scores[top]),
        ]
    )


def _group_totals(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """Count the tokens and entries in ``vocab`` for every language and source, and add the language's vocabulary size."""
    entries = vocab.selectExpr(
        "lang",
        "inline(arrays_zip(sources, counts)) AS (source, n_tokens)",
        "1 AS n_counts",
    )
    groups = entries.union(_plain(docs).selectExpr("lang", "source", "0", "0")).groupBy(
        "lang", "source"
    )
    totals = groups.agg(
        *(F.sum(column).alias(column) for column in ("n_tokens", "n_counts"))
    )
    return totals.join(
        vocab.groupBy("lang").agg(count("*").alias("n_kept")), "lang", "left"
    ).fillna(0)


def _explode_part_ids(n_parts: int) -> Column:
    return explode(sequence(lit(0), lit(n_parts - 1)))


def compute_source_divergences(
    docs: DataFrame,
    min_documents: int = 3,
    top_terms: int = 200,
    table_entries: int = 1 << 20,
) -> DataFrame:
    """Compare the term distribution of each ``source`` in ``docs`` with the other sources of the same ``lang``.

    Terms are runs of letters. A language's vocabulary is the terms that occur in at least ``min_documents`` of its
    documents. Probabilities p use add-one smoothing, and each term adds ``(p - q)**2 // q`` to the divergence from q.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Where ``part`` is ``pair``, the item is
    another source and the value is the divergence from it. Where it is ``term``, the items are the ``top_terms`` that
    the source most overuses relative to the whole language. Rows are ranked by descending value, with ties broken by
    the item's byte order.

    A null text, language or source is treated as an empty string. Sources without terms are still included in the
    pairs, and all pair values are 0 if the vocabulary is empty. Duplicate rows are counted each time, texts are not
    truncated, other columns are ignored, and empty input returns no rows. ``table_entries`` limits both the count
    entries and the pairs per task: each language is split into shards by term and into panels by source. It does not
    affect the result.
    """
    spark = docs.sparkSession

    def compute_divergences() -> DataFrame:
        vocab = settled(
            spark,
            lambda: build_term_stripes(docs, table_entries).filter(
                col("n_documents") >= min_documents
            ),
        )
        totals = freeze(_group_totals(docs, vocab))
        lang_stats = totals.groupBy("lang").agg(
            F.sum("n_counts").alias("n_counts"), count("*").alias("n_sources")
        )
        n_counts, n_sources = (
            maximum or 1
            for maximum in lang_stats.agg(F.max("n_counts"), F.max("n_sources")).first()
        )
        n_shards = max(
            ceil(2 * n_counts / table_entries),
            min(get_shuffle_partitions(spark), n_counts // _LEAST_SHARD),
        )
        n_panels = min(n_sources, ceil(n_sources**2 / table_entries))
        group_keys = ("lang", "shard", "panel")
        sharded = vocab.withColumns(
            {
                "shard": pmod(F.hash("term"), lit(n_shards)),
                "panel": _explode_part_ids(n_panels),
            }
        )
        totals_by_shard = totals.withColumns(
            {"shard": _explode_part_ids(n_shards), "n_panels": lit(n_panels)}
        )
        totals_by_task = totals_by_shard.withColumn(
            "panel", _explode_part_ids(n_panels)
        )
        partials = (
            sharded.groupBy(*group_keys)
            .cogroup(totals_by_task.groupBy(*group_keys))
            .applyInArrow(
                lambda stripes, groups: _compute_partial_divergences(
                    stripes, groups, top_terms
                ),
                _SHARES,
            )
        )
        divergences = partials.groupBy("lang", "source", "part", "item").agg(
            F.sum("value").alias("value")
        )
        rank = row_number().over(
            Window.partitionBy("lang", "source", "part").orderBy(desc("value"), "item")
        )
        ranked = freeze(divergences).withColumn("rank", rank)
        # Filter the term rows separately so the rank limit is pushed down into each task before the shuffle.
        return ranked.filter("part = 'pair'").union(
            ranked.filter("part = 'term'").filter(col("rank") <= top_terms)
        )

    return settled(spark, compute_divergences)
