"""A context-mixing language model in the style of the PAQ compressors (Mahoney, "Adaptive weighing of context
models for lossless data compression", 2005).

Each text is encoded as symbols, and every bit of those symbols is predicted in three steps:

1. Each of four contexts estimates the log odds of the bit from its own counts.
2. A logistic mixer takes their weighted sum, with the weight set gated by the confidence of the longest context.
3. An adaptive probability map (APM) calibrates the result against the observed outcomes of similar predictions.

The counts and the initial mixer and APM state are fitted on all training texts. The mixer and APM keep learning
online while a text is scored and are reset for the next one. A score therefore depends only on the model and the
text, not on other rows in the same task.
"""

import gc
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from tenantferry.llm.arrays import from_blobs, lengths_to_offsets, to_blobs
from tenantferry.llm.bit_predictors import N_SLOTS, SymbolCode, Predictors
from tenantferry.llm.context_table import (
    RUN_SHIFT,
    SHARD_CELLS,
    LookupResult,
    Cells,
    CellExtractor,
    ContextTable,
    count_cells,
    pack_symbols,
    unpack_symbols,
    iter_shard_cells,
)
from tenantferry.llm.counters import sum_slot_counts
from tenantferry.llm.mixer import N_GATES, N_LEVEL_COMBINATIONS, Mixer, StreamScorer
from tenantferry.llm.spelling import (
    DICTIONARY_WORDS,
    CONTEXT_WINDOW,
    Dictionary,
    count_words,
)
from tenantferry.llm.tables import (
    broadcast,
    freeing_shuffles,
    settled,
    unpack_row,
    text_or_empty,
)
from tenantferry.llm.words import iter_row_chunks
from tenantferry.operators.joins import lookup_join
from tenantferry.sources.scratch import freeze

# Texts longer than one block are split into several, which are processed sequentially.
_BLOCK_BYTES = 1 << 21
_CELLS_LEARNT_AT_ONCE = 1 << 16


def _text_key() -> Column:
    return xxhash64(text_or_empty()).alias("key")


def _freeze_gc_once() -> None:
    """Exclude already loaded objects from garbage collection, once per Python worker.

    Spark runs a collection after every task. The model runs many short tasks, and each would otherwise pay to
    traverse all loaded modules.
    """
    if gc.get_freeze_count() < len(gc.get_objects()):
        gc.collect()
        gc.freeze()


def _build_symbol_blocks(docs_df: DataFrame, dictionary: Broadcast) -> DataFrame:
    """Encode the texts as materialized symbol blocks, each with the keys of the texts that end in it."""

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _freeze_gc_once()
        for run_id, chunk in enumerate(
            iter_row_chunks(batches, _BLOCK_BYTES),
            start=TaskContext.get().partitionId() << 22,
        ):
            keys = chunk["key"].to_numpy()
            for block_id, symbols in enumerate(
                dictionary.value.spell(chunk["text"], _BLOCK_BYTES), run_id << RUN_SHIFT
            ):
                block_keys, keys = np.split(
                    keys, [(symbols[CONTEXT_WINDOW:] == dictionary.value.end).sum()]
                )
                blobs = pack_symbols(symbols), to_blobs(
                    block_keys, np.array([len(block_keys)])
                )
                yield pa.record_batch(
                    [[block_id], [len(symbols)], *blobs],
                    ["block", "n_symbols", "symbols", "keys"],
                )

    texts_df = docs_df.select(_text_key(), text_or_empty().alias("text"))
    return freeze(
        texts_df.mapInArrow(
            encode_partition, "block long, n_symbols long, symbols binary, keys binary"
        )
    )


def _make_cell_extractor(dictionary: Broadcast) -> CellExtractor:
    return lambda block: Cells(
        dictionary.value.contexts(block),
        block[CONTEXT_WINDOW:],
        np.ones(len(block) - CONTEXT_WINDOW, np.int64),
    )


def _count_short_contexts(
    blocks_df: DataFrame, dictionary: Broadcast
) -> tuple[SymbolCode, np.ndarray, np.ndarray]:
    """Return the prefix code, and the symbol and slot counts for the fixed-size predictors."""

    def iter_symbols(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, None]]:
        return ((block[CONTEXT_WINDOW:], None) for block in unpack_symbols(batches))

    def iter_slots(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, None]]:
        for block in unpack_symbols(batches):
            yield from (
                (slots, None)
                for slots in code.value.slots(
                    dictionary.value.endings(block), block[CONTEXT_WINDOW:]
                )
            )

    symbol_counts = sum_slot_counts(
        blocks_df, len(dictionary.value.n_bytes), iter_symbols
    )
    code = broadcast(blocks_df.sparkSession, SymbolCode(symbol_counts))
    return code.value, symbol_counts, sum_slot_counts(blocks_df, N_SLOTS, iter_slots)


def _fit_initial_mixer(
    table: ContextTable, leave_one_out_predictors: Predictors
) -> Mixer:
    """Fit the mixer and APM on leave-one-out predictions for every bit of the training texts."""
    predictors = broadcast(table.pieces.sparkSession, leave_one_out_predictors)

    def iter_mixer_inputs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        code = predictors.value.code
        for cells in iter_shard_cells(batches):
            predictions = code.verdicts(
                *cells, np.arange(len(cells.counts)), left_out=1
            )
            for start in range(0, len(cells.counts), _CELLS_LEARNT_AT_ONCE):
                contexts, symbols, counts = (
                    values[start : start + _CELLS_LEARNT_AT_ONCE] for values in cells
                )
                counts = counts.repeat(code.lengths[symbols])
                chunk_predictions, predictions = np.split(predictions, [len(counts)])
                yield predictors.value.situations(
                    contexts, symbols, chunk_predictions
                ), counts

    with freeing_shuffles(table.pieces.sparkSession):
        input_counts = sum_slot_counts(
            table.by_context(), N_GATES * N_LEVEL_COMBINATIONS, iter_mixer_inputs
        )
    predictors.destroy()
    return Mixer.fitted(input_counts)


@dataclass(frozen=True)
class ContextMixingModel:
    """A trained model: the symbol dictionary, context counts, and the initial mixer and APM state for each text."""

    dictionary: Broadcast
    predictors: Broadcast
    table: ContextTable
    start: Mixer

    @classmethod
    def train(
        cls,
        docs_df: DataFrame,
        word_counts_df: DataFrame | None = None,
        dictionary_words: int = DICTIONARY_WORDS,
        shard_cells: int = SHARD_CELLS,
    ) -> "ContextMixingModel":
        """Train on the full ``text`` of every row in ``docs_df``, including duplicates. Null is treated as empty.

        ``word_counts_df`` is the optional precomputed result of :func:`count_words` for ``docs_df``. The
        ``dictionary_words`` most frequent words each get a symbol, and all others are counted byte by byte. Counts are
        exact and are stored in the shared checkpoint directory. ``shard_cells`` sets how many of them a task processes
        and does not affect scores. With no training text, the model assigns probability 0.5 to every bit.
        """
        spark = docs_df.sparkSession
        short_context_stats = []
        dictionary = broadcast(
            spark,
            Dictionary(
                count_words(docs_df) if word_counts_df is None else word_counts_df,
                dictionary_words,
            ),
        )

        def count_contexts() -> DataFrame:
            blocks_df = _build_symbol_blocks(docs_df, dictionary)
            short_context_stats.extend(
                _count_short_contexts(
                    blocks_df.select("n_symbols", "symbols"), dictionary
                )
            )
            return count_cells(blocks_df, _make_cell_extractor(dictionary), shard_cells)

        table = ContextTable(settled(spark, count_contexts), shard_cells)
        initial_mixer = _fit_initial_mixer(
            table, Predictors(*short_context_stats, left_out=1)
        )
        return cls(
            dictionary,
            broadcast(spark, Predictors(*short_context_stats)),
            table,
            initial_mixer,
        )

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add ``score``, the log10 probability of the full ``text``, along with ``n_bytes`` and ``bits_per_byte``.

        ``n_bytes`` counts the bytes of each word, one separator after each word and one end marker, so it is 1 for a
        null or empty text. Long texts are scored block by block, carrying over the mixer and APM state. Duplicate rows
        are preserved and get the same score. Other columns pass through, and any that share a name with an output
        column are overwritten. Empty input returns an empty DataFrame.
        """
        spark = docs_df.sparkSession
        dictionary = self.dictionary
        predictors = self.predictors
        initial_mixer = self.start
        code = broadcast(spark, predictors.value.code)

        def predict_bits(
            cells: Cells, indices: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            return code.value.verdicts(*cells, indices), code.value.lengths.take(
                cells.symbols.take(indices)
            )

        def score_blocks(
            lookup_results: Iterable[LookupResult],
        ) -> Iterator[pa.RecordBatch]:
            scorer = StreamScorer(initial_mixer)
            pending_bytes = 0
            for block, (contexts, symbols, _), predictions in lookup_results:
                text_ends = np.flatnonzero(symbols == dictionary.value.end) + 1
                mixer_inputs = predictors.value.situations(
                    contexts, symbols, predictions
                )
                bits = scorer.read(
                    mixer_inputs,
                    lengths_to_offsets(code.value.lengths.take(symbols))[text_ends],
                )
                offsets = lengths_to_offsets(dictionary.value.n_bytes.take(symbols))
                *n_bytes, pending_bytes = np.diff(
                    offsets[text_ends], prepend=-pending_bytes, append=offsets[-1]
                )
                keys = from_blobs(block["keys"], np.int64)[0].astype(np.int64)
                yield pa.record_batch(
                    {"key": keys, "bits": bits, "n_bytes": np.array(n_bytes, np.int64)}
                )

        def compute_bit_costs() -> DataFrame:
            blocks_df = _build_symbol_blocks(docs_df, dictionary)
            schema = "key long, bits double, n_bytes long"
            costs_df = self.table.map_blocks(
                blocks_df,
                _make_cell_extractor(dictionary),
                predict_bits,
                score_blocks,
                schema,
            )
            return costs_df.groupBy("key").agg(
                F.min("bits").alias("bits"), F.min("n_bytes").alias("n_bytes")
            )

        bits, n_bytes = col("bits"), col("n_bytes")
        scored_df = lookup_join(
            docs_df.select(_text_key(), struct("*").alias("row")),
            settled(spark, compute_bit_costs),
            key="key",
        )
        return unpack_row(
            scored_df,
            {
                "score": -log10(2) * bits,
                "n_bytes": n_bytes,
                "bits_per_byte": bits / n_bytes,
            },
        )
