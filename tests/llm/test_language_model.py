import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tenantferry.llm import bit_predictors, context_mixing, context_table, counters
from tenantferry.llm.bit_predictors import SymbolCode
from tenantferry.llm.context_mixing import ContextMixingModel
from tenantferry.llm.queries import language_model_scores
from tenantferry.llm.spelling import N_INNER, CONTEXT_WINDOW, count_words
from tenantferry.llm.unigram import unigram_scores
from tenantferry.sources.scratch import freeze
from tests.compare import get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.llm.plain_language_model import ReferenceModel

RNG = random.Random(1)
TEXTS = [
    *(generate_text(RNG, RNG.randint(20, 300)) for _ in range(400)),
    *EDGE_CASE_TEXTS,
    generate_text(RNG, 30_000),
]
ROWS = [*enumerate(TEXTS), (0, TEXTS[0]), (1, "the same id"), (None, "no id")]


def is_held_out(doc_id) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1


def reference_unigram_score(text, counts: Counter) -> tuple:
    tokens = [*words(text), None]
    total = counts.total()
    score = sum(
        math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
        for token in tokens
    )
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        total,
        pytest.approx(score, rel=1e-9),
    )


def test_scores_corpus_with_edge_case_rows(spark, tmp_path):
    add_conflicting_columns(documents(spark, ROWS)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = language_model_scores(spark, str(tmp_path))
    assert result.schema.simpleString().startswith(
        "struct<doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
        "base_score:double,score:double"
    )
    counts = Counter(
        token
        for doc_id, text in ROWS
        if not is_held_out(doc_id)
        for token in [*words(text), None]
    )
    expected = [
        (doc_id, is_held_out(doc_id), *reference_unigram_score(text, counts))
        for doc_id, text in ROWS
    ]
    rows = sorted(result.collect(), key=lambda row: str(row[:3]))
    assert [row[:6] for row in rows] == sorted(expected, key=lambda row: str(row[:3]))
    assert all(-math.inf < row.score < 0 for row in rows)
    # Words are sampled independently, so a unigram model is optimal.
    held_out = [row for row in rows if row.held_out and row.n_tokens > 20]
    assert sum(row.score for row in held_out) / sum(
        row.base_score for row in held_out
    ) == pytest.approx(1, abs=0.06)


def test_unigram_scores_are_independent_of_broadcast_size(spark):
    docs = documents(spark, ROWS[:60])
    counts = Counter(token for text in TEXTS[:30] for token in [*words(text), None])
    rows = (
        unigram_scores(docs, count_words(docs.filter("doc_id < 30")), head_entries=20)
        .orderBy("document")
        .collect()
    )
    assert [row[1:] for row in rows] == [
        reference_unigram_score(text, counts) for text in TEXTS[:60]
    ]


def test_score_depends_only_on_training_data_and_input_text(spark):
    def compute_scores(rows, partitions):
        model = ContextMixingModel.train(documents(spark, ROWS[:200], partitions))
        return {
            row.doc_id: row.bits_per_byte
            for row in model.score(documents(spark, rows, partitions)).collect()
        }

    scrambled = "".join(random.Random(2).sample(TEXTS[300], len(TEXTS[300])))
    rows = [
        *ROWS[300:330],
        (-1, scrambled),
        (-2, "  " + TEXTS[300].replace("k", "K").replace(" ", "\n\t")),
    ]
    single_partition = compute_scores(rows, 1)
    multi_partition = compute_scores(rows[::-1], 4)
    assert single_partition == pytest.approx(multi_partition, rel=1e-5)
    assert single_partition[-1] > 2 * single_partition[300]
    assert single_partition[-2] == pytest.approx(single_partition[300], rel=1e-5)


SHORT_TEXTS = [*TEXTS[:25], *TEXTS[:3], *EDGE_CASE_TEXTS[:-1], "xy" * 1500 + " z" * 40]


@pytest.fixture(scope="module")
def model(spark) -> ContextMixingModel:
    """Train a model with half of its words out of vocabulary and a context table split into many shards."""
    return ContextMixingModel.train(
        documents(spark, enumerate(SHORT_TEXTS)), dictionary_words=150, shard_cells=300
    )


@pytest.fixture(scope="module")
def plain(model) -> ReferenceModel:
    code = model.predictors.value.code
    return ReferenceModel(
        SHORT_TEXTS, model.dictionary.value, code.paths.tolist(), code.lengths.tolist()
    )


@pytest.mark.parametrize("block_bytes", [700, 1 << 21])
def test_scores_match_bitwise_reference_model(
    spark, monkeypatch, model, plain, block_bytes
):
    monkeypatch.setattr(context_mixing, "_BLOCK_BYTES", block_bytes)
    texts = [
        *SHORT_TEXTS[20:],
        *TEXTS[30:36],
        TEXTS[-1][:9000],
        "q" * 733,
        "never seen \x01 жук",
    ]
    rows = sorted(model.score(documents(spark, enumerate(texts))).collect())
    assert [row.n_bytes for row in rows] == [
        sum(len(word.encode()) + 1 for word in words(text)) + 1 for text in texts
    ]
    expected = [-math.log10(2) * plain.bits(text, *model.start) for text in texts]
    assert [row.score for row in rows] == pytest.approx(expected, rel=1e-4)


def test_initial_mixer_weights_are_optimal_for_training_data(model, plain):
    assert plain.slopes(SHORT_TEXTS, model.start.weights) == pytest.approx(
        10 * (model.start.weights - 0.3), abs=0.05
    )


def test_hot_context_is_spread_across_shards(spark, monkeypatch, model):
    monkeypatch.setattr(context_mixing, "_BLOCK_BYTES", 1000)
    texts = [f"ka {text[:500].replace(' ', ' ka ')}" for text in TEXTS[:80]]
    blocks = context_mixing._build_symbol_blocks(
        documents(spark, enumerate(texts)), model.dictionary
    )
    extract_cells = context_mixing._make_cell_extractor(model.dictionary)
    shards = context_table._Shards.sized(
        40_000, context_table._estimate_context_counts(blocks, extract_cells, 500), 1000
    )
    hot_contexts = extract_cells(
        next(model.dictionary.value.spell(pa.array(["ka"]), 100))
    ).contexts[1:]
    assert (
        len(
            {
                shards.asked_by(row.block, hot_contexts)[0]
                for row in blocks.select("block").collect()
            }
        )
        > 8
    )


def test_large_text_is_encoded_in_blocks_with_bounded_memory(model):
    text = pa.array([TEXTS[-1] * (20_000_000 // len(TEXTS[-1]))])
    tracemalloc.start()
    sizes = [
        len(block)
        for block in model.dictionary.value.spell(text, context_mixing._BLOCK_BYTES)
    ]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        len(sizes) >= 9
        and max(sizes) <= context_mixing._BLOCK_BYTES + 4 * CONTEXT_WINDOW
        and peak < 150e6
    )


@pytest.mark.parametrize(
    "counts", [np.zeros(600), np.arange(5000), 2.0 ** (np.arange(600) % 50)]
)
def test_each_tree_is_a_complete_prefix_code(counts):
    code = SymbolCode(counts)
    for paths, lengths in zip(
        np.split(code.paths, [N_INNER]), np.split(code.lengths, [N_INNER])
    ):
        assert [*paths, 2**32] == [0, *np.cumsum(1 << 32 - lengths.astype(np.int64))]


def generate_cells(n_contexts: int, n_symbols: int) -> context_table.Cells:
    """Generate distinct (context, symbol) cells with mostly small counts and some single-byte boundary values."""
    rng = np.random.default_rng(3)
    sizes = rng.choice([1, 2, 3, 40], n_contexts)
    symbols = np.concatenate(
        [
            np.sort(rng.choice(n_symbols - N_INNER, size, replace=False))
            for size in sizes
        ]
    )
    counts = rng.choice([*[1, 2] * 20, 0, 254, 255, 256, 2**40], len(symbols))
    contexts = rng.integers(0, 2**64, n_contexts, np.uint64).repeat(sizes)
    return context_table.Cells(contexts, N_INNER + symbols.astype(np.int32), counts)


@pytest.mark.parametrize("left_out", [0, 1])
def test_predictions_are_computed_per_branching_node_not_per_bit(monkeypatch, left_out):
    monkeypatch.setattr(bit_predictors, "_PIECE", 8)
    code = SymbolCode(2.0 ** (np.arange(900) % 30))
    cells = generate_cells(60, 900)
    paths = [
        f"{code.paths[symbol]:032b}"[: code.lengths[symbol]] for symbol in cells.symbols
    ]
    prefix_counts = Counter()
    for context, path, count in zip(cells.contexts, paths, cells.counts):
        prefix_counts.update(
            {(context, path[: depth + 1]): count for depth in range(len(path))}
        )
    query_indices = np.flatnonzero(np.arange(len(paths)) % 7)
    branches = [
        (cells.contexts[i], paths[i][:depth], bit)
        for i in query_indices
        for depth, bit in enumerate(paths[i])
    ]
    bit_counts = np.array(
        [prefix_counts[context, node + bit] for context, node, bit in branches]
    )
    totals = np.array(
        [
            prefix_counts[context, node + "0"] + prefix_counts[context, node + "1"]
            for context, node, _ in branches
        ]
    )
    expected = code.verdict(bit_counts - left_out, totals - bit_counts)
    predict = code.verdict
    sizes = []
    monkeypatch.setattr(
        code,
        "verdict",
        lambda *counts: sizes.append(counts[0].size) or predict(*counts),
    )
    assert code.verdicts(*cells, query_indices, left_out).tolist() == expected.tolist()
    assert sum(sizes) < 2 * len(paths)


def test_cell_serialization_round_trips_in_under_eight_bytes_per_cell():
    cells = generate_cells(500, 1 << 20)
    messages = context_table._pack_messages(cells, np.arange(len(cells.counts)) // 300)
    unpacked, _ = context_table._unpack_cells([messages[:3], messages[3:]])
    assert [values.tolist() for values in unpacked] == [
        values.tolist() for values in cells
    ]
    assert messages.nbytes < 8 * len(cells.counts)


def test_block_serialization_round_trips_in_under_three_bytes_per_symbol():
    symbols = np.append(
        np.random.default_rng(5).integers(0, 1 << 20, 200_000), 2**30 - 1
    ).astype(np.int32)
    block = pa.record_batch(
        {"n_symbols": [len(symbols)], "symbols": context_table.pack_symbols(symbols)}
    )
    (unpacked,) = context_table.unpack_symbols([block])
    assert unpacked.tolist() == symbols.tolist() and block.nbytes < 3 * len(symbols)


def test_contexts_differing_only_in_low_bits_are_counted_separately():
    rng = np.random.default_rng(4)
    contexts = 2**63 + rng.integers(0, 5, 3000, np.uint64)
    symbols = rng.integers(0, 20, 3000, np.int32)
    cells = context_table.Cells(contexts, symbols, np.ones(3000, np.int64))
    messages = context_table._build_block_messages(
        cells, context_table._Shards(7).of(contexts, 0)
    )
    (aggregated,) = context_table.iter_shard_cells([messages])
    assert sorted(zip(*aggregated)) == sorted(
        (*cell, count) for cell, count in Counter(zip(contexts, symbols)).items()
    )


def test_passes_are_balanced_keep_runs_intact_and_push_down_block_filters(
    spark, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    block_id_expr = f"shiftleft(id div 3, {context_table.RUN_SHIFT}) + id % 3 AS block"
    blocks = freeze(
        spark.range(600).selectExpr(
            block_id_expr, "if(id < 300, 30000L, 400000L) AS n_symbols"
        )
    )
    passes = context_table._split_into_passes(blocks, 4)
    assert all(
        "GreaterThanOrEqual(block," in get_executed_plan(pass_df) for pass_df in passes
    )
    pass_rows = [pass_df.collect() for pass_df in passes]
    assert sorted(row for rows in pass_rows for row in rows) == sorted(blocks.collect())
    assert (
        sum(
            len({row.block >> context_table.RUN_SHIFT for row in rows})
            for rows in pass_rows
        )
        == 200
    )
    assert [sum(row.n_symbols for row in rows) for rows in pass_rows] == pytest.approx(
        [300 * 430_000 / 4] * 4, rel=0.1
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_dirs):
    rows = (
        language_model_scores(spark, data_dirs["medium"]).filter("held_out").collect()
    )
    assert sum(row.score for row in rows) > sum(row.base_score for row in rows)


def test_counters_aggregate_across_tasks_and_levels(spark, monkeypatch):
    monkeypatch.setattr(counters, "_BYTES_PER_SUM", 400)
    texts = freeze(
        documents(spark, enumerate(["7"] * 70_000 + ["40000"] * 3), partitions=4)
    )
    counts = counters.count_slots(
        texts, 50_000, lambda chunk: [chunk.cast("int64").to_numpy()]
    )
    assert (counts[7], counts[40_000], counts.sum(), len(counts)) == (
        70_000,
        3,
        70_003,
        50_000,
    )


@pytest.mark.parametrize("rows", [[], [(3, "abc def")]])
def test_empty_training_set(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    # Six letters, two spaces and the end marker: eight bits each, every bit with probability 0.5.
    expected = [
        (3, True, 3, 0, 0, 0.0, pytest.approx(-72 * math.log10(2)), pytest.approx(8))
    ] * len(rows)
    assert [
        tuple(row) for row in language_model_scores(spark, str(tmp_path)).collect()
    ] == expected
