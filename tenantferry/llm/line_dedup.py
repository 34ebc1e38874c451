"""Corpus-wide line deduplication: remove every line whose word set nearly equals that of an earlier line.

This is an exact set-similarity join (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
With the words of each line sorted by ascending frequency, two matching lines share a word in their short prefixes. So
only lines in the same prefix word's posting list are compared, and these pairs are pruned by set size (the length
filter), remaining words (the positional filter) and bitmap Hamming distance (Sandes et al., "Bitmap filter", 2017).
The remaining candidates are verified against the actual words.

One earlier match is enough to remove a line, so a cluster of near duplicates is never expanded into all its pairs.
Each round takes a few candidates per line, and only unresolved lines with more candidates go on to a round with a
larger quota.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    concat,
    conv,
    count_if,
    explode,
    expr,
    ifnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from xxhash import xxh3_128_digest

from tenantferry.llm.arrays import (
    firsts,
    from_blobs,
    lengths_to_offsets,
    stable_argsort,
    lengths_to_run_ids,
    concat_ranges,
    slices_by_weight,
    to_blobs,
)
from tenantferry.llm.counters import count_slots
from tenantferry.llm.jaccard import Threshold
from tenantferry.llm.screens import (
    build_bloom_filter,
    might_contain,
    apply_bloom_filter,
)
from tenantferry.llm.tables import (
    document_key,
    settled,
    unpack_row,
    text_or_empty,
    join_document_results,
)
from tenantferry.llm.words import is_blank, iter_row_chunks, hash_words
from tenantferry.operators.joins import adaptive_join, lookup_join
from tenantferry.operators.rows import union_all
from tenantferry.operators.sizes import get_shuffle_partitions
from tenantferry.sources.scratch import freeze

_FIRST_QUOTA, _QUOTA_GROWTH = 4, 512
# Extend the prefix by one word per this many words of required overlap; a match must then share one more (Wang et al.,
# "Can we beat the prefix filtering?", 2012). This prunes candidates for long lines, where the bitmap filter is weak.
_WORDS_PER_PREFIX_EXTENSION = 64
_PAIR_BATCH_SIZE = 1 << 16
# The filters encode a word as its frequency bucket followed by part of its hash. That leaves 18 bits for the line
# index, so a single sort orders the words of all lines in a chunk of this many bytes.
_HASH_BITS = 40
_WORD_BITS = 46
_SORTED_BYTES = 2 << 18
# Spreads the 31-bit posting list id over the bits that the Bloom filter uses.
_HASH_MULTIPLIER = 0x9E3779B1
# Approximate shard size, as a multiple of the maximum length of an unsplit posting list.
_LISTS_PER_SHARD = 3
_SIGNATURE_SCHEMA = "line int, digest long, check long, size int, low_bits long, high_bits long, prefix binary, n_rare int"
# A posting is serialized as five big-endian longs: list and size, id, position and these flags, and two for the bitmap.
_POSTING_LONGS = 5
_FLAGS = ("asks", "answers", "is_cut")


def _frequency_bucket(counts: np.ndarray | int) -> np.ndarray:
    return np.minimum(np.ceil(2 * np.log2(counts + 1)), 63).astype(np.uint8)


def _hash_lines(lines: pa.Array) -> np.ndarray:
    """Return a 128-bit hash of each line. Only byte-identical lines are deduplicated without comparing their words."""
    digests = b"".join(
        map(xxh3_128_digest, lines.cast(pa.binary()).to_numpy(zero_copy_only=False))
    )
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T


def _compute_line_signatures(
    lines: pa.RecordBatch,
    freq_buckets: np.ndarray,
    threshold: Threshold,
    list_rows: int,
) -> pa.RecordBatch:
    """Compute each non-blank line's digest and its word set's size, bitmap, prefix and number of rare prefix words."""
    hashes, n_words = hash_words(lines["text"])
    non_blank = np.flatnonzero(n_words)
    line_keys = np.arange(len(non_blank), dtype=np.uint64) << _WORD_BITS
    entries = (
        freq_buckets.take(hashes.view(np.int64) & (len(freq_buckets) - 1)).astype(
            np.uint64
        )
        << _HASH_BITS
    )
    entries |= hashes >> (64 - _HASH_BITS)
    entries |= np.repeat(line_keys, n_words[non_blank])
    entries.sort()
    entries = entries.take(np.flatnonzero(firsts(entries)))
    starts = np.searchsorted(entries, line_keys)
    words = entries & ((1 << _WORD_BITS) - 1)
    sizes = np.diff(starts, append=len(entries))

    bits = np.uint64(1) << (words & 63)
    is_high = words >> 6 & 1
    high_bits = np.bitwise_xor.reduceat(bits * is_high, starts)
    all_bits = np.bitwise_xor.reduceat(bits, starts)
    prefix_lengths = np.minimum(
        sizes,
        sizes
        - threshold.least_overlap(sizes)
        + 1
        + _prefix_extension(sizes, threshold),
    )
    prefixes = words.take(concat_ranges(starts, prefix_lengths))
    is_rare = prefixes >> _HASH_BITS < _frequency_bucket(list_rows)
    fields = {
        "document": lines["document"].take(non_blank),
        "line": lines["line"].take(non_blank),
        **dict(
            zip(("digest", "check"), _hash_lines(lines["text"]).take(non_blank, axis=1))
        ),
        "size": sizes.astype(np.int32),
        "low_bits": (all_bits ^ high_bits).view(np.int64),
        "high_bits": high_bits.view(np.int64),
        "prefix": to_blobs(
            (prefixes >> 7 & 0x7FFFFFFF).astype(np.int32), prefix_lengths
        ),
        "n_rare": np.add.reduceat(
            is_rare, lengths_to_offsets(prefix_lengths)[:-1], dtype=np.int32
        ),
    }
    return pa.record_batch(fields)


def _split_lines(docs: pa.RecordBatch) -> pa.RecordBatch:
    lines = pc.split_pattern(docs["text"], "\n")
    n_lines = lines.value_lengths().to_numpy()
    columns = [
        docs["document"].take(lengths_to_run_ids(n_lines)),
        concat_ranges(0, n_lines).astype(np.int32),
        lines.flatten(),
    ]
    return pa.record_batch(columns, ["document", "line", "text"])


def _prefix_extension(sizes: np.ndarray, threshold: Threshold) -> np.ndarray:
    return threshold.least_overlap(sizes) // _WORDS_PER_PREFIX_EXTENSION


def _build_word_sets(
    docs: DataFrame, threshold: Threshold, counter_bits: int, list_rows: int
) -> DataFrame:
    """Return each distinct line's signature and its first ``document`` and ``line``. Ids increase in corpus order."""
    mask = (1 << counter_bits) - 1
    counts = count_slots(
        docs, mask + 1, lambda texts: [(hash_words(texts)[0] & mask).view(np.int64)]
    )
    freq_buckets = docs.sparkSession.sparkContext.broadcast(_frequency_bucket(counts))

    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for lines in iter_row_chunks(
            map(_split_lines, iter_row_chunks(batches)), _SORTED_BYTES
        ):
            yield _compute_line_signatures(
                lines, freq_buckets.value, threshold, list_rows
            )

    texts = docs.select(document_key(), text_or_empty().alias("text"))
    signatures = texts.mapInArrow(
        compute_signatures,
        f"document {texts.schema['document'].dataType.simpleString()}, {_SIGNATURE_SCHEMA}",
    )
    key_cols = texts.schema["document"].dataType.names
    value_cols = signatures.drop("document", "digest", "check").columns
    earliest = F.min(struct("document.*", *value_cols)).alias("earliest")
    sets = signatures.groupBy("digest", "check").agg(earliest).select("earliest.*")
    sorted_sets = sets.orderBy(asc_nulls_last("doc_id"), "text_hash", "line")
    return sorted_sets.select(
        struct(*key_cols).alias("document"),
        *value_cols,
        monotonically_increasing_id().alias("id"),
    )


def _build_postings(sets: DataFrame, asks: bool, answers: bool) -> DataFrame:
    """Return one posting per prefix word. ``asks`` marks the probe side of the join and ``answers`` the index side."""
    exploded = sets.selectExpr(
        "*",
        "posexplode(regexp_extract_all(hex(prefix), '.{8}', 0)) AS (position, digits)",
    )
    exploded = exploded.withColumn("word", conv("digits", 16, 10).cast("int"))
    flag_cols = (
        lit(asks).alias("asks"),
        lit(answers).alias("answers"),
        expr("position >= n_rare AS is_common"),
    )
    return exploded.select(
        "word", "size", "id", "position", "low_bits", "high_bits", *flag_cols
    )


def _split_long_lists(postings: DataFrame, quota: int, list_rows: int) -> DataFrame:
    """Add the ``list`` join key: the posting's word, salted for long lists so that each part fits in a task.

    Both sides of a long list are hashed into buckets, and each probe bucket is paired with up to ``quota`` index
    buckets. ``is_cut`` marks the probes for which some index buckets were skipped.
    """
    bucket_counts = [
        ceil(count_if(side) / list_rows).cast("int").alias(f"n_{side}")
        for side in ("asks", "answers")
    ]
    long_lists = freeze(
        postings.filter("is_common")
        .groupBy("word")
        .agg(*bucket_counts)
        .filter("n_answers > 1")
    )
    unsalted_cols = {"list": col("word"), "is_cut": lit(False)}
    if long_lists.isEmpty():
        return postings.withColumns(unsalted_cols)
    common = adaptive_join(
        postings.filter("is_common"), long_lists, "left", word="word"
    )
    unsalted = postings.filter("NOT is_common").union(
        common.filter("n_asks IS NULL").select(postings.columns)
    )

    def salt_side(side: str, other_side: str, n_replicas_sql: str) -> DataFrame:
        salt_expr = f"pmod(hash(id), n_{side}) AS {side}_piece"
        other_salt_col = f"{other_side}_piece"
        df = common.filter(f"{side} AND n_asks > 0").withColumn(other_side, lit(False))
        df = df.selectExpr("*", salt_expr).selectExpr(
            "*", f"explode(sequence(0, {n_replicas_sql} - 1)) AS {other_salt_col}"
        )
        salted_cols = {
            "list": F.hash("word", "asks_piece", "answers_piece"),
            "is_cut": col("n_answers") > quota,
        }
        return (
            df.filter(col("answers_piece") < quota)
            .withColumns(salted_cols)
            .select(*postings.columns, *salted_cols)
        )

    probe_postings = salt_side("asks", "answers", f"int(least(n_answers, {quota}))")
    index_postings = salt_side("answers", "asks", "n_asks")
    return (
        unsalted.withColumns(unsalted_cols).union(probe_postings).union(index_postings)
    )


def _pack_single_postings(postings: DataFrame, n_shards: int) -> DataFrame:
    """Serialize each posting into its own blob, keyed by the ``shard`` of its list."""
    flags = " + ".join(f"{1 << bit} * int({flag})" for bit, flag in enumerate(_FLAGS))
    key = "shiftleft(bigint(list), 32) + size"
    position_flags = f"shiftleft(bigint(position), {len(_FLAGS)}) + {flags}"
    blob_expr = f"unhex(printf(repeat('%016x', {_POSTING_LONGS}), {key}, id, {position_flags}, low_bits, high_bits)) AS postings"
    return postings.selectExpr(f"int(pmod(list, {n_shards})) AS shard", blob_expr)


def _pack_rare_postings(
    sets: DataFrame, n_shards: int, probe_postings: DataFrame | None
) -> DataFrame:
    """Serialize the postings of rare words, which are the vast majority, into one blob per shard and batch.

    If ``probe_postings`` is given, they are index-side only and are Bloom-filtered on its words. Otherwise they are on
    both the probe and index sides.
    """
    flags, bloom_filter = 0b11, None
    if probe_postings is not None:
        words = probe_postings.select((col("word") * _HASH_MULTIPLIER).alias("word"))
        flags, bloom_filter = 0b10, sets.sparkSession.sparkContext.broadcast(
            build_bloom_filter(words, "word")
        )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, n_rare, low, high = (
                column.to_numpy() for column in batch.columns[:-1]
            )
            prefixes, prefix_lengths = from_blobs(batch["prefix"], np.int32)
            row_idx = lengths_to_run_ids(n_rare)
            positions = concat_ranges(0, n_rare)
            list_ids = prefixes.astype(np.int64)[
                lengths_to_offsets(prefix_lengths)[row_idx] + positions
            ]
            selected = (
                np.flatnonzero(
                    might_contain(bloom_filter.value, list_ids * _HASH_MULTIPLIER)
                )
                if bloom_filter
                else np.arange(len(list_ids))
            )
            by_shard = np.sort(list_ids[selected] % n_shards << 32 | selected)
            (shards, n_postings), selected = (
                np.unique(by_shard >> 32, return_counts=True),
                by_shard & 0xFFFFFFFF,
            )
            row_idx = row_idx[selected]
            position_flags = positions[selected] << len(_FLAGS) | flags
            postings = np.column_stack(
                [
                    (list_ids[selected] << 32) + sizes[row_idx],
                    ids[row_idx],
                    position_flags,
                    low[row_idx],
                    high[row_idx],
                ]
            )
            blobs = to_blobs(postings.ravel(), _POSTING_LONGS * n_postings)
            yield pa.record_batch({"shard": shards.astype(np.int32), "postings": blobs})

    signatures = sets.select("id", "size", "n_rare", "low_bits", "high_bits", "prefix")
    return signatures.mapInArrow(pack, "shard int, postings binary")


def _sort_postings(packed_postings: pa.Table) -> np.ndarray:
    """Unpack postings into columns sorted by list, size and id, so a line's lists yield candidates in the same order."""
    postings = (
        from_blobs(packed_postings["postings"], np.int64)[0]
        .astype(np.int64)
        .reshape(-1, _POSTING_LONGS)
    )
    # Ids are already sorted within each blob, so a stable sort only has to merge those runs.
    by_id = np.argsort(postings[:, 1], kind="stable")
    list_ids = postings[:, 0] >> 32
    sizes = postings[:, 0] & 0xFFFFFFFF
    order = by_id[
        stable_argsort(((list_ids - list_ids.min()) * (sizes.max() + 1) + sizes)[by_id])
    ]
    return postings.take(order, axis=0).T.copy()


def _scan_postings(
    packed_postings: pa.Table, threshold: Threshold, quota: int
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``quota`` earlier postings per probe that pass all filters, plus a null partner if more may exist."""
    keys, ids, position_flags, low, high = _sort_postings(packed_postings)
    sizes = keys & 0xFFFFFFFF
    positions = position_flags >> len(_FLAGS)
    low = low.view(np.uint64)
    high = high.view(np.uint64)
    is_probe, is_indexed, is_truncated = (
        position_flags >> bit & 1 > 0 for bit in range(len(_FLAGS))
    )
    probe_rows = np.flatnonzero(is_probe)
    index_rows = np.flatnonzero(is_indexed)
    extensions = _prefix_extension(sizes, threshold)
    # If this word is among the first k shared words, the overlap is at most k plus the number of words after it.
    overlap_bounds = np.minimum(sizes, sizes - positions + extensions)
    min_sizes = threshold.least_overlap(sizes[probe_rows])
    max_sizes = threshold.largest_match(
        sizes[probe_rows], overlap_bounds[probe_rows]
    ).clip(0, 2**31)
    list_keys = keys[probe_rows] - sizes[probe_rows]
    cursors, ends = np.searchsorted(
        keys[index_rows], [list_keys + min_sizes, list_keys + max_sizes + 1]
    )
    max_hamming = np.minimum(
        sizes[probe_rows] * threshold.whole // threshold.part - sizes[probe_rows], 64
    ).astype(np.uint8)
    probe_low = low[probe_rows]
    index_low = low[index_rows]

    n_found = np.zeros(len(probe_rows), np.int64)
    stride = 8
    while len(active := np.flatnonzero((cursors < ends) & (n_found <= quota))):
        n_next = np.minimum(ends[active] - cursors[active], stride)
        for chunk in slices_by_weight(n_next, _PAIR_BATCH_SIZE):
            probes = np.repeat(active[chunk], n_next[chunk])
            candidates = concat_ranges(cursors[active[chunk]], n_next[chunk])
            # The low half of the bitmap alone prunes nearly every pair.
            passes_low = (
                np.bitwise_count(probe_low[probes] ^ index_low[candidates])
                <= max_hamming[probes]
            )
            probes = probes[passes_low]
            left = probe_rows[probes]
            right = index_rows[candidates[passes_low]]
            hamming = np.bitwise_count(low[left] ^ low[right]) + np.bitwise_count(
                high[left] ^ high[right]
            )
            max_overlap = np.minimum(
                (sizes[left] + sizes[right] - hamming) // 2, overlap_bounds[right]
            )
            passes_all = threshold.is_met(max_overlap, sizes[left], sizes[right]) & (
                ids[right] < ids[left]
            )
            probes = probes[passes_all]
            left = left[passes_all]
            right = right[passes_all]
            unique_probes, n_new = np.unique(probes, return_counts=True)
            within_quota = concat_ranges(n_found[unique_probes], n_new) < quota
            n_found[unique_probes] += n_new
            left = left[within_quota]
            right = right[within_quota]
            min_prefix_overlap = 1 + np.minimum(extensions[left], extensions[right])
            yield pa.record_batch(
                {"id": ids[left], "partner": ids[right], "needed": min_prefix_overlap}
            )
        cursors[active] += n_next
        stride = min(2 * stride, _PAIR_BATCH_SIZE)
    truncated_ids = np.unique(
        ids[probe_rows[(n_found > quota) | is_truncated[probe_rows]]]
    )
    yield pa.record_batch(
        {
            "id": truncated_ids,
            "partner": pa.nulls(len(truncated_ids), "int64"),
            "needed": truncated_ids * 0,
        }
    )


def _find_candidate_pairs(
    sets: DataFrame,
    unsettled: DataFrame | None,
    threshold: Threshold,
    quota: int,
    list_rows: int,
) -> DataFrame:
    """Return candidate pairs of ``id`` and earlier ``partner`` for the ids in ``unsettled``, or all sets if it is None.

    A null partner means that more candidates may exist.
    """
    n_postings = sets.agg(F.sum(col("size") * threshold.distance + 1)).first()[0] or 0
    n_shards = max(
        get_shuffle_partitions(sets.sparkSession),
        int(n_postings / (_LISTS_PER_SHARD * list_rows)),
    )
    probe_postings = None
    postings = _build_postings(
        sets.filter("4 * n_rare < length(prefix)"), unsettled is None, answers=True
    ).filter("is_common")
    if unsettled is not None:
        probe_postings = freeze(
            _build_postings(
                sets.join(unsettled, "id", "left_semi"), asks=True, answers=False
            )
        )
        postings = probe_postings.union(postings)
    packed_postings = _pack_single_postings(
        _split_long_lists(freeze(postings), quota, list_rows), n_shards
    )
    packed_postings = packed_postings.union(
        _pack_rare_postings(sets, n_shards, probe_postings)
    )
    if unsettled is None:
        # First-round shards are full, so they must not be coalesced. Later ones are nearly empty and safe to coalesce.
        packed_postings = packed_postings.repartition(n_shards, "shard")
    pairs = packed_postings.groupBy("shard").applyInArrow(
        lambda shard: pa.Table.from_batches(_scan_postings(shard, threshold, quota)),
        "id long, partner long, needed long",
    )
    return (
        pairs.groupBy("id", "partner", "needed")
        .count()
        .filter("count >= needed")
        .select("id", "partner")
    )


def _verified(
    candidates: DataFrame, sets: DataFrame, docs: DataFrame, threshold: Threshold
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity and return each matched set's ``id``, ``document`` and ``line``."""
    pairs = candidates.dropna()
    candidate_ids = freeze(
        pairs.select(explode(array("id", "partner")).alias("id")).distinct()
    )
    locations = apply_bloom_filter(sets, candidate_ids, "id").join(candidate_ids, "id")
    locations = freeze(
        locations.select(
            "id", "document.doc_id", struct("document", "line").alias("place")
        )
    )
    # Apply the Bloom filter on doc_id alone, so that only the texts that pass it are hashed and split.
    docs = apply_bloom_filter(
        docs.select(col("doc_id").cast("long"), "text"), locations, "doc_id"
    ).select(document_key(), "text")
    lines = docs.select(
        "document", posexplode(split("text", "\n")).alias("line", "text")
    )
    lines = apply_bloom_filter(
        lines.select(struct("document", "line").alias("place"), "text"),
        locations,
        "place",
    )
    texts = freeze(
        lines.distinct()
        .join(locations, "place")
        .select("id", col("text").cast("binary"))
    )
    pairs = adaptive_join(
        lookup_join(pairs, texts.toDF("partner", "other_text"), partner="partner"),
        texts,
        id="id",
    )

    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matched_ids = set()
            for line_id, *text_pair in zip(*batch.to_pydict().values()):
                if line_id not in matched_ids:
                    # Lowercasing and splitting bytes follows ASCII rules, which matches the word tokenizer.
                    words, other_words = (
                        set(text.lower().split()) for text in text_pair
                    )
                    if threshold.is_met(
                        len(words & other_words), len(words), len(other_words)
                    ):
                        matched_ids.add(line_id)
            yield pa.record_batch({"id": pa.array(matched_ids, pa.int64())})

    matched = (
        pairs.select("id", "text", "other_text")
        .mapInArrow(verify_pairs, "id long")
        .distinct()
    )
    return locations.join(matched, "id").select("id", "place.*")


def _find_first_occurrences(
    docs: DataFrame, threshold: Threshold, counter_bits: int, list_rows: int
) -> DataFrame:
    """Return ``firsts``, the indices of the lines with no earlier match, for each ``document`` that has any."""
    spark = docs.sparkSession
    sets = freeze(_build_word_sets(docs, threshold, counter_bits, list_rows))
    matched, unsettled, quota = [], None, _FIRST_QUOTA
    while unsettled is None or not unsettled.isEmpty():
        candidates = settled(
            spark,
            partial(
                _find_candidate_pairs, sets, unsettled, threshold, quota, list_rows
            ),
        )
        unsettled = candidates.filter("partner IS NULL").select("id")
        if not candidates.dropna().isEmpty():
            matched.append(
                settled(spark, partial(_verified, candidates, sets, docs, threshold))
            )
            unsettled = freeze(unsettled.join(matched[-1], "id", "left_anti"))
        quota *= _QUOTA_GROWTH
    # A document's sets are adjacent, so partial aggregation combines them before the shuffle.
    lines = [sets.selectExpr("document", "line", "int(null) AS matched")]
    lines += [df.selectExpr("document", "line AS matched") for df in matched]
    unmatched_lines = array_except(collect_list("line"), collect_list("matched"))
    return union_all(*lines).groupBy("document").agg(unmatched_lines.alias("firsts"))


def dedup_lines(
    docs: DataFrame,
    similarity: float = 0.8,
    counter_bits: int = 22,
    list_rows: int = 100_000,
) -> DataFrame:
    """Remove lines that match an earlier line from each ``text``, and add ``n_lines`` and ``n_removed``.

    Lines are split on line feeds, and match if the Jaccard similarity of their word sets is at least ``similarity``.
    Lines are ordered by ``doc_id``, then by position in the document. A removed line still counts as an earlier match
    for later lines. Blank lines are neither counted nor removed.

    Null ids sort last, and different texts with the same id are ordered by hash. Duplicate rows are treated as one
    document and get the same result. A null text stays null. Other columns pass through unless their names collide
    with an output column. Texts and lines are never truncated, and empty input gives empty output.

    The last two parameters affect only performance. Word frequencies are counted over all lines in
    ``2 ** counter_bits`` hashed counters, and posting lists longer than ``list_rows`` are split across tasks.
    """
    threshold = Threshold.of(similarity)
    first_occurrences = settled(
        docs.sparkSession,
        partial(_find_first_occurrences, docs, threshold, counter_bits, list_rows),
    )
    joined = join_document_results(docs, first_occurrences).withColumns(
        {"lines": split("row.text", "\n"), "firsts": ifnull("firsts", array())}
    )
    blank_indices = array_compact(
        transform("lines", lambda line, i: when(is_blank(line), i))
    )
    joined = joined.withColumn("kept", sort_array(concat("firsts", blank_indices)))
    n_removed = ifnull(array_size("lines") - array_size("kept"), lit(0)).cast("long")
    text = array_join(transform("kept", lambda i: col("lines")[i]), "\n")
    return unpack_row(
        joined,
        {"text": text, "n_lines": n_removed + size("firsts"), "n_removed": n_removed},
    )
