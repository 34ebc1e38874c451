"""A table of hashed counters, summed over a whole corpus. Its size is fixed, so it can be collected and broadcast."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tenantferry.llm.words import iter_text_chunks
from tenantferry.operators.sizes import UNKNOWN_SIZE, input_bytes

_SLICE = 1 << 15
_SLICES = "slice int, width int, counts binary"
# Larger inputs are aggregated in two stages: a partial sum per slice for this much input, then a final sum.
_BYTES_PER_SUM = 128 << 30


def _pack_slices(slices: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    """Downcast each slice to the smallest integer type that fits and compress it. All-zero slices are skipped."""
    downcast = (
        (slice_id, counts.astype(np.min_scalar_type(counts.max())))
        for slice_id, counts in slices
        if counts.any()
    )
    rows = [
        {
            "slice": slice_id,
            "width": counts.itemsize,
            "counts": pa.compress(counts, "zstd", asbytes=True),
        }
        for slice_id, counts in downcast
    ]
    return pa.RecordBatch.from_pylist(
        rows, pa.schema({"slice": "int32", "width": "int32", "counts": "binary"})
    )


def _unpack_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for slice_id, width, counts in zip(
            batch["slice"].to_pylist(), batch["width"].to_pylist(), batch["counts"]
        ):
            yield slice_id, np.frombuffer(
                pa.decompress(counts.as_buffer(), _SLICE * width, "zstd"), f"<u{width}"
            )


def _sum_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(lambda: np.zeros(_SLICE, np.uint64))
    for slice_id, counts in _unpack_slices(batches):
        sums[slice_id] += counts
    yield _pack_slices(sums.items())


def count_slots(
    texts: DataFrame,
    size: int,
    extract_slots: Callable[[pa.Array], Iterable[np.ndarray]],
) -> np.ndarray:
    """Apply ``extract_slots`` to the ``text`` column and count the occurrences of each of ``size`` slots."""

    def iter_slots(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, None]]:
        chunks = iter_text_chunks(batch["text"] for batch in batches)
        return ((slots, None) for chunk in chunks for slots in extract_slots(chunk))

    return sum_slot_counts(texts.select("text"), size, iter_slots)


def sum_slot_counts(
    rows: DataFrame,
    size: int,
    extract_counts: Callable[[Iterable[pa.RecordBatch]], Iterable],
) -> np.ndarray:
    """Sum counts into ``size`` slots. ``extract_counts`` yields (slots, increments) for a partition; None means 1.

    Each task counts into a local table, and the tables are summed slice by slice in parallel. The sums are exact, so
    the result does not depend on the partitioning; it is then rounded to single precision.
    """
    n_slices = -(-size // _SLICE)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(n_slices * _SLICE, np.uint32)
        total_count = 0
        for slots, increments in extract_counts(batches):
            total_count += len(slots) if increments is None else int(increments.sum())
            if total_count >= 1 << 32:
                table = table.astype(np.uint64, copy=False)
            np.add.at(
                table, slots, table.dtype.type(1 if increments is None else increments)
            )
        yield _pack_slices(enumerate(table.reshape(-1, _SLICE)))

    slices = rows.mapInArrow(count_partition, _SLICES)
    if _BYTES_PER_SUM < (n_bytes := input_bytes(rows)) < UNKNOWN_SIZE:
        slices = slices.withColumn(
            "salt", spark_partition_id() % (n_bytes // _BYTES_PER_SUM + 1)
        )
        slices = slices.repartition("slice", "salt").mapInArrow(_sum_slices, _SLICES)
    table = np.zeros((n_slices, _SLICE), np.float32)
    for slice_id, counts in _unpack_slices(
        slices.repartition("slice")
        .mapInArrow(_sum_slices, _SLICES)
        .toArrow()
        .to_batches()
    ):
        table[slice_id] = counts
    return table.ravel()[:size]
