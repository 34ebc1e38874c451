"""NumPy helpers for ragged arrays inside a task, stored as variable-length runs concatenated into one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_sums(values: np.ndarray, lengths: np.ndarray, dtype: type) -> np.ndarray:
    """Return the sum of each run. Empty runs sum to 0."""
    sums = np.zeros(len(lengths), dtype)
    is_nonempty = lengths > 0
    sums[is_nonempty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][is_nonempty], dtype=dtype
    )
    return sums


def firsts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return is_first


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers. Wide keys sort fastest when packed with their indices."""
    index_bits = len(keys).bit_length()
    key_bits = int(keys.max(initial=0)).bit_length()
    if key_bits <= 16 or key_bits + index_bits > 63:
        return np.argsort(
            keys.astype(np.min_scalar_type((1 << key_bits) - 1)), kind="stable"
        )
    return np.sort(keys << index_bits | np.arange(len(keys))) & (1 << index_bits) - 1


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight is at most ``max_weight``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, side="right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def concat_row_prefixes(
    matrix: np.ndarray, lengths: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Concatenate ``matrix[i, :lengths[i]]`` for each ``i`` in ``row_indices``."""
    offsets = (np.arange(2 * len(matrix) + 1) >> 1) * (
        matrix.shape[1] * matrix.itemsize
    )
    offsets[1::2] += lengths * np.int64(matrix.itemsize)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.ravel())]
    prefixes = pa.Array.from_buffers(pa.large_binary(), 2 * len(matrix), buffers).take(
        2 * row_indices
    )
    return from_blobs(prefixes, np.uint8)[0].view(matrix.dtype)


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of an Arrow list array, which must not contain nulls."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def to_blobs(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Serialize each run as big-endian bytes, which Spark transfers much faster than an array column."""
    buffers = lengths_to_offsets(lengths * values.itemsize).astype(
        np.int32
    ), values.astype(values.dtype.newbyteorder(">"))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, *map(pa.py_buffer, buffers)]
    )


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of :func:`to_blobs` into flat values and run lengths."""
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    blobs = blobs.cast(pa.large_binary())
    _, offsets, data = blobs.buffers()
    storage_dtype = np.dtype(dtype).newbyteorder(">")
    offsets = (
        np.frombuffer(offsets, np.int64, len(blobs) + 1, 8 * blobs.offset)
        // storage_dtype.itemsize
    )
    return np.frombuffer(data, storage_dtype, offsets[-1])[offsets[0] :], np.diff(
        offsets
    )
