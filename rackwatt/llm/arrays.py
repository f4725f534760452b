"""NumPy and Arrow helpers for vectorized batch processing within a Spark task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 1 << 20


def slice_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Split ``values`` into row ranges of about 1 MiB each. Larger individual values are never split."""
    slice_ids = np.cumsum(pc.binary_length(values).to_numpy() + 16) // _SLICE_BYTES
    return pairwise([*np.flatnonzero(run_start_mask(slice_ids)).tolist(), len(values)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``column``, so that memory usage is independent of Spark's batch size."""
    for batch in batches:
        for start, end in slice_bounds(batch[column]):
            yield batch[start:end]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_consecutive_runs(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last value of each run of consecutive integers in ascending ``positions``."""
    is_start = run_start_mask(positions - np.arange(len(positions)))
    return positions[is_start], positions[np.roll(is_start, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``values`` between adjacent ``offsets``."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column without nulls. Inverse of ``pack_binary``."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from the ``values`` between adjacent ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack the first eight bytes of each UTF-8 span into a uint64, padding with 0xFF, which never occurs in UTF-8."""
    padded = np.concatenate((data, np.zeros(16, np.uint8)))
    sliding_windows = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
    padding_masks = np.array(
        [(1 << 64) - (1 << 8 * num_bytes) for num_bytes in range(9)], np.uint64
    )
    return sliding_windows[starts] | padding_masks.take(lengths, mode="clip")
