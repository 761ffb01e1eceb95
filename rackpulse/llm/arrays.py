"""NumPy and Arrow helpers for the kernels that run on executors.

Ragged arrays are stored as a flat `values` array plus `offsets`: list i is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# A kernel's temporary arrays are about 30x the size of its input text and should fit in the CPU cache.
MAX_SLICE_BYTES = 1 << 19

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -logits))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[starts[i], starts[i] + sizes[i])` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    """Convert the texts to UTF-8 bytes, treating nulls as empty."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    return encoded.combine_chunks() if isinstance(encoded, pa.ChunkedArray) else encoded


def flatten_text_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    encoded = as_bytes(texts)
    _, offsets_buffer, data_buffer = encoded.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(encoded) + 1, encoded.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy view of each list as one binary value."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def iter_bounded_slices(offsets: np.ndarray, max_items: int) -> Iterator[slice]:
    """Yield slices of consecutive lists with at most `max_items` elements in total. A longer list gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_items, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    return iter_bounded_slices(flatten_text_bytes(texts)[1], max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most `max_bytes` in its `text` column. A longer text gets its own batch."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], max_bytes):
            yield batch[row_slice]
