"""NumPy helpers for ragged arrays: many short sequences stored in one flat buffer.

Sequence `i` occupies the half-open range from `offsets[i]` to `offsets[i + 1]`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The mask at index n keeps the first n bytes of a little-endian 64-bit integer.
BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of runs of true values."""
    padded = np.concatenate([[False], mask, [False]])
    boundaries = np.flatnonzero(padded[1:] != padded[:-1])
    return boundaries[0::2].copy(), boundaries[1::2].copy()


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Stably argsort small non-negative integers, downcasting to allow a linear-time radix sort."""
    return np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )


def bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of sequences, each with at most `limit` elements or one sequence."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_byte_buffers(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary column that has no nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array in which each value holds the raw bytes of one sequence."""
    buffers = [offsets.astype(np.int64) * values.itemsize, np.ascontiguousarray(values)]
    array = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )
    return array.cast(pa.binary())


def struct_column(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def list_column(
    parents: np.ndarray, num_lists: int, elements: pa.Array
) -> pa.ListArray:
    """Build `num_lists` lists. `parents` gives each element's list index and must be ascending."""
    offsets = np.searchsorted(parents, np.arange(num_lists + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), elements)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash over the full length of each byte slice."""
    words = uint64_windows(data)
    hashes = mix64(words[starts] & BYTE_MASKS[np.minimum(lengths, 8)])
    long_slices = np.flatnonzero(lengths > 8)
    extra_words = (lengths[long_slices] - 1) // 8
    parents = np.repeat(long_slices, extra_words)
    offsets = 8 * concat_ranges(1, extra_words)
    tails = (
        words[starts[parents] + offsets]
        & BYTE_MASKS[np.minimum(lengths[parents] - offsets, 8)]
    )
    np.add.at(
        hashes,
        parents,
        mix64(mix64(tails) + offsets.astype(np.uint64) * HASH_MULTIPLIER),
    )
    return mix64(hashes + lengths.astype(np.uint64) * HASH_MULTIPLIER)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of `width` hashes into a single hash."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for shift in range(1, width):
        combined *= HASH_MULTIPLIER
        combined += hashes[shift : shift + num_windows]
    return mix64(combined)
