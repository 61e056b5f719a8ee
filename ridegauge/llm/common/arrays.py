"""NumPy and Arrow helpers for variable-length data."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _GAMMA
    values ^= values >> np.uint64(30)
    values *= _FIRST
    values ^= values >> np.uint64(27)
    values *= _SECOND
    values ^= values >> np.uint64(31)
    return values


def random_keys(seed: int, count: int) -> np.ndarray:
    """Generate unsigned 64-bit keys from a seed, reproducibly across NumPy versions."""
    return mix64(
        mix64(np.full(count, seed % 2**64, np.uint64))
        + np.arange(count, dtype=np.uint64)
    )


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def join_bytes(texts: pa.Array, prefix: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Prefix each text and return the concatenated bytes and offsets, treating nulls as empty."""
    parts = [
        prefix + (text or b"") for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return b"".join(parts), sizes_to_offsets([len(part) for part in parts])


def split_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a buffer at the given offsets into a zero-copy Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unnest(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return the parent row index of each list element and the flattened elements."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten()
