"""NumPy and Arrow helpers for variable-length lists stored contiguously in a flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash each uint64 value with the SplitMix64 finalizer. Distinct inputs never collide."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each list's start offset, then the final end offset: ``[2, 0, 3]`` gives ``[0, 2, 2, 5]``."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list: ``[2, 0, 3]`` gives ``[0, 0, 2, 2, 2]``."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate integer ranges: starts ``[5, 1]`` and lengths ``[2, 3]`` give ``[5, 6, 1, 2, 3]``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    """Return the length of each run, given a mask of run starts."""
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))


def build_binary_array(offsets: np.ndarray, data: bytes | pa.Buffer) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of ``data`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, pa.Buffer]:
    """Return the offsets and data buffer of a ``large_binary`` array, such as one from ``build_binary_array``."""
    _, offsets, data = values.buffers()
    return np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset), data


def to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert a binary array to a list of bytes via NumPy, which is several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def low_bits(values: np.ndarray, num_bits: int) -> np.ndarray:
    return values & ((1 << num_bits) - 1)


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative 64-bit keys in ascending order and return them with their original indices.

    ``sort`` is several times faster than ``argsort``, so indices are packed into the keys' unused bits when they fit.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys.take(order), order
    packed = (keys << index_bits) | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, low_bits(packed, index_bits)
