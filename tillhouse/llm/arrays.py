"""NumPy helpers for flattened variable-length sequences. Sequence ``i`` spans ``bounds[i]:bounds[i + 1]``."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to boundary offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sequence_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``starts[i]:starts[i] + lengths[i]``."""
    bounds = lengths_to_bounds(lengths)
    positions = np.repeat(starts - bounds[:-1], lengths)
    positions += np.arange(bounds[-1])
    return positions


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each integer sequence. Empty sequences sum to 0."""
    return np.diff(lengths_to_bounds(values)[bounds])


def segment_max(values: np.ndarray, bounds: np.ndarray, floor: float) -> np.ndarray:
    """Return the maximum of each sequence, clamped to at least ``floor``."""
    result = np.full(len(bounds) - 1, floor, values.dtype)
    non_empty = np.diff(bounds) > 0
    result[non_empty] = np.maximum(
        np.maximum.reduceat(values, bounds[:-1][non_empty]), floor
    )
    return result


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert flattened sequences to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def character_table(test: str) -> np.ndarray:
    """Build a lookup table, indexed by code point, for an Arrow character predicate such as ``utf8_is_alpha``."""
    all_chars_utf8 = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
        .encode()
    )
    characters = to_binary_array(
        all_chars_utf8, np.append(character_starts(all_chars_utf8), len(all_chars_utf8))
    )
    return pc.call_function(test, [characters.cast(pa.large_string())]).to_numpy(
        zero_copy_only=False
    )


def character_starts(utf8: bytes) -> np.ndarray:
    """Return the offset of each UTF-8 character's first byte."""
    return np.flatnonzero(np.frombuffer(utf8, np.uint8) & 0xC0 != 0x80)


def to_binary_array(content: bytes, bounds: np.ndarray) -> pa.Array:
    """Wrap byte sequences in an Arrow binary array without copying them."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
