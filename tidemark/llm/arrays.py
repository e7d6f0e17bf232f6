"""NumPy helpers for ragged arrays, stored as a flat array of values plus list *offsets*."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def dense_ids(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as zero-based ids, assigned in order of first occurrence."""
    array = values if isinstance(values, pa.Array) else pa.array(values)
    return array.dictionary_encode().indices.to_numpy().astype(np.int64)


def first_occurrence_indices(ids: np.ndarray) -> np.ndarray:
    """Return the index of each id's first occurrence in the output of `dense_ids`."""
    return np.flatnonzero(run_start_mask(np.maximum.accumulate(ids)))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix uint64 values bijectively, so that any subset of the bits can serve as a hash."""
    hashes = hashes ^ (hashes >> np.uint64(32))
    for shift in (29, 32):
        hashes *= ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(shift)
    return hashes


def remainders(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``values % divisor``. NumPy vectorises division by a scalar, but not modulo."""
    multiples = values // divisor
    multiples *= divisor
    return np.subtract(values, multiples, out=multiples)


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each list.

    Returns the list index, start and end of each merged span, sorted by start.
    """
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    list_indices = np.searchsorted(offsets, starts, side="right") - 1
    is_span_start = run_start_mask(list_indices)
    is_span_start[1:] |= starts[1:] > max_ends[:-1]
    return (
        list_indices[is_span_start],
        starts[is_span_start],
        max_ends[np.roll(is_span_start, -1)],
    )


def split_by_weight(weights: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split a sequence into index ranges with a total weight of at most ``limit``.

    An element that exceeds the limit gets its own range.
    """
    prefix_sums = lengths_to_offsets(weights)
    boundaries = [0]
    while boundaries[-1] < len(weights):
        end = (
            int(
                np.searchsorted(
                    prefix_sums, prefix_sums[boundaries[-1]] + limit, side="right"
                )
            )
            - 1
        )
        boundaries.append(max(end, boundaries[-1] + 1))
    return list(zip(boundaries, boundaries[1:], strict=False))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at the given byte offsets."""
    buffers = [
        np.ascontiguousarray(offsets, np.int64),
        np.ascontiguousarray(data).reshape(-1),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )
