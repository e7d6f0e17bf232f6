"""Word shingle sets ordered by ascending frequency, and overlap threshold checks between them."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa

from tidemark.llm.arrays import (
    ODD_MULTIPLIER,
    lengths_to_offsets,
    mix_hashes,
    concat_ranges,
    run_start_mask,
)
from tidemark.llm.texts import TextBatch

# Tokens pack a frequency class (high bits) and a shingle hash (low bits), so rare ones sort first.
HASH_BITS = 56
_SUFFIX_FILTER_DEPTH = 2


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, with offsets. A short text yields one shingle."""
    lowercased = TextBatch.of(texts).lower()
    edges = lowercased.word_edges()
    word_bounds = np.searchsorted(edges[::2], lowercased.bounds)
    pad_indices = np.repeat(word_bounds[1:], width)
    padded = np.insert(lowercased.hashes(edges[::2], edges[1::2]), pad_indices, 0)
    window_hashes = np.zeros(max(len(padded) - width, 0), np.uint64)
    for offset in range(width):
        window_hashes *= ODD_MULTIPLIER
        window_hashes += padded[offset : offset + len(window_hashes)]
    n_words = np.diff(word_bounds)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    starts = concat_ranges(word_bounds[:-1] + width * np.arange(len(texts)), counts)
    hashes = mix_hashes(window_hashes[starts]) >> np.uint64(64 - HASH_BITS)
    bounds = lengths_to_offsets(counts)
    for start, end in itertools.pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_distinct = run_start_mask(hashes)
    is_distinct[bounds[:-1][counts > 0]] = True
    return hashes[is_distinct], bounds - np.searchsorted(
        np.flatnonzero(~is_distinct), bounds
    )


def shingles_to_tokens(hashes: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Convert shingle hashes to sorted tokens, using three frequency classes per doubling."""
    frequency_classes = np.minimum(3 * np.log2(frequencies + 0.25), 127).astype(
        np.int64
    )
    return np.sort(frequency_classes << HASH_BITS | hashes.view(np.int64))


def has_min_overlap(
    left: np.ndarray, right: np.ndarray, token: int, min_overlap: int
) -> bool:
    """Check if two sorted sets, both containing ``token``, share at least ``min_overlap`` tokens."""
    i = left.searchsorted(token) + 1
    j = right.searchsorted(token) + 1
    remaining = min_overlap - _count_overlap(left[:i], right[:j])
    left, right = left[i:], right[j:]
    if overlap_upper_bound(left, right, _SUFFIX_FILTER_DEPTH) < remaining:
        return False
    return _count_overlap(left, right) >= remaining


def overlap_upper_bound(left: np.ndarray, right: np.ndarray, depth: int) -> int:
    """Bound the overlap by recursively splitting at the median of ``right`` (suffix filtering)."""
    if depth == 0 or not len(left) or not len(right):
        return min(len(left), len(right))
    mid = len(right) // 2
    split = int(left.searchsorted(right[mid]))
    in_both = int(split < len(left) and left[split] == right[mid])
    prefix_bound = overlap_upper_bound(left[:split], right[:mid], depth - 1)
    return (
        prefix_bound
        + in_both
        + overlap_upper_bound(left[split + in_both :], right[mid + 1 :], depth - 1)
    )


def _count_overlap(left: np.ndarray, right: np.ndarray) -> int:
    merged = np.concatenate([left, right])
    merged.sort(kind="stable")
    return int(np.count_nonzero(merged[1:] == merged[:-1]))
