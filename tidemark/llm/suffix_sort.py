"""Suffix sorting with a merge sort that compares polynomial prefix hashes.

A binary search over the prefix hashes finds the first machine word where two suffixes differ in
logarithmic time, and that word determines their order. The result is verified against the raw
bytes. On a hash collision, the sort is retried with a different base.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tidemark.llm.arrays import remainders

_MODULUS = (1 << 31) - 1
_PRIMITIVE_ROOT = 48_271


class _HashCollisionError(Exception):
    """Raised when two different prefixes have the same hash."""


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array (``order``) with its longest common prefix (LCP) array (``common``).

    Each LCP is measured in bytes against the previous suffix, and is -1 at the start of a group.
    """

    order: np.ndarray
    common: np.ndarray

    def classes(self, length: int) -> np.ndarray:
        """Return an equivalence class id for each suffix, by group and ``length``-byte prefix."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.common < length) - 1
        return class_ids

    def reach(self) -> np.ndarray:
        """Return each suffix's maximum LCP with any other suffix in its group."""
        max_lcp = np.empty(len(self.order), np.int64)
        max_lcp[self.order] = np.maximum(self.common, np.append(self.common[1:], -1))
        return max_lcp


def sort_suffixes(
    suffixes: np.ndarray, bounds: np.ndarray, bases: Iterable[int] = ()
) -> SuffixArray:
    """Sort truncated suffixes, given as the rows of a byte matrix, within each group.

    The sort is stable. The given hash ``bases`` are tried first.
    """
    fallback_bases = (
        pow(_PRIMITIVE_ROOT, power, _MODULUS) for power in itertools.count(5, 6)
    )
    for base in itertools.chain(bases, fallback_bases):
        hashed = _HashedSuffixes(suffixes, base)
        try:
            return _build_verified_suffix_array(
                suffixes, _merge_sort(hashed, bounds), bounds
            )
        except _HashCollisionError:
            continue


class _HashedSuffixes:
    """Suffixes padded to a power-of-two word count, with a hash of the prefix before each word."""

    def __init__(self, suffixes: np.ndarray, base: int) -> None:
        n_suffixes, n_bytes = suffixes.shape
        self._width = 1 << (max(n_bytes - 1, 0) // 8).bit_length()
        padded = np.zeros((n_suffixes, 8 * self._width), np.uint8)
        padded[:, :n_bytes] = suffixes
        self._words = padded.view(">u8").astype(np.uint64).ravel()
        # Use 16-bit coefficients so that distinct values stay distinct modulo the prime.
        powers = np.array(
            [pow(base, power, _MODULUS) for power in (4, 3, 2, 1, 0)], np.uint64
        )
        terms = padded.view(np.uint16).reshape(n_suffixes, self._width, 4) @ powers[1:]
        hashes = np.zeros((n_suffixes, self._width), np.uint32)
        running_hash = np.zeros(n_suffixes, np.uint64)
        for length in range(1, self._width):
            running_hash = remainders(
                running_hash * powers[0] + terms[:, length - 1], _MODULUS
            )
            hashes[:, length] = running_hash
        self._hashes = hashes.ravel()

    def precedes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = a * self._width, b * self._width
        for shift in range(1, self._width.bit_length()):
            step = self._width >> shift
            matched_words = step * (
                self._hashes[step:].take(a) == self._hashes[step:].take(b)
            )
            a += matched_words
            b += matched_words
        return self._words.take(a) < self._words.take(b)


def _merge_sort(hashed: _HashedSuffixes, bounds: np.ndarray) -> np.ndarray:
    """Run a bottom-up merge sort, vectorized across all groups."""
    sizes = np.diff(bounds)
    order = np.arange(bounds[-1])
    index_in_group = order - np.repeat(bounds[:-1], sizes)
    width = 1
    while width < sizes.max(initial=0):
        is_right = index_in_group & width != 0
        right = np.flatnonzero(is_right)
        right_suffixes = order[right]
        left_starts = right - index_in_group[right] % (2 * width)
        # Binary search for each right-run suffix's insertion point in the matching left run.
        ranks = np.zeros(len(right), np.int64)
        for step in [*(width >> shift for shift in range(1, width.bit_length())), 1]:
            ranks += step * ~hashed.precedes(
                right_suffixes, order[left_starts + ranks + step - 1]
            )
        targets = right - width + ranks
        if (np.diff(targets) <= 0).any():
            raise _HashCollisionError
        is_free = np.ones(len(order), bool)
        is_free[targets] = False
        order[is_free] = order[~is_right]
        order[targets] = right_suffixes
        width *= 2
    return order


def _build_verified_suffix_array(
    suffixes: np.ndarray, order: np.ndarray, bounds: np.ndarray
) -> SuffixArray:
    """Compute LCPs and verify the order byte by byte. Checking adjacent pairs is sufficient."""
    positions = np.delete(np.arange(len(order)), bounds[:-1])
    n_bytes = suffixes.shape[1]
    previous = order[positions - 1]
    current = order[positions]
    differs = np.ones((len(positions), n_bytes + 1), bool)
    np.not_equal(
        suffixes.take(previous, axis=0),
        suffixes.take(current, axis=0),
        out=differs[:, :-1],
    )
    lcp = np.full(len(order), -1)
    lcp[positions] = lengths = differs.argmax(axis=1)
    in_order = previous < current
    unequal = np.flatnonzero(lengths < n_bytes)
    lengths = lengths[unequal]
    in_order[unequal] = (
        suffixes[previous[unequal], lengths] < suffixes[current[unequal], lengths]
    )
    if not in_order.all():
        raise _HashCollisionError
    return SuffixArray(order, lcp)
