"""An FM-index (Ferragina and Manzini, 2000) over the word IDs of one corpus shard."""

from __future__ import annotations

import numpy as np

from tidemark.llm.arrays import lengths_to_offsets, run_start_mask


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The input must end with a unique 0 sentinel."""
    size = len(symbols)
    bits = max(1, int(symbols.max()).bit_length())
    prefix_length = min(62 // bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits
        keys[: size - offset] |= symbols[offset:]

    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = tied_suffixes = suffixes[tied][order]
        is_run_start = run_start_mask(keys[order])
        ranks[tied_suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        # Re-sort only tied suffixes. Their prefixes exclude the sentinel, so indexing is in bounds.
        still_tied = ~(is_run_start & np.roll(is_run_start, -1))
        tied = tied[still_tied]
        tied_suffixes = tied_suffixes[still_tied]
        keys = ranks[tied_suffixes] * size + ranks[tied_suffixes + prefix_length]
        prefix_length *= 2
    return suffixes


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 + -len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        shifted = self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        return (shifted & np.uint64(1)).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & mask
        )


class WaveletTree:
    """A balanced wavelet tree in a pointer-free layout, with one bit vector per level."""

    def __init__(self, symbols: np.ndarray) -> None:
        alphabet_size = int(symbols.max()) + 1
        self._levels: list[tuple[int, BitVector]] = []
        for shift in reversed(range(max(1, (alphabet_size - 1).bit_length()))):
            bits = (symbols & (1 << shift)) != 0
            self._levels.append((shift, BitVector(bits)))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        run_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must exist in the tree."""
        for shift, level in self._levels:
            positions = _descend(level, positions, (symbols & (1 << shift)) != 0)
        return positions - self._leaf_starts[symbols]

    def symbols_and_ranks(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for _, level in self._levels:
            bits = level.get(positions)
            symbols = symbols << 1 | bits
            positions = _descend(level, positions, bits)
        return symbols, positions - self._leaf_starts[symbols]


class FMIndex:
    """A phrase index over positive symbols that stores neither the input nor its suffix array."""

    def __init__(self, symbols: np.ndarray, sample_step: int = 16) -> None:
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._smaller = lengths_to_offsets(np.bincount(symbols))
        is_sampled = suffixes % sample_step == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each row of ``phrases``. All symbols must exist in the index.

        Returns the first matching suffix array row and the number of matches for each phrase.
        """
        intervals = np.tile([[0], [self._smaller[-1]]], len(phrases))
        active = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[active, column]
            narrowed = self._smaller[symbols] + self._preceding.rank(
                symbols, intervals[:, active]
            )
            intervals[:, active] = narrowed
            active = active[narrowed[0] < narrowed[1]]
        return intervals[0], intervals[1] - intervals[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to sequence positions by LF-mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            found = self._is_sampled.get(rows)
            positions[pending[found]] = (
                self._samples[self._is_sampled.rank(rows[found])] + steps
            )
            symbols, ranks = self._preceding.symbols_and_ranks(rows[~found])
            rows = self._smaller[symbols] + ranks
            pending = pending[~found]
            steps = steps + 1
        return positions


def _descend(
    level: BitVector, positions: np.ndarray, go_right: np.ndarray
) -> np.ndarray:
    ones = level.rank(positions)
    return np.where(go_right, level.zeros + ones, positions - ones)
