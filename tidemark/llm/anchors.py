"""Content-defined sampling of anchor positions, so identical windows have identical anchors.

The anchors of a fixed-length window are its k-grams with the minimum hash (the *minimizers* of
Roberts et al., 2004).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tidemark.llm.arrays import mix_hashes
from tidemark.llm.texts import TextBatch

# Sized so that the working arrays for one stride fit in the CPU cache.
_STRIDE_BYTES = 1 << 17
_ODD_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class MatchWindow:
    """The substring ``length`` used to detect duplicates, and the sizes derived from it."""

    length: int

    @property
    def anchor(self) -> int:
        """The anchor length: about half a window, in whole machine words if possible."""
        return self.length // 16 * 8 or (self.length + 1) // 2

    @property
    def lead(self) -> int:
        """The maximum offset of an anchor from the start of its window."""
        return self.length - self.anchor


class AnchoredTexts:
    """A shard's texts, scanned in strides so that memory use does not grow with text length."""

    def __init__(self, texts: TextBatch, window: MatchWindow) -> None:
        self.texts, self.window = texts, window
        self._padded = np.pad(texts.data, (window.lead, window.length + 8))
        # Overlapping uint32 and uint64 views, with one element per byte offset.
        self._quads = np.ndarray(len(self._padded) - 3, "<u4", self._padded, strides=1)
        self._octets = np.ndarray(len(self._padded) - 7, "<u8", self._padded, strides=1)

    def strides(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the positions, text indices and hashes of the anchors in each stride."""
        size, lead = self.window.anchor, self.window.lead
        offsets, mask = _read_offsets_and_mask(size, 4)
        for start in range(0, len(self.texts.data), _STRIDE_BYTES):
            count = min(_STRIDE_BYTES, len(self.texts.data) - start) + 2 * lead
            words = self._quads[start : start + count + offsets[-1]] & mask
            weak_hashes = words[:count] * _ODD_MULTIPLIER
            for offset in offsets[1:]:
                weak_hashes += words[offset : offset + count]
                weak_hashes *= _ODD_MULTIPLIER
            weak_hashes >>= 16
            weak_hashes = weak_hashes.astype(np.uint16)
            # A position is an anchor if its hash is the minimum of some window containing it.
            max_window_min = _sliding_reduce(
                np.maximum, _sliding_reduce(np.minimum, weak_hashes, lead + 1), lead + 1
            )
            positions = start + np.flatnonzero(
                weak_hashes[lead : count - lead] == max_window_min
            )
            text_indices = self.texts.owners(positions)
            in_bounds = positions + size <= self.texts.bounds[text_indices + 1]
            positions = positions[in_bounds]
            text_indices = text_indices[in_bounds]
            yield positions, text_indices, self.hashes(positions, size)

    def hashes(self, positions: np.ndarray, size: int) -> np.ndarray:
        """Compute a 64-bit hash of the ``size`` bytes starting at each position."""
        hashes, (offsets, mask) = np.zeros(
            len(positions), np.uint64
        ), _read_offsets_and_mask(size, 8)
        for offset in offsets:
            hashes = mix_hashes(
                hashes + (self._octets[self.window.lead + offset :][positions] & mask)
            )
        return hashes

    def surroundings(self, positions: np.ndarray) -> np.ndarray:
        """Return one row of context bytes per position: ``[pos - lead, pos + length)``."""
        return sliding_window_view(self._padded, self.window.lead + self.window.length)[
            positions
        ]


def _read_offsets_and_mask(size: int, width: int) -> tuple[list[int], int]:
    """Return the offsets and bit mask needed to read ``size`` bytes as ``width``-byte words."""
    offsets = sorted({*range(0, size - width, width), max(size - width, 0)})
    return offsets, (1 << 8 * min(size, width)) - 1


def _sliding_reduce(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding minimum or maximum over windows of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = ufunc(values[:-step], values[step:])
        covered = covered + step
    return values
