"""Text batches stored as a single UTF-8 byte array, and their words as a single array of IDs."""

from __future__ import annotations

import itertools
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tidemark.llm.arrays import (
    ODD_MULTIPLIER,
    binary_array,
    lengths_to_offsets,
    dense_ids,
    first_occurrence_indices,
    list_array,
    mix_hashes,
    parent_indices,
)

WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

SPANS_SCHEMA = "array<struct<start: long, end: long>>"
# Longer spans are rare and faster to hash individually.
_SHORT_SPAN_BYTES = 32
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
# Chunk sizes are chosen so that the working arrays fit in the CPU cache.
_BYTES_PER_CHUNK = 1 << 17
_SPANS_PER_CHUNK = 1 << 14


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts in one buffer, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Create a view of a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if len(column) == 0:
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def is_any_of(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        mask = np.zeros(len(self.data), bool)
        is_member = np.array([byte in byte_values for byte in range(256)])
        ranges = np.flatnonzero(
            np.diff(is_member, prepend=False, append=False)
        ).reshape(-1, 2)
        for chunk in _chunk_slices(len(self.data), _BYTES_PER_CHUNK):
            for start, stop in ranges.tolist():
                mask[chunk] |= self.data[chunk] - np.uint8(start) <= stop - 1 - start
        return mask

    def lower(self) -> TextBatch:
        """Return a copy with ASCII A-Z lowercased and all other bytes unchanged."""
        data = self.is_any_of(string.ascii_uppercase.encode()).view(np.uint8)
        data *= ord("a") - ord("A")
        data += self.data
        return TextBatch(data, self.bounds)

    def word_edges(self, separators: bytes = WHITESPACE) -> np.ndarray:
        """Return the interleaved start and end offsets of all words."""
        in_word = np.pad(~self.is_any_of(separators), 1)
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        # A text boundary with word bytes on both sides ends one word and starts the next.
        splits = np.unique(self.bounds[in_word[self.bounds] & in_word[self.bounds + 1]])
        splits = np.column_stack([splits, splits])
        parts = np.split(edges, np.searchsorted(edges, splits[:, 0]))
        return np.concatenate(
            [parts[0], *itertools.chain(*zip(splits, parts[1:], strict=True))]
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each span of `data`, based only on the span's bytes."""
        windows, lengths = self._octets(), ends - starts
        prefixes = windows[starts] & _BYTE_MASKS.take(lengths, mode="clip")
        hashes = mix_hashes(prefixes + lengths.astype(np.uint64) * ODD_MULTIPLIER)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_SPAN_BYTES, 8):
            hashes[pending] = mix_hashes(
                hashes[pending] + windows[ends[pending] - offset]
            )
            pending = pending[lengths[pending] > offset + 8]
        spans = map(slice, starts[pending].tolist(), ends[pending].tolist())
        hashes[pending] = [xxhash.xxh3_64_intdigest(self.data[span]) for span in spans]
        return hashes

    def distinct(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode sorted, disjoint spans of `data` as `dense_ids` and each ID's bytes.

        Each span is compared with the first span in its hash table slot. This resolves most short
        spans, and the rest fall back to Arrow's slower dictionary encoding.
        """
        windows, n_spans = self._octets(), len(starts)
        bits = max(n_spans.bit_length() - 1, 1)
        hash_table = np.full(1 << bits, n_spans, np.int32)
        keys = np.empty((n_spans, 2), np.uint64)
        first_match = np.arange(n_spans, dtype=np.int32)
        unresolved_chunks = [np.empty(0, np.int64)]
        for chunk in _chunk_slices(n_spans, _SPANS_PER_CHUNK):
            # The first 8 bytes, last 7 bytes and length uniquely identify a span of up to 15 bytes.
            lengths = ends[chunk] - starts[chunk]
            prefixes = windows[starts[chunk]] & _BYTE_MASKS.take(lengths, mode="clip")
            suffixes = lengths.astype(np.uint64)
            long_spans = np.flatnonzero(lengths > 8)
            suffixes[long_spans] = windows[
                ends[chunk][long_spans] - 7
            ] << 8 | np.minimum(suffixes[long_spans], 16)
            keys[chunk, 0], keys[chunk, 1] = prefixes, suffixes
            slots = (
                (suffixes * ODD_MULTIPLIER + prefixes) * ODD_MULTIPLIER >> 64 - bits
            ).view(np.int64)
            np.minimum.at(hash_table, slots, first_match[chunk])
            first_match[chunk] = hash_table.take(slots)
            slot_keys = keys.take(first_match[chunk], axis=0)
            needs_fallback = (
                (slot_keys[:, 0] != prefixes)
                | (slot_keys[:, 1] != suffixes)
                | (lengths > 15)
            )
            unresolved_chunks.append(chunk.start + np.flatnonzero(needs_fallback))
        unresolved = np.concatenate(unresolved_chunks)
        fallback_ids = dense_ids(self._contents(starts[unresolved], ends[unresolved]))
        first_match[unresolved] = unresolved[first_occurrence_indices(fallback_ids)][
            fallback_ids
        ]
        first_indices = np.flatnonzero(
            first_match == np.arange(n_spans, dtype=np.int32)
        )
        ids = np.empty(n_spans, np.int32)
        ids[first_indices] = np.arange(len(first_indices))
        return ids.take(first_match), self._contents(
            starts[first_indices], ends[first_indices]
        )

    def count(self, byte_values: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_values``."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.is_any_of(byte_values)), self.bounds)
        )

    def spans_column(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Convert sorted spans of `data` to a `SPANS_SCHEMA` column with text-relative offsets."""
        text_starts = self.bounds[self.owners(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        return list_array(np.searchsorted(starts, self.bounds), spans)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts with the given sorted, disjoint spans of `data` removed."""
        edges = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.bounds)
        ]
        return binary_array(self.bounds - removed_before, self.data[keep_mask])

    def _octets(self) -> np.ndarray:
        """Return the 8-byte window starting at each position as a little-endian uint64."""
        return np.ndarray(
            len(self.data) + 1, "<u8", np.pad(self.data, (0, 8)), strides=1
        )

    def _contents(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        edges = np.append(np.column_stack([starts, ends]), len(self.data))
        return binary_array(edges, self.data).take(2 * np.arange(len(starts)))


@dataclass(frozen=True)
class WordBatch:
    """The dictionary-encoded words of a batch of texts.

    The words of text ``i`` are ``ids[bounds[i]:bounds[i + 1]]``, as indices into `vocabulary`.
    `starts` and `ends` hold each word's byte offsets within the batch.
    """

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, texts: TextBatch, separators: bytes = WHITESPACE, *, fold_case: bool = True
    ) -> WordBatch:
        """Split texts on runs of ASCII separators. ``fold_case`` lowercases ASCII A-Z only."""
        edges = texts.word_edges(separators)
        starts, ends = edges[::2].copy(), edges[1::2]
        ids, vocabulary = (texts.lower() if fold_case else texts).distinct(starts, ends)
        return cls(ids, np.searchsorted(starts, texts.bounds), vocabulary, starts, ends)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return parent_indices(self.bounds)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within one text."""
        text_ends = np.repeat(self.bounds[1:], self.counts())
        return np.flatnonzero(np.arange(width, len(self.ids) + width) <= text_ends)

    def vocabulary_hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each vocabulary entry that is stable across batches."""
        entries = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )


def _chunk_slices(length: int, chunk_size: int) -> list[slice]:
    return [slice(start, start + chunk_size) for start in range(0, length, chunk_size)]
