"""Detect and remove benchmark passages that have leaked into training documents.

Each task builds an FM-index for each shard of its documents and searches it for the benchmark's
n-grams, so the corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.files.scratch import materialize
from tidemark.llm.arrays import lengths_to_offsets, merge_spans, concat_ranges
from tidemark.llm.blocks import ROW_BYTES, broadcast, map_blocks, to_valid_utf8
from tidemark.llm.fm_index import FMIndex
from tidemark.llm.texts import (
    ASCII_NON_ALPHANUMERIC,
    SPANS_SCHEMA,
    TextBatch,
    WordBatch,
)

_CONTAMINATION_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, spans {SPANS_SCHEMA}, clean_text string"
_TEXT_END, _FIRST_WORD = 1, 2


@dataclass(frozen=True)
class _NgramIndex:
    """Inverted index from the distinct n-grams of one length to the items that contain them."""

    words: np.ndarray
    items: np.ndarray
    item_bounds: np.ndarray


class _BenchmarkIndex:
    """N-grams of a bounded set of benchmark items, encoded with that set's own vocabulary."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = WordBatch.of(TextBatch.of(items["text"]), ASCII_NON_ALPHANUMERIC)
        self.item_ids = items["item_id"].to_pylist()
        self.vocabulary = words.vocabulary
        self.phrases: list[_NgramIndex] = []
        item_indices = words.owners()
        lengths = np.minimum(words.counts(), window)
        for length in np.unique(lengths[lengths > 0]):
            starts = words.window_starts(length)
            starts = starts[lengths[item_indices[starts]] == length]
            ngrams = words.ids[starts[:, None] + np.arange(length)]
            unique_ngrams, ngram_ids = np.unique(ngrams, axis=0, return_inverse=True)
            postings = item_indices[starts][np.argsort(ngram_ids)]
            self.phrases.append(
                _NgramIndex(
                    unique_ngrams, postings, lengths_to_offsets(np.bincount(ngram_ids))
                )
            )

    def occurrences(
        self, words: WordBatch
    ) -> Iterator[tuple[_NgramIndex, np.ndarray, np.ndarray]]:
        """Search a shard, yielding each n-gram index with its matched ids and word offsets."""
        fm_index = FMIndex(
            np.insert(words.ids + _FIRST_WORD, words.bounds[1:], _TEXT_END)
        )
        text_ends = words.bounds[1:] + np.arange(len(words.bounds) - 1)
        shard_word_ids = (
            pc.index_in(self.vocabulary, words.vocabulary).fill_null(-1).to_numpy()
        )
        for ngrams in self.phrases:
            patterns = shard_word_ids[ngrams.words]
            candidates = np.flatnonzero((patterns >= 0).all(axis=1))
            first_rows, counts = fm_index.search(patterns[candidates] + _FIRST_WORD)
            positions = fm_index.locate(concat_ranges(first_rows, counts))
            yield ngrams, np.repeat(candidates, counts), positions - np.searchsorted(
                text_ends, positions
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    keep: Sequence[str] = ("doc_id",),
    shard_bytes: int = 2 << 20,
    benchmark_bytes: int = 8 << 20,
) -> DataFrame:
    """Search each full ``text`` for n-grams from a benchmark with ``item_id`` and ``text`` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An n-gram
    is ``window`` consecutive words of an item. A shorter item is a single n-gram, and an empty or
    null item has none. Returns one row per row of ``docs``, including duplicates, with:

    - ``n_words`` and ``n_hit``: the word count and the number of words covered by a match;
    - ``item_ids``: the distinct ids of the matched items, as sorted strings. An item with a null id
      still matches but is not listed;
    - ``spans``: the merged ranges of matched words, as UTF-8 byte offsets;
    - ``clean_text``: the text with those spans removed. Null text is treated as empty.

    The benchmark is broadcast in chunks of about ``benchmark_bytes``, with one pass over the corpus
    per chunk.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), to_valid_utf8().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0
    n_chunks = max(1, math.ceil(total_bytes / benchmark_bytes))
    item_chunk = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_chunks))

    def search(
        df: DataFrame,
        chunk: int,
        prior_matches: list[Column],
        keep_columns: Sequence[str],
    ) -> DataFrame:
        chunk_items = items.filter(F.col("text").isNotNull() & (item_chunk == chunk))
        broadcast_index = broadcast(
            docs.sparkSession, _BenchmarkIndex(chunk_items.toArrow(), window)
        )

        def compute(*columns: pa.Array) -> list:
            return _search_shard(broadcast_index.value, *columns)

        return map_blocks(
            df,
            [to_valid_utf8(), *prior_matches],
            compute,
            _CONTAMINATION_SCHEMA,
            keep_columns,
            shard_bytes,
        )

    prior_matches = [F.array().cast("array<string>"), F.array().cast(SPANS_SCHEMA)]
    for chunk in range(n_chunks - 1):
        result = search(docs, chunk, prior_matches, [*keep, "text"]).drop("clean_text")
        docs, prior_matches = materialize(result, "contamination"), [
            F.col("item_ids"),
            F.col("spans"),
        ]
    return search(docs, n_chunks - 1, prior_matches, keep)


def _search_shard(
    benchmark: _BenchmarkIndex,
    text_column: pa.Array,
    prior_item_ids: pa.Array,
    prior_spans: pa.Array,
) -> list:
    """Search a shard for one benchmark chunk and merge in the matches from previous chunks."""
    texts = TextBatch.of(text_column)
    words = WordBatch.of(texts, ASCII_NON_ALPHANUMERIC)
    items_by_doc = [set(ids) for ids in prior_item_ids.to_pylist()]
    doc_offsets = np.repeat(texts.bounds[:-1], prior_spans.value_lengths().to_numpy())
    prior_starts, prior_ends = (
        doc_offsets + field.to_numpy() for field in prior_spans.flatten().flatten()
    )
    starts = [np.searchsorted(words.starts, prior_starts)]
    ends = [np.searchsorted(words.starts, prior_ends)]

    for ngrams, ngram_ids, match_starts in benchmark.occurrences(words):
        starts.append(match_starts)
        ends.append(match_starts + ngrams.words.shape[1])
        doc_indices = np.searchsorted(words.bounds, match_starts, side="right") - 1
        for doc_index, ngram_id in np.unique(
            np.column_stack([doc_indices, ngram_ids]), axis=0
        ).tolist():
            postings = ngrams.items[
                ngrams.item_bounds[ngram_id] : ngrams.item_bounds[ngram_id + 1]
            ]
            items_by_doc[doc_index].update(
                benchmark.item_ids[item] for item in postings
            )

    doc_indices, match_starts, match_ends = merge_spans(
        np.concatenate(starts), np.concatenate(ends), words.bounds
    )
    spans = words.starts[match_starts], words.ends[match_ends - 1]
    n_hit = np.bincount(doc_indices, match_ends - match_starts, len(texts)).astype(
        np.int64
    )
    item_ids = [sorted(ids - {None}) for ids in items_by_doc]
    return [
        words.counts(),
        n_hit,
        item_ids,
        texts.spans_column(*spans),
        texts.without(*spans),
    ]
