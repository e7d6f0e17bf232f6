"""Exact substring deduplication across documents, using sparse suffix arrays.

Identical windows have identical anchors, so only suffixes starting at an anchor shared by multiple
documents need sorting. Suffixes with the same anchor are shuffled to one task and sorted twice, by
their forward and backward context. Two windows around an anchor are equal if and only if their
common prefixes are long enough in both directions.

Suffixes with identical context are deduplicated first: only the earliest document's is shuffled and
sorted. Those in later documents are treated as duplicates over their entire context.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.files.scratch import materialize
from tidemark.llm.anchors import AnchoredTexts, MatchWindow
from tidemark.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    split_by_weight,
    dense_ids,
    first_occurrence_indices,
    merge_spans,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from tidemark.llm.blocks import arrow_schema, record_batch
from tidemark.llm.frequencies import (
    HashBuckets,
    SharedCounts,
    count_shared,
    pack_messages,
    source_shards,
    unpack_column,
)
from tidemark.llm.shards import MAX_ID, Shard, ShardedCorpus
from tidemark.llm.suffix_sort import sort_suffixes
from tidemark.llm.texts import SPANS_SCHEMA, TextBatch

_ANCHORS_PER_BUCKET = 1 << 18
_SUFFIXES_PER_SORT = 1 << 15
_SUFFIXES_AT_ONCE = 1 << 18
_SPAN = np.dtype([("start", np.int32), ("end", np.int32)])
_PARCELS = "shard long, bucket long, suffixes binary, repeats binary, places binary, spans binary"
_REMOVALS = "shard long, spans binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    length: int = 50,
    keep: Sequence[str] = ("doc_id",),
    hot_documents: int = 100_000,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Remove every ``length``-byte window that also occurs in a document with a smaller ``doc_id``.

    Each ``text`` is read in full as UTF-8 bytes, with null treated as empty. Duplicates are matched
    against the original input and never span documents. Rows with equal ids are not deduplicated
    against each other, and null ids sort last. Returns one row per input row with ``n_bytes``,
    ``n_removed``, the maximal removed ``spans``, and the remaining ``kept_bytes``. A removal may
    split a multi-byte character.

    Anchors found in more than ``hot_documents`` documents are hot keys, too large for one sort.
    Their windows are grouped by content instead, which gives the same result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    window = MatchWindow(length)
    schema = arrow_schema(_REMOVALS)
    corpus = ShardedCorpus.write(docs, keep, shard_bytes).with_copies_marked()
    buckets = HashBuckets.for_keys(
        corpus, 2 * corpus.n_bytes / (window.lead + 2), _ANCHORS_PER_BUCKET
    )

    def get_anchor_slots(shard: Shard) -> np.ndarray:
        slot_batches = [np.empty(0, np.int64)]
        for _, doc_indices, hashes in AnchoredTexts(
            TextBatch.of(shard.originals()), window
        ).strides():
            # Sorting by this sum makes duplicate anchors within a document adjacent.
            order = np.argsort(hashes.view(np.int64) + doc_indices)
            hashes = hashes[order]
            slot_batches.append(
                buckets.slots(hashes[run_start_mask(hashes, doc_indices[order])])
            )
        return np.concatenate(slot_batches)

    def remove_spans(shard: Shard) -> list:
        texts = TextBatch.of(shard.texts)
        n_bytes = np.diff(texts.bounds)
        copy_indices = np.flatnonzero(shard.is_copy & (n_bytes >= length))
        spans = unpack_column(shard.notes, "spans", _SPAN)
        starts = np.append(spans["start"], texts.bounds[copy_indices])
        ends = np.append(spans["end"], texts.bounds[copy_indices + 1])
        doc_indices, starts, ends = merge_spans(starts, ends, texts.bounds)
        n_removed = np.bincount(doc_indices, ends - starts, len(texts)).astype(np.int64)
        return [
            n_bytes,
            n_removed,
            texts.spans_column(starts, ends),
            texts.without(starts, ends),
        ]

    def build_payloads(shard: Shard) -> list:
        return _build_bucket_payloads(shard, window, buckets, hot_documents)

    def process_bucket(payloads: pa.Table) -> pa.Table:
        return pa.table(record_batch(_find_spans_to_remove(payloads, window), schema))

    payloads_df = corpus.visit(
        build_payloads, _PARCELS, count_shared(corpus, get_anchor_slots)
    )
    removals = materialize(
        payloads_df.groupBy("bucket").applyInArrow(process_bucket, _REMOVALS),
        "removals",
    )
    ddl = f"n_bytes long, n_removed long, spans {SPANS_SCHEMA}, kept_bytes binary"
    return corpus.annotate(remove_spans, ddl, removals)


def _suffix_dtype(window: MatchWindow) -> np.dtype:
    # "before" and "after" count the context bytes on each side of the anchor within its document.
    return np.dtype(
        [
            ("slot", np.int64),
            ("doc_id", np.int64),
            ("before", np.int32),
            ("after", np.int32),
            ("bytes", np.uint8, (window.lead + window.length,)),
        ]
    )


def _build_bucket_payloads(
    shard: Shard, window: MatchWindow, buckets: HashBuckets, hot_documents: int
) -> list:
    """Pack a shard's distinct ``suffixes`` into one payload per bucket.

    ``places`` holds each suffix's positions in the shard's earliest document containing it. One
    payload also includes the duplicate ``spans`` already found within the shard.
    """
    anchored = AnchoredTexts(TextBatch.of(shard.texts), window)
    counts = SharedCounts(shard.notes)
    bounds = anchored.texts.bounds
    is_eligible = ~shard.is_copy & (np.diff(bounds) >= window.length)
    anchors = [np.empty(0, np.int32)]
    hot_windows = [np.empty(0, np.int32)]
    for positions, doc_indices, hashes in anchored.strides():
        doc_freqs = counts.of(buckets.slots(hashes)) * is_eligible[doc_indices]
        is_hot = doc_freqs > max(hot_documents, 1)
        anchors.append(positions[(doc_freqs > 1) & ~is_hot].astype(np.int32))
        if is_hot.any():
            starts = np.maximum(
                positions[is_hot] - window.lead, bounds[doc_indices[is_hot]]
            )
            stops = (
                np.minimum(
                    positions[is_hot], bounds[doc_indices[is_hot] + 1] - window.length
                )
                + 1
            )
            _, starts, stops = merge_spans(starts, stops, bounds)
            hot_windows.append(concat_ranges(starts, stops - starts).astype(np.int32))

    # To avoid skew, treat each window around a hot anchor as its own anchor with zero lead.
    doc_ids = shard.doc_ids.fill_null(MAX_ID).to_numpy()
    deduplicated = [
        _deduplicate_suffixes(
            anchored, doc_ids, np.concatenate(position_batches), lead, buckets
        )
        for position_batches, lead in ((anchors, window.lead), (hot_windows, 0))
    ]
    suffixes, n_occurrences, suffix_positions, spans = map(
        np.concatenate, zip(*deduplicated, strict=True)
    )
    order = np.argsort(suffixes["slot"])
    suffix_positions = suffix_positions[
        concat_ranges(lengths_to_offsets(n_occurrences)[order], n_occurrences[order])
    ]
    suffixes = suffixes.take(order)
    n_occurrences = n_occurrences[order]
    bucket_ids = suffixes["slot"] >> 32
    payloads = [
        *pack_messages(bucket_ids, suffixes, n_occurrences),
        pack_messages(bucket_ids.repeat(n_occurrences), suffix_positions)[1],
    ]
    n_payloads = len(payloads[0])
    spans_row = len(spans) % max(n_payloads, 1)
    spans_column = binary_array(
        (np.arange(n_payloads + 1) > spans_row) * spans.nbytes, spans.view(np.uint8)
    )
    return [np.full(n_payloads, shard.number), *payloads, spans_column]


def _deduplicate_suffixes(
    anchored: AnchoredTexts,
    doc_ids: np.ndarray,
    positions: np.ndarray,
    lead: int,
    buckets: HashBuckets,
) -> tuple[np.ndarray, ...]:
    """Deduplicate the suffixes at ``positions``, assigning each to its earliest document.

    Returns the distinct suffixes, their occurrence counts and positions in that document, and the
    spans covered by occurrences in later documents.
    """
    suffixes = _extract_suffixes(anchored, positions[:0], lead)
    ids = np.empty_like(positions)
    n_processed = 0
    # In periodic text every position is an anchor, so retain only distinct suffixes to save memory.
    while n_processed < len(positions):
        batch = slice(n_processed, n_processed + max(_SUFFIXES_AT_ONCE, len(suffixes)))
        combined = np.concatenate(
            [suffixes, _extract_suffixes(anchored, positions[batch], lead)]
        )
        combined_ids = _record_ids(combined)
        ids[batch] = combined_ids[len(suffixes) :]
        suffixes = combined.take(first_occurrence_indices(combined_ids))
        n_processed = batch.stop
    hashes = anchored.hashes(
        positions[first_occurrence_indices(ids)], anchored.window.length - lead
    )
    suffixes["slot"] = buckets.slots(hashes)
    suffixes["doc_id"], is_duplicate = _find_earliest_docs(
        ids, doc_ids[anchored.texts.owners(positions)]
    )
    starts = positions[is_duplicate] - suffixes["before"][ids[is_duplicate]]
    ends = positions[is_duplicate] + suffixes["after"][ids[is_duplicate]]
    _, starts, ends = merge_spans(starts, ends, anchored.texts.bounds)
    ids = ids[~is_duplicate]
    positions = positions[~is_duplicate]
    n_occurrences = np.bincount(ids).astype(np.int32)
    return (
        suffixes,
        n_occurrences,
        positions[np.argsort(ids, kind="stable")],
        _build_spans(starts, ends),
    )


def _extract_suffixes(
    anchored: AnchoredTexts, positions: np.ndarray, lead: int
) -> np.ndarray:
    """Extract the context from ``lead`` bytes before each position, leaving slot and id unset."""
    window = anchored.window
    bounds = anchored.texts.bounds
    doc_indices = anchored.texts.owners(positions)
    suffixes = np.zeros(len(positions), _suffix_dtype(window))
    suffixes["before"] = np.minimum(positions - bounds[doc_indices], lead)
    suffixes["after"] = np.minimum(bounds[doc_indices + 1] - positions, window.length)
    padding = window.lead - lead
    suffixes["bytes"][:, padding:] = anchored.surroundings(positions)[:, padding:]
    return suffixes


def _find_spans_to_remove(payloads: pa.Table, window: MatchWindow) -> list:
    """Find the duplicate spans in one bucket's payloads and group them by source shard."""
    suffix_dtype = _suffix_dtype(window)
    starts, ends = _find_duplicate_ranges(
        unpack_column(payloads, "suffixes", suffix_dtype), window
    )
    suffix_indices = parent_indices(
        lengths_to_offsets(unpack_column(payloads, "repeats", np.int32))
    )
    is_duplicate = (starts < ends)[suffix_indices]
    suffix_indices = suffix_indices[is_duplicate]
    positions = unpack_column(payloads, "places", np.int32)[is_duplicate]
    shard_ids = source_shards(payloads, "suffixes", suffix_dtype)[suffix_indices]
    spans = _build_spans(
        positions + starts[suffix_indices], positions + ends[suffix_indices]
    )
    shard_ids = np.append(shard_ids, source_shards(payloads, "spans", _SPAN))
    return pack_messages(
        shard_ids, np.append(spans, unpack_column(payloads, "spans", _SPAN))
    )


def _find_duplicate_ranges(
    suffixes: np.ndarray, window: MatchWindow
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor-relative start and end of windows that also occur in an earlier document."""
    distinct = suffixes.copy()
    distinct["doc_id"] = 0
    ids = _record_ids(distinct)
    distinct = distinct.take(first_occurrence_indices(ids))
    distinct["doc_id"], is_duplicate = _find_earliest_docs(
        ids, suffixes["doc_id"].copy()
    )
    starts, ends = (
        offsets[ids] for offsets in _find_duplicate_ranges_by_sorting(distinct, window)
    )
    return np.where(is_duplicate, -suffixes["before"], starts), np.where(
        is_duplicate, suffixes["after"], ends
    )


def _find_duplicate_ranges_by_sorting(
    suffixes: np.ndarray, window: MatchWindow
) -> tuple[np.ndarray, np.ndarray]:
    """Compute `_find_duplicate_ranges` for distinct suffixes. Singleton slots get an empty range."""
    starts, ends = np.zeros((2, len(suffixes)), np.int32)
    slots = suffixes["slot"].copy()
    slot_order = np.argsort(slots)
    is_run_start = run_start_mask(slots[slot_order])
    slot_order = slot_order[~(is_run_start & np.roll(is_run_start, -1))]
    bounds = np.append(
        np.flatnonzero(run_start_mask(slots[slot_order])), len(slot_order)
    )
    for first, last in split_by_weight(np.diff(bounds), _SUFFIXES_PER_SORT):
        rows = slot_order[bounds[first] : bounds[last]]
        batch = suffixes.take(rows)
        group_bounds = bounds[first : last + 1] - bounds[first]
        backward = sort_suffixes(
            batch["bytes"][:, : window.lead][:, ::-1].copy(), group_bounds
        )
        forward = sort_suffixes(batch["bytes"][:, window.lead :].copy(), group_bounds)
        before = np.minimum(batch["before"], backward.reach())
        after = np.minimum(batch["after"], forward.reach())
        doc_ids = batch["doc_id"].copy()
        for lead in range(window.lead + 1):
            candidates = np.flatnonzero(
                (before >= lead) & (after >= window.length - lead)
            )
            window_keys = backward.classes(lead) << 32 | forward.classes(
                window.length - lead
            )
            _, is_duplicate = _find_earliest_docs(
                dense_ids(window_keys[candidates]), doc_ids[candidates]
            )
            duplicate_rows = rows[candidates[is_duplicate]]
            starts[duplicate_rows] = -lead
            ends[duplicate_rows] = np.maximum(
                ends[duplicate_rows], window.length - lead
            )
    return starts, ends


def _find_earliest_docs(
    ids: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum doc id per `dense_ids` group and a mask of elements with a larger one."""
    min_doc_ids = np.full(ids.max(initial=-1) + 1, MAX_ID)
    np.minimum.at(min_doc_ids, ids, doc_ids)
    return min_doc_ids, doc_ids > min_doc_ids[ids]


def _record_ids(records: np.ndarray) -> np.ndarray:
    bounds = np.arange(len(records) + 1) * records.itemsize
    return dense_ids(binary_array(bounds, records.view(np.uint8)))


def _build_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    spans = np.empty(len(starts), _SPAN)
    spans["start"], spans["end"] = starts, ends
    return spans
