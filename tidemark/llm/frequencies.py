"""Distributed counting of hashed keys that occur more than once in a corpus.

There are too many keys to shuffle as rows. Each shard pre-aggregates its keys and packs them into
one row per bucket, a *message*, at four bytes per key. Each bucket sums the counts and returns only
the repeated keys to their source shards. Even a hot key is sent at most once per shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.llm.arrays import binary_array, remainders, run_start_mask
from tidemark.llm.blocks import arrow_schema, record_batch
from tidemark.llm.shards import Shard, ShardedCorpus
from tidemark.llm.texts import TextBatch

_SHARED_COUNTS_SCHEMA = "shard long, slots binary, counts binary"


def pack_messages(destinations: np.ndarray, *columns: np.ndarray) -> list:
    """Pack each run of equal destinations into a message: the destination and its column slices."""
    run_starts = np.flatnonzero(run_start_mask(destinations))
    bounds = np.append(run_starts, len(destinations))
    payloads = [
        binary_array(bounds * column.itemsize, column.view(np.uint8))
        for column in columns
    ]
    return [destinations[run_starts], *payloads]


def unpack_column(messages: pa.Table, name: str, dtype: np.dtype | type) -> np.ndarray:
    """Decode a binary message column into one flat array."""
    return np.frombuffer(TextBatch.of(messages[name]).data, dtype)


def source_shards(messages: pa.Table, name: str, dtype: np.dtype | type) -> np.ndarray:
    """Return the source ``shard`` of each element returned by `unpack_column`."""
    lengths = pc.binary_length(messages[name]).to_numpy() // np.dtype(dtype).itemsize
    return np.repeat(messages["shard"].to_numpy(), lengths)


@dataclass(frozen=True)
class HashBuckets:
    """Maps hashes to *slots*: a bucket number plus the low 32 bits of the hash.

    Colliding keys are counted together, so a count may be too high but never too low.
    """

    count: int

    @classmethod
    def for_keys(
        cls, corpus: ShardedCorpus, n_keys: float, keys_per_bucket: int
    ) -> HashBuckets:
        """Create enough buckets for the target size, with at least one per shuffle partition."""
        n_partitions = int(
            corpus.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return cls(max(n_partitions, math.ceil(n_keys / keys_per_bucket)))

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return the slot of each unsigned 64-bit hash."""
        hashes = hashes.view(np.int64)
        return remainders(hashes >> 32, self.count) << 32 | hashes & 0xFFFFFFFF


class SharedCounts:
    """A lookup table of the `count_shared` results for one shard."""

    def __init__(self, messages: pa.Table) -> None:
        slots = unpack_column(messages, "slots", np.int64)
        order = np.argsort(slots)
        self._slots = slots[order]
        self._counts = unpack_column(messages, "counts", np.int64)[order]
        # Most slots are not shared, so a Bloom-style prefilter lets them skip the binary search.
        self._maybe = np.zeros(8 << len(slots).bit_length(), bool)
        self._maybe[slots & len(self._maybe) - 1] = True

    def of(self, slots: np.ndarray) -> np.ndarray:
        """Return the corpus-wide count of each of the shard's slots."""
        counts = np.ones(len(slots), np.int64)
        hits = np.flatnonzero(self._maybe[slots & len(self._maybe) - 1])
        # Search in ascending order for CPU cache locality.
        hits = hits[np.argsort(slots[hits])]
        indices = np.searchsorted(self._slots, slots[hits], side="right") - 1
        counts[hits] = np.where(
            self._slots[indices] == slots[hits], self._counts[indices], 1
        )
        return counts


def count_shared(
    corpus: ShardedCorpus, get_slots: Callable[[Shard], np.ndarray]
) -> DataFrame:
    """Count slots across all shards and return per-shard messages for `SharedCounts`."""
    schema = arrow_schema(_SHARED_COUNTS_SCHEMA)

    def count_shard_slots(shard: Shard) -> list:
        slots = np.sort(get_slots(shard))
        run_starts = np.flatnonzero(run_start_mask(slots))
        counts = np.diff(run_starts, append=len(slots)).astype(np.uint32)
        slots = slots[run_starts]
        messages = pack_messages(slots >> 32, slots.astype(np.uint32), counts)
        return [np.full(len(messages[0]), shard.number), *messages]

    def merge_counts(messages: pa.Table) -> pa.Table:
        keys = unpack_column(messages, "keys", np.uint32).astype(np.int64)
        packed = np.sort(keys << 31 | np.arange(len(keys)))
        order = packed & 0x7FFFFFFF
        run_starts = np.flatnonzero(run_start_mask(packed >> 31))
        sums = np.add.reduceat(
            unpack_column(messages, "counts", np.uint32)[order],
            run_starts,
            dtype=np.int64,
        )
        totals = np.empty(len(keys), np.int64)
        totals[order] = np.repeat(sums, np.diff(run_starts, append=len(keys)))
        shared = np.flatnonzero(totals > 1)
        slots = messages["bucket"][0].as_py() << 32 | keys[shared]
        shards = source_shards(messages, "keys", np.uint32)[shared]
        totals = totals[shared]
        return pa.table(record_batch(pack_messages(shards, slots, totals), schema))

    partial_counts = corpus.visit(
        count_shard_slots, "shard long, bucket long, keys binary, counts binary"
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        merge_counts, _SHARED_COUNTS_SCHEMA
    )
