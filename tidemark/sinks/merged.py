"""Merge-on-read tables: writes append rows and reads merge them.

The cost of a micro-batch therefore scales with the batch size rather than the table size.
Compaction limits the number of segments, and with it the cost of reads.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace as with_changed
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.files.scratch import cached
from tidemark.functions.columns import quoted
from tidemark.operators.skew import broadcast_if_small, estimate_broadcast_bytes
from tidemark.operators.versions import (
    VersionOrder,
    at_least_as_recent,
    get_latest_per_key,
    recency,
)
from tidemark.sinks.manifests import Segment
from tidemark.sinks.store import Schema, Store

MAX_SEGMENTS = 16

_COMPACTION_SIZE_RATIO = 4
# Maximum number of keys to push down as a Parquet filter. More would match most pages.
_MAX_FILTER_KEYS = 500


class BatchStats(NamedTuple):
    """Row count, minimum version stamp and estimated key bytes for a batch of changes."""

    rows: int
    oldest: int | None
    key_bytes: int


class MergedTable:
    """A merge-on-read table whose content is ``merge`` applied to all appended rows.

    ``merge`` must preserve the schema and be associative and commutative, like a sum per key.
    ``schema`` lets the table be read before its first commit.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        merge: Callable[[DataFrame], DataFrame],
        schema: Schema | None = None,
    ) -> None:
        self.store = store
        self.name = name
        self.merge = merge
        self.schema = schema

    def segments(self) -> list[Segment]:
        """Return the table's current segments, smallest first."""
        return sorted(self.store.segments(self.name), key=lambda segment: segment.rows)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._merged(self.segments())

    def commit(
        self,
        merged_df: DataFrame,
        commit_id: str | None = None,
        *,
        alongside: Mapping[str, DataFrame] | None = None,
        **options: Any,
    ) -> int:
        """Append pre-merged rows atomically with the rows for other tables in ``alongside``.

        ``options`` are passed to `Store.commit`. Returns the number of rows added to this table.
        """
        tables = {self.name: self._laid_out(merged_df), **(alongside or {})}
        row_counts = self.store.commit(
            tables, commit_id, stamps=self._stamps(merged_df), **options
        )
        self.compact_if_fragmented()
        return row_counts[self.name]

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Atomically overwrite the table with ``transform`` applied to its current content."""
        segments = self.segments()
        self._swap(segments, transform(self._merged(segments)))

    def compact(self) -> None:
        """Merge all segments into one."""
        if len(segments := self.segments()) > 1:
            self._swap(segments, self._merged(segments))

    def compact_if_fragmented(self, max_segments: int = MAX_SEGMENTS) -> None:
        """Compact the small segments once the segment count exceeds ``max_segments``.

        A segment larger than all smaller ones combined is skipped, so each row is rewritten a
        logarithmic number of times and a few changes do not trigger a rewrite of a bulk load.
        """
        segments = self.segments()
        if len(segments) <= max_segments:
            return
        while len(segments) > 2 and segments[-1].rows > _row_count(segments[:-1]):
            segments.pop()
        self._swap(segments, self._merged(segments))

    def _swap(self, segments: Sequence[Segment], df: DataFrame) -> None:
        tables = {self.name: self._laid_out(df)}
        self.store.commit(tables, retire=segments, stamps=self._stamps(df))

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df

    def _stamps(self, df: DataFrame) -> dict[str, Column]:
        return {}

    def _scan(self, segments: Sequence[Segment]) -> DataFrame:
        return self.store.read_segments(
            segments, self.schema or self.store.schema(self.name)
        )

    def _merged(self, segments: Sequence[Segment]) -> DataFrame:
        df = self._scan(segments)
        return df if len(segments) <= 1 else self.merge(df)


class KeyedTable(MergedTable):
    """A table that holds the latest version of each key and supports concurrent writers.

    Files are sorted by time by default, which speeds up `rivals_of`. With ``by_key`` they are
    sorted by key, which speeds up `current_versions`.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        order: VersionOrder,
        schema: Schema | None = None,
        *,
        by_key: bool = False,
    ) -> None:
        super().__init__(store, name, lambda df: get_latest_per_key(df, order), schema)
        self.order = order
        self._by_key = by_key

    def upsert(
        self,
        changes_df: DataFrame,
        commit_id: str | None = None,
        alongside: Mapping[str, DataFrame] | None = None,
    ) -> int:
        """Upsert each key's latest change if it supersedes the stored version; return the count."""
        with self.rivals_of(changes_df) as stored_versions_df:
            return self.commit(
                self.winners(changes_df, stored_versions_df),
                commit_id,
                alongside=alongside,
            )

    def extent_of(self, changes_df: DataFrame) -> BatchStats:
        """Compute statistics for a batch of changes in one pass."""
        key_bytes = estimate_broadcast_bytes(
            changes_df.select(*map(quoted, self.order.keys))
        )
        return BatchStats(
            *changes_df.agg(
                F.count("*"), F.min(self._stamp(changes_df)), key_bytes
            ).first()
        )

    @contextmanager
    def rivals_of(
        self, changes_df: DataFrame, stats: BatchStats | None = None
    ) -> Iterator[DataFrame | None]:
        """Yield the ordering columns of stored versions, including all that may supersede a change.

        Versions older than every change are irrelevant. Segments containing only such versions are
        pruned, and predicate pushdown skips such files and pages in the rest. The result is
        semi-joined to the batch's keys only if it may be much larger than the batch; otherwise the
        join costs more than it saves. Yields ``None`` if no segments remain.
        """
        if segments := self.segments():
            stats = stats or self.extent_of(changes_df)
            segments = [
                segment
                for segment in segments
                if stats.rows and segment.stamp >= stats.oldest
            ]
        if not segments:
            yield None
            return
        read_schema = StructType(
            [changes_df.schema[name] for name in self.order.columns]
        )
        stored_df = self.store.read_segments(segments, read_schema)
        recent_df = stored_df.filter(
            at_least_as_recent(stored_df, self.order.newest[0], stats.oldest)
        )
        if _row_count(segments) <= _COMPACTION_SIZE_RATIO * stats.rows:
            yield recent_df
        else:
            with cached(
                self._among(recent_df, changes_df, stats.key_bytes)
            ) as matched_df:
                yield matched_df

    def current_versions(self, keys_df: DataFrame) -> DataFrame:
        """Look up the current stored rows for the given keys."""
        segments = self.segments()
        stored_df = self._scan(segments)
        if not segments:
            return stored_df
        if self._by_key:
            sort_key = F.col(quoted(self.order.keys[0]))
            key_values = [
                row[0]
                for row in keys_df.select(sort_key)
                .distinct()
                .take(_MAX_FILTER_KEYS + 1)
            ]
            if len(key_values) <= _MAX_FILTER_KEYS:
                stored_df = stored_df.filter(sort_key.isin(key_values))
        return self.merge(self._among(stored_df, keys_df))

    def winners(
        self, changes_df: DataFrame, stored_versions_df: DataFrame | None
    ) -> DataFrame:
        """Return the latest change per key where it strictly supersedes any stored version."""
        if stored_versions_df is None:
            return self.merge(changes_df)
        stored_df = stored_versions_df.select(
            *map(quoted, self.order.columns), F.lit(False).alias("_incoming")
        )
        combined_df = changes_df.withColumn("_incoming", F.lit(True)).unionByName(
            stored_df, allowMissingColumns=True
        )
        stored_first_order = with_changed(
            self.order, ties=[*self.order.ties, "_incoming"]
        )
        return (
            get_latest_per_key(combined_df, stored_first_order)
            .filter("_incoming")
            .drop("_incoming")
        )

    def _among(
        self, stored_df: DataFrame, changes_df: DataFrame, key_bytes: int | None = None
    ) -> DataFrame:
        keys_df, _ = broadcast_if_small(self._distinct_keys(changes_df), key_bytes)
        return stored_df.join(keys_df, list(self.order.keys), "left_semi")

    def _merged(self, segments: Sequence[Segment]) -> DataFrame:
        """Merge segments, shuffling only the changed keys when a large base has a small delta."""
        if len(segments) > 1 and segments[
            -1
        ].rows > _COMPACTION_SIZE_RATIO * _row_count(segments[:-1]):
            base_df = self._scan(segments[-1:])
            delta_df = self._scan(segments[:-1])
            delta_keys_df, is_small = broadcast_if_small(self._distinct_keys(delta_df))
            if is_small:
                join_keys = list(self.order.keys)
                affected_df = delta_df.unionByName(
                    base_df.join(delta_keys_df, join_keys, "left_semi")
                )
                return self.merge(affected_df).unionByName(
                    base_df.join(delta_keys_df, join_keys, "left_anti")
                )
        return super()._merged(segments)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        columns = self.order.keys if self._by_key else self.order.newest
        return df.sortWithinPartitions(quoted(columns[0]))

    def _distinct_keys(self, df: DataFrame) -> DataFrame:
        return df.select(*map(quoted, self.order.keys)).distinct()

    def _stamp(self, df: DataFrame) -> Column:
        return recency(df, self.order.newest[0])

    def _stamps(self, df: DataFrame) -> dict[str, Column]:
        return {self.name: self._stamp(df)}


def _row_count(segments: Iterable[Segment]) -> int:
    return sum(segment.rows for segment in segments)
