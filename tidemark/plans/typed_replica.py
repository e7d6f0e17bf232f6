"""High-water mark replication for a keyed table with a fixed schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import or_default, quoted
from tidemark.operators.versions import VersionOrder, recency
from tidemark.sinks.merged import KeyedTable
from tidemark.sinks.store import Store
from tidemark.sources.changes import BACKFILL, LIVE


class TypedReplica:
    """A table replica kept in sync with its change log using high-water marks.

    For each key, the row with the latest ``time`` wins. Ties prefer live changes over snapshot
    rows, then deletes over writes if ``deletes_win``, then the lowest values in the ``ties``
    columns. Provide enough tiebreakers to make the result independent of row order and batch
    boundaries.
    """

    def __init__(
        self,
        store: Store,
        keys: Sequence[str],
        time: str,
        values: Sequence[str],
        ties: Sequence[str] = (),
        *,
        deletes_win: bool = False,
    ) -> None:
        self.store = store
        self.time = time
        self._values = values
        tiebreakers = ["_backfilled", *["_written"] * deletes_win, *ties, "_deleted"]
        self._table = KeyedTable(store, "rows", VersionOrder(keys, [time], tiebreakers))

    def apply(
        self, changes: DataFrame, is_delete: Column, commit_id: str | None = None
    ) -> int:
        """Merge a batch of changes atomically and return the number of keys changed.

        Changes with a null key, or without a timestamp after the epoch, are skipped.
        """
        return self._merge(
            changes, or_default(is_delete, False), commit_id, backfilled=False
        )

    def backfill(self, snapshot: DataFrame, commit_id: str | None = None) -> int:
        """Merge snapshot rows as in `apply`. Each row carries its last-modified time."""
        return self._merge(snapshot, F.lit(False), commit_id, backfilled=True)

    def rows(self, *, with_origin: bool = False) -> DataFrame:
        """Return one row per key with its ``hwm``. Tombstones are ``deleted``, with null values."""
        deleted = F.col("_deleted")
        origin = F.when(F.col("_backfilled"), BACKFILL).otherwise(LIVE).alias("origin")
        return self._table.read().select(
            *map(quoted, self._table.order.keys),
            F.col(quoted(self.time)).alias("hwm"),
            deleted.alias("deleted"),
            *[
                F.when(~deleted, F.col(quoted(name))).alias(name)
                for name in self._values
            ],
            *[origin] * with_origin,
        )

    def current(self) -> DataFrame:
        """Return the current table contents, without high-water marks or tombstones."""
        columns = map(quoted, [*self._table.order.keys, *self._values])
        return self._table.read().filter("NOT _deleted").select(*columns)

    def _merge(
        self,
        df: DataFrame,
        is_delete: Column,
        commit_id: str | None,
        *,
        backfilled: bool,
    ) -> int:
        order = self._table.order
        valid_df = df.filter(recency(df, self.time) > 0)
        for key in order.keys:
            valid_df = valid_df.filter(F.isnotnull(quoted(key)))
        flags = {
            "_deleted": is_delete,
            "_written": ~is_delete,
            "_backfilled": F.lit(backfilled),
        }
        columns = map(quoted, dict.fromkeys([*order.columns, *self._values]))
        return self._table.upsert(
            valid_df.withColumns(flags).select(*columns), commit_id
        )
