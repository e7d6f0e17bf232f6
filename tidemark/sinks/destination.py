"""The destination database of a migration, with its journal of high-water marks.

A document and its journal entry share one row, keyed by the journal key, so they are updated
atomically. A deleted document keeps its row as a tombstone, which prevents stale writes from
recreating it. Each batch of changes writes its rows and its `AuditTables` in one atomic commit.
"""

from __future__ import annotations

import json
import math
from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.files.paths import SharedPath
from tidemark.files.scratch import cached
from tidemark.functions import names
from tidemark.functions.columns import sql_list
from tidemark.functions.instants import Instant
from tidemark.functions.names import Database
from tidemark.operators import marks
from tidemark.operators.versions import VersionOrder
from tidemark.sinks.accounts import AuditTables
from tidemark.sinks.merged import KeyedTable
from tidemark.sinks.store import Store
from tidemark.sources.changes import ORIGINS, mutations, reject_other_databases

REPAIR = "repair"
EXISTING = "existing"
# Row origins, highest precedence first. Used to break ties between equal high-water marks.
ORIGIN_PRECEDENCE = (REPAIR, EXISTING, *ORIGINS)

_ROW_ORDER = VersionOrder(
    ["journal_key"], ["hwm", "hwm_nanos"], ["origin_rank", "file_order", "seq"]
)
_ROW_TYPES = {
    "journal_key": "string",
    "doc_name": "string",
    "fields_json": "string",
    "create_time": "timestamp",
    "update_time": "timestamp",
    "deleted": "boolean",
    "journalled": "boolean",
    "hwm": "timestamp",
    "hwm_nanos": "int",
    "origin": "string",
    "origin_rank": "bigint",
    "seq": "bigint",
    "file_order": "string",
    "unit": "string",
}
_OPTIONAL_COLUMNS = ("file_order", "unit")
_ROW_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in _ROW_TYPES.items())

_SETTINGS_FILE = "migration.json"


class InvalidDestinationError(ValueError):
    """The folder holds no destination, or that of another migration."""


class Destination:
    """A writable destination backed by a directory. Use `create` or `open` to get an instance."""

    def __init__(
        self,
        store: Store,
        source: Database,
        database: Database,
        *,
        tally_documents: bool,
        keep_log: bool,
    ) -> None:
        self.store = store
        self.source = source
        self.database = database
        self._rows = KeyedTable(store, "rows", _ROW_ORDER, _ROW_SCHEMA)
        self._accounts = AuditTables(
            store, tally_documents=tally_documents, keep_log=keep_log
        )

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str | SharedPath,
        source: Database,
        database: Database,
        *,
        tally_documents: bool = False,
        keep_log: bool = True,
    ) -> Destination:
        """Create a destination for a migration from ``source``, or reopen the one at ``path``.

        ``tally_documents`` enables per-document counts of applied and skipped changes.
        ``keep_log`` enables `metric_log` and `applied_changes`.
        """
        store = Store(spark, path)
        settings = {
            "source": str(source),
            "database": str(database),
            "tally_documents": tally_documents,
            "keep_log": keep_log,
        }
        settings_file = store.root / _SETTINGS_FILE
        if not settings_file.exists():
            settings_file.write_text(json.dumps(settings))
        elif (existing := _read_settings(store)) != settings:
            raise InvalidDestinationError(
                f"{path} belongs to another migration: {existing}"
            )
        return cls(
            store, source, database, tally_documents=tally_documents, keep_log=keep_log
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str | SharedPath) -> Destination:
        """Open an existing destination."""
        store = Store(spark, path)
        if not cls.exists(spark, path):
            raise InvalidDestinationError(f"there is no destination at {path}")
        settings = _read_settings(store)
        source, database = (
            Database.parse(settings.pop(key)) for key in ("source", "database")
        )
        return cls(store, source, database, **settings)

    @staticmethod
    def exists(spark: SparkSession, path: str | SharedPath) -> bool:
        """Return whether a destination exists at ``path``."""
        return (SharedPath(spark, str(path)) / _SETTINGS_FILE).exists()

    def rows(self) -> DataFrame:
        """Return documents and tombstones with their high-water marks, ``origin`` and ``seq``."""
        return self._rows.read()

    def live_rows(self) -> DataFrame:
        """Return `rows` excluding tombstones."""
        return self.rows().filter(~F.col("deleted"))

    def documents(self) -> DataFrame:
        """Return the documents in the database export format."""
        return self.live_rows().select(
            "doc_name", "fields_json", "create_time", "update_time"
        )

    def journal(self) -> DataFrame:
        """Return the journal entries in the journal export format."""
        return self.rows().filter("journalled").select("journal_key", "hwm")

    def tombstones(self) -> DataFrame:
        """Return journal entries with no document. Those loaded from an export have a null name."""
        return self.rows().filter("deleted").select("journal_key", "doc_name", "hwm")

    def operations(self) -> DataFrame:
        """Return the count and lag of processed changes by origin, arrival minute and outcome."""
        return self._accounts.operations()

    def tallies(self) -> DataFrame:
        """Return applied and skipped counts per journal key, if ``tally_documents`` is enabled."""
        return self._accounts.tallies.read()

    def quarantine(self) -> DataFrame:
        """Return the deduplicated input records that could not be applied, with the reason."""
        return self._accounts.quarantine.read()

    def ledger(self) -> DataFrame:
        """Return record counts by outcome per key range and file: ``origin, unit, outcome, n``."""
        return self._accounts.ledger.read()

    def metric_log(self) -> DataFrame:
        """Return `SINK_LOGS` entries: a count per operation and a lag per applied operation.

        They are stored as plain Parquet in the destination's ``log`` directory and can be streamed.
        """
        return self._accounts.metric_log()

    def applied_changes(self) -> DataFrame:
        """Return each applied change with ``committed_at``, the time its batch was durably written.

        ``delivery_lag_ms`` is measured up to arrival at the writer and ``commit_lag_ms`` up to
        ``committed_at``, so only the latter shows whether the sync is falling behind.
        """
        return self._accounts.applied_changes()

    def was_busy(self, now: Instant, lookback: timedelta) -> bool:
        """Return whether a live change arrived or was processed in ``[now - lookback, now]``."""
        return self._accounts.was_busy(now, lookback)

    def load(self, documents: DataFrame, journal: DataFrame | None = None) -> None:
        """Bootstrap from an existing database's document and journal exports. Reruns are no-ops."""
        source_name = self.source.name_of(names.required_relative_path("doc_name"))
        keyed_df = documents.withColumn("journal_key", names.journal_key(source_name))
        if journal is None:
            keyed_df = keyed_df.selectExpr("*", "NULL AS hwm", "NULL AS entry")
        else:
            keyed_df = keyed_df.join(
                journal.selectExpr("*", "true AS entry"), "journal_key", "full"
            )
        existing_df = self._as_rows(
            keyed_df,
            origin=f"'{EXISTING}'",
            seq="0",
            deleted="doc_name IS NULL",
            journalled="entry IS NOT NULL",
            hwm_nanos="0",
        )
        self._rows.commit(existing_df, commit_id=EXISTING)

    def apply(
        self, changes: DataFrame, commit_id: str | None = None, *, unique: bool = False
    ) -> int:
        """Apply decoded changes atomically and return the number of rows changed.

        Only changes that supersede the stored row are written, and a repeated ``commit_id`` is a
        no-op. Concurrent writers are supported: if two commit the same document at once, reads
        return the newer version, and each writer counts outcomes against the high-water marks it
        read. Changes to documents outside the source database are quarantined.

        Set ``unique`` if each document has at most one change, to avoid a shuffle on initial load.
        """
        if self.store.has_commit(commit_id):
            return 0
        validated_df = reject_other_databases(changes, self.source)
        # Read the document fields once, for the upserts. All other steps share a scan without them.
        metadata_df = drop_unused_columns(validated_df).drop(
            "fields_json", "create_time"
        )
        versions_df = self._candidates(
            metadata_df, fields_json="NULL", create_time="NULL"
        )
        with ExitStack() as stack:
            if not changes.is_cached:
                stack.enter_context(cached(metadata_df))
            stored_df, n_rows = None, math.inf
            if self._rows.segments():
                extent = self._rows.extent_of(versions_df)
                stored_df = stack.enter_context(
                    self._rows.rivals_of(versions_df, extent)
                )
                n_rows = extent.rows
            upserts_df = self._candidates(validated_df)
            if stored_df is not None or not unique:
                upserts_df = self._rows.winners(upserts_df, stored_df)
            classified_df = marks.classify(
                metadata_df,
                key="journal_key",
                marks=stored_df,
                unique=unique,
                n_rows=n_rows,
            )
            tables, logs = stack.enter_context(
                self._accounts.entries(metadata_df, classified_df)
            )
            n_changed = self._rows.commit(
                upserts_df, commit_id, alongside=tables, logs=logs, in_parallel=True
            )
        for table in self._accounts.tables:
            if table.name in tables:
                table.compact_if_fragmented()
        return n_changed

    def correct(self, corrections: DataFrame) -> int:
        """Overwrite documents regardless of their high-water marks and return the number written.

        ``corrections`` has one row per ``rel_path``, with ``deleted``, ``fields_json``,
        ``create_time`` and ``update_time``. The high-water mark advances to ``as_of`` if that
        column exists, otherwise to the update time. It never decreases, so stale changes stay stale.
        """
        new_hwm = f"greatest(hwm, {'as_of' if 'as_of' in corrections.columns else 'update_time'})"
        source_name = self.source.name_of("rel_path")
        keyed_df = corrections.withColumn("journal_key", names.journal_key(source_name))
        stored_df = self._rows.current_versions(keyed_df).select(
            "journal_key", "hwm", "hwm_nanos"
        )
        named_df = keyed_df.withColumn("doc_name", self.database.name_of("rel_path"))
        repairs_df = self._as_rows(
            named_df.join(stored_df, "journal_key", "left"),
            origin=f"'{REPAIR}'",
            # Ties resolve to the lowest seq, so a later repair overrides an earlier one.
            seq=str(-self.store.commit_count()),
            journalled=f"{new_hwm} IS NOT NULL",
            hwm=new_hwm,
            hwm_nanos=f"if(hwm = {new_hwm}, hwm_nanos, 0)",
        )
        return self._rows.commit(repairs_df)

    def purge_journal(self) -> None:
        """Drop all high-water marks, tombstones and journal documents, keeping user documents.

        Stop the live sync first: without the marks, a late redelivery would overwrite newer data.
        """

        def strip_journal(df: DataFrame) -> DataFrame:
            return self._as_rows(
                df.filter(~F.col("deleted") & ~names.is_journal_document("doc_name")),
                origin=f"'{EXISTING}'",
                seq="0",
                journalled="false",
                hwm="NULL",
                hwm_nanos="0",
            )

        self._rows.rewrite(strip_journal)

    def compact(self) -> None:
        """Compact each table into a single segment to avoid a shuffle on read."""
        for table in (self._rows, *self._accounts.tables):
            table.compact()

    def _candidates(self, changes: DataFrame, **expressions: str) -> DataFrame:
        """Build a candidate row per mutation, excluding commits at or before the Unix epoch."""
        nanos = "commit_nanos" if "commit_nanos" in changes.columns else "0"
        epoch = "timestamp_micros(0)"
        after_epoch = (
            f"commit_time > {epoch} OR (commit_time = {epoch} AND {nanos} > 0)"
        )
        destination_name = self.database.name_of(names.relative_path("doc_name"))
        return self._as_rows(
            mutations(changes)
            .filter(after_epoch)
            .withColumn("doc_name", destination_name),
            origin="origin",
            update_time="commit_time",
            journalled="true",
            hwm="commit_time",
            hwm_nanos=nanos,
            **expressions,
        )

    def _as_rows(self, df: DataFrame, origin: str, **expressions: str) -> DataFrame:
        """Cast ``df`` to the storage schema. Columns with no SQL expression are selected by name."""
        rank = f"array_position(array{sql_list(ORIGIN_PRECEDENCE)}, {origin})"
        null_defaults = {
            name: "NULL" for name in _OPTIONAL_COLUMNS if name not in df.columns
        }
        column_exprs = {
            "origin": origin,
            "origin_rank": rank,
            **null_defaults,
            **expressions,
        }
        casts = [
            f"CAST({column_exprs.get(name, name)} AS {data_type}) AS {name}"
            for name, data_type in _ROW_TYPES.items()
        ]
        return df.selectExpr(*casts)


def drop_unused_columns(changes: DataFrame) -> DataFrame:
    """Drop the columns of decoded changes that `Destination.apply` does not use."""
    return changes.drop(
        "rel_path", "event_id", "previous_commit", "file_name", "line_text"
    )


def _read_settings(store: Store) -> dict:
    return {"keep_log": True, **json.loads((store.root / _SETTINGS_FILE).read_text())}
