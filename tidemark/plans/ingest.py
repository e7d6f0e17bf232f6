"""Jobs that validate raw input, store valid records and quarantine the rest with a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.files.scratch import materialize
from tidemark.functions import names
from tidemark.functions.instants import seconds_and_nanos
from tidemark.functions.names import Database
from tidemark.operators.versions import VersionOrder
from tidemark.sinks.merged import KeyedTable
from tidemark.sinks.store import Store
from tidemark.sources import op_requests
from tidemark.sources.changes import decode_feed, mutations
from tidemark.sources.event_files import decode_event_lines

CHANGES_TABLE = "changes"
QUARANTINE_TABLE = "quarantine"

_REQUEST_ORDER = VersionOrder(["doc_id"], ["received_at", "request_id", "line_no"])


def ingest_feed(change_events: DataFrame, destination: Database, store: Store) -> None:
    """Store a feed's writes and deletes with ``destination`` names, and quarantine unusable rows.

    Both tables are overwritten in one commit, so reruns are idempotent.
    """
    decoded = decode_feed(change_events).withColumnRenamed("seq", "delivery_id")
    changes = mutations(decoded).select(
        "delivery_id",
        "status",
        destination.name_of("rel_path").alias("dest_name"),
        names.collection_id("doc_name").alias("collection_id"),
        "commit_time",
        "fields_json",
    )
    quarantined = decoded.filter("NOT usable").select(
        "delivery_id", "status", "event_id", "evidence"
    )
    _overwrite_ingest_tables(store, changes, quarantined)


def ingest_event_lines(lines: DataFrame, store: Store) -> None:
    """Store changes from archived event lines; quarantine unusable lines with file name and text.

    Both tables are overwritten in one commit, so reruns are idempotent.
    """
    seconds, nanos = seconds_and_nanos("commit_time", "commit_nanos")
    decoded = decode_event_lines(lines).select(
        F.col("seq").alias("line_id"),
        "usable",
        "status",
        "file_name",
        "event_id",
        "rel_path",
        seconds.alias("epoch_seconds"),
        nanos.alias("nanos"),
        "fields_json",
        F.when(~F.col("usable"), F.col("line_text")).alias("line_text"),
    )
    # Parsing is expensive, so materialize the result once for both tables.
    parsed = materialize(decoded, "parsed-lines")
    quarantined = parsed.filter("NOT usable").select(
        "line_id", "status", "file_name", "line_text"
    )
    _overwrite_ingest_tables(
        store, mutations(parsed).drop("usable", "line_text"), quarantined
    )


def read_ingested_records(store: Store) -> DataFrame:
    """Return one row per ingested record. Quarantined records have only an id and ``status``."""
    changes = store.read(CHANGES_TABLE)
    quarantined = store.read(QUARANTINE_TABLE).select(changes.columns[0], "status")
    return changes.unionByName(quarantined, allowMissingColumns=True)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each text batch's first validation error, or its operation counts by type."""

    def count_operations(operation: str) -> Column:
        # Ids cannot contain "=", so each match in an accepted body corresponds to one line.
        matches = F.regexp_count("body", F.lit(f"={operation}"))
        return F.when(F.col("accepted"), matches).otherwise(0)

    counts = [
        count_operations(operation).alias(f"{operation}s")
        for operation in op_requests.OPERATIONS
    ]
    validated = op_requests.check_requests(requests)
    return validated.select("request_id", "status", "bad_line_no", *counts)


def load_requests(
    requests: DataFrame, store: Store, run_id: str | None = None
) -> DataFrame:
    """Upsert text batches into a table and return the ids of its non-deleted rows.

    A single invalid line quarantines its whole batch. Lines are applied in order of batch time,
    batch id and line number, even if batches are loaded out of order.
    """
    validated = op_requests.check_requests(requests)
    rejected = validated.filter("NOT accepted").drop("lines", "accepted")
    table = KeyedTable(store, "rows", _REQUEST_ORDER)
    table.upsert(
        op_requests.extract_accepted_operations(validated),
        run_id,
        {QUARANTINE_TABLE: rejected},
    )
    active_rows = table.read().filter(F.col("operation") != "delete")
    return active_rows.selectExpr(
        "doc_id", "request_id", "unix_millis(received_at) AS written_ms"
    )


def read_rejected_requests(store: Store) -> DataFrame:
    """Return distinct batches rejected by `load_requests`, with ``status`` and ``bad_line_no``."""
    return store.read(QUARANTINE_TABLE).distinct()


def _overwrite_ingest_tables(
    store: Store, changes: DataFrame, quarantined: DataFrame
) -> None:
    tables = {CHANGES_TABLE: changes, QUARANTINE_TABLE: quarantined}
    store.commit(tables, replace=tables)
