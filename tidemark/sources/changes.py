"""A common schema for change records from any source.

Every decoder emits one row per input record, with these columns:

=============  ====================================================================================
origin         ``live`` or ``backfill``
seq            the record's id, ascending in arrival order within its origin
received_at    when the record reached the writer
usable         whether it is a *mutation*: a write or delete with a valid name and a commit time
status         ``write`` or ``delete`` for a mutation, otherwise the reason the record is unusable
too_early      whether the sync start cutoff excluded it; see
               `tidemark.operators.marks.apply_sync_start_cutoff`
doc_name       the document's name in the source; empty if the record has none
rel_path       its relative path
journal_key    its key in the destination's journal
commit_time    when the source committed the change, with microsecond precision
deleted        whether a mutation deletes the document
fields_json    the fields that a mutation writes, as unmodified JSON text
create_time    when the source created the document, if known
evidence       the input record as JSON, if it is not usable
=============  ====================================================================================

Feeds with higher precision add ``commit_nanos``, the 0 to 999 nanoseconds beyond ``commit_time``.
Feeds audited per key range or file add ``unit``, which identifies that range or file. Feeds whose
``seq`` restarts in each file add ``file_order``, a string that sorts the files by arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import names
from tidemark.functions.columns import sql_list
from tidemark.functions.instants import EPOCH, Instant, instant

LIVE = "live"
BACKFILL = "backfill"
# Highest precedence first. Breaks ties between equal commit times.
ORIGINS = (LIVE, BACKFILL)

WRITE = "write"
DELETE = "delete"
NO_PAYLOAD = "no_payload"
EMPTY = "empty"
UNREADABLE = "unreadable"
NO_TIME = "no_time"
BAD_TIME = "bad_time"
BAD_NAME = "bad_name"
FOREIGN_NAME = "foreign_name"
IDLE = "idle"
FILTERED = "filtered"
# Records with these statuses may be real changes that cannot be applied, so they need manual review.
ERROR_STATUSES = (UNREADABLE, NO_TIME, BAD_TIME, BAD_NAME, FOREIGN_NAME)
_QUARANTINE_CONDITION = (
    f"NOT usable AND NOT too_early AND status IN {sql_list(ERROR_STATUSES)}"
)


def decode_feed(change_events_df: DataFrame) -> DataFrame:
    """Decode change feed deliveries, in batch or as a stream.

    An event is a write if its after image has a name, otherwise a delete if its before image does.
    Adds two extra columns: ``event_id``, shared by redeliveries, and ``previous_commit``, the
    timestamp of the version that the change replaced. That version's fields are never read.
    """
    records_df = change_events_df.selectExpr(
        "delivery_id AS seq",
        "received_at",
        "event_time AS commit_time",
        "payload.new_value.doc_name AS written_name",
        "payload.old_value.doc_name AS removed_name",
        "payload.new_value.fields_json",
        "payload.new_value.create_time",
        f"""CASE WHEN event_time IS NULL THEN '{NO_TIME}'
                 WHEN payload IS NULL THEN '{NO_PAYLOAD}' END AS fault""",
        """struct(event_id, event_time, received_at, payload.new_value,
                  payload.old_value.doc_name AS old_name) AS evidence""",
        "event_id",
        "payload.old_value.update_time AS previous_commit",
    )
    return normalize_changes(records_df, LIVE)


def decode_scan(scan_responses_df: DataFrame) -> DataFrame:
    """Decode each scan response that has a named document as a write at its update time.

    A missing update time defaults to the epoch, which never exceeds a high-water mark. ``evidence``
    omits the document fields so that quarantining avoids reading them; they remain in the scan.
    """
    return _decode_responses(scan_responses_df.filter("doc.doc_name IS NOT NULL"))


def decode_ranges(scan_responses_df: DataFrame) -> DataFrame:
    """Decode like `decode_scan`, with the key range as ``unit`` and progress messages as `IDLE`."""
    return _decode_responses(scan_responses_df, "CAST(range_id AS string) AS unit")


def decode_export(documents_df: DataFrame) -> DataFrame:
    """Decode a database export (one row per name) as a scan received at the current time."""
    return decode_scan(
        documents_df.selectExpr(
            "0L AS response_id",
            "current_timestamp() AS received_at",
            "struct(doc_name, fields_json, create_time, update_time) AS doc",
        )
    )


def normalize_changes(records_df: DataFrame, origin: str) -> DataFrame:
    """Normalize a decoder's records to the common change schema.

    A decoder supplies ``seq, received_at, commit_time, fields_json, create_time``, the candidate
    names ``written_name`` and ``removed_name``, ``evidence`` as a struct, and ``fault``: null, or a
    status that takes precedence over name validation errors. Other columns are passed through.
    """
    named_df = records_df.selectExpr(
        "* EXCEPT (written_name, removed_name)",
        "if(written_name <> '', written_name, coalesce(removed_name, '')) AS doc_name",
        "coalesce(written_name, '') = '' AS deleted",
    )
    # Filters use `usable` rather than `status`: it is cheaper and partly pushes down to Parquet.
    has_valid_name = f"contains(doc_name, '{names.DOCUMENTS_MARKER}')"
    validated_df = named_df.selectExpr(
        "* EXCEPT (fault)",
        f"commit_time IS NOT NULL AND {has_valid_name} AS usable",
        f"""CASE WHEN fault IS NOT NULL THEN fault
                 WHEN doc_name = '' THEN '{EMPTY}'
                 WHEN NOT {has_valid_name} THEN '{BAD_NAME}'
                 WHEN deleted THEN '{DELETE}' ELSE '{WRITE}' END AS status""",
    )
    normalized_df = validated_df.selectExpr(
        "* EXCEPT (fields_json, evidence)",
        f"'{origin}' AS origin",
        "false AS too_early",
        "CASE WHEN NOT deleted THEN fields_json END AS fields_json",
        "CASE WHEN NOT usable THEN to_json(evidence) END AS evidence",
    )
    return normalized_df.withColumns(
        {
            "rel_path": names.relative_path("doc_name"),
            "journal_key": names.journal_key("doc_name"),
        }
    )


def mutations(changes_df: DataFrame, after: Instant | None = None) -> DataFrame:
    """Return the usable changes, optionally only those committed strictly after a given time."""
    usable_df = changes_df.filter("usable")
    return (
        usable_df
        if after is None
        else usable_df.filter(F.col("commit_time") > instant(after))
    )


def get_valid_scan_documents(scan_responses_df: DataFrame) -> DataFrame:
    """Return the scanned documents that have a valid name and an update time after the epoch."""
    return mutations(decode_scan(scan_responses_df), after=EPOCH)


def combine(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Union the changes from two origins and add ``origin_rank`` as a tiebreaker."""
    rank_expr = f"array_position(array{sql_list(ORIGINS)}, origin) AS origin_rank"
    return left_df.unionByName(right_df, allowMissingColumns=True).selectExpr(
        "*", rank_expr
    )


def mark_unusable(changes_df: DataFrame, condition: Column, status: str) -> DataFrame:
    """Mark the changes that match ``condition`` as unusable and set their status."""
    return changes_df.withColumns(
        {
            "usable": F.col("usable") & ~condition,
            "status": F.when(condition, status).otherwise(F.col("status")),
            "evidence": F.coalesce(
                "evidence", F.when(condition, F.to_json(F.struct("doc_name")))
            ),
        }
    )


def reject_other_databases(changes_df: DataFrame, source: names.Database) -> DataFrame:
    """Mark mutations of documents outside ``source`` as unusable, with status `FOREIGN_NAME`."""
    is_foreign = F.col("usable") & ~F.col("doc_name").startswith(source.prefix)
    return mark_unusable(changes_df, is_foreign, FOREIGN_NAME)


def quarantine_records(changes_df: DataFrame) -> DataFrame:
    """Return the invalid changes in the quarantine schema, each with its rejection reason."""
    return changes_df.filter(_QUARANTINE_CONDITION).selectExpr(
        "origin", "seq", "status AS reason", "evidence"
    )


def fail_on_invalid_records(changes_df: DataFrame) -> DataFrame:
    """Add a lazily evaluated check that raises on any record that would be quarantined."""
    error_expr = (
        "raise_error(concat_ws(' ', origin, 'record', seq, 'is faulty:', status))"
    )
    return changes_df.withColumn(
        "usable", F.expr(f"if({_QUARANTINE_CONDITION}, {error_expr}, usable)")
    )


def _decode_responses(scan_responses_df: DataFrame, *extra_columns: str) -> DataFrame:
    records_df = scan_responses_df.selectExpr(
        "response_id AS seq",
        "received_at",
        "coalesce(doc.update_time, timestamp_micros(0)) AS commit_time",
        "doc.doc_name AS written_name",
        "'' AS removed_name",
        "doc.fields_json",
        "doc.create_time",
        f"""CASE WHEN doc.doc_name IS NULL THEN '{IDLE}'
                 WHEN doc.doc_name = '' THEN '{BAD_NAME}' END AS fault""",
        "struct(doc.doc_name, doc.update_time) AS evidence",
        *extra_columns,
    )
    return normalize_changes(records_df, BACKFILL)
