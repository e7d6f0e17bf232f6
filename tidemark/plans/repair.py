"""Diagnose and repair the differences found by verification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.files.scratch import materialize
from tidemark.functions import names
from tidemark.functions.columns import or_default
from tidemark.functions.instants import Instant, instant
from tidemark.functions.names import Database
from tidemark.operators.comparison import (
    EXTRA,
    MISSING,
    key_by_path,
    diff_documents,
    union_exports,
)
from tidemark.operators.skew import broadcast_if_small
from tidemark.sinks.destination import Destination
from tidemark.sources.changes import BACKFILL, LIVE

CREATE = "create"
OVERWRITE = "overwrite"
DELETE = "delete"
KEEP = "keep"


class RepairFailedError(RuntimeError):
    """The destination still differs from the source after a repair."""


def repair(
    source: DataFrame, destination: Destination, exported_at: Instant | None = None
) -> DataFrame:
    """Reconcile the destination's user documents with a source export and verify the result.

    Returns the actions taken: ``doc_name, action, fields_json, source_time``. Documents with equal
    fields are not rewritten. If the live sync continued after the export, pass ``exported_at``:
    documents with a later high-water mark are newer than the export and are skipped. Deletes then
    use ``exported_at`` as their high-water mark, so writes from before the export cannot undo them.
    """
    actions = _repair_and_verify(source, destination, exported_at).filter(
        F.col("action") != KEEP
    )
    return actions.selectExpr(
        "doc_name", "action", "fields_json", "update_time AS source_time"
    )


def repair_live(
    source: DataFrame, destination: Destination, exported_at: Instant
) -> DataFrame:
    """Like `repair`, but return ``doc_name, action, fields_json, hwm`` for every difference.

    Documents newer than the export get the action ``keep``. ``hwm`` is the high-water mark after
    the repair.
    """
    actions = _repair_and_verify(source, destination, exported_at)
    actions_with_hwm = actions.join(destination.journal(), "journal_key", "left")
    return actions_with_hwm.select("doc_name", "action", "fields_json", "hwm")


def explain_differences(
    source: DataFrame,
    destination: DataFrame,
    journal: DataFrame,
    versions: DataFrame,
    *,
    source_database: Database,
    sync_start: Instant,
    exported_at: Instant,
) -> DataFrame:
    """Annotate each difference between two exports with source history from `get_known_versions`.

    ``scanned`` is true if the backfill read the document, ``hwm`` is its high-water mark, and
    ``last_delivered`` is its latest commit received by the sink as of the export. ``in_flight`` is
    true if a newer commit was still pending, in which case the difference resolves without repair.
    """
    doc_diffs = diff_documents(union_exports(source, destination), ["update_time"])
    journal_key = names.journal_key(source_database.name_of("rel_path"))
    differences = materialize(
        doc_diffs.withColumn("journal_key", journal_key), "differences"
    )

    export_time = instant(exported_at)
    commit_time = F.col("commit_time")
    is_expected = (
        (F.col("origin") == LIVE)
        & (commit_time > instant(sync_start))
        & (commit_time <= export_time)
    )
    is_delivered = F.col("received_at") <= export_time
    history = versions.select(
        "journal_key",
        (F.col("origin") == BACKFILL).alias("scanned"),
        F.when(is_expected & is_delivered, commit_time).alias("last_delivered"),
        F.when(is_expected & ~is_delivered, commit_time).alias("last_pending"),
    ).unionByName(journal, allowMissingColumns=True)
    diff_keys, is_small = broadcast_if_small(differences.select("journal_key"))
    if is_small:
        history = history.join(diff_keys, "journal_key", "left_semi")
    history_summary = history.groupBy("journal_key").agg(
        *[
            F.max(name).alias(name)
            for name in ("scanned", "hwm", "last_delivered", "last_pending")
        ]
    )

    last_pending = F.col("last_pending")
    return differences.join(history_summary, "journal_key", "left").select(
        "rel_path",
        "kind",
        F.col("src_update_time").alias("src_time"),
        or_default("scanned", False).alias("scanned"),
        "hwm",
        "last_delivered",
        F.coalesce(
            last_pending > F.col("last_delivered"), last_pending.isNotNull()
        ).alias("in_flight"),
    )


def _repair_and_verify(
    source: DataFrame, destination: Destination, exported_at: Instant | None
) -> DataFrame:
    """Plan an action for each difference, apply the actions, and verify the result."""
    planned = materialize(
        _plan_actions(source, destination, exported_at), "differences"
    )
    action = F.col("action")
    is_write = action.isin(CREATE, OVERWRITE)
    writes = (
        key_by_path(source).drop("doc_name").join(planned.filter(is_write), "rel_path")
    )
    actions = writes.unionByName(planned.filter(~is_write), allowMissingColumns=True)
    actions = materialize(actions, "actions")
    as_of = F.col("update_time")
    if exported_at is not None:
        as_of = F.when(is_write, as_of).otherwise(instant(exported_at))
    corrections = actions.filter(action != KEEP).withColumns(
        {"deleted": ~is_write, "as_of": as_of}
    )
    if destination.correct(corrections):
        remaining = (
            _plan_actions(source, destination, exported_at)
            .filter(action != KEEP)
            .count()
        )
        if remaining:
            raise RepairFailedError(
                f"{remaining} documents still differ from the source"
            )
    return actions.withColumn("doc_name", destination.database.name_of("rel_path"))


def _plan_actions(
    source: DataFrame, destination: Destination, exported_at: Instant | None
) -> DataFrame:
    """Return ``rel_path, journal_key, action`` for each document that differs."""
    journal_key = names.journal_key(destination.source.name_of("rel_path"))
    differences = diff_documents(
        union_exports(source, destination.documents())
    ).withColumn("journal_key", journal_key)
    kind = F.col("kind")
    action = (
        F.when(kind == MISSING, CREATE).when(kind == EXTRA, DELETE).otherwise(OVERWRITE)
    )
    if exported_at is not None:
        hwm = F.col("hwm")
        export_time = instant(exported_at)
        is_newer = (hwm > export_time) | (hwm == export_time) & (F.col("hwm_nanos") > 0)
        newer_rows = destination.rows().filter(is_newer).select("journal_key", "hwm")
        differences = differences.join(newer_rows, "journal_key", "left")
        action = F.when(hwm.isNotNull(), KEEP).otherwise(action)
    return differences.select("rel_path", "journal_key", action.alias("action"))
