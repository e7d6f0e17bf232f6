"""Audit tables and logs that record how a destination processed each batch of changes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.files.scratch import cached
from tidemark.functions import names
from tidemark.functions.instants import (
    MINUTE,
    Instant,
    floor_time,
    instant,
    lag_ms,
    parse_instant,
)
from tidemark.operators import marks
from tidemark.operators.rollup import Rollup
from tidemark.sinks.merged import MergedTable
from tidemark.sinks.store import LogEntries, Store
from tidemark.sources.changes import LIVE, quarantine_records
from tidemark.sources.logs import BACKFILL_SERVICE, SINK_SERVICE
from tidemark.sources.tables import SINK_LOGS, Table

METRIC_LOG = "log"

_APPLIED = Table(
    "applied",
    "origin string, seq bigint, rel_path string, commit_time timestamp, committed_at timestamp, "
    "delivery_lag_ms bigint, commit_lag_ms bigint",
)

_LATEST_TIMESTAMP_COLUMNS = ("last_received", "last_handled")
_OPERATIONS_ROLLUP = Rollup(
    ["origin", "minute_start", "op"],
    {"n": F.sum, "sum_ms": F.sum, "min_ms": F.min, "max_ms": F.max}
    | dict.fromkeys(_LATEST_TIMESTAMP_COLUMNS, F.max),
)
_OPERATIONS_SCHEMA = (
    "origin string, minute_start timestamp, op string, n bigint, sum_ms decimal(38,0), "
    "min_ms bigint, max_ms bigint, last_received timestamp, last_handled timestamp"
)

_DOCUMENT_COUNTS_ROLLUP = Rollup(["journal_key"], {"applied": F.sum, "skipped": F.sum})
_DOCUMENT_COUNTS_SCHEMA = "journal_key string, applied bigint, skipped bigint"

_LEDGER_ROLLUP = Rollup(["origin", "unit", "outcome"], {"n": F.sum})
_LEDGER_SCHEMA = "origin string, unit string, outcome string, n bigint"

_QUARANTINE_SCHEMA = "origin string, seq bigint, reason string, evidence string"


class AuditTables:
    """Audit tables and logs, appended to in the same commit as each batch's documents."""

    def __init__(self, store: Store, *, tally_documents: bool, keep_log: bool) -> None:
        self._store = store
        self._tally_documents = tally_documents
        self._keep_log = keep_log
        self._operations = MergedTable(
            store, "operations", _OPERATIONS_ROLLUP, _OPERATIONS_SCHEMA
        )
        self.tallies = MergedTable(
            store, "tallies", _DOCUMENT_COUNTS_ROLLUP, _DOCUMENT_COUNTS_SCHEMA
        )
        self.ledger = MergedTable(store, "ledger", _LEDGER_ROLLUP, _LEDGER_SCHEMA)
        self.quarantine = MergedTable(
            store, "quarantine", lambda df: df.distinct(), _QUARANTINE_SCHEMA
        )
        self.tables = (self._operations, self.tallies, self.ledger, self.quarantine)

    def operations(self) -> DataFrame:
        """Return counts and lag statistics by origin, arrival minute and outcome."""
        return self._operations.read().drop(*_LATEST_TIMESTAMP_COLUMNS)

    def was_busy(self, now: Instant, lookback: timedelta) -> bool:
        """Return whether a live change arrived or was processed in the ``lookback`` up to ``now``."""

        def is_recent(column_name: str) -> Column:
            return F.col(column_name) > instant(parse_instant(now) - lookback)

        was_received = is_recent("last_received") & (
            F.col("minute_start") <= instant(now)
        )
        was_processed = is_recent("last_handled") & (
            F.col("last_handled") <= instant(now)
        )
        operations_df = self._store.read(self._operations.name, _OPERATIONS_SCHEMA)
        return not operations_df.filter(
            (F.col("origin") == LIVE) & (was_received | was_processed)
        ).isEmpty()

    def metric_log(self) -> DataFrame:
        """Read the metric log."""
        return SINK_LOGS.read(
            self._store.spark, str(self._store.log_folder(METRIC_LOG))
        )

    def applied_changes(self) -> DataFrame:
        """Read the log of applied changes."""
        return _APPLIED.read(
            self._store.spark, str(self._store.log_folder(_APPLIED.name))
        )

    @contextmanager
    def entries(
        self, changes_df: DataFrame, classified_df: DataFrame
    ) -> Iterator[tuple[dict[str, DataFrame], LogEntries | None]]:
        """Yield a batch's audit rows by table name, and a log entry builder if logging is enabled."""
        has_units = "unit" in changes_df.columns
        columns = [
            "origin",
            "journal_key",
            "usable",
            "received_at",
            "commit_time",
            "op",
        ]
        columns += ["unit"] * has_units + ["seq", "doc_name"] * self._keep_log
        outcomes_df = classified_df.select(*columns)
        is_reused = self._tally_documents or self._keep_log or has_units
        with cached(outcomes_df) if is_reused else nullcontext():
            tables = {
                self._operations.name: _build_operation_rows(outcomes_df),
                self.quarantine.name: quarantine_records(changes_df),
            }
            if self._tally_documents:
                tables[self.tallies.name] = _build_document_count_rows(outcomes_df)
            if has_units:
                tables[self.ledger.name] = _build_ledger_rows(changes_df, outcomes_df)
            yield tables, (
                (lambda now: _build_log_rows(outcomes_df, now))
                if self._keep_log
                else None
            )


def _build_operation_rows(outcomes_df: DataFrame) -> DataFrame:
    minute = floor_time("received_at", MINUTE).alias("minute_start")
    last_received = F.max("received_at").alias("last_received")
    stats_df = marks.compute_operation_statistics(
        outcomes_df, "origin", minute, "op", also=[last_received]
    )
    return stats_df.withColumn("last_handled", F.current_timestamp())


def _build_document_count_rows(outcomes_df: DataFrame) -> DataFrame:
    is_applied = marks.is_applied()
    counts = F.count_if(is_applied).alias("applied"), F.count_if(~is_applied).alias(
        "skipped"
    )
    return outcomes_df.filter("usable").groupBy("journal_key").agg(*counts)


def _build_ledger_rows(changes_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    unusable_df = changes_df.filter("NOT usable AND NOT too_early").select(
        "origin", "unit", "status"
    )
    records_df = outcomes_df.selectExpr("origin", "unit", "op AS outcome").union(
        unusable_df
    )
    return (
        records_df.filter("unit IS NOT NULL")
        .groupBy(*_LEDGER_ROLLUP.keys)
        .agg(F.count("*").alias("n"))
    )


def _build_log_rows(
    outcomes_df: DataFrame, committed_at: datetime
) -> dict[str, DataFrame]:
    now = instant(committed_at)
    id_columns = [
        name for name in ("origin", "unit", "seq") if name in outcomes_df.columns
    ]
    # Log the backfill as a separate service so that document age is not mistaken for live lag.
    service = F.when(F.col("origin") == LIVE, SINK_SERVICE).otherwise(BACKFILL_SERVICE)
    metric_log_df = outcomes_df.withColumn(
        "message", F.explode(marks.metric_messages())
    ).select(
        F.xxhash64(*id_columns, "message").alias("entry_id"),
        F.col("received_at").alias("logged_at"),
        now.alias("ingested_at"),
        service.alias("service_name"),
        F.lit(None).cast("string").alias("instance_id"),
        F.lit("INFO").alias("severity"),
        "message",
    )
    applied_df = outcomes_df.filter(marks.is_applied()).select(
        "origin",
        "seq",
        names.relative_path("doc_name").alias("rel_path"),
        "commit_time",
        now.alias("committed_at"),
        lag_ms("received_at", "commit_time").alias("delivery_lag_ms"),
        lag_ms(now, "commit_time").alias("commit_lag_ms"),
    )
    return {METRIC_LOG: metric_log_df, _APPLIED.name: applied_df}
