"""Monitoring tables maintained from streams of logs, counters and probes.

Late rows are never dropped unless a maximum lateness is configured.
"""

from __future__ import annotations

from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.files.scratch import cached
from tidemark.operators import gaps
from tidemark.plans import probes
from tidemark.plans.dashboard import Panel
from tidemark.plans.log_metrics import QUIET_SPAN
from tidemark.sinks.merged import MergedTable
from tidemark.sinks.store import Store
from tidemark.sources.logs import live_operations
from tidemark.streaming.runner import (
    UNTIL_CAUGHT_UP,
    MicroBatch,
    StreamOptions,
    format_interval,
    start_stream,
)


class Monitor(Protocol):
    """A result table maintained by a streaming query."""

    def start(
        self, stream: DataFrame, options: StreamOptions = ..., /
    ) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint."""

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""


def process_available(monitor: Monitor, stream: DataFrame) -> DataFrame:
    """Process all currently available input and return the monitor's result."""
    monitor.start(stream).awaitTermination()
    return monitor.read()


def deduplicate_stream(records: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns. Requires the ``update`` output mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. Partial aggregation
    merges them before the shuffle. A row is new exactly when its min and max batch times are equal.
    """
    return (
        records.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*records.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


class PanelMonitor:
    """Maintains a dashboard panel by adding each batch's per-minute aggregates to a metrics table.

    Deduplication keeps every record in state. ``max_lateness`` bounds that state with a watermark,
    at the cost of dropping records that arrive behind it.
    """

    def __init__(
        self, store: Store, panel: Panel, max_lateness: timedelta | None = None
    ) -> None:
        self._panel = panel
        self._max_lateness = max_lateness
        self._table = MergedTable(store, panel.name, panel.rollup)

    def start(
        self, stream: DataFrame, options: StreamOptions = UNTIL_CAUGHT_UP
    ) -> StreamingQuery:
        """Start updating the panel from its input stream."""
        records = self._panel.records(stream)
        # Set the schema up front so the panel is readable even if no batch ever arrives.
        self._table.schema = self._panel.partial(records).schema
        if self._max_lateness is not None:
            records = records.withWatermark(
                self._panel.time, format_interval(self._max_lateness)
            )

        def commit_batch(batch: MicroBatch) -> None:
            self._table.commit(self._panel.partial(batch.rows), batch.commit_id)

        name, store = self._panel.name, self._table.store
        return start_stream(
            name, deduplicate_stream(records), store, commit_batch, options, "update"
        )

    def read(self) -> DataFrame:
        """Return the panel's metric values."""
        return self._panel.readings(self._table.read())


class FirstSeenMonitor:
    """Tracks the earliest observation of each lag probe, even if polls arrive out of order."""

    _SCHEMA = "cycle_id bigint, probe_id string, first_seen timestamp, lag_ms bigint"

    def __init__(self, store: Store) -> None:
        self._table = MergedTable(store, "probes", probes.earliest, self._SCHEMA)

    def start(
        self, polls: DataFrame, options: StreamOptions = UNTIL_CAUGHT_UP
    ) -> StreamingQuery:
        """Start consuming probe polls. Duplicates don't affect a minimum, so no state is needed."""

        def commit_batch(batch: MicroBatch) -> None:
            self._table.commit(probes.earliest(batch.rows), batch.commit_id)

        return start_stream(
            "probes",
            probes.get_probe_observations(polls),
            self._table.store,
            commit_batch,
            options,
        )

    def read(self) -> DataFrame:
        """Return ``cycle_id, probe_id, first_seen, lag_ms`` for each observed probe."""
        return self._table.read()


class QuietMonitor:
    """Detects gaps in live operations, which indicate an outage or completed propagation."""

    _TABLE = "spells"
    _SCHEMA = "last_seen timestamp, next_seen timestamp, gap_us bigint"

    def __init__(self, store: Store, longer_than: timedelta = QUIET_SPAN) -> None:
        self._store = store
        self._longer_than = longer_than

    def start(
        self, entries: DataFrame, options: StreamOptions = UNTIL_CAUGHT_UP
    ) -> StreamingQuery:
        """Start consuming sink logs. Late entries can split gaps, so each batch recomputes them."""

        def commit_batch(batch: MicroBatch) -> None:
            with cached(batch.rows) as activity_periods:
                tables = {self._TABLE: gaps.spells(activity_periods, self._longer_than)}
                self._store.commit(tables, batch.commit_id, replace=tables)

        activity = gaps.summarize_activity(
            live_operations(entries), "logged_at", self._longer_than
        )
        return start_stream(
            self._TABLE, activity, self._store, commit_batch, options, "complete"
        )

    def read(self) -> DataFrame:
        """Return ``last_seen, next_seen, gap_us`` for each gap. The ongoing gap has no end time."""
        return self._store.read(self._TABLE, self._SCHEMA)
