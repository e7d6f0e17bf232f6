"""Commands that monitor a migration or export its data."""

from __future__ import annotations

from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.cli import options
from tidemark.cli.options import (
    command,
    optional,
    read_documents,
    read_sink_log,
    required,
)
from tidemark.plans import dashboard, history, log_metrics, probes
from tidemark.plans.inventory import export_collection
from tidemark.queries.catalogue import all_queries
from tidemark.sinks.destination import Destination
from tidemark.sinks.store import Store
from tidemark.sources import tables
from tidemark.sources.changes import LIVE
from tidemark.sources.logs import filter_sink_entries
from tidemark.streaming.monitors import FirstSeenMonitor, PanelMonitor, QuietMonitor
from tidemark.streaming.runner import StreamOptions

_SHOWN_ROWS = 50
_SHOWN_BATCHES = 5
_PARQUET = optional(
    "--parquet", "write all rows to this new folder, rather than print the first"
)
_MONITORS = {
    "throughput": (
        tables.SINK_LOGS,
        partial(PanelMonitor, panel=dashboard.LIVE_THROUGHPUT),
    ),
    "lag": (tables.SINK_LOGS, partial(PanelMonitor, panel=dashboard.MEAN_LAG)),
    "quiet": (tables.SINK_LOGS, QuietMonitor),
    "backfill": (
        tables.METRIC_POINTS,
        partial(PanelMonitor, panel=dashboard.BACKFILL_PROGRESS),
    ),
    "probes": (tables.PROBE_POLLS, FirstSeenMonitor),
}


@command("status", options.PATH)
def _status(spark: SparkSession, args: Namespace) -> None:
    """Print the destination's operation counts, latest commit lags and quarantine counts."""
    destination = Destination.open(spark, args.path)
    mean_lag = (F.sum("sum_ms") / F.sum("n")).cast("long").alias("mean_lag_ms")
    totals_df = (
        destination.operations()
        .groupBy("origin", "op")
        .agg(F.sum("n").alias("n"), mean_lag)
    )
    totals_df.orderBy("origin", "op").show()
    live_df = destination.applied_changes().filter(F.col("origin") == LIVE)
    lag_df = live_df.groupBy("committed_at").agg(
        F.max("commit_lag_ms").alias("max_commit_lag_ms")
    )
    lag_df.orderBy(F.desc("committed_at")).show(_SHOWN_BATCHES)
    destination.quarantine().groupBy("origin", "reason").count().show()


@command("timeline", options.PATH, _PARQUET)
def _timeline(spark: SparkSession, args: Namespace) -> None:
    """Show per-minute live throughput, lag and backfill progress from the destination's log."""
    timeline_df = log_metrics.migration_timeline(
        Destination.open(spark, args.path).metric_log()
    )
    _show_or_write(timeline_df.orderBy(F.desc("minute_start")), args.parquet)


@command(
    "export",
    required("--docs", "Parquet export, or folder of a writable destination"),
    optional("--collection", "export only this collection group, sorted by name"),
    required("--parquet", "new folder for the Parquet files"),
)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export documents as plain Parquet files."""
    documents_df = read_documents(spark, args.docs)
    if args.collection is None:
        documents_df.write.parquet(args.parquet)
    else:
        export_collection(documents_df, args.collection, args.parquet)


@command("snapshot", options.SCAN, options.FEED, options.READ_TIME, _PARQUET)
def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """Reconstruct a snapshot of the source as of the given read time."""
    versions_df = history.get_known_versions(
        tables.SCAN_RESPONSES.read(spark, args.scan),
        tables.CHANGE_EVENTS.read(spark, args.feed),
    )
    _show_or_write(history.snapshot(versions_df, args.read_time), args.parquet)


@command("metrics", *options.LOG_OPTIONS, options.OUTPUT)
def _metrics(spark: SparkSession, args: Namespace) -> None:
    """Aggregate the sink log into per-minute metric series."""
    log_metrics.publish_metric_series(
        read_sink_log(spark, args), Store(spark, args.output)
    )


@command(
    "dashboard",
    *options.LOG_OPTIONS,
    required("--points", "Parquet metric points"),
    options.OUTPUT,
)
def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh the metrics for the four dashboard panels."""
    points_df = tables.METRIC_POINTS.read(spark, args.points)
    panels_df = dashboard.build_all_panels(read_sink_log(spark, args), points_df)
    Store(spark, args.output).publish("panels", panels_df)


@command(
    "watch",
    optional("monitor", "one of: %(choices)s", choices=_MONITORS, metavar="MONITOR"),
    required("--input", "folder in which the monitor's Parquet input arrives"),
    options.SERVICE,
    options.TRIGGER_INTERVAL,
    options.OUTPUT,
    _PARQUET,
)
def _watch(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a monitor from new input files and print its latest rows."""
    table, make_monitor = _MONITORS[args.monitor]
    stream_df = table.read_stream(spark, args.input)
    if table is tables.SINK_LOGS:
        stream_df = filter_sink_entries(stream_df, args.service)
    monitor = make_monitor(Store(spark, args.output))
    monitor.start(stream_df, StreamOptions(args.every)).awaitTermination()
    result_df = monitor.read()
    _show_or_write(
        result_df.orderBy(F.desc(result_df.columns[0]), *result_df.columns[1:]),
        args.parquet,
    )


@command(
    "lag-report",
    required("--cycles", "Parquet probe cycles"),
    required("--polls", "Parquet probe polls"),
    options.OUTPUT,
    _PARQUET,
)
def _lag_report(spark: SparkSession, args: Namespace) -> None:
    """Report probe lag percentiles, both overall and per cycle."""
    cycles_df = tables.PROBE_CYCLES.read(spark, args.cycles)
    polls_df = tables.PROBE_POLLS.read(spark, args.polls)
    stats_df = probes.lag_report(cycles_df, polls_df, Store(spark, args.output))
    _show_or_write(stats_df.orderBy("cycle_id"), args.parquet)


@command(
    "show",
    required("--store", "folder of a store"),
    required("--table", "a table"),
    _PARQUET,
)
def _show(spark: SparkSession, args: Namespace) -> None:
    """Show a result table written by another command."""
    _show_or_write(Store(spark, args.store).read(args.table), args.parquet)


@command(
    "query",
    optional(
        "name", "one of: %(choices)s", choices=sorted(all_queries()), metavar="NAME"
    ),
    required("--data", "folder with one <table>.parquet for each input table"),
    _PARQUET,
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query."""
    _show_or_write(all_queries()[args.name](spark, args.data), args.parquet)


def _show_or_write(df: DataFrame, output_dir: str | None) -> None:
    if output_dir is None:
        df.show(_SHOWN_ROWS, truncate=80)
    else:
        df.write.parquet(output_dir)


COMMANDS = (
    _status,
    _timeline,
    _export,
    _snapshot,
    _metrics,
    _dashboard,
    _watch,
    _lag_report,
    _show,
    _query,
)
