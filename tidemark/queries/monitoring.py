"""Queries over sink logs, monitoring time series and lag probes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.instants import Schedule
from tidemark.plans import anomalies, dashboard, load_model, log_metrics, probes
from tidemark.queries import scenario
from tidemark.queries.scenario import load_sink_log
from tidemark.sources.logs import extract_metric_records
from tidemark.sources.tables import METRIC_POINTS, PROBE_CYCLES, PROBE_POLLS


def parse_metric_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract metrics and their labels from log entries, retaining invalid values as null."""
    return (
        extract_metric_records(load_sink_log(spark, sf_dir))
        .drop("instance_id")
        .distinct()
    )


def log_based_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish per-minute time series of operation counts, lag and potential lag."""
    return log_metrics.publish_metric_series(
        load_sink_log(spark, sf_dir), scenario.create_scratch_store(spark)
    )


def dashboard_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute and publish the metrics for the dashboard's four panels."""
    panels_df = dashboard.build_all_panels(
        load_sink_log(spark, sf_dir), METRIC_POINTS.load(spark, sf_dir)
    )
    return scenario.create_scratch_store(spark).publish("panels", panels_df)


def live_throughput_sliding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute live operations per second over a one-minute window sliding every ten seconds."""
    return dashboard.sliding_throughput().compute(load_sink_log(spark, sf_dir))


def database_ops_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute write and delete rates per database over five-minute intervals."""
    return dashboard.compute_database_rates(
        METRIC_POINTS.load(spark, sf_dir), timedelta(minutes=5)
    )


def lag_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build histograms of logged lag using the standard buckets and 250 ms buckets."""
    fine_layout = log_metrics.BucketLayout("fine", offset=100, width=250, finite=20)
    return log_metrics.lag_histogram(
        load_sink_log(spark, sf_dir), [log_metrics.STANDARD_LAYOUT, fine_layout]
    )


def lag_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact percentiles of logged lag, per hour and overall."""
    return log_metrics.compute_lag_percentiles(load_sink_log(spark, sf_dir))


def propagation_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check every 30 seconds whether propagation is idle and whether metrics are being reported."""
    schedule = Schedule(
        scenario.MONITORING_START, scenario.MONITORING_END, timedelta(seconds=30)
    )
    return log_metrics.check_propagation(load_sink_log(spark, sf_dir), schedule)


def lag_load_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a regression model of median lag against sink load in steady state."""
    return load_model.fit_load_model(
        load_model.build_minute_profile(load_sink_log(spark, sf_dir))
    )


def lag_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the minutes and instances with anomalous lag or throughput."""
    return anomalies.find_anomalies(load_sink_log(spark, sf_dir))


def lag_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish probe lag percentiles per cycle and overall, with timeouts flagged."""
    cycles_df = PROBE_CYCLES.load(spark, sf_dir)
    polls_df = PROBE_POLLS.load(spark, sf_dir)
    return probes.lag_report(cycles_df, polls_df, scenario.create_scratch_store(spark))


def probe_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count on-time, late and missing probes per cycle."""
    cycles_df = PROBE_CYCLES.load(spark, sf_dir)
    polls_df = PROBE_POLLS.load(spark, sf_dir)
    return probes.compute_completeness(cycles_df, polls_df)
