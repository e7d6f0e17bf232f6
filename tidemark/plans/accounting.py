"""Derive a sink's operation counts, lag metrics and log lines from its input alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.instants import EXACT_TIME_OPTIONS
from tidemark.functions.metric_lines import LAG, POTENTIAL_LAG
from tidemark.operators.marks import (
    OPERATIONS,
    classify,
    is_applied,
    metric_messages,
    compute_operation_statistics,
)
from tidemark.sources.changes import ORIGINS, combine

_LOG_FILE_OPTIONS = {"sep": "\t", **EXACT_TIME_OPTIONS}


def count_operations(live_df: DataFrame, scan_df: DataFrame) -> DataFrame:
    """Return ``source, op, n`` for every combination, assuming both writers share one journal."""
    classified_df = classify(combine(live_df, scan_df))
    zero_counts = (
        live_df.sparkSession.range(0, 1, numPartitions=1)
        .select(F.explode(F.lit(list(ORIGINS))).alias("origin"))
        .select(
            "origin",
            F.explode(F.lit(list(OPERATIONS))).alias("op"),
            F.lit(0).alias("n"),
        )
    )
    unit_counts = classified_df.select("origin", "op", F.lit(1).alias("n"))
    source = F.col("origin").alias("source")
    return (
        unit_counts.unionByName(zero_counts)
        .groupBy(source, "op")
        .agg(F.sum("n").alias("n"))
    )


def compute_lag_distribution(live_df: DataFrame, scan_df: DataFrame) -> DataFrame:
    """Compute the lag of applied mutations and the potential lag of skipped ones, per source.

    Each source is replayed against its own journal.
    """
    combined_df = live_df.unionByName(scan_df, allowMissingColumns=True)
    changes = combined_df.withColumn("own_key", F.concat_ws("/", "rel_path", "origin"))
    measure = F.when(is_applied(), LAG).otherwise(POTENTIAL_LAG).alias("measure")
    source = F.col("origin").alias("source")
    return compute_operation_statistics(
        classify(changes, key="own_key"), source, measure
    )


def metric_lines(classified_df: DataFrame) -> DataFrame:
    """Return ``seq, message, logged_at``: a count line per change, plus a lag line if applied."""
    message = F.explode(metric_messages()).alias("message")
    return classified_df.select("seq", message, F.col("received_at").alias("logged_at"))


def write_log_files(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write `metric_lines` as text logs to a new directory, then read them back.

    Each line contains the timestamp, change id and message, separated by tabs.
    """
    log_df = lines.select("logged_at", "seq", "message")
    log_df.write.options(**_LOG_FILE_OPTIONS, extension="log").csv(output_dir)
    reader = lines.sparkSession.read.schema(log_df.schema).options(**_LOG_FILE_OPTIONS)
    return reader.csv(output_dir, mode="FAILFAST").select(*lines.columns)
