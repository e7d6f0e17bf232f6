"""Change feed health metrics: lost commits, out-of-order delivery, hot keys and backlog.

Every function takes the feed's decoded mutations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.files.scratch import materialize
from tidemark.functions import names
from tidemark.functions.columns import or_default
from tidemark.functions.instants import Instant, Schedule, gap_us, instant
from tidemark.operators.running import preceding_max, with_window_columns


def find_lost_commits(changes: DataFrame, sync_start: Instant) -> DataFrame:
    """Find undelivered commits after ``sync_start`` that a change references as its predecessor.

    ``noticed_by`` and ``noticed_at`` identify the first delivery that referenced the lost commit.
    """
    explode_commits = (
        "posexplode(array(commit_time, previous_commit)) AS (role, lost_time)"
    )
    commit_refs = changes.selectExpr("rel_path", "seq", "received_at", explode_commits)
    return (
        commit_refs.filter(F.col("lost_time") > instant(sync_start))
        .groupBy("rel_path", "lost_time")
        .agg(
            F.bool_or(F.col("role") == 0).alias("delivered"),
            F.min("seq").alias("noticed_by"),
            F.min_by("received_at", "seq").alias("noticed_at"),
        )
        .filter(~F.col("delivered"))
        .drop("delivered")
    )


def count_duplicate_and_late_deliveries(changes: DataFrame) -> DataFrame:
    """Count duplicate and out-of-order deliveries per root collection.

    A delivery is a duplicate if an earlier one has the same event id. A non-duplicate counts as
    ``overtaken`` if a newer commit for the same document had already arrived.
    """
    with_root = changes.withColumn("root", names.root_collection("rel_path"))
    totals = with_root.groupBy("root").agg(
        F.count("*").alias("deliveries"),
        F.count_distinct("rel_path").alias("documents"),
    )

    windowed = with_window_columns(
        with_root, ["rel_path"], ["seq"], newest=preceding_max("commit_time")
    )
    lateness_us = gap_us("newest", "commit_time")
    delivery = F.struct("root", F.when(lateness_us > 0, lateness_us).alias("behind_us"))
    first_delivery_stats = (
        windowed.groupBy("event_id")
        .agg(F.min_by(delivery, "seq").alias("first"))
        .groupBy(F.col("first.root").alias("root"))
        .agg(
            F.count("*").alias("events"),
            F.count("first.behind_us").alias("overtaken"),
            F.max("first.behind_us").alias("max_behind_us"),
        )
    )
    return totals.join(first_delivery_stats, "root", "left").select(
        "root",
        "deliveries",
        "documents",
        (F.col("deliveries") - or_default("events", 0)).alias("redeliveries"),
        or_default("overtaken", 0).alias("overtaken"),
        "max_behind_us",
    )


def hot_documents(changes: DataFrame, top: int = 100) -> DataFrame:
    """Return the documents with the most commits, where journal write contention is highest."""
    document_stats = materialize(
        changes.groupBy("rel_path", "commit_time")
        .agg(F.count("*").alias("deliveries"))
        .groupBy("rel_path", F.unix_seconds("commit_time"))
        .agg(F.count("*").alias("commits"), F.sum("deliveries").alias("deliveries"))
        .groupBy("rel_path")
        .agg(
            F.sum("commits").alias("commits"),
            F.sum("deliveries").alias("deliveries"),
            F.max("commits").alias("peak_per_second"),
        ),
        "documents",
    )
    total_commits = document_stats.agg(F.sum("commits")).scalar()
    sort_order = [F.desc("commits"), F.asc("rel_path")]
    # The unpartitioned window runs after the limit, so it processes at most `top` rows.
    return (
        document_stats.orderBy(*sort_order)
        .limit(top)
        .select(
            "rel_path",
            F.row_number().over(Window.orderBy(*sort_order)).alias("place"),
            "commits",
            "deliveries",
            "peak_per_second",
            (F.col("commits") / total_commits).alias("share"),
        )
    )


def compute_backlog(changes: DataFrame, schedule: Schedule) -> DataFrame:
    """Compute the pending commit count, document count and oldest pending commit at each check.

    A commit is pending for the range of checks between its commit time and first delivery.
    Identical ranges are aggregated before being exploded into checks, so a long outage does not
    cause a row explosion.
    """
    first_tick = F.col("first")
    last_tick = F.col("last")
    commit_tick = schedule.tick_at_or_after("commit_time")
    arrival_tick = schedule.tick_at_or_after("arrival")
    pending_ranges = (
        changes.groupBy("rel_path", "commit_time")
        .agg(F.min("received_at").alias("arrival"))
        .withColumn("first", F.greatest(commit_tick, F.lit(0)))
        .withColumn("last", F.least(arrival_tick - 1, F.lit(schedule.last_tick)))
        .filter(first_tick <= last_tick)
        .groupBy("rel_path", "first", "last")
        .agg(F.count("*").alias("commits"), F.min("commit_time").alias("oldest"))
    )
    # Count each document once per check by skipping ticks covered by its earlier ranges.
    # The number of distinct ranges per document is bounded by the schedule, not by change volume.
    document_window = Window.partitionBy("rel_path").orderBy("first", "last")
    last_covered_tick = F.max("last").over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    per_check = (
        pending_ranges.withColumn(
            "uncovered_from", F.greatest(first_tick, last_covered_tick + 1)
        )
        .groupBy("first", "last", "uncovered_from")
        .agg(
            F.sum("commits").alias("commits"),
            F.count("*").alias("docs"),
            F.min("oldest").alias("oldest"),
        )
        .withColumn("tick", F.explode(F.sequence(first_tick, last_tick)))
        .groupBy("tick")
        .agg(
            F.sum("commits").alias("pending"),
            F.expr("sum(docs) FILTER (WHERE tick >= uncovered_from)").alias(
                "documents"
            ),
            F.min("oldest").alias("oldest_commit"),
        )
    )
    checks = schedule.checks(changes.sparkSession).join(per_check, "tick", "left")
    return checks.drop("tick").fillna(0, ["pending", "documents"])
