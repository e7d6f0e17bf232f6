"""Summarize a destination's processing outcomes per scan key range or event file."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.marks import DELETE, NOOP_DELETE, NOOP_WRITE, WRITE
from tidemark.sinks.destination import Destination
from tidemark.sources.changes import BACKFILL, ERROR_STATUSES, FILTERED, IDLE, LIVE

_DOCUMENT_OUTCOME = "document"


def build_range_ledger(destination: Destination) -> DataFrame:
    """Count ``responses`` by outcome and ``documents`` per ``range_id`` of a streaming backfill.

    Each document is attributed to the range whose response wrote it last.
    """
    outcomes = {
        "idle": [IDLE],
        "filtered": [FILTERED],
        "quarantined": ERROR_STATUSES,
        "written": [WRITE],
        "skipped": [NOOP_WRITE],
    }
    return _build_ledger(destination, BACKFILL, outcomes).selectExpr(
        "CAST(unit AS bigint) AS range_id",
        "records AS responses",
        *outcomes,
        "documents",
    )


def build_file_ledger(destination: Destination) -> DataFrame:
    """Count ``lines`` by outcome and ``documents`` per ``file_name`` of an event file sync.

    ``unused`` counts lines that contain no change after the sync start. Each document is attributed
    to the file that wrote it last.
    """
    outcomes = {
        "writes": [WRITE],
        "deletes": [DELETE],
        "stale": [NOOP_WRITE, NOOP_DELETE],
    }
    return _build_ledger(destination, LIVE, outcomes).selectExpr(
        "unit AS file_name",
        "records AS lines",
        *outcomes,
        "records - writes - deletes - stale AS unused",
        "documents",
    )


def _build_ledger(
    destination: Destination, origin: str, outcomes: Mapping[str, Sequence[str]]
) -> DataFrame:
    def sum_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    documents = destination.live_rows().selectExpr(
        "origin", "unit", f"'{_DOCUMENT_OUTCOME}'", "1L"
    )
    entries = destination.ledger().union(documents)
    outcome = F.col("outcome")
    return (
        entries.filter((F.col("origin") == origin) & F.isnotnull("unit"))
        .groupBy("unit")
        .agg(
            sum_if(outcome != _DOCUMENT_OUTCOME).alias("records"),
            *[
                sum_if(outcome.isin(*statuses)).alias(name)
                for name, statuses in outcomes.items()
            ],
            sum_if(outcome == _DOCUMENT_OUTCOME).alias("documents"),
        )
    )
