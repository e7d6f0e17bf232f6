"""Validate a migration's start times and finalize its cutover.

The live sync handles commits after the sync start, and the backfill handles those up to it. To
avoid a gap between the two, the scan must read the source well after the sync start.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import or_default
from tidemark.functions.instants import EPOCH, Instant, instant, parse_instant
from tidemark.plans.log_metrics import QUIET_SPAN, count_recent_operations
from tidemark.plans.report import write_split_report
from tidemark.plans.verify import Verification
from tidemark.sinks.destination import Destination
from tidemark.sources.changes import BACKFILL, LIVE

# Minimum delay between the sync start and the start of the scan.
SETTLING_TIME = timedelta(minutes=2)


class BackfillTooEarlyError(ValueError):
    """The scan started too early and may miss commits that the live sync discards."""


def validate_backfill_start(sync_start: Instant, backfill_start: Instant) -> None:
    """Raise if the backfill starts earlier than ``SETTLING_TIME`` after the sync start."""
    earliest = parse_instant(sync_start) + SETTLING_TIME
    if parse_instant(backfill_start) < earliest:
        raise BackfillTooEarlyError(
            f"the backfill starts at {backfill_start}, but may not before {earliest.isoformat()}"
        )


def get_scan_start(scan_responses: DataFrame) -> Instant | None:
    """Return the scan's earliest read time, or ``None`` if the scan is empty."""
    first_read_us = scan_responses.agg(F.unix_micros(F.min("read_time"))).first()[0]
    return (
        None if first_read_us is None else EPOCH + timedelta(microseconds=first_read_us)
    )


def preview_sync_start_cutoffs(
    change_events: DataFrame, cutoffs: Mapping[str, Instant | None]
) -> DataFrame:
    """Count the events the live sink would pass, discard and fail on for each named sync start.

    ``None`` means the sync start is not set yet. All cutoffs are evaluated in a single pass.
    """
    event_time = F.col("event_time")

    def summarize_cutoff(name: str, sync_start: Instant | None) -> Column:
        after_cutoff = (
            F.lit(False) if sync_start is None else event_time > instant(sync_start)
        )
        return F.struct(
            F.lit(name).alias("setting"),
            F.count_if(after_cutoff).alias("passed"),
            F.count_if(event_time.isNotNull() & ~after_cutoff).alias("discarded"),
            F.count_if(event_time.isNull()).alias("failed"),
            F.min(F.when(after_cutoff, event_time)).alias("first_passed"),
        )

    return _aggregate_and_unpivot(
        change_events, [summarize_cutoff(*cutoff) for cutoff in cutoffs.items()]
    )


def check_sync_starts(
    scan_responses: DataFrame, versions: DataFrame, candidates: Sequence[Instant]
) -> DataFrame:
    """Report whether the scan ran late enough for each candidate sync start, and the impact.

    ``stale_documents`` counts source documents from `get_known_versions` whose last commit came
    after they were scanned but not after the candidate, so neither writer would replicate it.
    """
    starts = sorted({parse_instant(candidate) for candidate in candidates})
    range_counts = scan_responses.groupBy("range_id").agg(
        F.array(
            *[
                F.count_if(F.col("read_time") < instant(start + SETTLING_TIME))
                for start in starts
            ]
        ).alias("early")
    )
    early_read_aggs = [
        F.struct(
            instant(start).alias("sync_start"),
            or_default(F.sum(F.get("early", index)), 0).alias("early_responses"),
            F.count_if(F.get("early", index) > 0).alias("early_ranges"),
        )
        for index, start in enumerate(starts)
    ]

    latest_commits = versions.groupBy("rel_path").agg(
        *[
            F.max(F.when(F.col("origin") == origin, F.col("commit_time"))).alias(origin)
            for origin in (LIVE, BACKFILL)
        ]
    )
    stale_doc_aggs = [
        F.struct(
            instant(start).alias("sync_start"),
            F.count_if(F.col(LIVE) <= instant(start)).alias("stale_documents"),
        )
        for start in starts
    ]
    return (
        _aggregate_and_unpivot(range_counts, early_read_aggs)
        .withColumn("safe", F.col("early_responses") == 0)
        .join(
            _aggregate_and_unpivot(
                latest_commits.filter(F.col(LIVE) > F.col(BACKFILL)), stale_doc_aggs
            ),
            "sync_start",
        )
    )


@dataclass(frozen=True)
class CutoverOutcome:
    """The result of `finalize`. ``obstacles`` lists the reasons the cutover was blocked, if any."""

    collection_id: str | None
    recent_ops: int
    src_docs: int
    dst_docs: int
    mismatching_shards: int
    finished: bool
    journal_entries: int
    obstacles: tuple[str, ...]


def finalize(
    source: DataFrame,
    destination: Destination,
    sink_entries: DataFrame | None = None,
    *,
    collection: str | None,
    now: Instant,
    report_path: str,
    strict: bool = False,
    cautious: bool = True,
) -> CutoverOutcome:
    """Finalize a migration, purging the journal only if the sink is idle and verification passes.

    The journal protects against late-arriving changes, so it is otherwise left intact. Idleness is
    determined from ``sink_entries``, which defaults to the destination's own log.

    A wrong log or a mistyped collection would pass both checks vacuously. With ``cautious`` (the
    default), the purge is therefore also blocked if the destination's own counts show a recent
    live change, if it is written to during verification, or if no source document was examined.
    """
    log_df = destination.metric_log() if sink_entries is None else sink_entries
    recent_ops = count_recent_operations(log_df, now)
    commits_before = destination.store.commit_count()
    verification = Verification(
        source, destination.documents(), collection, strict=strict
    )
    write_split_report(verification, report_path)
    checks = {
        "the log shows recent live operations": recent_ops > 0,
        "shards mismatch": bool(verification.mismatching_shards),
    }
    if cautious:
        checks |= {
            "the destination has had recent live changes": destination.was_busy(
                now, QUIET_SPAN
            ),
            "the destination is still written to": destination.store.commit_count()
            != commits_before,
            "no source document was examined": verification.source_count == 0,
        }
    blockers = tuple(reason for reason, failed in checks.items() if failed)
    if not blockers:
        destination.purge_journal()
    return CutoverOutcome(
        collection_id=collection,
        recent_ops=recent_ops,
        src_docs=verification.source_count,
        dst_docs=verification.destination_count,
        mismatching_shards=len(verification.mismatching_shards),
        finished=not blockers,
        journal_entries=destination.journal().count(),
        obstacles=blockers,
    )


def _aggregate_and_unpivot(df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    """Compute several structs of aggregates in a single pass and return one row per struct."""
    return df.agg(F.array(*aggregates).alias("results")).select(F.inline("results"))
