"""Commands that verify the destination against the source, repair it and finalize the migration."""

from __future__ import annotations

from argparse import Namespace
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tidemark.cli import options
from tidemark.cli.options import command, optional, read_documents, required
from tidemark.functions.instants import parse_instant
from tidemark.functions.names import SHARD_COUNT
from tidemark.plans import verify
from tidemark.plans.cutover import finalize
from tidemark.plans.diffs import diff_at_read_time
from tidemark.plans.history import get_snapshots_as_of, get_known_versions
from tidemark.plans.repair import repair
from tidemark.plans.report import write_report
from tidemark.sinks.destination import Destination
from tidemark.sinks.store import Store
from tidemark.sources import tables

_DEST_DOCS = required(
    "--dest-docs", "Parquet export of the destination, or its writable folder"
)
_COLLECTION = optional("--collection", "collection id to verify; default: all")
_STRICT = optional(
    "--strict", "use checksums that cover names and structure", action="store_true"
)
_REPORT = required("--report", "path of the text report")


def _validate_shard_list(text: str) -> str:
    verify.parse_shards(text)
    return text


@command(
    "verify",
    options.SOURCE_DOCS,
    _DEST_DOCS,
    _COLLECTION,
    optional(
        "--mode", "what to compare", choices=verify.MODES, default=verify.TWO_PASS_MODE
    ),
    optional(
        "--shards",
        "for diff mode, such as 1,23,45",
        type=_validate_shard_list,
        default="",
    ),
    _STRICT,
    options.OUTPUT,
)
def _verify(spark: SparkSession, args: Namespace) -> int:
    """Write the shard manifest (hash mode) or the differing documents to a table."""
    doc_dfs = read_documents(spark, args.source_docs), read_documents(
        spark, args.dest_docs
    )
    result_df = verify.verify(
        *doc_dfs, args.collection, args.mode, args.shards, strict=args.strict
    )
    store = Store(spark, args.output)
    if args.mode == verify.HASH_MODE:
        mismatch_count = store.publish("manifest", result_df).filter("mismatch").count()
        print(f"{mismatch_count} mismatching shards")
    else:
        mismatch_count = store.publish("differences", result_df).count()
        print(f"{mismatch_count} differing documents")
    return int(mismatch_count > 0)


@command(
    "report",
    options.SOURCE_DOCS,
    _DEST_DOCS,
    _COLLECTION,
    _STRICT,
    optional(
        "--max-shards",
        "diff a sample of this many shards",
        type=int,
        default=SHARD_COUNT,
    ),
    optional("--seed", "seed of that sample", type=int, default=0),
    _REPORT,
)
def _report(spark: SparkSession, args: Namespace) -> int:
    """Run two-pass verification and write the text report."""
    doc_dfs = read_documents(spark, args.source_docs), read_documents(
        spark, args.dest_docs
    )
    verification = verify.Verification(*doc_dfs, args.collection, strict=args.strict)
    write_report(verification, args.report, args.max_shards, args.seed)
    print(f"{len(verification.mismatching_shards)} mismatching shards")
    return int(bool(verification.mismatching_shards))


@command(
    "verify-at",
    options.SCAN,
    options.FEED,
    required("--collection", "collection id to verify"),
    options.READ_TIME,
    options.SYNC_START,
    options.OUTPUT,
    optional("--report", "also verify by checksums, and write the text report here"),
)
def _verify_at(spark: SparkSession, args: Namespace) -> int:
    """Compare the source and destination as of a past read time."""
    versions_df = get_known_versions(
        tables.SCAN_RESPONSES.read(spark, args.scan),
        tables.CHANGE_EVENTS.read(spark, args.feed),
    )
    if args.report:
        snapshots = get_snapshots_as_of(versions_df, args.read_time, args.sync_start)
        write_report(verify.Verification(*snapshots, args.collection), args.report)
    diff_df = diff_at_read_time(
        versions_df, args.collection, args.read_time, args.sync_start
    )
    mismatch_count = Store(spark, args.output).publish("differences", diff_df).count()
    print(f"{mismatch_count} differing documents")
    return int(mismatch_count > 0)


@command(
    "repair",
    options.SOURCE_DOCS,
    options.PATH,
    optional(
        "--exported-at", "leave documents changed after this alone", type=parse_instant
    ),
)
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Update the destination to match an export of the source."""
    destination = Destination.open(spark, args.path)
    actions_df = repair(
        read_documents(spark, args.source_docs), destination, args.exported_at
    )
    actions_df.groupBy("action").count().show()


@command(
    "finalize",
    options.SOURCE_DOCS,
    options.PATH,
    optional("--logs", "Parquet log entries; default: the destination's own log"),
    options.SERVICE,
    _COLLECTION,
    _STRICT,
    optional("--now", "the time at which the log must be quiet", type=parse_instant),
    _REPORT,
)
def _finalize(spark: SparkSession, args: Namespace) -> int:
    """Purge the journal only if replication is idle and verification passes."""
    outcome = finalize(
        read_documents(spark, args.source_docs),
        Destination.open(spark, args.path),
        options.read_sink_log(spark, args) if args.logs else None,
        collection=args.collection,
        now=args.now or datetime.now(UTC),
        report_path=args.report,
        strict=args.strict,
    )
    print(outcome)
    return int(not outcome.finished)


COMMANDS = (_verify, _report, _verify_at, _repair, _finalize)
