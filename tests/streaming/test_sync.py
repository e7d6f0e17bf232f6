import os
from datetime import UTC, datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support.rows import (
    START,
    at,
    delete,
    dest_name,
    event_line,
    exports,
    fields,
    create_df,
    response,
    collect_sorted_tuples,
    write,
)
from tidemark.plans import dashboard
from tidemark.plans.cutover import BackfillTooEarlyError, finalize
from tidemark.plans.ledgers import build_file_ledger, build_range_ledger
from tidemark.plans.typed_replica import TypedReplica
from tidemark.queries.scenario import create_empty_destination
from tidemark.sources.logs import filter_sink_entries
from tidemark.sources.tables import CHANGE_EVENTS, SCAN_RESPONSES, SINK_LOGS, Table
from tidemark.streaming import sync
from tidemark.streaming.monitors import PanelMonitor, process_available
from tidemark.streaming.replay import replay_feed_with_crash
from tidemark.streaming.runner import StreamOptions, drain

BEFORE, DURING, AFTER = (
    fields({"stage": stage}) for stage in ("before", "during", "after")
)

start_migration = partial(sync.start_migration, backfill_start=at(120))


def counts(destination):
    return dict(collect_sorted_tuples(destination.operations().groupBy("op").sum("n")))


def test_migration_replicates_concurrent_source_changes(inbox, scan_inbox, destination):
    paths = ["a/idle", "a/edited", "a/removed"]
    rows = [response(seq, path, at(-5), BEFORE) for seq, path in enumerate(paths)]
    scan_stream = scan_inbox.deliver(SCAN_RESPONSES, rows)
    changes_during_backfill = [
        write(1, "a/idle", at(-5), BEFORE),
        write(2, "a/edited", at(130), DURING),
        delete(3, "a/removed", at(131)),
    ]
    change_stream = inbox.deliver(CHANGE_EVENTS, changes_during_backfill)
    fast_trigger_options = StreamOptions(timedelta(seconds=0.2))
    start_query = partial(
        start_migration,
        scan_stream,
        change_stream,
        destination,
        START,
        fast_trigger_options,
    )

    query = start_query()
    try:
        assert query.isActive
        changes_after_backfill = [
            write(4, "a/new", at(900), AFTER),
            delete(5, "a/brief", at(902)),
            write(6, "a/brief", at(901)),
        ]
        inbox.deliver(CHANGE_EVENTS, changes_after_backfill)
    finally:
        drain(query)
    drain(start_query())

    assert collect_sorted_tuples(
        destination.live_rows(), "doc_name", "fields_json", "origin"
    ) == [
        (dest_name("a/edited"), DURING, "live"),
        (dest_name("a/idle"), BEFORE, "backfill"),
        (dest_name("a/new"), AFTER, "live"),
    ]
    origin_counts_df = destination.operations().groupBy("origin").sum("n")
    assert collect_sorted_tuples(origin_counts_df) == [("backfill", 3), ("live", 6)]


def test_migration_recovers_from_crash_with_exact_counts_and_emits_metrics(
    spark, inbox, scan_inbox, destination, store, crash_after_commit, tmp_path
):
    started_at = datetime.now(UTC)
    scan_stream = scan_inbox.deliver(SCAN_RESPONSES, [response(1, "a/both", at(5))])
    change_stream = inbox.deliver(
        CHANGE_EVENTS, [write(1, "a/both", at(5), received=at(5.25))]
    )
    crash_after_commit(
        partial(start_migration, scan_stream, change_stream, destination, START)
    )
    assert counts(destination) == {"WRITE": 1, "NOOP_WRITE": 1}
    [first_commit] = collect_sorted_tuples(
        destination.applied_changes(), "committed_at", "rel_path"
    )

    scan_inbox.deliver(SCAN_RESPONSES, [response(2, "a/old", at(-900))])
    start_migration(scan_stream, change_stream, destination, START).awaitTermination()
    assert collect_sorted_tuples(build_range_ledger(destination)) == [
        (0, 2, 0, 0, 0, 1, 1, 1)
    ]
    retained_commit, new_commit = collect_sorted_tuples(
        destination.applied_changes(), "committed_at", "rel_path"
    )
    assert retained_commit == first_commit and started_at < retained_commit[
        0
    ] < new_commit[0] < datetime.now(UTC)
    assert destination.metric_log().count() == 5

    log_stream = filter_sink_entries(
        SINK_LOGS.read_stream(spark, f"{destination.store.root}/log")
    )
    assert collect_sorted_tuples(
        process_available(PanelMonitor(store, dashboard.MEAN_LAG), log_stream)
    ) == [(at(0), 1, 0, 250, 250)]
    source_df = exports(spark, {"a/both": "{}", "a/old": "{}"}, {})[0]
    finalize_migration = partial(
        finalize,
        source_df,
        destination,
        collection="a",
        report_path=f"{tmp_path}/report",
    )
    assert finalize_migration(now=at(100)).recent_ops == 1
    assert finalize_migration(now=datetime.now(UTC) + timedelta(minutes=2)).finished


def test_early_backfill_is_rejected_before_any_stream_starts(
    spark, inbox, scan_inbox, destination
):
    scan_stream = scan_inbox.deliver(SCAN_RESPONSES, [response(1, "a/1", at(-5))])
    with pytest.raises(BackfillTooEarlyError):
        start_migration(
            scan_stream, inbox.deliver(CHANGE_EVENTS, []), destination, at(1)
        )
    assert not spark.streams.active
    assert destination.store.commit_count() == 0


def test_crash_after_commit_does_not_double_count(spark, destination):
    times = [3, 1, 5, 5, 4, 9]
    rows = [
        write(seq, "a/1", at(time)) for seq, time in reversed(list(enumerate(times)))
    ]
    assert (
        replay_feed_with_crash(
            create_df(spark, CHANGE_EVENTS.schema, rows), destination, START
        )
        == 1
    )
    assert destination.store.commit_count() == 3
    assert counts(destination) == {"WRITE": 3, "NOOP_WRITE": 3}


def test_replay_from_new_checkpoint_leaves_documents_unchanged(
    inbox, destination, tmp_path
):
    change_stream = inbox.deliver(
        CHANGE_EVENTS, [write(1, "a/1", at(1)), write(2, "a/1", None)]
    )
    for checkpoint in ("first", "second"):
        options = StreamOptions(checkpoint=str(tmp_path / checkpoint))
        sync.start_live_sync(
            change_stream, destination, START, options
        ).awaitTermination()
    assert counts(destination) == {"WRITE": 1, "NOOP_WRITE": 1}
    assert collect_sorted_tuples(destination.quarantine(), "seq", "reason") == [
        (2, "no_time")
    ]


def test_streaming_backfill_resumes_after_crash(inbox, destination, crash_after_commit):
    first_batch = [
        response(1, "a/1", at(-9), BEFORE),
        response(2, "_ShadowJournal/x", at(-9)),
    ]
    stream = inbox.deliver(SCAN_RESPONSES, first_batch)
    crash_after_commit(partial(sync.start_backfill, stream, destination))
    inbox.deliver(
        SCAN_RESPONSES, [response(3, "a/1", at(5), DURING), response(4, "a/2", at(-9))]
    )
    sync.start_backfill(stream, destination).awaitTermination()
    assert collect_sorted_tuples(
        destination.documents(), "doc_name", "fields_json"
    ) == [
        (dest_name("a/1"), DURING),
        (dest_name("a/2"), "{}"),
    ]
    assert counts(destination) == {"WRITE": 3}


def test_progress_events_include_observed_batch_metrics(inbox, destination):
    rows = [
        write(1, "a/1", at(-9)),
        write(2, "a/1", None),
        write(3, "a/1", at(1), received=at(3)),
    ]
    query = sync.start_live_sync(inbox.deliver(CHANGE_EVENTS, rows), destination, START)
    query.awaitTermination()
    metrics = query.lastProgress.observedMetrics["live"].asDict()
    assert metrics == {"records": 3, "mutations": 1, "too_early": 1, "max_lag_ms": 2000}


def test_backlog_is_batched_and_files_with_old_mtime_are_processed(
    spark, inbox, destination
):
    for seq in (1, 2):
        inbox.deliver(CHANGE_EVENTS, [write(seq, f"a/{seq}", at(seq))])
    change_stream = CHANGE_EVENTS.read_stream(spark, str(inbox.folder), batch_bytes=1)
    sync.start_live_sync(change_stream, destination, START).awaitTermination()
    assert destination.store.commit_count() == 2

    inbox.deliver(CHANGE_EVENTS, [write(3, "a/3", at(3))])
    os.utime(inbox.folder / "3.parquet", (1, 1))
    sync.start_live_sync(change_stream, destination, START).awaitTermination()
    assert counts(destination) == {"WRITE": 3}


def test_event_file_sync_orders_events_with_nanosecond_precision(destination, tmp_path):
    events_dir = tmp_path / "events"
    events_dir.mkdir()
    lines_by_file = {
        "z.jsonl": [
            event_line("a/1", "2026-03-10T08:10:00.000000002Z", BEFORE),
            event_line("a/2", "2026-03-10T08:10:00.000000002Z", BEFORE),
            event_line("a/2", "2026-03-10T08:10:00.000000002Z", DURING),
            event_line("a/3", "2026-03-10T08:10:00.000000000Z"),
        ],
        "a.jsonl": [
            event_line("a/1", "2026-03-10T10:10:00.000000003+02:00", AFTER),
            event_line("a/2", "2026-03-10T08:10:00.000000002Z", AFTER),
            # Deliberately malformed line.
            "not json",
        ],
    }
    for name, lines in lines_by_file.items():
        (events_dir / name).write_text("\n".join(lines))
        sync.start_event_file_sync(
            str(events_dir), destination, START
        ).awaitTermination()

    stage_expr = "get_json_object(fields_json, '$.stage.stringValue')"
    assert collect_sorted_tuples(
        destination.rows(), "doc_name", stage_expr, "hwm_nanos"
    ) == [
        (dest_name("a/1"), "after", 3),
        (dest_name("a/2"), "before", 2),
    ]
    assert counts(destination) == {"WRITE": 3, "NOOP_WRITE": 2, "NOOP_TIMEDELAY": 1}
    assert collect_sorted_tuples(destination.quarantine(), "reason", "evidence") == [
        ("unreadable", '{"file_name":"a.jsonl","line_text":"not json"}')
    ]


@pytest.mark.parametrize(("batch_bytes", "batches"), [(1, 2), (None, 1)])
def test_earlier_file_wins_timestamp_tie_regardless_of_batch_size(
    spark, tmp_path, batch_bytes, batches
):
    for mtime, (name, fields_json) in enumerate(
        {"z.jsonl": BEFORE, "a.jsonl": AFTER}.items(), 1
    ):
        (tmp_path / name).write_text(
            event_line("a/1", "2026-03-10T09:00:00Z", fields_json) + "\n\n"
        )
        os.utime(tmp_path / name, (mtime, mtime))
    destination = create_empty_destination(spark)
    query = sync.start_event_file_sync(
        str(tmp_path), destination, START, batch_bytes=batch_bytes
    )
    query.awaitTermination()
    assert destination.store.commit_count() == batches
    assert collect_sorted_tuples(
        destination.documents(), "contains(fields_json, 'before')"
    ) == [(True,)]
    assert collect_sorted_tuples(build_file_ledger(destination)) == [
        ("a.jsonl", 2, 0, 0, 1, 1, 0),
        ("z.jsonl", 2, 1, 0, 0, 1, 1),
    ]


def test_typed_migration_merges_snapshot_with_stream_and_resumes(spark, inbox, store):
    table = Table("changes", "id int, version bigint, value string")
    replica = TypedReplica(
        store, ["id"], "version", ["value"], ["value"], deletes_win=True
    )
    snapshot_df = create_df(
        spark, table.schema, [(1, 3, "old"), (2, 6, "old"), (3, 6, "old")]
    )
    for rows in (
        [(1, 5, "too early"), (2, 6, "tie"), (3, 7, "a write")],
        [(3, 7, "gone")],
    ):
        stream = inbox.deliver(table, rows)
        is_delete = F.col("value") == "gone"
        query = sync.start_typed_migration(
            snapshot_df, stream, replica, is_delete, F.lit(5)
        )
        query.awaitTermination()
    assert store.commit_count() == 3
    assert collect_sorted_tuples(replica.rows(with_origin=True)) == [
        (1, 3, False, "old", "backfill"),
        (2, 6, False, "tie", "live"),
        (3, 7, True, None, "live"),
    ]


def test_typed_sync_applies_change_stream_to_replica(inbox, store):
    table = Table("changes", "id int, version bigint, value string")
    replica = TypedReplica(store, ["id"], "version", ["value"])
    for rows in (
        [(1, 2, "new"), (2, 2, None)],
        [(1, 1, "late"), (2, 1, "late"), (3, 1, "first")],
    ):
        stream = inbox.deliver(table, rows)
        sync.start_typed_sync(
            stream, replica, is_delete=F.isnull("value")
        ).awaitTermination()
    assert collect_sorted_tuples(replica.current()) == [(1, "new"), (3, "first")]
