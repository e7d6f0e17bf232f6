from datetime import timedelta
from functools import partial

from tests.support.awkward import MICROSECOND
from tests.support.rows import (
    at,
    delete,
    exports,
    fields,
    log_entry,
    collect_sorted_tuples,
    write,
)
from tidemark.plans import dashboard
from tidemark.sources import tables
from tidemark.streaming.monitors import (
    FirstSeenMonitor,
    PanelMonitor,
    QuietMonitor,
    process_available,
)


def operation(entry_id, time):
    return log_entry(entry_id, time, "MIGRATION_METRIC: doc_count source=live op=WRITE")


def lag(entry_id, time, lag_ms):
    return log_entry(
        entry_id, time, f"MIGRATION_METRIC: lag_ms source=live lag={lag_ms}"
    )


def test_panel_deduplicates_and_includes_late_rows_after_crash(
    inbox, store, crash_after_commit
):
    first_batch = [
        lag(1, at(0), 10),
        lag(2, at(1), 20),
        lag(2, at(1), 20),
        lag(3, at(86_400), -1),
    ]
    monitor = PanelMonitor(store, dashboard.MEAN_LAG)
    crash_after_commit(
        partial(monitor.start, inbox.deliver(tables.SINK_LOGS, first_batch))
    )
    assert collect_sorted_tuples(monitor.read()) == [
        (at(0), 2, 0, 15.0, 20),
        (at(86_400), 0, 1, None, None),
    ]

    stream = inbox.deliver(tables.SINK_LOGS, [*first_batch, lag(4, at(59), 90)])
    assert collect_sorted_tuples(
        process_available(PanelMonitor(store, dashboard.MEAN_LAG), stream)
    ) == [
        (at(0), 3, 0, 40.0, 90),
        (at(86_400), 0, 1, None, None),
    ]


def test_max_lateness_drops_rows_behind_watermark_and_bounds_state(inbox, store):
    monitor = PanelMonitor(
        store, dashboard.LIVE_THROUGHPUT, max_lateness=timedelta(minutes=10)
    )
    first_batch = [operation(1, at(0)), operation(2, at(3600))]
    process_available(monitor, inbox.deliver(tables.SINK_LOGS, first_batch))
    late_batch = [*first_batch, operation(3, at(1)), operation(4, at(3300))]
    query = monitor.start(inbox.deliver(tables.SINK_LOGS, late_batch))
    query.awaitTermination()
    assert collect_sorted_tuples(monitor.read(), "minute_start", "n") == [
        (at(0), 1),
        (at(3300), 1),
        (at(3600), 1),
    ]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2


def test_sliding_windows_span_batches(inbox, store):
    monitor = PanelMonitor(store, dashboard.sliding_throughput())
    for rows in ([operation(1, at(20))], [operation(1, at(20)), operation(2, at(0))]):
        windows_df = process_available(monitor, inbox.deliver(tables.SINK_LOGS, rows))
    assert collect_sorted_tuples(windows_df, "window_end", "n") == [
        (at(10 * step), n) for step, n in enumerate([1, 1, 2, 2, 2, 2, 1, 1])
    ]


def test_per_worker_mean_spans_batches(inbox, store):
    def metric_point(series_id, second, value):
        return (series_id, "doc_count_write", "backfill-1", None, at(second), value)

    monitor = PanelMonitor(store, dashboard.BACKFILL_PROGRESS)
    first_batch = [metric_point(1, 0, 10), metric_point(1, 20, 20)]
    for rows in (
        first_batch,
        [metric_point(1, 20, 20), metric_point(1, 40, 60), metric_point(2, 0, 5)],
    ):
        panel_df = process_available(monitor, inbox.deliver(tables.METRIC_POINTS, rows))
    assert collect_sorted_tuples(panel_df, "series_count", "documents") == [(2, 35.0)]


def test_first_seen_uses_earliest_poll_regardless_of_arrival_order(inbox, store):
    batches = [
        [(1, "a", at(60), at(0), at(50)), (1, "b", at(30), at(0), at(2))],
        [(1, "a", at(30), None, at(1)), (1, "b", at(60), at(0), at(55))],
    ]
    for rows in batches:
        probes_df = process_available(
            FirstSeenMonitor(store), inbox.deliver(tables.PROBE_POLLS, rows)
        )
    assert collect_sorted_tuples(probes_df) == [
        (1, "a", at(30), None),
        (1, "b", at(30), 2000),
    ]


def test_late_entry_splits_quiet_period(inbox, store, crash_after_commit):
    monitor = QuietMonitor(store)
    assert collect_sorted_tuples(monitor.read()) == []
    stream = inbox.deliver(
        tables.SINK_LOGS, [operation(1, at(0)), operation(2, at(500))]
    )
    crash_after_commit(partial(monitor.start, stream))
    assert collect_sorted_tuples(monitor.read()) == [
        (at(0), at(500), 500_000_000),
        (at(500), None, None),
    ]

    stream = inbox.deliver(
        tables.SINK_LOGS, [operation(3, at(120)), operation(4, at(240) + MICROSECOND)]
    )
    assert collect_sorted_tuples(process_available(monitor, stream)) == [
        (at(120), at(240) + MICROSECOND, 120_000_001),
        (at(240) + MICROSECOND, at(500), 259_999_999),
        (at(500), None, None),
    ]
