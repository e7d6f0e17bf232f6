from pathlib import Path

from tests.support.awkward import MICROSECOND
from tests.support.rows import (
    START,
    at,
    delete,
    create_df,
    log_entry,
    collect_sorted_tuples,
    write,
)
from tidemark.operators.marks import classify, apply_sync_start_cutoff
from tidemark.plans import accounting, dashboard, log_metrics, probes
from tidemark.sources import tables
from tidemark.sources.changes import decode_feed


def test_metrics_round_trip_through_logs_and_publish_idempotently(
    spark, store, tmp_path
):
    feed = [
        write(1, "a/1", at(-1), received=at(0)),
        write(2, "a/1", at(1), received=at(1.25)),
        write(3, "a/1", at(1), received=at(2)),
        delete(4, "a/1", at(9), received=at(8)),
    ]
    changes_df = apply_sync_start_cutoff(
        decode_feed(create_df(spark, tables.CHANGE_EVENTS.schema, feed)), START
    )
    accounting.write_log_files(
        accounting.metric_lines(classify(changes_df)), str(tmp_path / "logs")
    )
    lines = "".join(
        file.read_text() for file in (tmp_path / "logs").glob("*.log")
    ).splitlines()
    assert (
        "2026-03-10T08:10:01.250000Z\t2\tMIGRATION_METRIC: lag_ms source=live lag=250"
        in lines
    )

    entries = [log_entry(entry_id, at(0), line) for entry_id, line in enumerate(lines)]
    log_df = create_df(spark, tables.SINK_LOGS.schema, entries)
    for _ in range(2):
        series_df = log_metrics.publish_metric_series(log_df, store)
    assert collect_sorted_tuples(series_df, "metric", "op", "n", "lag_sum_ms") == [
        *[
            ("doc_count", op, 1, None)
            for op in ("DELETE", "NOOP_TIMEDELAY", "NOOP_WRITE", "WRITE")
        ],
        ("lag_ms", "", 1, 250),
    ]
    assert collect_sorted_tuples(store.read("unusable_lags")) == [(at(0), "lag_ms", 1)]


def test_sliding_window_is_start_exclusive_and_end_inclusive(spark):
    message = "MIGRATION_METRIC: doc_count source=live op=WRITE"
    entries = [log_entry(1, at(0), message), log_entry(2, at(0) + MICROSECOND, message)]
    windows_df = dashboard.sliding_throughput().compute(
        create_df(spark, tables.SINK_LOGS.schema, entries)
    )
    assert collect_sorted_tuples(windows_df, "window_end", "n") == [
        (at(10 * step), n) for step, n in enumerate([1, 2, 2, 2, 2, 2, 1])
    ]


def test_rate_falls_back_to_deletes_only_when_write_data_is_missing(spark):
    points = [
        (1, "write_ops_count", None, "idle", at(0), 0),
        (2, "delete_ops_count", None, "idle", at(0), 60),
        (3, "write_ops_count", None, None, at(0), None),
        (4, "delete_ops_count", None, None, at(0), 120),
    ]
    rates_df = dashboard.compute_database_rates(
        create_df(spark, tables.METRIC_POINTS.schema, points * 2)
    )
    assert collect_sorted_tuples(rates_df, "database_id", "shown_rate") == [
        ("", 2.0),
        ("idle", 0.0),
    ]


def test_timed_out_cycle_logs_warning(spark, store, caplog):
    cycles_df = create_df(
        spark, tables.PROBE_CYCLES.schema, [(1, at(0), 1), (2, at(0), 2)]
    )
    poll_rows = [(1, "a", at(30)), (2, "a", at(600) - MICROSECOND), (2, "b", at(600))]
    polls_df = create_df(
        spark,
        tables.PROBE_POLLS.schema,
        [(*poll, at(0), at(poll[0])) for poll in poll_rows],
    )
    assert collect_sorted_tuples(
        probes.lag_report(cycles_df, polls_df, store),
        "cycle_id",
        "timed_out",
        "n",
        "p50",
    ) == [
        (None, True, 2, 2000),
        (1, False, 1, 1000),
        (2, True, 1, 2000),
    ]
    assert read_logged_warnings(caplog) == ["cycle 2 timed out: found 1 of 2 probes"]


def test_timeout_warnings_are_not_truncated(spark, store, caplog):
    cycles_df = create_df(
        spark, tables.PROBE_CYCLES.schema, [(n, at(0), 1) for n in range(1_001)]
    )
    probes.lag_report(cycles_df, create_df(spark, tables.PROBE_POLLS.schema, []), store)
    expected = [f"cycle {n} timed out: found 0 of 1 probes" for n in range(1_001)]
    assert read_logged_warnings(caplog) == expected and caplog.messages[0].startswith(
        "1001 cycles"
    )


def read_logged_warnings(caplog):
    [message] = caplog.messages
    part_files = sorted(Path(message.split()[-1]).glob("part-*"))
    return "".join(file.read_text() for file in part_files).splitlines()
