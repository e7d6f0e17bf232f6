from datetime import UTC, datetime

import pytest

from tests.support.awkward import MICROSECOND
from tests.support.rows import (
    START,
    at,
    delete,
    exports,
    fields,
    create_df,
    log_entry,
    collect_sorted_tuples,
    write,
)
from tidemark.plans import cutover
from tidemark.sources.changes import decode_feed
from tidemark.sources.tables import CHANGE_EVENTS, SINK_LOGS

OPERATION_MESSAGE = "MIGRATION_METRIC: doc_count source=live op=NOOP_WRITE"


def test_backfill_must_start_at_least_two_minutes_after_sync_start():
    cutover.validate_backfill_start(START, at(120))
    with pytest.raises(cutover.BackfillTooEarlyError):
        cutover.validate_backfill_start(START, at(120) - MICROSECOND)


def test_journal_is_purged_only_when_idle_and_verified(spark, destination, tmp_path):
    changes = [write(1, "a/1", at(1)), delete(2, "a/2", at(2))]
    destination.apply(decode_feed(create_df(spark, CHANGE_EVENTS.schema, changes)))
    documents_before = collect_sorted_tuples(destination.documents())
    log_df = create_df(
        spark, SINK_LOGS.schema, [log_entry(1, at(10), OPERATION_MESSAGE)] * 2
    )

    def run_finalize(source_docs, now):
        report_path = tmp_path / "report.txt"
        source_df = exports(spark, source_docs, {})[0]
        result = cutover.finalize(
            source_df,
            destination,
            log_df,
            collection="a",
            now=now,
            report_path=str(report_path),
        )
        assert (
            f"Shards             : {result.mismatching_shards}"
            in report_path.read_text()
        )
        return (
            result.recent_ops,
            result.mismatching_shards,
            result.finished,
            result.journal_entries,
        )

    assert run_finalize({"a/1": "{}"}, now=at(130) - MICROSECOND) == (1, 0, False, 2)
    assert run_finalize({"a/1": fields({"n": 1})}, now=at(130)) == (0, 1, False, 2)
    assert run_finalize({"a/1": "{}"}, now=at(130)) == (0, 0, True, 0)
    assert collect_sorted_tuples(destination.documents()) == documents_before
    [diff_file] = tmp_path.glob("report.txt.differences-*/part-*")
    assert diff_file.read_text() == "MISMATCH: a/1 | Fields differ\n"


def test_journal_is_not_purged_based_on_empty_log_or_source(
    spark, destination, tmp_path
):
    changes = [write(1, "a/1", at(1)), delete(2, "a/2", at(2))]
    destination.apply(decode_feed(create_df(spark, CHANGE_EVENTS.schema, changes)))
    source_df = exports(spark, {"a/1": "{}"}, {})[0]
    empty_log_df = create_df(spark, SINK_LOGS.schema, [])

    def get_blockers(collection, now):
        report_path = str(tmp_path / "report.txt")
        result = cutover.finalize(
            source_df,
            destination,
            empty_log_df,
            collection=collection,
            now=now,
            report_path=report_path,
        )
        assert (result.finished, result.journal_entries) == (False, 2)
        return result.obstacles

    blockers_after_arrival = get_blockers("a", at(10))
    blockers_after_apply = get_blockers("a", datetime.now(UTC))
    assert (
        blockers_after_arrival
        == blockers_after_apply
        == ("the destination has had recent live changes",)
    )
    assert get_blockers("mistyped", at(900)) == ("no source document was examined",)
