import pytest

from tests.support.awkward import MICROSECOND
from tests.support.rows import (
    START,
    at,
    delete,
    change_feed_row,
    create_df,
    source_name,
    collect_sorted_tuples,
    write,
)
from tidemark.operators.marks import classify, apply_sync_start_cutoff
from tidemark.sources.changes import decode_feed, quarantine_records
from tidemark.sources.tables import CHANGE_EVENTS


def make_document(name):
    return (name, '{"a":{}}', None, None)


@pytest.fixture
def changes(spark):
    rows = [
        write(1, "a/1", START + MICROSECOND),
        delete(2, "a/1", at(2)),
        change_feed_row(
            3, at(1), (make_document(""), make_document(source_name("a/1")))
        ),
        write(4, "a/1", None),
        change_feed_row(5, at(5), None),
        change_feed_row(6, at(6), (make_document(None), make_document(""))),
        change_feed_row(
            7, at(7), (make_document("a/1"), make_document(source_name("a/1")))
        ),
        change_feed_row(8, START, (make_document("a/1"), None)),
    ]
    return decode_feed(create_df(spark, CHANGE_EVENTS.schema, rows))


def test_each_delivery_gets_first_matching_status(changes):
    assert collect_sorted_tuples(changes, "seq", "status", "usable") == [
        (1, "write", True),
        (2, "delete", True),
        (3, "delete", True),
        (4, "no_time", False),
        (5, "no_payload", False),
        (6, "empty", False),
        (7, "bad_name", False),
        (8, "bad_name", False),
    ]
    valid_df = changes.filter("usable")
    assert collect_sorted_tuples(valid_df, "seq", "fields_json") == [
        (1, "{}"),
        (2, None),
        (3, None),
    ]


def test_cutoff_discards_events_at_or_before_sync_start_regardless_of_payload(changes):
    cutoff_df = apply_sync_start_cutoff(changes, START)
    assert collect_sorted_tuples(classify(cutoff_df), "seq", "op", "prior_hwm") == [
        (1, "WRITE", None),
        (2, "DELETE", START + MICROSECOND),
        (3, "NOOP_DELETE", at(2)),
        (8, "NOOP_TIMEDELAY", None),
    ]
    assert collect_sorted_tuples(quarantine_records(cutoff_df), "seq", "reason") == [
        (4, "no_time"),
        (7, "bad_name"),
    ]


def test_missing_sync_start_discards_all_timestamped_events(changes):
    assert (
        collect_sorted_tuples(classify(apply_sync_start_cutoff(changes, None)), "op")
        == [("NOOP_TIMEDELAY",)] * 7
    )


def test_unparsable_sync_start_raises(changes):
    with pytest.raises(ValueError, match="ten past eight"):
        apply_sync_start_cutoff(changes, "ten past eight")
