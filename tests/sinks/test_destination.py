import random

import pytest
from pyspark.errors import PySparkException

from tests.support.awkward import SCALARS
from tests.support.rows import (
    at,
    delete,
    dest_name,
    export,
    fields,
    create_df,
    response,
    collect_sorted_tuples,
    write,
)
from tidemark.functions import names
from tidemark.functions.instants import EPOCH
from tidemark.functions.names import Database
from tidemark.plans.backfill import backfill, copy_export
from tidemark.queries.scenario import DESTINATION, SOURCE
from tidemark.sinks.destination import Destination, InvalidDestinationError
from tidemark.sinks.merged import MAX_SEGMENTS
from tidemark.sources.changes import decode_feed, fail_on_invalid_records
from tidemark.sources.tables import CHANGE_EVENTS, DEST_DOCS, SCAN_RESPONSES

OLD = fields({"v": "old"})
NEW = fields({"v": "new"})


def apply_live(destination, rows, commit_id=None):
    feed_df = create_df(destination.store.spark, CHANGE_EVENTS.schema, rows)
    return destination.apply(decode_feed(feed_df), commit_id)


def apply_scan(destination, rows, **options):
    scan_df = create_df(destination.store.spark, SCAN_RESPONSES.schema, rows)
    return backfill(scan_df, destination, **options)


def state(destination):
    """Map each path to its fields JSON (None for a tombstone) and high-water mark."""
    rows = collect_sorted_tuples(destination.rows(), "doc_name", "fields_json", "hwm")
    return {
        name.removeprefix(DESTINATION.prefix): (fields_json, hwm)
        for name, fields_json, hwm in rows
        if name
    }


def counts(destination):
    return dict(collect_sorted_tuples(destination.operations().groupBy("op").sum("n")))


def load(destination, documents, marks):
    spark = destination.store.spark
    journal_df = create_df(spark, "path string, hwm timestamp", marks.items())
    destination.load(
        create_df(spark, DEST_DOCS.schema, export(DESTINATION.prefix, documents)),
        journal_df.select(
            names.journal_key(SOURCE.name_of("path")).alias("journal_key"), "hwm"
        ),
    )


def test_change_applies_only_if_strictly_newer_than_high_water_mark(destination):
    event_times = {"newer": at(1001), "equal": at(1000), "older": at(999)}
    existing_paths = [
        f"{kind}/{case}" for kind in ("writes", "deletes") for case in event_times
    ]
    load(
        destination,
        dict.fromkeys(existing_paths, OLD),
        dict.fromkeys(existing_paths, at(1000)),
    )
    event_times["unknown"] = at(100)
    changes = [
        write(seq, f"writes/{case}", event_times[case], NEW)
        for seq, case in enumerate(event_times)
    ]
    changes += [
        delete(seq, f"deletes/{case}", event_times[case])
        for seq, case in enumerate(event_times, 10)
    ]

    assert apply_live(destination, changes) == 4
    assert state(destination) == {
        **dict.fromkeys(existing_paths, (OLD, at(1000))),
        "writes/newer": (NEW, at(1001)),
        "writes/unknown": (NEW, at(100)),
        "deletes/newer": (None, at(1001)),
        "deletes/unknown": (None, at(100)),
    }
    assert counts(destination) == {
        "WRITE": 2,
        "DELETE": 2,
        "NOOP_WRITE": 2,
        "NOOP_DELETE": 2,
    }


def test_stale_batch_is_counted_but_writes_no_documents(destination):
    scan_rows = [
        response(1, "a/1", at(5)),
        response(2, "a/2", None),
        response(3, "a/3", EPOCH),
    ]
    assert apply_scan(destination, scan_rows) == 1
    segments = destination.store.segments("rows")
    assert apply_scan(destination, scan_rows) == 0
    assert destination.store.segments("rows") == segments
    assert counts(destination) == {"WRITE": 1, "NOOP_WRITE": 5}


def test_copy_export_counts_consistently_for_empty_and_populated_destination(
    spark, destination
):
    rows = export(SOURCE.prefix, {"a/1": OLD, "a/2": OLD})
    rows.append((SOURCE.prefix + "a/3", OLD, None, EPOCH))
    export_df = create_df(spark, DEST_DOCS.schema, rows)
    assert copy_export(export_df, destination) == 2
    assert counts(destination) == {"WRITE": 2, "NOOP_WRITE": 1}

    apply_live(destination, [delete(1, "a/1", at(5))])
    assert copy_export(export_df, destination) == 0
    assert counts(destination) == {"WRITE": 2, "NOOP_WRITE": 4, "DELETE": 1}
    assert state(destination) == {"a/1": (None, at(5)), "a/2": (OLD, at(0))}


def test_retried_commit_is_counted_once(destination):
    for _ in range(2):
        apply_live(destination, [write(1, "a/1", at(5), received=at(5.25))], "batch-0")
    assert collect_sorted_tuples(destination.operations()) == [
        ("live", at(0), "WRITE", 1, 250, 250, 250)
    ]


def test_operation_counts_are_compacted_with_documents(destination):
    for seq in range(MAX_SEGMENTS + 1):
        apply_live(destination, [write(seq, "a/1", at(seq))])
    assert [
        len(destination.store.segments(table)) for table in ("rows", "operations")
    ] == [1, 1]
    assert counts(destination) == {"WRITE": MAX_SEGMENTS + 1}


def test_backfill_does_not_overwrite_live_changes_or_restore_deleted_documents(
    destination,
):
    apply_live(
        destination, [write(1, "a/edited", at(9), NEW), delete(2, "a/gone", at(9))]
    )
    paths = ["a/edited", "a/gone", "a/untouched"]
    apply_scan(
        destination, [response(seq, path, at(1), OLD) for seq, path in enumerate(paths)]
    )
    assert state(destination) == {
        "a/edited": (NEW, at(9)),
        "a/gone": (None, at(9)),
        "a/untouched": (OLD, at(1)),
    }
    assert collect_sorted_tuples(destination.tombstones(), "doc_name") == [
        (dest_name("a/gone"),)
    ]


def test_staleness_is_determined_only_by_journal(destination):
    load(
        destination,
        documents={"a/no-entry": OLD, "a/no-mark": OLD},
        marks={"a/no-mark": None, "a/tombstone": at(9), "a/old-tombstone": at(1)},
    )
    paths = ["a/no-entry", "a/no-mark", "a/tombstone", "a/old-tombstone"]
    apply_scan(
        destination, [response(seq, path, at(5), NEW) for seq, path in enumerate(paths)]
    )
    paths.remove("a/tombstone")
    assert state(destination) == dict.fromkeys(paths, (NEW, at(5)))
    assert destination.journal().count() == 4


def test_fields_json_is_preserved_for_all_value_types(destination):
    fields_json = fields({"all": SCALARS, "nested": {"again": SCALARS}})
    apply_live(destination, [write(1, "a/1", at(1), fields_json)])
    assert state(destination) == {"a/1": (fields_json, at(1))}


@pytest.mark.parametrize("seed", range(2))
def test_state_converges_regardless_of_order_duplicates_and_batching(destination, seed):
    rng = random.Random(seed)
    live_rows, scan_rows, latest_by_path = [], [], {}
    for seq in range(90):
        path, second, fields_json = (
            f"a/{rng.randrange(15)}",
            rng.randrange(4),
            fields({"seq": seq}),
        )
        kind = rng.choice(["write", "delete", "scan"])
        if kind == "scan":
            scan_rows.append(response(seq, path, at(second), fields_json))
        elif kind == "write":
            live_rows.append(write(seq, path, at(second), fields_json))
        else:
            live_rows.append(delete(seq, path, at(second)))
        candidate = (
            -second,
            kind == "scan",
            seq,
            (None if kind == "delete" else fields_json, at(second)),
        )
        latest_by_path[path] = min(latest_by_path.get(path, candidate), candidate)

    live_rows += rng.sample(live_rows, 20)
    rng.shuffle(live_rows)
    batches = [
        (apply_live, live_rows[:40]),
        (apply_live, live_rows[40:]),
        (apply_scan, scan_rows),
    ]
    for apply_batch, rows in batches if seed else reversed(batches):
        apply_batch(destination, rows)
    assert state(destination) == {
        path: candidate[-1] for path, candidate in latest_by_path.items()
    }


def test_invalid_names_are_quarantined_once_and_old_journals_skipped(destination):
    scan_rows = [
        (1, 0, at(0), at(0), ("no/marker", "{}", None, at(1))),
        (2, 0, at(0), at(0), None),
        response(3, "_ShadowJournal/x", at(1)),
        response(4, "a/my_ShadowJournal", at(1)),
    ]
    assert apply_scan(destination, scan_rows) == 0
    assert apply_scan(destination, scan_rows, whole_segment=True) == 1
    [(origin, seq, reason, evidence)] = collect_sorted_tuples(destination.quarantine())
    assert (origin, seq, reason) == ("backfill", 1, "bad_name")
    assert "no/marker" in evidence


def test_name_from_another_database_is_quarantined(destination):
    load(destination, {"a/1": OLD}, {})
    foreign_name = Database("other", "main").prefix + "a/1"
    assert (
        apply_scan(
            destination, [(1, 0, at(0), at(0), (foreign_name, NEW, None, at(1)))]
        )
        == 0
    )
    assert collect_sorted_tuples(destination.documents(), "fields_json") == [(OLD,)]
    [(reason, evidence)] = collect_sorted_tuples(
        destination.quarantine(), "reason", "evidence"
    )
    assert (
        reason == "foreign_name"
        and foreign_name in evidence
        and not counts(destination)
    )


def test_fail_on_invalid_records_aborts_entire_batch(spark, destination):
    feed_df = create_df(
        spark, CHANGE_EVENTS.schema, [write(1, "a/1", at(1)), write(2, "a/2", None)]
    )
    with pytest.raises(PySparkException, match="live record 2 is faulty: no_time"):
        destination.apply(fail_on_invalid_records(decode_feed(feed_df)))
    assert state(destination) == {}
    assert (
        destination.apply(
            fail_on_invalid_records(decode_feed(feed_df.filter("delivery_id = 1")))
        )
        == 1
    )


def test_purge_journal_keeps_only_user_documents_and_is_idempotent(destination):
    user_paths = ["a/1", "a/my_ShadowJournal", "_ShadowJournal/x/notes/1"]
    load(
        destination,
        dict.fromkeys([*user_paths, "a/2", "a/1/_ShadowJournal/e"], OLD),
        {"a/1": at(1)},
    )
    apply_live(destination, [delete(1, "a/2", at(5))])
    for _ in range(2):
        destination.purge_journal()
        assert state(destination) == dict.fromkeys(user_paths, (OLD, None))
        assert destination.journal().isEmpty()
        assert destination.tombstones().isEmpty()


def test_destination_directory_is_bound_to_single_migration(
    spark, destination, tmp_path
):
    assert Destination.open(spark, destination.store.root).database == DESTINATION
    with pytest.raises(InvalidDestinationError, match="another migration"):
        Destination.create(
            spark, destination.store.root, Database("other", "main"), DESTINATION
        )
    with pytest.raises(InvalidDestinationError, match="no destination"):
        Destination.open(spark, str(tmp_path / "nowhere"))
