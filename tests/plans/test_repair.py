import pytest

from tests.support.rows import (
    at,
    delete,
    dest_name,
    exports,
    fields,
    create_df,
    collect_sorted_tuples,
    write,
)
from tidemark.plans.repair import RepairFailedError, repair, repair_live
from tidemark.sources.changes import decode_feed
from tidemark.sources.tables import CHANGE_EVENTS

RIGHT = fields({"a": 1, "b": 2})
WRONG = fields({"a": 1})


@pytest.fixture
def source(spark, destination):
    """Return a source export as of second 50 and seed the destination with every diff type."""
    changes = [
        write(1, "a/respelled", at(1), fields({"b": 2, "a": 1})),
        write(2, "a/wrong", at(1), WRONG),
        write(3, "a/extra", at(1)),
        write(4, "a/ahead", at(99), WRONG),
        delete(5, "a/deleted-since", at(99)),
    ]
    destination.apply(decode_feed(create_df(spark, CHANGE_EVENTS.schema, changes)))
    paths = ["a/respelled", "a/wrong", "a/missing", "a/ahead", "a/deleted-since"]
    return exports(spark, dict.fromkeys(paths, RIGHT), {})[0]


def test_repair_overrides_high_water_marks_without_lowering_them(
    spark, source, destination
):
    assert collect_sorted_tuples(repair(source, destination), "doc_name", "action") == [
        (dest_name("a/ahead"), "overwrite"),
        (dest_name("a/deleted-since"), "create"),
        (dest_name("a/extra"), "delete"),
        (dest_name("a/missing"), "create"),
        (dest_name("a/wrong"), "overwrite"),
    ]
    stale_changes = [write(6, "a/extra", at(1)), write(7, "a/ahead", at(98), WRONG)]
    assert (
        destination.apply(
            decode_feed(create_df(spark, CHANGE_EVENTS.schema, stale_changes))
        )
        == 0
    )
    assert repair(source, destination).isEmpty()


def test_repair_skips_documents_changed_after_export(source, destination):
    actions_df = repair(source, destination, exported_at=at(50))
    repaired_paths = ["a/extra", "a/missing", "a/wrong"]
    assert collect_sorted_tuples(actions_df, "doc_name") == [
        (dest_name(path),) for path in repaired_paths
    ]


def test_late_write_from_before_export_does_not_undo_delete(spark, source, destination):
    assert collect_sorted_tuples(repair_live(source, destination, at(50))) == [
        (dest_name("a/ahead"), "keep", None, at(99)),
        (dest_name("a/deleted-since"), "keep", None, at(99)),
        (dest_name("a/extra"), "delete", None, at(50)),
        (dest_name("a/missing"), "create", RIGHT, at(0)),
        (dest_name("a/wrong"), "overwrite", RIGHT, at(1)),
    ]
    for second, expected_applied in ((50, 0), (51, 1)):
        late_df = create_df(
            spark, CHANGE_EVENTS.schema, [write(second, "a/extra", at(second))]
        )
        assert destination.apply(decode_feed(late_df)) == expected_applied


def test_later_correction_overwrites_earlier_correction(spark, destination):
    schema = (
        "rel_path string, deleted boolean, fields_json string, "
        "create_time timestamp, update_time timestamp"
    )
    for fields_json in (WRONG, RIGHT):
        destination.correct(
            create_df(spark, schema, [("a/1", False, fields_json, at(0), at(0))])
        )
    assert collect_sorted_tuples(destination.documents(), "fields_json") == [(RIGHT,)]


def test_repair_raises_if_differences_remain(source, destination, monkeypatch):
    monkeypatch.setattr(destination, "correct", lambda corrections: corrections.count())
    with pytest.raises(RepairFailedError, match="5 documents still differ"):
        repair(source, destination)
