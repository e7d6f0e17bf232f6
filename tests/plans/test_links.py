import json

from tests.support.rows import (
    at,
    dest_name,
    fields,
    create_df,
    reference_value,
    source_name,
    collect_sorted_tuples,
    write,
)
from tidemark.plans.links import retarget_references
from tidemark.queries.scenario import DESTINATION, SOURCE
from tidemark.sources.changes import decode_feed
from tidemark.sources.tables import CHANGE_EVENTS


def test_retargets_only_source_references_and_preserves_high_water_marks(
    spark, destination
):
    def build_document(target):
        return {
            "deep": [{"to": target}, target],
            "referenceValue": source_name("a/1"),
            "quoted": '{"referenceValue":"' + source_name("a/1") + '"} -0}',
            "elsewhere": ("referenceValue", "x" + source_name("a/1")),
            "numbers": [-0.0, 1e-7, -(2**63)],
        }

    fields_json = (
        fields(build_document(reference_value("a/1")))
        .replace("-0.0", "-0")
        .replace("/", "\\/")
    )
    changes = [
        write(1, "a/1", at(1), fields_json),
        write(2, "a/2", at(2), ' { "n" : {} } '),
    ]
    destination.apply(decode_feed(create_df(spark, CHANGE_EVENTS.schema, changes)))

    assert collect_sorted_tuples(
        retarget_references(destination, SOURCE, DESTINATION)
    ) == [(dest_name("a/1"), 2)]
    updated_row, unchanged_row = collect_sorted_tuples(
        destination.rows(), "hwm", "fields_json"
    )
    expected = fields(build_document(("referenceValue", dest_name("a/1"))))
    assert (updated_row[0], json.dumps(json.loads(updated_row[1]))) == (at(1), expected)
    assert unchanged_row == (at(2), ' { "n" : {} } ')
    assert retarget_references(destination, SOURCE, DESTINATION).isEmpty()
