import math
from datetime import UTC, datetime

import pytest

from tests.support.rows import exports, fields, collect_sorted_tuples
from tidemark.plans.tabulate import Field, tabulate

SCHEMA = [
    Field("n", "integer"),
    Field("x", "double", ["a.b"]),
    Field("flag", "boolean", ["box", "inner", "flag"]),
    Field("at", "timestamp"),
    Field("raw", "bytes"),
]


def test_extracts_exact_values_and_quarantines_type_mismatches(spark, store):
    valid_values = {
        "n": 2**63 - 1,
        "box": {"inner": {"flag": True}},
        "at": ("timestampValue", "1969-12-31T23:59:59.999999999Z"),
        "raw": ("bytesValue", "+/8="),
    }
    documents = {
        "a/fits": fields(valid_values),
        "a/misfits": fields(
            {"n": 50.0, "a.b": 1, "box": 7, "at": None, "N": 1, "é": 1}
        ),
        "a/zero": '{"a.b": {"doubleValue": -0}, "n": {}}',
        "b/1/a/empty": "{}",
        "b/other": fields(valid_values),
    }
    result_df = tabulate(exports(spark, documents, {})[0], "a", SCHEMA, store)
    just_before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
    assert collect_sorted_tuples(result_df) == [
        ("a/fits", 2**63 - 1, None, True, just_before_epoch, b"\xfb\xff", [], []),
        ("a/misfits", *[None] * 5, ["n", "x"], ["N", "é"]),
        ("a/zero", None, 0.0, None, None, None, [], []),
        ("b/1/a/empty", *[None] * 5, [], []),
    ]
    assert math.copysign(1, result_df.filter("x = 0").first().x) == -1
    assert collect_sorted_tuples(store.read("misfits")) == [
        ("a/misfits", "n", ["n"], '{"doubleValue":50.0}'),
        ("a/misfits", "x", ["a.b"], '{"integerValue":"1"}'),
    ]


def test_rejects_invalid_schema(spark, store):
    with pytest.raises(ValueError, match="kind must be"):
        Field("n", "decimal")
    with pytest.raises(ValueError, match="distinct names"):
        tabulate(exports(spark, {}, {})[0], "a", [Field("Misfits", "string")], store)
