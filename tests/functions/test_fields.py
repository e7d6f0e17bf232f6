import hashlib
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.support.rows import evaluate, fields, reference_value, source_name
from tidemark.functions.checksums import digest_to_hex
from tidemark.functions.field_encoding import digests
from tidemark.functions.fields import field_digests, field_kinds, references


def content_hash(text):
    return digest_to_hex(field_digests(text)["content_hash"])


def fingerprint(text):
    return field_digests(text)["fingerprint"]


def compute_digests(values):
    return digests(json.loads(fields(values)))


def test_content_hash_matches_known_values(spark):
    texts = [fields({"field1": "value1"}), fields({"field1": "value2"}), "{}", None]
    assert evaluate(spark, content_hash, texts) == [
        "2f4a9a60393ee97129c639fcfa43967220ce199481ad2ac32aa7d325439aaae6",
        "100a2bf26f19a6dc4dfca624ffdfc4d8f73a1414460ed8b7c572ca9bea5b8e3a",
        hashlib.sha256().hexdigest(),
        hashlib.sha256().hexdigest(),
    ]


@pytest.mark.parametrize(
    ("value", "encoded"),
    [
        ("\u00e9", "01 c3a9"),
        (-2, "02 fffffffffffffffe"),
        (-0.0, "03 8000000000000000"),
        (("doubleValue", "NaN"), "03 7ff8000000000000"),
        (True, "04 01"),
        (
            ("timestampValue", "1969-12-31T23:59:59.000000255Z"),
            "05 ffffffffffffffff 000000ff",
        ),
        (None, "06"),
        (("referenceValue", "a"), "07 61"),
        (("geoPointValue", {"longitude": 2.0}), "08 0000000000000000 4000000000000000"),
        ([None, [False]], "09 06 09 0400"),
        ({"\uff61": None, "\U0001f4e6": None}, "0a f09f93a6 06 efbda1 06"),
        (("bytesValue", "+/8="), "0b fbff"),
    ],
)
def test_byte_encoding_of_each_value_type(value, encoded):
    assert (
        compute_digests({"x": value})[0]
        == hashlib.sha256(b"x" + bytes.fromhex(encoded)).digest()
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({"a": {}, "b": 1}, {"a": {"b": 1}}),
        ({"a": [[1], 2]}, {"a": [[1, 2]]}),
        ({"a": "b", "cd": None}, {"a": "bc", "d": None}),
        ({"a": [{}, 1]}, {"a": [{"": 1}]}),
    ],
)
def test_fingerprint_distinguishes_structures_with_same_content_hash(one, other):
    assert compute_digests(one)[0] == compute_digests(other)[0]
    assert compute_digests(one)[1] != compute_digests(other)[1]


FIELD_NAME_STRATEGY = st.sampled_from(["", "a", "\x01", "\x06"])
FIELD_VALUE_STRATEGY = st.recursive(
    st.none() | FIELD_NAME_STRATEGY,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(FIELD_NAME_STRATEGY, children, max_size=2),
    max_leaves=4,
)


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.dictionaries(FIELD_NAME_STRATEGY, FIELD_VALUE_STRATEGY, max_size=2),
        min_size=2,
        max_size=10,
    )
)
def test_distinct_documents_have_distinct_fingerprints(documents):
    distinct_documents = {
        json.dumps(document, sort_keys=True) for document in documents
    }
    assert len({compute_digests(document)[1] for document in documents}) == len(
        distinct_documents
    )


def test_fingerprint_ignores_json_formatting(spark):
    texts = [
        '{"a":{"doubleValue":-0.0},"b":{"timestampValue":"2026-01-02T03:04:05.5Z"}}',
        '{ "\\u0062": {"timestampValue":"2026-01-02T03:04:05.500Z"},\n"a":{"doubleValue":-0}} ',
    ]
    first, second = evaluate(spark, fingerprint, texts)
    assert first == second


def test_fingerprint_distinguishes_missing_and_falsy_values(spark):
    documents = [
        {},
        *({"a": value} for value in (None, 0, 0.0, -0.0, False, "", [], {})),
    ]
    assert (
        len(set(map(bytes, evaluate(spark, fingerprint, map(fields, documents))))) == 9
    )


# These inputs are deliberately malformed.
@pytest.mark.parametrize(
    "text",
    ['{"a":', '{"a":{"moneyValue":1}}', '{"a":{"integerValue":"9223372036854775808"}}'],
)
def test_fingerprint_raises_on_malformed_document(spark, text):
    with pytest.raises(PythonException, match="unreadable document fields"):
        evaluate(spark, fingerprint, [text])


def test_field_kinds_recurses_into_maps_but_not_arrays(spark):
    [kinds] = evaluate(
        spark, field_kinds, [fields({"a/b": {"~": None, "": [{"deep": 1}]}})]
    )
    assert kinds == [("/a~1b", "map"), ("/a~1b/~0", "null"), ("/a~1b/", "array")]


def test_extracts_nested_references_and_ignores_reference_like_strings(spark):
    nested = reference_value('a/"quoted" \\ \U0001f4e6')
    for _ in range(20):
        nested = {"deeper": [nested]}
    document = {
        "nested": nested,
        "twice": [reference_value("a/b"), reference_value("a/b")],
        "name": source_name("a/c"),
        "referenceValue": '{"referenceValue":"a/d"}',
    }
    assert evaluate(spark, references, [fields(document), None]) == [
        [
            source_name('a/"quoted" \\ \U0001f4e6'),
            source_name("a/b"),
            source_name("a/b"),
        ],
        [],
    ]
