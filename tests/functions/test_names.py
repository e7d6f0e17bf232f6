import struct

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support.awkward import PATHS
from tests.support.rows import dest_name, evaluate, source_name
from tidemark.functions import names
from tidemark.functions.names import Database


def reference_path_hash(path):
    hash_value = 0
    for (code_unit,) in struct.iter_unpack(">H", path.encode("utf-16-be")):
        hash_value = (hash_value * 31 + code_unit) % 2**32
    return hash_value - 2**32 if hash_value >= 2**31 else hash_value


def test_path_hash_uses_utf16_code_units_and_wraps_on_overflow(spark):
    int_min_path = "polygenelubricants"
    paths = [*PATHS, int_min_path]
    hashes = [reference_path_hash(path) for path in paths]
    assert hashes[-1] == -(2**31)
    assert evaluate(spark, names.path_hash, paths) == hashes
    assert evaluate(spark, names.shard, paths) == [abs(value) % 100 for value in hashes]


def test_shard_matches_known_values(spark):
    shards = {
        "coll1/doc1": 75,
        "coll2/doc1": 26,
        "test_data/doc1": 19,
        "test_data/DocA": 15,
    }
    assert evaluate(spark, names.shard, shards) == list(shards.values())


def test_journal_key_matches_known_value(spark):
    name = "projects/test-project/databases/(default)/documents/test_data/doc1"
    assert evaluate(spark, names.journal_key, [name]) == [
        "NgpBm_tNhifWeSSphG-RsDa7qjuKPbX6LgO-3qHHa0c"
    ]


def test_relative_path_is_independent_of_database(spark):
    other_prefix = Database("h\u00e9me", "\U0001f4e6").prefix
    for build_name in (source_name, dest_name, lambda path: other_prefix + path):
        assert (
            evaluate(spark, names.required_relative_path, map(build_name, PATHS))
            == PATHS
        )


def test_required_relative_path_raises_on_invalid_name(spark):
    with pytest.raises(
        SparkRuntimeException, match="invalid document name: parcels/p1"
    ):
        evaluate(spark, names.required_relative_path, ["parcels/p1"])


def test_extracts_path_components(spark):
    paths = ["parcels/p1", "accounts/\U0001f4e6/parcels/p1 "]
    assert evaluate(spark, names.root_collection, paths) == ["parcels", "accounts"]
    assert evaluate(spark, names.collection_id, paths) == ["parcels", "parcels"]
    assert evaluate(spark, names.parent_path, paths) == [None, "accounts/\U0001f4e6"]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (names.is_journal_document, [True, False, False, False]),
        (names.has_journal_segment, [True, True, False, False]),
        (names.mentions_journal, [True, True, True, False]),
    ],
)
def test_journal_predicates(spark, rule, expected):
    paths = [
        "a/b/_ShadowJournal/c",
        "a/_ShadowJournal",
        "a/my_ShadowJournal",
        "_shadowjournal/a",
    ]
    assert evaluate(spark, rule, map(source_name, paths)) == expected


def test_database_parse_validates_format():
    assert Database.parse("projects/p/databases/(default)") == Database(
        "p", "(default)"
    )
    with pytest.raises(ValueError, match="not of the form"):
        Database.parse("p/d")
