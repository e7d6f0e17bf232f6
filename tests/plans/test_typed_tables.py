import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support.awkward import MICROSECOND
from tests.support.rows import at, create_df, collect_sorted_tuples
from tidemark.functions.instants import EPOCH
from tidemark.plans.typed_replica import TypedReplica
from tidemark.plans.typed_tables import (
    SchemaMismatchError,
    compare_table_shards,
    diff_tables,
    verify_tables,
)

SCHEMA = (
    "id int, price double, `the note` string, tags map<string, int>, seen timestamp"
)
ROW = (math.nan, None, [("a", 1), ("b", None)], at(0))


@pytest.fixture
def copies(spark):
    source_rows = [
        (1, *ROW),
        (2, 0.0, "x", [], at(0)),
        (3, *ROW),
        (4, *ROW),
        (None, *ROW),
    ]
    destination_rows = [
        (1, math.nan, None, [("b", None), ("a", 1)], at(0)),
        (2, -0.0, "X", None, at(0)),
        (3, *ROW[:3], at(0) + MICROSECOND),
        (5, None, None, None, None),
        (None, *ROW),
    ]
    return create_df(spark, SCHEMA, source_rows), create_df(
        spark, SCHEMA, destination_rows
    )


@pytest.mark.parametrize("compare", [diff_tables, verify_tables])
def test_columns_are_compared_exactly(copies, compare):
    assert collect_sorted_tuples(compare(*copies, keys=["id"])) == [
        (2, "MISMATCH", ["price", "tags", "the note"]),
        (3, "MISMATCH", ["seen"]),
        (4, "MISSING", []),
        (5, "EXTRA", []),
    ]


@pytest.mark.parametrize("compare", [diff_tables, verify_tables])
def test_nested_and_variant_values_are_compared_by_content(spark, compare):
    def create_variant_df(json_strings):
        df = create_df(spark, "id int, text string", enumerate(json_strings))
        return df.selectExpr("id", "struct(array(parse_json(text)) AS items) AS value")

    source_df = create_variant_df(['{"a":1,"b":2}', '{"a":1}', '{"a":null}'])
    destination_df = create_variant_df(['{"b":2, "a":1}', '{"a":"1"}', "{}"])
    assert collect_sorted_tuples(
        compare(source_df, destination_df, keys=["id"]), "id"
    ) == [(1,), (2,)]


@pytest.mark.parametrize("compare", [diff_tables, compare_table_shards, verify_tables])
@pytest.mark.parametrize(
    "columns",
    [
        ["id", "CAST(n AS double) AS n"],
        ["CAST(id AS bigint) AS id", "n"],
        ["id", "n", "0 AS more"],
        ["id"],
        ["id", "n AS N"],
    ],
)
def test_schema_mismatch_raises(spark, compare, columns):
    source_df = create_df(spark, "id int, n bigint", [(1, 2**53 + 1)])
    with pytest.raises(SchemaMismatchError):
        compare(source_df, source_df.selectExpr(*columns), keys=["id"])


def test_only_specified_value_columns_are_compared(copies):
    assert collect_sorted_tuples(
        diff_tables(*copies, keys=["id"], values=["seen"]), "id"
    ) == [(3,), (4,), (5,)]
    assert collect_sorted_tuples(
        diff_tables(*copies, keys=["id"], values=[]), "id"
    ) == [(4,), (5,)]


def test_mismatched_shard_count_equals_differing_row_count(copies):
    shards_df = compare_table_shards(*copies, keys=["id"], shard_count=1 << 20)
    assert collect_sorted_tuples(shards_df, "src_count", "dst_count", "mismatch") == [
        (0, 1, True),
        (1, 0, True),
        *[(1, 1, False)] * 2,
        *[(1, 1, True)] * 2,
    ]


def test_duplicate_key_raises_even_when_duplicated_on_both_sides(copies):
    duplicated_df = copies[0].union(copies[0])
    with pytest.raises(SparkRuntimeException, match="a key repeats"):
        diff_tables(duplicated_df, duplicated_df, keys=["id"]).count()


def test_replica_state_is_independent_of_batching(spark, store):
    changes = [
        ("eu", 1, at(2), "b"),
        ("us", 1, at(2), "drop"),
        ("eu", 2, EPOCH, "too old"),
        ("eu", 1, at(2), "a"),
        ("us", 1, at(1), "stale"),
        ("eu", None, at(1), "no key"),
        ("eu", 3, at(1), None),
    ]
    replica = TypedReplica(
        store, ["region", "id"], "time", values=["value"], ties=["value"]
    )
    for batch in (changes[:3], changes[3:], changes):
        batch_df = create_df(
            spark, "region string, id int, time timestamp, value string", batch
        )
        changed_count = replica.apply(batch_df, is_delete=F.col("value") == "drop")
    assert changed_count == 0
    assert collect_sorted_tuples(replica.current()) == [("eu", 1, "a"), ("eu", 3, None)]
    assert collect_sorted_tuples(replica.rows().filter("deleted")) == [
        ("us", 1, at(2), True, None)
    ]
