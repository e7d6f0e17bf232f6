import pytest
from pyspark.sql import functions as F

from tests.support.rows import create_df, collect_sorted_tuples
from tidemark.operators.rollup import Rollup
from tidemark.operators.versions import VersionOrder, at_least_as_recent, recency
from tidemark.sinks.merged import KeyedTable, MergedTable

SCHEMA = "key int, time bigint, value string"


@pytest.fixture
def table(spark, store):
    """Return a keyed table bulk-loaded with 100 keys at times 0 to 99."""
    keyed_table = KeyedTable(store, "rows", VersionOrder(["key"], ["time"]))
    keyed_table.upsert(
        create_df(spark, SCHEMA, [(key, key, "bulk") for key in range(100)])
    )
    return keyed_table


@pytest.mark.parametrize("size_checks_fail", [False, True])
def test_upsert_stores_only_strictly_newer_versions(
    spark, request, table, size_checks_fail
):
    if size_checks_fail:
        request.getfixturevalue("as_if_huge")
    changes = [
        (5, 4, "older"),
        (6, 6, "equal"),
        (7, 8, "newer"),
        (7, 7, "equal"),
        (200, 0, "new"),
    ]
    assert table.upsert(create_df(spark, SCHEMA, changes)) == 2
    rows = collect_sorted_tuples(table.read())
    assert len(rows) == 101
    assert [row for row in rows if row[2] != "bulk"] == [
        (7, 8, "newer"),
        (200, 0, "new"),
    ]


def test_segments_older_than_all_changes_are_pruned(spark, table):
    with table.rivals_of(
        create_df(spark, SCHEMA, [(99, 100, "recent")])
    ) as existing_df:
        assert existing_df is None
    with table.rivals_of(create_df(spark, SCHEMA, [(99, 99, "tie")])) as existing_df:
        assert collect_sorted_tuples(existing_df) == [(99, 99)]


def count_records_read(spark, path, condition):
    """Return the number of rows the Parquet scan outputs after predicate pushdown."""
    df = spark.read.parquet(path).filter(condition)
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("size", [20_000, 200_000])
def test_future_high_water_mark_does_not_force_full_scan_of_bulk_load(
    spark, store, size, capsys
):
    keyed_table = KeyedTable(store, "rows", VersionOrder(["key"], ["hwm"]))
    seconds_expr = "if(id = 7, 9000000, pmod(hash(id), 1000000))"
    keyed_table.upsert(
        spark.range(size).selectExpr(
            "id AS key", f"timestamp_seconds({seconds_expr}) AS hwm"
        )
    )
    batch_df = spark.range(7, 9).selectExpr(
        "id AS key", "timestamp_seconds(2000000) AS hwm"
    )
    with keyed_table.rivals_of(batch_df) as existing_df:
        existing_df.explain("formatted")
        assert "GreaterThanOrEqual(hwm," in capsys.readouterr().out
        assert collect_sorted_tuples(existing_df, "key") == [(7,)]
    time_filter = at_least_as_recent(batch_df, "hwm", 2_000_000 * 10**6)
    assert (
        count_records_read(
            spark, str(store.root / keyed_table.segments()[0].folder), time_filter
        )
        <= 1_000
    )


@pytest.mark.parametrize("data_type", ["timestamp", "timestamp_ntz", "date"])
def test_time_filter_matches_recency_order_for_each_temporal_type(spark, data_type):
    days_df = spark.range(-2, 3).selectExpr(
        f"CAST(date_from_unix_date(id) AS {data_type}) AS time"
    )
    median = sorted(
        row[0] for row in days_df.select(recency(days_df, "time")).collect()
    )[2]
    assert days_df.filter(at_least_as_recent(days_df, "time", median)).count() == 3


def test_only_full_compaction_rewrites_bulk_segment(spark, table):
    for time in (101, 102, 103):
        table.upsert(
            create_df(spark, SCHEMA, [(1, time, "live"), (time, time, "live")])
        )
    expected_rows = collect_sorted_tuples(table.read())
    bulk_segment = table.segments()[-1]

    table.compact_if_fragmented(max_segments=3)
    assert [segment.rows for segment in table.segments()] == [4, 100]
    assert table.segments()[-1] == bulk_segment
    assert collect_sorted_tuples(table.read()) == expected_rows

    table.compact()
    assert [segment.rows for segment in table.segments()] == [103]
    assert collect_sorted_tuples(table.read()) == expected_rows


def test_compaction_preserves_sums(spark, store):
    rollup_table = MergedTable(store, "sums", Rollup(["key"], {"n": F.sum}))
    for n in (1, 2, 4):
        rollup_table.commit(create_df(spark, "key int, n bigint", [(0, n), (n, n)]))
    rollup_table.compact_if_fragmented(max_segments=2)
    assert len(rollup_table.segments()) == 1
    assert collect_sorted_tuples(rollup_table.read()) == [
        (0, 7),
        (1, 1),
        (2, 2),
        (4, 4),
    ]
