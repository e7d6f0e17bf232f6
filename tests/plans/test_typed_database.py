import pytest

from tests.support.rows import create_df, collect_sorted_tuples
from tidemark.plans.typed_database import DuplicateKeyError, TablePair, verify_database


def test_reports_per_table_summary_and_all_differences(spark, store):
    source_df = create_df(
        spark,
        "id int, n bigint, text string, old int",
        [(1, 1, "a", 0), (2, 2, "b", 0)],
    )
    drifted_df = create_df(
        spark,
        "text string, id int, n double, new int",
        [("A", 1, 9.0, 0), ("c", 3, 3.0, 0)],
    )
    pairs = {
        "drifted": TablePair(source_df, drifted_df, ["id"]),
        "equal": TablePair(
            source_df, source_df.select(*reversed(source_df.columns)), ["id"]
        ),
        "rekeyed": TablePair(
            source_df, source_df.withColumn("id", source_df.id.cast("long")), ["id"]
        ),
    }
    assert collect_sorted_tuples(verify_database(pairs, store)) == [
        ("drifted", 2, 2, ["old"], ["new"], ["n"], 1, 1, 1, False),
        ("equal", 2, 2, [], [], [], 0, 0, 0, True),
        ("rekeyed", 2, 2, [], [], ["id"], None, None, None, False),
    ]
    assert collect_sorted_tuples(store.read("row_differences")) == [
        ("drifted", '{"id":1}', "MISMATCH", ["text"]),
        ("drifted", '{"id":2}', "MISSING", []),
        ("drifted", '{"id":3}', "EXTRA", []),
    ]
    assert collect_sorted_tuples(store.read("column_differences")) == [
        ("drifted", "n", "bigint", "double"),
        ("drifted", "new", None, "int"),
        ("drifted", "old", "int", None),
        ("rekeyed", "id", "int", "bigint"),
    ]


def test_duplicate_key_raises_even_when_checksums_match(spark, store):
    duplicated_df = create_df(spark, "id int", [(1,), (1,)])
    with pytest.raises(DuplicateKeyError, match="one side of doubled"):
        verify_database(
            {"doubled": TablePair(duplicated_df, duplicated_df, ["id"])}, store
        )
