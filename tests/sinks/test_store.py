from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support.rows import create_df, collect_sorted_tuples
from tidemark.files.paths import SharedPath
from tidemark.sinks.store import Store


def test_failed_commit_leaves_all_tables_unchanged(spark, store):
    store.commit({"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(3).selectExpr(
        "if(id = 2, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(PySparkException, match="disk full"):
        store.commit({"a": spark.range(5), "b": failing_df}, "second", replace=["a"])

    reopened = Store(spark, store.root)
    assert not reopened.has_commit("second")
    assert (
        collect_sorted_tuples(reopened.read("a"))
        == collect_sorted_tuples(reopened.read("b"))
        == [(0,)]
    )
    assert reopened.retired_folders() == []
    assert Path(reopened.retired_folders(longest_commit=timedelta(0))[0]).name == "a"


def test_two_writers_compacting_same_segments_do_not_duplicate_rows(spark, store):
    for _ in range(2):
        store.commit({"a": spark.range(1)})
    segments = store.segments("a")
    for writer in (store, Store(spark, store.root)):
        writer.commit({"a": writer.read_segments(segments, "id long")}, retire=segments)
    assert store.read("a").count() == 2


def test_retry_publishes_log_entries_from_crashed_writer(spark, store, monkeypatch):
    def commit():
        store.commit(
            {"a": spark.range(1)}, "batch", logs=lambda now: {"log": spark.range(3)}
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SharedPath, "move_to", lambda source, target: 1 / 0)
        commit()
    assert store.log_folder("log").names() == []
    for _ in range(2):
        commit()
        assert spark.read.parquet(str(store.log_folder("log"))).count() == 3


def test_commit_supports_tables_sharing_expressions_over_in_memory_data(spark, store):
    numbers_df = create_df(spark, "n int", zip(range(20_000)))
    shared_df = numbers_df.selectExpr("n", "to_json(struct(n)) AS text")
    store.commit({name: shared_df.select("n", "text") for name in "abcd"})
    for name in "abcd":
        assert collect_sorted_tuples(store.read(name)) == [
            (n, f'{{"n":{n}}}') for n in range(20_000)
        ]


def test_commit_is_idempotent_per_commit_id(spark, store):
    assert store.commit({"a": spark.range(2)}, "batch-1") == {"a": 2}
    assert Store(spark, store.root).commit({"a": spark.range(9)}, "batch-1") == {"a": 0}
    assert store.read("a").count() == 2


def test_replacing_table_preserves_existing_snapshots_and_files(spark, store):
    snapshot_df = store.publish("a", spark.range(2))
    assert collect_sorted_tuples(store.publish("a", spark.range(5, 6))) == [(5,)]
    assert collect_sorted_tuples(snapshot_df) == [(0,), (1,)]
    [retired_folder] = store.retired_folders()
    assert Path(retired_folder).is_dir()


def test_empty_table_preserves_schema(spark, store):
    empty_df = spark.range(0).selectExpr(
        "array(id) AS `a.list`", "struct(id) AS nested"
    )
    assert store.publish("a", empty_df).dtypes == empty_df.dtypes
    assert store.segments("a") == []
    with pytest.raises(LookupError, match="no table 'b'"):
        store.read("b")


def test_rejects_session_that_truncates_timestamps_to_milliseconds(spark, tmp_path):
    millis_spark = spark.newSession()
    millis_spark.conf.set("spark.sql.parquet.outputTimestampType", "timestamp_millis")
    with pytest.raises(RuntimeError, match="TIMESTAMP_MICROS"):
        Store(millis_spark, str(tmp_path)).commit({"a": millis_spark.range(1)})


def test_rejects_path_traversal_in_commit_id(spark, store):
    with pytest.raises(ValueError, match="cannot name a commit"):
        store.commit({"a": spark.range(1)}, "../elsewhere")
