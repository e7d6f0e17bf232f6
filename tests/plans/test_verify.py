import pytest
from pyspark.errors import SparkRuntimeException

from tests.support.awkward import COLLIDING_PATHS
from tests.support.rows import exports, fields, collect_sorted_tuples
from tidemark.plans import diffs
from tidemark.plans.drilldown import drill_down

ONE, TWO = fields({"n": 1}), fields({"n": 2})
FIRST, SECOND = COLLIDING_PATHS[:2]


@pytest.fixture(scope="module")
def one_of_each(spark):
    """Return exports with missing, extra, changed and matching documents in separate shards."""
    source_docs = {"a/same": ONE, "a/changed": ONE, "a/missing": "{}", "b/other": ONE}
    return exports(
        spark, source_docs, {"a/same": ONE, "a/changed": TWO, "a/extra": "{}"}
    )


def test_full_diff_raises_on_duplicate_document(one_of_each):
    source_df, destination_df = one_of_each
    with pytest.raises(SparkRuntimeException, match="occurs twice"):
        diffs.full_diff(source_df.union(source_df), destination_df).collect()


def test_drill_down_stops_at_max_depth_on_hash_collision(spark):
    export_dfs = exports(
        spark,
        dict.fromkeys(COLLIDING_PATHS, ONE),
        dict.fromkeys(COLLIDING_PATHS[1:], ONE),
    )
    result_df = drill_down(*export_dfs, "parcels")
    assert collect_sorted_tuples(result_df, "level", "src_count", "dst_count") == [
        (8, 8, 7)
    ]


def test_field_diff_reports_map_vs_non_map_as_single_difference(spark):
    source_json = fields(
        {"m": {"same": 1, "n": 1, "gone": {"x": 1}}, "list": [1, 2], "k": {"x": 1}}
    )
    destination_json = fields({"m": {"same": 1, "n": 1.0}, "list": [2, 1], "k": None})
    diff_df = diffs.field_diff(
        *exports(spark, {"a/1": source_json, "a/2": ONE}, {"a/1": destination_json})
    )
    assert collect_sorted_tuples(diff_df, "field_path", "src_kind", "dst_kind") == [
        ("/k", "map", "null"),
        ("/list", "array", "array"),
        ("/m/gone", "map", None),
        ("/m/n", "integer", "double"),
    ]


def test_drift_sample_depends_on_seed_and_matches_across_exports(spark):
    documents = {f"a/{i}": ONE for i in range(2000)}
    export_dfs = exports(spark, documents, documents)
    baseline, same_seed, other_seed = (
        diffs.estimate_drift(*export_dfs, seed=seed).first() for seed in (1, 1, 2)
    )
    assert baseline == same_seed != other_seed
    assert baseline.differing == other_seed.differing == 0
