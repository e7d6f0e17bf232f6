"""Check each query that has an exact expected result against its SQL specification."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.oracle import assert_same_table, run_sql
from tests.support.session import LARGE_SCALE_CONF
from tidemark.queries.catalogue import all_queries

QUERIES = all_queries()

# Approximate, sampled or implementation-defined results; test_open_results checks their guarantees.
QUERIES_WITHOUT_SQL = {
    "approx_changed_documents",
    "approx_hot_documents",
    "approx_lag_percentiles",
    "estimate_drift",
    "lag_anomalies",
    "live_commit_lag",
    "retarget_references",
    "sample_mismatching_shards",
    "scan_key_ranges",
    "strict_shard_check",
}
QUERIES_WITH_SQL = sorted(QUERIES.keys() - QUERIES_WITHOUT_SQL)


@pytest.fixture(scope="module")
def inputs(spark, sample_dir, awkward_dir):
    """Return the session and directory per dataset; the edge-case session splits every key."""
    large_scale_spark = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        large_scale_spark.conf.set(key, value)
    return {"sample": (spark, sample_dir), "awkward": (large_scale_spark, awkward_dir)}


@pytest.fixture(scope="module")
def results(request, inputs):
    """Run the selected queries concurrently, since they are mostly idle on inputs this small."""

    def run_query(name, data):
        return QUERIES[name](*inputs[data]).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_query_matches_sql_specification(inputs, results, data, name):
    sql = getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper()
    )
    expected = run_sql(sql, inputs[data][1])
    assert expected.num_rows > 0
    assert_same_table(results[name, data].result(), expected)
