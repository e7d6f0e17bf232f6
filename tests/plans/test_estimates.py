"""Test that sketches stay within their error bounds on inputs too large for them to count exactly."""

import pytest

from tests.support.rows import collect_sorted_tuples
from tidemark.plans import estimates


@pytest.fixture(scope="module")
def live(spark):
    """Return 600,000 mutations with skewed document paths.

    `a/hot` has a third of the rows, `a/warm` 0.2% and `a/cool` just under 0.1%.
    Every other path appears once.
    """
    path_expr = """concat('a/', CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 1500 IN (1, 2, 4) THEN 'warm'
                                WHEN id % 1002 = 5 THEN 'cool' ELSE string(id) END)"""
    return spark.range(0, 600_000, numPartitions=6).selectExpr(
        f"{path_expr} AS rel_path",
        "rel_path AS doc_name",
        "timestamp_seconds(id div 100) AS commit_time",
    )


def test_heavy_hitter_counts_are_within_error_bound(live):
    actual = dict(
        collect_sorted_tuples(
            estimates.find_heavy_hitters(live), "rel_path", "deliveries"
        )
    )
    assert actual == pytest.approx({"a/hot": 200_000, "a/warm": 1200}, abs=600)


def test_distinct_document_estimate_is_within_error_bound(live):
    cumulative_counts = collect_sorted_tuples(
        estimates.estimate_changed_documents(live), "hour_start", "documents_so_far"
    )
    assert len(cumulative_counts) == 2
    assert cumulative_counts[-1][1] == pytest.approx(
        live.select("rel_path").distinct().count(), rel=0.03
    )
