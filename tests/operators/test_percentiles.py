import random

import pytest

from tests.support.rows import create_df, collect_sorted_tuples
from tidemark.operators.percentiles import exact_percentiles

SCHEMA = "cycle int, lag bigint"


def reference_percentiles(values):
    ordered, n = sorted(values), len(values)
    return (
        n,
        ordered[n // 2],
        ordered[n * 9 // 10],
        ordered[n * 99 // 100],
        ordered[-1],
    )


def test_even_row_count_uses_upper_median(spark):
    df = create_df(spark, SCHEMA, [(0, lag) for lag in range(1, 101)])
    assert collect_sorted_tuples(exact_percentiles(df, "lag", "cycle")) == [
        (0, 100, 51, 91, 100, 100)
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_grouped_and_pooled_percentiles_match_brute_force(spark):
    rng = random.Random(0)
    groups = {
        size: [rng.randrange(-50, 200) for _ in range(size)]
        for size in (1, 2, 10, 99, 700)
    }
    rows = [(cycle, lag) for cycle, lags in groups.items() for lag in [*lags, None]]
    all_lags = [lag for lags in groups.values() for lag in lags]
    assert collect_sorted_tuples(
        exact_percentiles(create_df(spark, SCHEMA, rows), "lag", "cycle", pooled=True)
    ) == [
        (cycle, *reference_percentiles(lags))
        for cycle, lags in {None: all_lags, **groups}.items()
    ]


def test_pooled_row_is_returned_when_all_values_are_null(spark):
    result_df = exact_percentiles(
        create_df(spark, SCHEMA, [(1, None)]), "lag", "cycle", pooled=True
    )
    assert collect_sorted_tuples(result_df) == [(None, 0, None, None, None, None)]
