from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support.rows import at, create_df, collect_sorted_tuples
from tidemark.operators.versions import VersionOrder, get_latest_per_key

ORDER = VersionOrder(["the.key"], ["time"], ["tie"])


@pytest.mark.parametrize(
    ("time_type", "old", "new"),
    [
        ("timestamp", at(0), at(0.000001)),
        ("timestamp_ntz", datetime(1969, 1, 1), datetime(1969, 1, 1, microsecond=1)),
        ("date", date(2026, 1, 1), date(2026, 1, 2)),
        ("bigint", -(2**63) + 1, 2**63 - 1),
    ],
)
def test_selects_latest_time_then_smallest_tiebreaker(spark, time_type, old, new):
    rows = [
        (1, None, 0),
        (1, old, 1),
        (1, new, 3),
        (1, new, 2),
        (2, None, 5),
        (2, None, None),
    ]
    changes_df = create_df(spark, f"`the.key` int, time {time_type}, tie int", rows)
    assert collect_sorted_tuples(
        get_latest_per_key(changes_df, ORDER, F.count("*").alias("n"))
    ) == [
        (1, new, 2, 4),
        (2, None, None, 2),
    ]


def test_rejects_string_commit_time(spark):
    with pytest.raises(TypeError, match="not string"):
        get_latest_per_key(
            create_df(spark, "`the.key` int, time string, tie int", []), ORDER
        )
