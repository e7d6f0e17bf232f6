import random

import pytest

from tests.support.rows import at, create_df, collect_sorted_tuples
from tidemark.operators.running import (
    next_value,
    preceding_max,
    preceding_sum,
    total,
    with_row_number,
    with_window_columns,
)

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.mark.parametrize("seed", range(3))
def test_running_aggregates_match_brute_force(spark, seed):
    rng = random.Random(seed)
    keys = ["hot", "hot", "hot", None, None, *map(str, range(4))]
    rows = [
        (
            rng.choice(keys),
            at(rng.randrange(20) / 1e6),
            seq,
            rng.choice([None, *range(-9, 9)]),
        )
        for seq in range(300)
    ]
    result_df = with_window_columns(
        create_df(spark, "key string, time timestamp, seq int, value bigint", rows),
        ["key"],
        ["time", "seq"],
        highest=preceding_max("value"),
        so_far=preceding_sum("value"),
        in_all=total("value"),
        next_seq=next_value("seq"),
    )

    expected = []
    for key, time, seq, _ in rows:
        partition_rows = sorted((t, s, v) for k, t, s, v in rows if k == key)
        values = [v for _, _, v in partition_rows if v is not None]
        preceding = [
            v for t, s, v in partition_rows if (t, s) < (time, seq) and v is not None
        ]
        next_seq = next((s for t, s, _ in partition_rows if (t, s) > (time, seq)), None)
        expected.append(
            (seq, max(preceding, default=None), sum(preceding), sum(values), next_seq)
        )
    assert (
        collect_sorted_tuples(
            result_df, "seq", "highest", "so_far", "in_all", "next_seq"
        )
        == expected
    )


def test_row_numbers_without_partition_key_follow_utf8_order(spark):
    prefixes = ("", "\uff61", "\U0001f4e6", '"')
    texts = [f"{prefix}{i}" for prefix in prefixes for i in range(30)]
    numbered_df = with_row_number(
        create_df(spark, "text string", zip(texts)), [], ["text"]
    )
    assert collect_sorted_tuples(numbered_df, "position", "text") == list(
        enumerate(sorted(texts, key=str.encode), 1)
    )


def test_row_number_handles_empty_input(spark):
    assert (
        collect_sorted_tuples(
            with_row_number(create_df(spark, "key int, seq int", []), ["key"], ["seq"])
        )
        == []
    )
