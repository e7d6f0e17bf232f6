import pytest
from pyspark.sql import functions as F

from tests.support.rows import collect_sorted_tuples
from tidemark.operators.skew import HotKeys, broadcast_if_small, join_dimension


def create_skewed_df(spark, n_rows):
    """Create a DataFrame with a third of its rows on key 0 and highly skewed `seq` values."""
    return spark.range(n_rows).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id * id * id AS seq"
    )


def test_only_hot_keys_are_split_into_small_slices(spark):
    skewed_df = create_skewed_df(spark, 1_500_000)
    hot_keys = HotKeys.find(skewed_df, ["key"], ["seq"])
    slice_counts = collect_sorted_tuples(
        skewed_df.groupBy(F.col("key") == 0, hot_keys.slice_number()).count()
    )

    assert [row for row in slice_counts if not row[0]] == [(False, 0, 1_000_000)]
    hot_slice_sizes = [count for is_hot, _, count in slice_counts if is_hot]
    assert len(hot_slice_sizes) >= 20
    assert max(hot_slice_sizes) < 1_500_000 / 15


@pytest.mark.usefixtures("as_if_huge")
def test_split_point_count_is_bounded_by_shuffle_parallelism(spark):
    hot_keys = HotKeys.find(spark.range(100_000), [], ["id"])
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(hot_keys.cuts_per_key.values()) == 32 * n_partitions


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    fact_df = create_skewed_df(spark, 200).replace(5, None, "key")
    dimension_df = spark.range(0, 100, 2).selectExpr("id AS key", "id + 1 AS value")
    assert HotKeys.find(fact_df, ["key"], ["seq"])
    joined_df = join_dimension(
        fact_df, dimension_df, ["key"], spread_by=["seq"], how=how, likely_small=True
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        fact_df.join(dimension_df, "key", how)
    )


def test_rejects_mismatched_join_key_types(spark):
    dimension_df = spark.range(3).selectExpr("int(id) AS key")
    with pytest.raises(TypeError, match="same types"):
        join_dimension(
            create_skewed_df(spark, 9), dimension_df, ["key"], spread_by=["seq"]
        )


def test_broadcast_depends_on_byte_size_not_row_count(spark):
    assert broadcast_if_small(spark.range(100_000))[1]
    assert not broadcast_if_small(
        spark.range(100).selectExpr("repeat(id, 500000) AS key")
    )[1]
