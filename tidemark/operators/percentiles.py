"""Exact rank-based percentiles, without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.files.scratch import materialize
from tidemark.functions.columns import integer_divide
from tidemark.operators.running import preceding_sum, total, with_window_columns

REPORTED_PERCENTS = (50, 90, 99, 100)


def exact_percentiles(
    df: DataFrame,
    value_col: str,
    by: str,
    percents: Sequence[int] = REPORTED_PERCENTS,
    *,
    pooled: bool = False,
) -> DataFrame:
    """Return the count ``n`` and ``p<percent>`` columns of the non-null values per ``by`` group.

    The p-th percentile is the value at zero-based index ``min(floor(n * p / 100), n - 1)`` in
    ascending order. There is no interpolation, so the median of 100 values is the 51st. Groups
    with only nulls are omitted. ``pooled`` adds an overall row with a null ``by``, in which case
    the input's ``by`` column must not contain nulls.

    Values are pre-aggregated into counts before the shuffle and ranked by cumulative count.
    """
    non_null_df = df.filter(F.col(value_col).isNotNull())
    group_key = F.explode(F.array(by, F.lit(None))) if pooled else F.col(by)
    keyed_df = non_null_df.select(group_key.alias(by), value_col)
    counts_df = materialize(keyed_df.groupBy(by, value_col).count(), "value-counts")
    ranked_df = with_window_columns(
        counts_df, [by], [value_col], below=preceding_sum("count"), n=total("count")
    )
    if pooled:
        # Emit the pooled row even when the input has no values.
        placeholder_df = df.sparkSession.range(0, 1, numPartitions=1).toDF("n")
        ranked_df = ranked_df.unionByName(placeholder_df, allowMissingColumns=True)

    n = F.col("n")
    aggregates = []
    for percent in percents:
        position = F.least(integer_divide(n * percent, 100), n - 1)
        aggregates.append(
            F.max(F.when(F.col("below") <= position, F.col(value_col))).alias(
                f"p{percent}"
            )
        )
    return ranked_df.groupBy(by).agg(F.max("n").alias("n"), *aggregates)
