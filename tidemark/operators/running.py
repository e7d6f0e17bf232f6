"""Skew-tolerant ordered window functions.

``Window.partitionBy(key)`` sends all rows of a key to one task, and a single document can make up
a third of a change feed. This module splits each hot key into contiguous slices, evaluates the
window per slice, and joins in carry-over values for the other slices from a small lookup table.
With no keys, the same plan computes a global window, such as a consecutive row number.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions.columns import ColumnOrName, or_default
from tidemark.operators.skew import HotKeys

_SLICE_COLUMN = "_slice"
_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)
_ALL_ROWS_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function over ``value`` that can be computed per slice.

    ``over`` is the underlying window function. It is applied to the rows of each slice, and again
    to the key's per-slice aggregates from ``summarize``. ``combine`` merges both results per row.
    """

    value: ColumnOrName
    over: Callable[[ColumnOrName, WindowSpec], Column]
    summarize: Callable[[ColumnOrName, Sequence[str]], Column]
    combine: Callable[[Column, Column], Column]


def preceding_max(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the maximum over the key's preceding rows, or null if there are none."""
    return SlicedWindowFunction(
        value,
        over=lambda col, window: F.max(col).over(
            window.rowsBetween(*_PRECEDING_ROWS_FRAME)
        ),
        summarize=lambda col, order_by: F.max(col),
        combine=F.greatest,
    )


def preceding_sum(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the sum over the key's preceding rows, or 0 if there are none."""
    return SlicedWindowFunction(
        value,
        over=lambda col, window: or_default(
            F.sum(col).over(window.rowsBetween(*_PRECEDING_ROWS_FRAME)), 0
        ),
        summarize=lambda col, order_by: F.sum(col),
        combine=lambda local, carry: local + or_default(carry, 0),
    )


def total(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the sum over all rows of the key."""
    return SlicedWindowFunction(
        value,
        over=lambda col, window: F.sum(col).over(window.rowsBetween(*_ALL_ROWS_FRAME)),
        summarize=lambda col, order_by: F.sum(col),
        combine=lambda local, carry: F.coalesce(carry, local),
    )


def next_value(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the key's next value, or null for its last row. ``value`` must never be null."""
    return SlicedWindowFunction(
        value,
        over=lambda col, window: F.lead(col).over(window),
        summarize=lambda col, order_by: F.min_by(col, F.struct(*order_by)),
        combine=F.coalesce,
    )


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n_rows: float = math.inf,
    /,
    **columns: SlicedWindowFunction,
) -> DataFrame:
    """Add window functions as new columns. ``order_by`` must be unique within a key.

    ``df`` is shuffled once. It is also scanned, without a shuffle, to detect hot keys and to
    aggregate their slices, so materialize it first if it is expensive to compute. Pass the row
    count as ``n_rows``, if known, to skip those scans for small inputs.
    """
    hot_keys = HotKeys.find(df, keys, order_by, n_rows)
    slice_keys = [*keys, _SLICE_COLUMN]
    sliced_df = df.withColumn(_SLICE_COLUMN, hot_keys.slice_number())
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    windowed_df = sliced_df.withColumns(
        {name: func.over(func.value, slice_window) for name, func in columns.items()}
    )
    if not hot_keys:
        return windowed_df.drop(_SLICE_COLUMN)

    aggregates = [
        func.summarize(func.value, order_by).alias(name)
        for name, func in columns.items()
    ]
    summary_df = (
        sliced_df.filter(hot_keys.is_hot()).groupBy(*slice_keys).agg(*aggregates)
    )
    key_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    carry_cols = [
        func.over(name, key_window).alias(name) for name, func in columns.items()
    ]
    # Safe to broadcast at any input size: one row per hot-key slice, and split points are capped.
    carry_df = F.broadcast(
        summary_df.select(
            F.struct(*slice_keys).alias("_group"), F.struct(*carry_cols).alias("_carry")
        )
    )
    combined_cols = {
        name: func.combine(F.col(name), F.col("_carry")[name])
        for name, func in columns.items()
    }
    return (
        windowed_df.join(carry_df, F.struct(*slice_keys) == F.col("_group"), "left")
        .withColumns(combined_cols)
        .drop(_SLICE_COLUMN, "_group", "_carry")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``position``, a consecutive 1-based row number within each key."""
    numbered_df = with_window_columns(
        df, keys, order_by, position=preceding_sum(F.lit(1))
    )
    return numbered_df.withColumn("position", F.col("position") + 1)
