"""Last-write-wins deduplication: reduce a change log to the latest version of each key.

The reduction is associative, commutative and idempotent, so the result is the same even if changes
are late, duplicated, out of order or come from concurrent writers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType, TimestampType

from tidemark.functions.columns import or_default, quoted

_MIN_RECENCY = -(2**63)


@dataclass(frozen=True)
class VersionOrder:
    """The ordering used to select the latest row per key.

    Rows are ranked by the ``newest`` columns (timestamps, dates or integers), descending with nulls
    last. The ``ties`` columns break ties in Spark's ascending order: nulls first, NaN last.
    """

    keys: Sequence[str]
    newest: Sequence[str]
    ties: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """The distinct key, version and tie-breaker columns."""
        return list(dict.fromkeys([*self.keys, *self.newest, *self.ties]))


def get_latest_per_key(
    df: DataFrame, order: VersionOrder, *extra_aggs: Column
) -> DataFrame:
    """Return the latest row for each key, plus any per-key aggregates in ``extra_aggs``.

    Partial aggregation reduces a hot key to one row per input partition before the shuffle.
    """
    latest_row = latest_row_agg(df, order).alias("_winner")
    aggregated_df = df.groupBy(*map(quoted, order.keys)).agg(latest_row, *extra_aggs)
    output_cols = [
        quoted(name) if name in order.keys else f"_winner.{quoted(name)}"
        for name in df.columns
    ]
    return aggregated_df.select(
        *output_cols, *aggregated_df.columns[len(order.keys) + 1 :]
    )


def latest_row_agg(
    df: DataFrame, order: VersionOrder, among: Column | None = None
) -> Column:
    """Aggregate to the latest row's non-key columns, optionally filtering rows by ``among``."""
    recency_desc = [F.bitwise_not(recency(df, name)) for name in order.newest]
    sort_key = F.struct(*recency_desc, *map(quoted, order.ties))
    payload = F.struct(*[quoted(name) for name in df.columns if name not in order.keys])
    return F.min_by(payload, sort_key if among is None else F.when(among, sort_key))


def recency(df: DataFrame, column: str) -> Column:
    """Convert a temporal or integer column to an order-preserving bigint, with nulls lowest."""
    value = F.col(quoted(column))
    data_type = df.schema[column].dataType
    if isinstance(data_type, TimestampType):
        number = F.unix_micros(value)
    elif isinstance(data_type, TimestampNTZType):
        number = F.timestamp_diff(
            "MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01'"), value
        )
    elif isinstance(data_type, DateType):
        number = F.unix_date(value)
    elif isinstance(data_type, IntegralType):
        number = value
    else:
        raise TypeError(
            f"{column} must be a time or an integer, not {data_type.simpleString()}"
        )
    return or_default(number.cast("long"), _MIN_RECENCY)


def at_least_as_recent(df: DataFrame, column: str, min_recency: int) -> Column:
    """Build a ``recency >= min_recency`` filter that supports Parquet predicate pushdown."""
    if min_recency == _MIN_RECENCY:
        return F.lit(True)
    bound = F.lit(min_recency)
    data_type = df.schema[column].dataType
    if isinstance(data_type, TimestampType):
        bound = F.timestamp_micros(bound)
    elif isinstance(data_type, TimestampNTZType):
        bound = F.timestamp_add(
            "MICROSECOND", bound, F.expr("TIMESTAMP_NTZ'1970-01-01'")
        )
    elif isinstance(data_type, DateType):
        bound = F.date_from_unix_date(bound)
    return F.col(quoted(column)) >= bound.cast(data_type)
