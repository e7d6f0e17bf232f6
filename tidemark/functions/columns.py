"""Shared helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a `Column`, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_list(values: Iterable[str]) -> str:
    """Format strings as a parenthesized SQL list for ``IN`` or ``array``, without escaping them."""
    return "(" + ", ".join(f"'{value}'" for value in values) + ")"


def or_default(value: ColumnOrName, default: object) -> Column:
    """Replace nulls in ``value`` with the literal ``default``."""
    return F.coalesce(value, F.lit(default))


def widen_for_sum(value: ColumnOrName) -> Column:
    """Cast a 64-bit integer to ``decimal(38,0)`` to prevent overflow when summing."""
    return as_column(value).cast("decimal(38,0)")


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, avoiding the precision loss of casting to double."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def count_at_most(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements ``<= value`` in an ascending array of size ``length``."""
    strides = F.lit([1 << bit for bit in reversed(range(max(length.bit_length(), 1)))])

    def binary_search(target: Column) -> Column:
        def advance(offset: Column, stride: Column) -> Column:
            can_advance = F.get(sorted_array, offset + stride - 1) <= target
            return F.when(can_advance, offset + stride).otherwise(offset)

        return F.aggregate(strides, F.lit(0), advance)

    # Wrap the value in a single-element array so it is evaluated once rather than at every step.
    return F.transform(F.array(value), binary_search)[0]
