"""Aggregations whose partial results can be merged."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame


@dataclass(frozen=True)
class Rollup:
    """Per-key aggregates (sum, min, max, etc.) that preserve their input column names.

    The output can be re-aggregated, so the same rollup works on a full table, a single
    micro-batch, or the stored results of many micro-batches.
    """

    keys: Sequence[str]
    measures: Mapping[str, Callable[[str], Column]]

    def __call__(self, df: DataFrame) -> DataFrame:
        aggregates = [
            agg_func(name).alias(name) for name, agg_func in self.measures.items()
        ]
        return df.groupBy(*self.keys).agg(*aggregates)
