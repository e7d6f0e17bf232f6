"""Verify keyed tables with a fixed schema.

Types are never coerced: if the compared columns differ in name or type between the source and the
destination, each of these jobs raises `SchemaMismatchError`.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.files.scratch import materialize
from tidemark.functions.columns import quoted
from tidemark.functions.names import SHARD_COUNT
from tidemark.functions.typed import row_digest, values_equal
from tidemark.operators import comparison

# Large enough that a few differing rows affect only a tiny fraction of the shards.
FINE_SHARD_COUNT = 1 << 16


class SchemaMismatchError(ValueError):
    """The source and destination have different column names or types."""


@dataclass(frozen=True)
class ColumnDifferences:
    """Sorted names of source-only, destination-only and type-mismatched columns."""

    missing: list[str]
    extra: list[str]
    retyped: list[str]

    @property
    def names(self) -> list[str]:
        """The names of all columns that differ."""
        return [*self.missing, *self.extra, *self.retyped]


def compare_columns(source: DataFrame, destination: DataFrame) -> ColumnDifferences:
    """Compare column names and types exactly, ignoring column order and nullability."""
    src = dict(source.dtypes)
    dst = dict(destination.dtypes)
    return ColumnDifferences(
        missing=sorted(src.keys() - dst.keys()),
        extra=sorted(dst.keys() - src.keys()),
        retyped=sorted(
            name for name in src.keys() & dst.keys() if src[name] != dst[name]
        ),
    )


def diff_tables(
    source: DataFrame,
    destination: DataFrame,
    keys: Sequence[str],
    values: Sequence[str] | None = None,
) -> DataFrame:
    """Return the key columns, ``kind`` and sorted ``changed_columns`` for each differing key.

    ``values`` defaults to all non-key columns. A duplicate key on either side fails the job.
    """
    values = _resolve_value_columns(source, destination, keys, values)
    key_columns = [quoted(key) for key in keys]
    unioned = _union_sides(source, destination, [*keys, *values])
    row = F.struct(*map(quoted, values))
    in_source = F.col("in_source")
    paired = unioned.groupBy(*key_columns).agg(
        F.first(F.when(in_source, row), ignorenulls=True).alias("_src"),
        F.first(F.when(~in_source, row), ignorenulls=True).alias("_dst"),
        F.greatest(F.count_if(in_source), F.count_if(~in_source)).alias("_copies"),
    )

    src, dst = F.col("_src"), F.col("_dst")
    in_both = src.isNotNull() & dst.isNotNull()
    change_flags = {
        name: in_both
        & ~values_equal(src[name], dst[name], unioned.schema[name].dataType)
        for name in values
    }
    any_changed = reduce(operator.or_, change_flags.values(), F.lit(False))
    error_message = F.concat(
        F.lit("a key repeats on one side: "), F.to_json(F.struct(*key_columns))
    )
    kind = F.when(F.col("_copies") > 1, F.raise_error(error_message)).otherwise(
        comparison.difference_kind(src.isNotNull(), dst.isNotNull(), any_changed)
    )
    changed_columns = F.array(
        *[F.when(is_changed, name) for name, is_changed in change_flags.items()]
    )
    return paired.select(
        *key_columns,
        kind.alias("kind"),
        F.array_compact(changed_columns.cast("array<string>")).alias("changed_columns"),
    ).filter(F.isnotnull("kind"))


def compare_table_shards(
    source: DataFrame,
    destination: DataFrame,
    keys: Sequence[str],
    values: Sequence[str] | None = None,
    shard_count: int = SHARD_COUNT,
) -> DataFrame:
    """Compare row counts and checksums per key shard, without shuffling the input rows."""
    columns = [*keys, *_resolve_value_columns(source, destination, keys, values)]
    unioned = _union_sides(source, destination, columns)
    digests = unioned.select(
        _shard(keys, shard_count).alias("shard"),
        row_digest(unioned.schema, columns).alias("content_hash"),
        "in_source",
    )
    return comparison.compare_shards(digests)


def verify_tables(
    source: DataFrame,
    destination: DataFrame,
    keys: Sequence[str],
    values: Sequence[str] | None = None,
    shard_count: int = FINE_SHARD_COUNT,
) -> DataFrame:
    """Run a two-pass `diff_tables`, for large tables that are expected to be nearly identical.

    Only rows in shards with mismatched checksums are shuffled, and only those rows are checked for
    duplicate keys.
    """
    manifest = compare_table_shards(source, destination, keys, values, shard_count)
    return diff_mismatching_shards(
        source, destination, keys, values, manifest, shard_count
    )


def diff_mismatching_shards(
    source: DataFrame,
    destination: DataFrame,
    keys: Sequence[str],
    values: Sequence[str] | None,
    manifest: DataFrame,
    shard_count: int,
) -> DataFrame:
    """Diff the shards flagged by `compare_table_shards` (the second pass of `verify_tables`)."""
    mismatched_shards = materialize(
        manifest.filter("mismatch").selectExpr("shard AS _shard"), "shards"
    )
    columns = [*keys, *_resolve_value_columns(source, destination, keys, values)]
    unioned = _union_sides(source, destination, columns)
    candidate_rows = unioned.join(
        mismatched_shards, _shard(keys, shard_count) == F.col("_shard"), "left_semi"
    )
    sides = (
        candidate_rows.filter(condition).drop("in_source")
        for condition in ("in_source", "NOT in_source")
    )
    return diff_tables(*sides, keys, values)


def _shard(keys: Sequence[str], shard_count: int) -> Column:
    return F.pmod(F.xxhash64(*map(quoted, keys)), F.lit(shard_count)).cast("int")


def _resolve_value_columns(
    source: DataFrame,
    destination: DataFrame,
    keys: Sequence[str],
    values: Sequence[str] | None,
) -> list[str]:
    """Validate that the compared columns match in both schemas; return the sorted value columns."""
    schema_diff = compare_columns(source, destination)
    if any(values is None or name in (*keys, *values) for name in schema_diff.names):
        raise SchemaMismatchError(f"the tables cannot be compared: {schema_diff}")
    return sorted(set(source.columns) - set(keys) if values is None else values)


def _union_sides(
    source: DataFrame, destination: DataFrame, columns: Sequence[str]
) -> DataFrame:
    quoted_columns = [quoted(name) for name in columns]
    return comparison.union_sides(
        source.select(*quoted_columns), destination.select(*quoted_columns)
    )
