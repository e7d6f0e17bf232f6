"""Verify a set of migrated typed tables in one run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.files.scratch import materialize
from tidemark.functions.columns import or_default, quoted
from tidemark.functions.instants import EXACT_TIME_OPTIONS
from tidemark.operators.comparison import difference_counts
from tidemark.plans.typed_tables import (
    FINE_SHARD_COUNT,
    ColumnDifferences,
    compare_columns,
    compare_table_shards,
    diff_mismatching_shards,
)
from tidemark.sinks.store import Store

_SCHEMA_DIFF_COLUMNS = ("missing_columns", "extra_columns", "retyped_columns")
_ROW_COUNT_COLUMNS = ("missing", "extra", "mismatched")
_COLUMN_DIFF_SCHEMA = (
    "table_name string, column string, src_type string, dst_type string"
)
_ROW_DIFF_SCHEMA = "key_json string, kind string, changed_columns array<string>"


class DuplicateKeyError(ValueError):
    """A table has duplicate keys, so its source and destination rows cannot be matched."""


@dataclass(frozen=True)
class TablePair:
    """The source and destination copies of a table, and its key columns."""

    source: DataFrame
    destination: DataFrame
    keys: Sequence[str]


def verify_database(pairs: Mapping[str, TablePair], report_store: Store) -> DataFrame:
    """Compare each pair's schemas, then its shard checksums, then the rows of mismatched shards.

    Rows are compared on the columns that have the same name and type on both sides. Differences are
    written to ``column_differences`` and ``row_differences``, and one summary row per table to
    ``verdicts``, which is also returned. If a schema difference affects a key column, rows cannot
    be matched: the table fails verification and its row difference counts are null.
    """
    if not pairs:
        raise ValueError("there are no tables to verify")
    summaries = []
    row_differences = []
    column_differences = []
    for table_name, pair in pairs.items():
        schema_diff = compare_columns(pair.source, pair.destination)
        dtypes = dict(pair.source.dtypes), dict(pair.destination.dtypes)
        column_differences += [
            (table_name, c, dtypes[0].get(c), dtypes[1].get(c))
            for c in schema_diff.names
        ]
        if set(pair.keys) & set(schema_diff.names):
            diff_rows = report_store.read_segments([], _ROW_DIFF_SCHEMA)
            counts = _count_rows_only(pair)
        else:
            diff_rows, counts = _compare_rows(table_name, pair, schema_diff)
        row_differences.append(
            diff_rows.select(F.lit(table_name).alias("table_name"), "*")
        )
        summaries.append(_build_table_summary(table_name, counts, schema_diff))
    tables = {
        "verdicts": reduce(DataFrame.union, summaries),
        "row_differences": reduce(DataFrame.union, row_differences),
        "column_differences": report_store.spark.createDataFrame(
            column_differences, _COLUMN_DIFF_SCHEMA
        ),
    }
    report_store.commit(tables, replace=tables)
    return report_store.read("verdicts")


def _compare_rows(
    table_name: str, pair: TablePair, schema_diff: ColumnDifferences
) -> tuple[DataFrame, DataFrame]:
    """Return the differing rows and a one-row summary of row counts and difference counts."""
    sides = (pair.source, pair.destination)
    keys = [quoted(key) for key in pair.keys]
    # Checksums cannot detect a row duplicated on both sides, so check key uniqueness separately.
    for side in sides:
        if (
            duplicate := side.groupBy(*keys)
            .agg(F.count("*").alias("_n"))
            .filter("_n > 1")
            .first()
        ):
            raise DuplicateKeyError(
                f"a key repeats on one side of {table_name}: {duplicate[:-1]}"
            )
    value_columns = sorted(set(pair.source.columns) - {*pair.keys, *schema_diff.names})
    shards = compare_table_shards(*sides, pair.keys, value_columns, FINE_SHARD_COUNT)
    shards = materialize(shards, "shards")
    key_json = F.to_json(F.struct(*keys), EXACT_TIME_OPTIONS).alias("key_json")
    diff_rows = diff_mismatching_shards(
        *sides, pair.keys, value_columns, shards, FINE_SHARD_COUNT
    )
    diff_rows = materialize(
        diff_rows.select(key_json, "kind", "changed_columns"), "differences"
    )
    counts = shards.unionByName(diff_rows, allowMissingColumns=True).agg(
        or_default(F.sum("src_count"), 0).alias("src_rows"),
        or_default(F.sum("dst_count"), 0).alias("dst_rows"),
        *difference_counts(),
    )
    return diff_rows, counts


def _count_rows_only(pair: TablePair) -> DataFrame:
    return pair.source.agg(
        F.count("*").alias("src_rows"),
        F.lit(pair.destination.count()).cast("long").alias("dst_rows"),
        *[F.lit(None).cast("long").alias(name) for name in _ROW_COUNT_COLUMNS],
    )


def _build_table_summary(
    table_name: str, counts: DataFrame, schema_diff: ColumnDifferences
) -> DataFrame:
    column_lists = zip(_SCHEMA_DIFF_COLUMNS, astuple(schema_diff), strict=True)
    return counts.select(
        F.lit(table_name).alias("table_name"),
        "src_rows",
        "dst_rows",
        *[
            F.lit(names).cast("array<string>").alias(label)
            for label, names in column_lists
        ],
        *_ROW_COUNT_COLUMNS,
        (F.lit(not schema_diff.names) & (F.greatest(*_ROW_COUNT_COLUMNS) == 0)).alias(
            "passed"
        ),
    )
