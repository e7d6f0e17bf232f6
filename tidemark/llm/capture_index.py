"""Build a global index of archive captures, ordered by URL key and time, by external merge sort.

Each task sorts its captures and materialises them as a sorted run. The runs are range-partitioned
by key into partitions of bounded size, and each partition does a k-way merge using a loser tree.
A heavily skewed URL can span several partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.files.scratch import materialize
from tidemark.llm.arrays import run_start_mask
from tidemark.operators.skew import broadcast_if_small

_INDEX_COLUMNS = ("position", "url_key", "capture_number")
# Matches any string. The capture groups are the host, port, path and query.
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?"
    r"([^/?#]*?)(:\d+)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?\z"
)


def url_key(url: Column) -> Column:
    """Canonicalise a URL to the SURT form used by web archives: ``org,example)/path?a=1&b=2``.

    Drops the scheme, user info, leading ``www``, default ports, trailing slash and fragment,
    lowercases the URL, and sorts the query parameters. Null is treated as an empty string.
    """
    normalised = F.lower(F.trim(F.coalesce(url, F.lit(""))))
    host, port, path, query = (
        F.regexp_extract(normalised, _URL_PATTERN, group) for group in range(1, 5)
    )
    host_labels = F.split(F.regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat(
        F.array_join(F.reverse(host_labels), ","),
        F.regexp_replace(port, "^:(80|443)$", ""),
        F.lit(")/"),
        F.regexp_replace(path, "^/|/$", ""),
        F.when(query != "", F.concat(F.lit("?"), sorted_query)).otherwise(""),
    )


def merge_runs[T](runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Stably merge k sorted runs using a loser tree, with log k comparisons per item.

    Each internal node stores the run that lost its comparison. When the winning run advances to
    its next item, only the comparisons on its leaf-to-root path are repeated.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    k = len(iterators)

    def precedes(a: int, b: int) -> bool:
        return (
            heads[b] is None or heads[a] is not None and (heads[a], a) < (heads[b], b)
        )

    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if precedes(a, b) else (b, a)
    winner = winners[1] if k else None
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (k + winner) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def index_captures(captures_df: DataFrame, *, range_rows: int = 100_000) -> DataFrame:
    """Order captures by the `url_key` of their ``url``, then by ``captured_at``, nulls first.

    Ties are broken by ``file`` and ``offset``. Preserves the input columns and adds the zero-based
    global ``position``, the ``url_key``, and the one-based ``capture_number`` within that key.
    """
    input_df = captures_df.drop(*_INDEX_COLUMNS)
    keyed_df = input_df.select(
        url_key(F.col("url")).alias("url_key"), F.struct("*").alias("capture")
    )
    runs_df = materialize(
        keyed_df.withColumn("key", _sort_key()).sortWithinPartitions("key"), "runs"
    )
    partitioned_df = runs_df.repartitionByRange(
        max(1, math.ceil(runs_df.count() / range_rows)), "key"
    )
    partitioned_df = partitioned_df.withColumn("range", F.spark_partition_id())
    schema = StructType(
        [*partitioned_df.schema, *StructType.fromDDL("place long, in_history long")]
    )
    merged_df = materialize(
        partitioned_df.mapInArrow(_merge_range, schema.toNullable()), "index"
    )
    offsets_df, _ = broadcast_if_small(_range_start_states(merged_df))
    prior_count = F.when(
        F.col("url_key") == F.col("open_key"), F.col("open_captures")
    ).otherwise(0)
    return merged_df.join(offsets_df, "range").select(
        (F.col("first_position") + F.col("place")).alias("position"),
        "url_key",
        (prior_count + F.col("in_history")).alias("capture_number"),
        "capture.*",
    )


def _sort_key() -> Column:
    """Build a binary composite sort key from the URL key, capture time, file and offset."""

    def to_sortable_hex(number: Column) -> Column:
        unsigned = number.cast("long").bitwiseXOR(F.lit(-(1 << 63)))
        return F.lpad(F.coalesce(F.hex(unsigned), F.lit("")), 16, "0")

    epoch_micros = F.unix_micros("capture.captured_at")
    file = F.coalesce("capture.file", F.lit(""))
    parts = [
        F.col("url_key"),
        to_sortable_hex(epoch_micros),
        file,
        to_sortable_hex(F.col("capture.offset")),
    ]
    return F.concat_ws("\0", *parts).cast("binary")


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a partition's sorted runs and number the rows within the partition and per URL key.

    The runs arrive concatenated, so a new run starts wherever the key decreases.
    """
    if not (input_batches := list(batches)):
        return
    table = pa.Table.from_batches(input_batches)
    entries = [(key, row) for row, key in enumerate(table["key"].to_pylist())]
    boundaries = [
        row for row in range(1, len(entries)) if entries[row] < entries[row - 1]
    ]
    runs = [
        entries[a:b]
        for a, b in zip([0, *boundaries], [*boundaries, len(entries)], strict=True)
    ]
    table = table.take([row for _, row in merge_runs(runs)])
    row_indices = np.arange(len(table))
    key_starts = np.maximum.accumulate(
        row_indices * run_start_mask(table["url_key"].to_numpy())
    )
    table = table.append_column("place", [row_indices])
    yield from table.append_column(
        "in_history", [row_indices - key_starts + 1]
    ).to_batches()


def _range_start_states(merged_df: DataFrame) -> DataFrame:
    """Return each partition's global offset, preceding URL key and that key's running count."""
    partition_stats_df = merged_df.groupBy("range").agg(
        F.count("*"), F.max_by("url_key", "place"), F.max_by("in_history", "place")
    )
    start_states = []
    position = 0
    prior_key = None
    prior_count = 0
    for partition_id, n_rows, last_key, last_key_count in sorted(
        partition_stats_df.collect()
    ):
        start_states.append((partition_id, position, prior_key, prior_count))
        prior_count = last_key_count + (prior_count if last_key == prior_key else 0)
        position, prior_key = position + n_rows, last_key
    ddl = "range int, first_position long, open_key string, open_captures long"
    return merged_df.sparkSession.createDataFrame(start_states, ddl)
