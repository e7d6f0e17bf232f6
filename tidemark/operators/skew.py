"""Data skew handling: detect hot keys and distribute their rows across tasks.

Hot keys and their split points come from a small deterministic sample. The sample affects only
partitioning: every row is processed, and results do not depend on it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    NumericType,
    StructType,
    TimestampType,
)

from tidemark.functions.columns import count_at_most, quoted
from tidemark.functions.instants import EXACT_TIME_OPTIONS

# Target mean row count per hot-key slice. Slices grow beyond it only when there would
# otherwise be more than _SLICES_PER_PARTITION slices per shuffle partition.
SLICE_ROWS_CONF_KEY = "spark.tidemark.sliceRows"
_DEFAULT_SLICE_ROWS = 1_000
_SLICES_PER_PARTITION = 32
_MAX_SPLIT_POINTS = 65_536
_SAMPLE_TASKS = 32
# A key with fewer split points than this is small enough for one task, so it is not split.
_MIN_SPLIT_POINTS_PER_KEY = 10

# Broadcast threshold for `broadcast_if_small`, in bytes.
BROADCAST_BYTES_CONF_KEY = "spark.tidemark.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20
_BYTES_PER_BROADCAST_ROW = 32
_FIXED_WIDTH_TYPES = (BooleanType, NumericType, TimestampType)


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a DataFrame and the split points that divide each into ordered slices."""

    keys: Sequence[str]
    order: Sequence[str]
    cuts_per_key: dict[int, int]
    cuts_json: str
    cut_type: StructType

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        n_rows: float = math.inf,
    ) -> HotKeys:
        """Detect hot keys by sampling ``df``. ``order_by`` must be unique within a key.

        Rows are sampled by a hash of their key and order columns, about one per slice. A frequently
        sampled key is hot, and its sampled rows become its split points. The number of collected
        rows is capped. Sampling is skipped if ``n_rows`` is too small for any key to be hot.
        """
        conf = df.sparkSession.conf
        slice_rows = int(conf.get(SLICE_ROWS_CONF_KEY, str(_DEFAULT_SLICE_ROWS)))
        if n_rows < slice_rows * _MIN_SPLIT_POINTS_PER_KEY:
            return cls(keys, order_by, {}, "[]", StructType())
        n_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        row_hash = F.xxhash64(*keys, *order_by)
        sample_df = (
            df.filter(row_hash % slice_rows == 0)
            .select(
                row_hash.alias("draw"), _global_sort_key(keys, order_by).alias("cut")
            )
            # The limit is applied per partition first, so this bounds the input to the final task.
            .repartition(min(n_partitions, _SAMPLE_TASKS), "draw")
            .orderBy("draw")
            .limit(min(_SLICES_PER_PARTITION * n_partitions, _MAX_SPLIT_POINTS))
        )
        json_df = sample_df.orderBy("cut").select(
            "cut._key_hash", F.to_json("cut", EXACT_TIME_OPTIONS)
        )
        samples = json_df.collect()
        counts = Counter(key_hash for key_hash, _ in samples)
        hot_counts = {
            key_hash: n
            for key_hash, n in counts.most_common()
            if n >= _MIN_SPLIT_POINTS_PER_KEY
        }
        splits_json = (
            "["
            + ",".join(split for key_hash, split in samples if key_hash in hot_counts)
            + "]"
        )
        return cls(
            keys, order_by, hot_counts, splits_json, sample_df.schema["cut"].dataType
        )

    def __bool__(self) -> bool:
        return bool(self.cuts_per_key)

    def is_hot(self) -> Column:
        """Return whether a row has a hot key. With no key columns, all rows form one hot group."""
        if not self.keys:
            return F.lit(True)
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.cuts_per_key)
        return (
            F.expr(f"{_key_hash(self.keys)} IN ({hashes})") if hashes else F.lit(False)
        )

    def slice_count(self) -> Column:
        """Return the number of slices for a row's key, or 1 if the key is not hot."""
        entries = [
            f"{key_hash}L, {n_splits + 1}"
            for key_hash, n_splits in self.cuts_per_key.items()
        ]
        n_slices = F.expr(f"map({', '.join(entries)})[{_key_hash(self.keys)}]")
        return F.when(self.is_hot(), n_slices).otherwise(1) if entries else F.lit(1)

    def slice_number(self) -> Column:
        """Return a row's slice index: non-decreasing in sort order for a hot key, otherwise 0."""
        if not self:
            return F.lit(0)
        splits = F.from_json(
            F.lit(self.cuts_json), ArrayType(self.cut_type), EXACT_TIME_OPTIONS
        )
        sort_key = _global_sort_key(self.keys, self.order)
        slice_index = count_at_most(splits, sum(self.cuts_per_key.values()), sort_key)
        return F.when(self.is_hot(), slice_index).otherwise(0)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
    likely_small: bool = False,
    size: int | None = None,
) -> DataFrame:
    """Join potentially skewed ``facts`` to a ``dimension`` with one row per join key.

    Fact rows with a hot key are salted by the ``spread_by`` columns, which must be unique within
    the key, and the dimension row is replicated for every salt. ``how`` can be any join type that
    drops unmatched dimension rows. If ``likely_small`` is set, the dimension is measured first and
    broadcast instead if it fits. It is also broadcast if ``size``, a precomputed result of
    `estimate_broadcast_bytes`, is within the threshold.
    """
    if any(
        facts.schema[key].dataType != dimension.schema[key].dataType
        for key in join_keys
    ):
        raise TypeError(
            "the keys must have the same types on both sides, or they hash differently"
        )
    if likely_small or size is not None and size <= _get_broadcast_threshold(dimension):
        dimension, is_small = broadcast_if_small(dimension, size)
        if is_small:
            return facts.join(dimension, list(join_keys), how)
    hot_keys = HotKeys.find(facts, join_keys, spread_by)
    if not hot_keys:
        return facts.join(dimension, list(join_keys), how)
    n_salts = hot_keys.slice_count()
    salted_facts = facts.withColumn("_salt", F.pmod(F.hash(*spread_by), n_salts))
    replicated_dim = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_facts.join(replicated_dim, [*join_keys, "_salt"], how).drop("_salt")


def estimate_broadcast_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the broadcast size of ``df`` in bytes."""
    length_exprs = [
        f"coalesce(octet_length(CAST({quoted(field.name)} AS string)), 0)"
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    return F.expr(
        f"coalesce(sum({' + '.join([str(_fixed_bytes_per_row(df)), *length_exprs])}), 0)"
    )


def broadcast_if_small(
    df: DataFrame, size: int | None = None
) -> tuple[DataFrame, bool]:
    """Return ``(df, is_small)``, with a broadcast hint if ``df`` is within the threshold.

    Measuring is skipped if ``size``, a known upper bound on `estimate_broadcast_bytes`, fits.
    """
    threshold = _get_broadcast_threshold(df)
    if size is None or size > threshold:
        size = df.select(estimate_broadcast_bytes(df)).first()[0]
    return (F.broadcast(df), True) if size <= threshold else (df, False)


def try_materialize_for_broadcast(df: DataFrame) -> DataFrame | None:
    """Materialize an expensive fixed-width ``df`` for broadcast; return ``None`` if too large."""
    max_rows = _get_broadcast_threshold(df) // _fixed_bytes_per_row(df)
    table = df.limit(max_rows + 1).toArrow()
    return (
        F.broadcast(df.sparkSession.createDataFrame(table))
        if len(table) <= max_rows
        else None
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            BROADCAST_BYTES_CONF_KEY, str(_DEFAULT_BROADCAST_BYTES)
        )
    )


def _fixed_bytes_per_row(df: DataFrame) -> int:
    return _BYTES_PER_BROADCAST_ROW + 8 * len(df.columns)


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})" if keys else "0L"


def _global_sort_key(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    """Build the sort key that orders rows and split points across all hot keys."""
    return F.expr(f"struct({_key_hash(keys)} AS _key_hash, {', '.join(order_by)})")
