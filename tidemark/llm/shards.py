"""Corpus storage in size-bounded shards, for jobs that make multiple passes over the texts.

Shards are stored as a bucketed table in the shared scratch directory. The results of one pass are
keyed by shard and cogrouped with the shards as a side input (``notes``) to the next pass. Only the
side input is shuffled, never the texts.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.files.paths import microsecond_writer
from tidemark.files.scratch import materialize, create_scratch_dir
from tidemark.functions.columns import quoted
from tidemark.llm.blocks import ROW_BYTES, arrow_schema, record_batch, row_weights
from tidemark.operators.skew import join_dimension

# Substituted for null ids so that they sort last.
MAX_ID = np.iinfo(np.int64).max
_MAX_BUCKETS = 100_000
# Task startup is costly relative to processing a shard, so batch shards once cores are saturated.
_TASKS_PER_CORE = 8
_SHARDS_PER_TASK = 4
_MIB = 1 << 20
_FAST_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class Shard:
    """A task's in-memory view of a shard. Its ``row_id`` values are consecutive from `number`."""

    number: int
    doc_ids: pa.Array
    texts: pa.Array
    is_copy: np.ndarray
    notes: pa.Table

    def originals(self) -> pa.Array:
        """Return the texts with exact duplicates replaced by null."""
        return pc.if_else(pa.array(self.is_copy), None, self.texts)


@dataclass(frozen=True)
class ShardedCorpus:
    """Stored ``rows`` with ``shard``, unique ``row_id``, ``doc_id``, ``text`` and kept columns."""

    rows: DataFrame
    n_bytes: int
    stored_names: dict[str, str]
    copies: DataFrame

    @classmethod
    def write(
        cls, docs: DataFrame, keep: Sequence[str] = (), shard_bytes: int | None = None
    ) -> ShardedCorpus:
        """Split each input partition into shards and write them to scratch storage."""
        stored_names = {
            name: name if name == "text" else f"kept_{i}" for i, name in enumerate(keep)
        }
        rows = docs.select(
            F.col("text").cast("string").alias("text"),
            F.col("doc_id").cast("long").alias("doc_id"),
            *(
                F.col(quoted(name)).alias(stored_names[name])
                for name in stored_names
                if name != "text"
            ),
        )
        n_bytes, shard_bytes = compute_shard_sizes(rows, shard_bytes)

        def assign_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard_id, remaining_bytes = 0, 0
            for batch in batches:
                shard_ids = []
                row_sizes = row_weights(batch["text"]).tolist()
                for row_id, size in zip(
                    batch["row_id"].to_pylist(), row_sizes, strict=True
                ):
                    if size > remaining_bytes:
                        shard_id, remaining_bytes = row_id, shard_bytes
                    remaining_bytes -= size
                    shard_ids.append(shard_id)
                yield batch.append_column("shard", pa.array(shard_ids, pa.int64()))

        rows = rows.withColumn("row_id", F.monotonically_increasing_id())
        rows = rows.mapInArrow(
            assign_shards, rows.schema.toNullable().add("shard", "long")
        )
        rows = store_shards(rows, n_bytes / shard_bytes)
        spark = docs.sparkSession
        empty_copies = spark.range(0).selectExpr(
            "id AS shard", "id AS row_id", "id AS original"
        )
        return cls(rows, n_bytes, stored_names, empty_copies)

    def with_copies_marked(self) -> ShardedCorpus:
        """Mark as ``copies`` the rows whose text duplicates an ``original`` with a smaller id."""
        text = F.coalesce("text", F.lit(""))
        digests = self.rows.select(
            "shard",
            "row_id",
            F.coalesce("doc_id", F.lit(MAX_ID)).alias("doc_id"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        )
        digests = materialize(digests, "digests")
        duplicate_groups = digests.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            F.min_by("row_id", "doc_id").alias("original"),
        )
        duplicate_groups = materialize(
            duplicate_groups.filter("first_id < last_id"), "originals"
        )
        copies = join_dimension(
            digests,
            duplicate_groups,
            ["digest"],
            spread_by=["row_id"],
            how="inner",
            likely_small=True,
        )
        copies = copies.filter("doc_id > first_id").select(
            "shard", "row_id", "original"
        )
        return replace(self, copies=materialize(copies, "copies"))

    def visit(
        self,
        shard_fn: Callable[[Shard], Iterable],
        ddl: str,
        notes: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``shard_fn`` to each shard. Its output columns may have any common length.

        The side input ``notes`` must have a ``shard`` column and a bounded size per shard.
        """
        return self._visit(shard_fn, ddl, notes, [])

    def annotate(
        self,
        shard_fn: Callable[[Shard], Iterable],
        ddl: str,
        notes: DataFrame | None = None,
    ) -> DataFrame:
        """Like `visit`, but with one output row per input row and the kept columns prepended."""
        result_cols = StructType.fromDDL(ddl).names
        kept_cols = [
            name for name in self.stored_names if name.lower() not in result_cols
        ]
        stored_cols = [self.stored_names[name] for name in kept_cols]
        return self._visit(shard_fn, ddl, notes, stored_cols).toDF(
            *kept_cols, *result_cols
        )

    def without(self, excluded_rows: DataFrame) -> DataFrame:
        """Anti-join ``excluded_rows`` on ``shard`` and ``row_id`` and return the kept columns."""

        def build_keep_mask(shard: Shard) -> list[np.ndarray]:
            keep_mask = np.ones(len(shard.texts), bool)
            keep_mask[shard.notes["row_id"].to_numpy() - shard.number] = False
            return [keep_mask]

        stored_cols = list(self.stored_names.values())
        flagged = self._visit(
            build_keep_mask,
            "stays boolean",
            excluded_rows.select("shard", "row_id"),
            stored_cols,
        )
        return flagged.filter("stays").select(*stored_cols).toDF(*self.stored_names)

    def _visit(
        self,
        shard_fn: Callable[[Shard], Iterable],
        ddl: str,
        notes: DataFrame | None,
        stored_cols: list[str],
    ) -> DataFrame:
        result_schema = arrow_schema(ddl)

        def process_shard(rows: pa.Table, side_input: pa.Table) -> pa.Table:
            rows = rows.sort_by("row_id")
            shard_id = rows["shard"][0].as_py()
            is_copy = np.zeros(len(rows), bool)
            is_copy[side_input["copy"].drop_null().to_numpy() - shard_id] = True
            doc_ids = rows["doc_id"].combine_chunks()
            texts = rows["text"].combine_chunks()
            shard = Shard(
                shard_id,
                doc_ids,
                texts,
                is_copy,
                side_input.filter(side_input["copy"].is_null()),
            )
            result = record_batch(shard_fn(shard), result_schema)
            return pa.table(
                [*rows.select(stored_cols).columns, *result],
                [*stored_cols, *result_schema.names],
            )

        side_input = self.copies.select("shard", F.col("row_id").alias("copy"))
        if notes is not None:
            side_input = side_input.unionByName(notes, allowMissingColumns=True)
        rows = self.rows.select(
            *dict.fromkeys(["shard", "row_id", "doc_id", "text", *stored_cols])
        )
        output_schema = StructType(
            [*rows.select(*stored_cols).schema, *StructType.fromDDL(ddl)]
        )
        return (
            rows.groupBy("shard")
            .cogroup(side_input.groupBy("shard"))
            .applyInArrow(process_shard, output_schema)
        )


def compute_shard_sizes(df: DataFrame, shard_bytes: int | None) -> tuple[int, int]:
    """Return the total size (``text`` plus per-row overhead) and the shard size, both in bytes.

    The shard size defaults to 8 MiB. It shrinks if cores would otherwise be idle, and grows up to
    64 MiB if there would be more than a million shards.
    """
    row_size = F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES
    n_bytes = df.agg(F.sum(row_size)).first()[0] or 0
    if shard_bytes is None:
        bytes_per_task = n_bytes // (
            2 * df.sparkSession.sparkContext.defaultParallelism
        )
        default_bytes = min(max(bytes_per_task, _MIB), 8 * _MIB)
        shard_bytes = max(default_bytes, min(n_bytes // 1_000_000, 64 * _MIB))
    return n_bytes, shard_bytes


def store_shards(df: DataFrame, n_shards: float) -> DataFrame:
    """Write ``df`` bucketed by ``shard`` and read it back, so grouping by shard needs no shuffle."""
    spark = df.sparkSession
    table_name = f"tidemark_shards_{uuid.uuid4().hex}"
    path = create_scratch_dir(spark, "shards") / "rows"
    target_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    n_tasks = max(1, min(n_shards, target_tasks), n_shards / _SHARDS_PER_TASK)
    writer = microsecond_writer(df).bucketBy(
        min(math.ceil(n_tasks), _MAX_BUCKETS), "shard"
    )
    writer.options(**_FAST_WRITE_OPTIONS).saveAsTable(
        table_name, format="parquet", path=str(path)
    )
    bucketed_df = spark.table(table_name)
    # Dropping an external table removes only its catalog entry; the DataFrame stays bucketed.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df
