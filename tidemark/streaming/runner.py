"""Write a stream to a store with exactly-once semantics for each micro-batch.

Spark checkpoints a batch only after it is written, so a crash in between replays the batch.
Commits are idempotent: each commit ID is derived from the stream and the batch number, and a
replayed batch whose ID already exists is not committed again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.files.paths import SharedPath
from tidemark.sinks.store import Store

_STREAM_DEFAULTS = {
    # A batch is cached for only seconds, so compression would cost more than all reads of it.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Otherwise a small cached batch keeps every shuffle partition and writes a log file for each.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The default INT96 timestamps lack the Parquet statistics needed to skip old high-water marks.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # State grows with the input, so store it on disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows, batch number and commit ID."""

    rows: DataFrame
    number: int
    commit_id: str


@dataclass(frozen=True)
class StreamOptions:
    """Options for running a streaming query.

    ``every`` is the processing-time trigger interval; if unset, the query processes available data
    and stops. ``checkpoint`` is the checkpoint directory, located inside the store by default.
    ``after_commit`` is called for each newly committed batch, before it is checkpointed.
    """

    every: timedelta | None = None
    checkpoint: str | None = None
    after_commit: Callable[[MicroBatch], None] | None = None


UNTIL_CAUGHT_UP = StreamOptions()


def start_stream(
    name: str,
    stream: DataFrame,
    store: Store,
    commit_batch: Callable[[MicroBatch], object],
    options: StreamOptions = UNTIL_CAUGHT_UP,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a query that writes each micro-batch to ``store`` via ``commit_batch``."""
    checkpoint_dir = SharedPath(
        store.spark, options.checkpoint or str(store.root / "progress" / name)
    )
    stream_id = _get_or_create_stream_id(checkpoint_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(batch_df, batch_id, f"{name}-{stream_id}-{batch_id}")
        if store.has_commit(batch.commit_id):
            # Stateful operators save their state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        commit_batch(batch)
        if options.after_commit is not None:
            options.after_commit(batch)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    if options.every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=format_interval(options.every))
    with _temporary_conf_defaults(stream.sparkSession, _STREAM_DEFAULTS):
        return writer.option("checkpointLocation", str(checkpoint_dir)).start()


def drain(query: StreamingQuery) -> None:
    """Process all available input, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def format_interval(duration: timedelta) -> str:
    """Format a duration as a Spark interval string for triggers, watermarks and windows."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def _get_or_create_stream_id(checkpoint_dir: SharedPath) -> str:
    """Return a stream ID stored in the checkpoint, so it resets whenever batch numbers do."""
    id_file = checkpoint_dir / "stream-id"
    if not id_file.exists():
        id_file.write_text(uuid.uuid4().hex)
    return id_file.read_text()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Apply defaults to unset config keys while a query starts. The query retains its own copy."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
