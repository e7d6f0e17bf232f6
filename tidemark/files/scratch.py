"""Helpers for materializing intermediate results so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tidemark.files.paths import SharedPath, microsecond_writer

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
# Writer options that skip the _SUCCESS file. Use only when readers know the write is complete.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, defaulting to the temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_dir(spark: SparkSession, label: str) -> SharedPath:
    """Create an empty directory under the checkpoint directory, deleted on application exit."""
    return SharedPath(spark, get_checkpoint_dir(spark)).make_temporary_folder(
        f"tidemark-{label}"
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    Besides truncating the lineage, this gives the optimizer accurate size statistics, so it only
    broadcasts the table if it is small, and enables column pruning in downstream steps.
    """
    path = str(create_scratch_dir(df.sparkSession, label) / "rows")
    microsecond_writer(df).options(**NO_SUCCESS_FILE).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, label: str, *metrics: Column
) -> tuple[DataFrame, list]:
    """Materialize ``df`` and collect aggregate metrics during the write, without an extra job."""
    observation = Observation()
    names = [f"measure_{index}" for index in range(len(metrics))]
    aliased_metrics = [
        metric.alias(name) for metric, name in zip(metrics, names, strict=True)
    ]
    materialized_df = materialize(df.observe(observation, *aliased_metrics), label)
    return materialized_df, [observation.get[name] for name in names]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
