"""Save and load trained model arrays on any file system supported by Spark."""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def write_arrays(spark: SparkSession, folder: str, **arrays: np.ndarray) -> None:
    """Write named arrays of bounded size to a folder, which must not already exist."""
    archive = io.BytesIO()
    np.savez_compressed(archive, **arrays)
    spark.createDataFrame(pa.table({"npz": [archive.getvalue()]})).write.parquet(folder)


def read_arrays(spark: SparkSession, folder: str) -> dict[str, np.ndarray]:
    """Read arrays written by `write_arrays`. Pickle is disabled to prevent code execution."""
    [row] = spark.read.schema("npz binary").parquet(folder).collect()
    return dict(np.load(io.BytesIO(row.npz), allow_pickle=False))
