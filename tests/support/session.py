"""Spark session setup and sample data location for the tests."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

from tidemark.operators.skew import BROADCAST_BYTES_CONF_KEY, SLICE_ROWS_CONF_KEY
from tidemark.session import build_session

# Force large-scale code paths on small inputs: skewed key splitting, many tasks, no broadcasts.
LARGE_SCALE_CONF = {
    SLICE_ROWS_CONF_KEY: "2",
    BROADCAST_BYTES_CONF_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def local_session() -> SparkSession:
    """Build a small local session with an unusual time zone to expose time-zone-dependent code."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("tidemark-tests", "local[*]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)
