"""Input table definitions and schemas for a migration."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tidemark.files.paths import SharedPath
from tidemark.functions.columns import quoted

# Default micro-batch input size per shuffle partition.
_BATCH_BYTES_PER_PARTITION = 256 << 20

_DOCUMENT_SCHEMA = (
    "doc_name string, fields_json string, create_time timestamp, update_time timestamp"
)


def file_stream_reader(
    spark: SparkSession, batch_bytes: int | None
) -> DataStreamReader:
    """Create a reader that loads up to ``batch_bytes`` of new files per micro-batch, of any age.

    By default, Spark skips files more than a week older than the newest file it has seen, which
    would drop the changes in a late-arriving archive.
    """
    if batch_bytes is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        batch_bytes = num_partitions * _BATCH_BYTES_PER_PARTITION
    return spark.readStream.options(maxFileAge="36500d", maxBytesPerTrigger=batch_bytes)


@dataclass(frozen=True)
class Table:
    """A Parquet input table. The explicit schema avoids inference and enables streaming reads."""

    name: str
    schema: str

    def path_in(self, data_dir: str) -> str:
        """Return the table's default path, ``<data_dir>/<name>.parquet``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a Parquet file or directory."""
        return self._declared(spark.read.schema(self.schema).parquet(path))

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its default path under ``data_dir``."""
        return self.read(spark, self.path_in(data_dir))

    def read_stream(
        self, spark: SparkSession, path: str, batch_bytes: int | None = None
    ) -> DataFrame:
        """Stream a single file, or the files in a directory as they arrive."""
        if SharedPath(spark, path).is_file():
            # The file stream source requires a directory or glob, so build a glob for this file.
            parent_dir, separator, file_name = re.sub(
                r"([\\*?\[\]{},])", r"\\\1", path
            ).rpartition("/")
            path = f"{parent_dir}{separator}{{{file_name}}}"
        reader = file_stream_reader(spark, batch_bytes)
        return self._declared(reader.schema(self.schema).parquet(path))

    def load_stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Stream the table from its default path under ``data_dir``."""
        return self.read_stream(spark, self.path_in(data_dir))

    def _declared(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns, dropping extras from partition discovery (``day=...``)."""
        return df.selectExpr(*map(quoted, StructType.fromDDL(self.schema).names))


# One row per source change feed delivery, with the document's before and after images.
CHANGE_EVENTS = Table(
    "change_events",
    "delivery_id bigint, event_id string, event_type string, subject string, "
    "event_time timestamp, received_at timestamp, "
    f"payload struct<new_value struct<{_DOCUMENT_SCHEMA}>, old_value struct<{_DOCUMENT_SCHEMA}>>",
)

# One row per response from the bulk scan of the source. Progress messages have no document.
SCAN_RESPONSES = Table(
    "scan_responses",
    "response_id bigint, range_id bigint, read_time timestamp, received_at timestamp, "
    f"doc struct<{_DOCUMENT_SCHEMA}>",
)

# Exports of both databases (one row per document) and of the destination's journal.
SOURCE_DOCS = Table("source_docs", _DOCUMENT_SCHEMA)
DEST_DOCS = Table("dest_docs", _DOCUMENT_SCHEMA)
DEST_JOURNAL = Table("dest_journal", "journal_key string, hwm timestamp")

# One row per line of the archived JSON event files.
EVENT_LINES = Table("event_lines", "line_id bigint, file_name string, line_text string")

# Log entries from all services. Rows with the same entry ID are duplicates.
SINK_LOGS = Table(
    "sink_logs",
    "entry_id bigint, logged_at timestamp, ingested_at timestamp, service_name string, "
    "instance_id string, severity string, message string",
)

# Monitoring time series points. Rows with the same series and timestamp are duplicates.
METRIC_POINTS = Table(
    "metric_points",
    "series_id bigint, metric_type string, job_name string, database_id string, "
    "point_time timestamp, point_value bigint",
)

# Lag probes: one row per cycle written to the source, and one per probe seen by a destination poll.
PROBE_CYCLES = Table(
    "probe_cycles", "cycle_id bigint, started_at timestamp, docs_written int"
)
PROBE_POLLS = Table(
    "probe_polls",
    "cycle_id bigint, probe_id string, polled_at timestamp, written_at timestamp, "
    "update_time timestamp",
)

# One row per batch request of "<id>=<operation>" lines.
OP_REQUESTS = Table(
    "op_requests", "request_id bigint, received_at timestamp, body string"
)
