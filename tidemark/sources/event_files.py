"""Read archived change events stored as JSON Lines with nanosecond-precision timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.files.scratch import materialize
from tidemark.functions.fields import preserve_signed_zeros
from tidemark.functions.instants import parse_rfc3339
from tidemark.operators.running import with_row_number
from tidemark.sources.changes import (
    BAD_TIME,
    LIVE,
    NO_TIME,
    UNREADABLE,
    normalize_changes,
)
from tidemark.sources.tables import file_stream_reader

# IDs and names use the variant type because a string field would coerce JSON numbers to strings.
_DOCUMENT_SCHEMA = "struct<name variant, fields string>"
EVENT_SCHEMA = f"id variant, time string, data struct<value {_DOCUMENT_SCHEMA}, oldValue {_DOCUMENT_SCHEMA}>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ORDER_IN_FILE = ("block_start", "read_order")


def decode_event_lines(lines: DataFrame) -> DataFrame:
    """Decode each ``line_id, file_name, line_text`` row into a change record.

    The output includes ``commit_nanos`` and retains ``event_id``, ``file_name`` and ``line_text``.
    """
    parsed_json = F.from_json(
        preserve_signed_zeros("line_text"), EVENT_SCHEMA, _STRICT_JSON_OPTIONS
    )
    event = F.when(_is_one_json_object("line_text"), parsed_json)
    commit_time, commit_nanos = parse_rfc3339("event.time")
    parsed_lines = lines.withColumn("event", event).withColumns(
        {"commit_time": commit_time, "commit_nanos": commit_nanos}
    )
    records = parsed_lines.selectExpr(
        "* EXCEPT (line_id, event)",
        "line_id AS seq",
        "current_timestamp() AS received_at",
        f"{_variant_string_or_null('event.data.value.name')} AS written_name",
        f"{_variant_string_or_null('event.data.oldValue.name')} AS removed_name",
        "event.data.value.fields AS fields_json",
        "CAST(NULL AS timestamp) AS create_time",
        f"""CASE WHEN event IS NULL THEN '{UNREADABLE}'
                 WHEN event.time IS NULL THEN '{NO_TIME}'
                 WHEN commit_time IS NULL THEN '{BAD_TIME}' END AS fault""",
        "struct(file_name, line_text) AS evidence",
        f"{_variant_string_or_null('event.id')} AS event_id",
    )
    return normalize_changes(records, LIVE)


def read_line_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of JSON Lines files as ``line_id, file_name, line_text``.

    Lines are numbered from 1 across all files, ordered by file path.
    """
    lines = _with_read_order(
        _with_file_metadata(spark.read.text(input_dir, recursiveFileLookup=True))
    )
    numbered_lines = with_row_number(
        materialize(lines, "event-lines"), [], ["file_path", *_ORDER_IN_FILE]
    )
    return numbered_lines.selectExpr("position AS line_id", "file_name", "line_text")


def stream_line_files(
    spark: SparkSession, input_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream lines from new JSON Lines files. Call `assign_line_positions` on each micro-batch."""
    reader = file_stream_reader(spark, batch_bytes)
    return _with_file_metadata(reader.text(input_dir, recursiveFileLookup=True))


def assign_line_positions(lines: DataFrame) -> DataFrame:
    """Add per-file line numbers and a ``file_order`` sort key to a micro-batch.

    Files are ordered by modification time, then path, so a line's position depends only on its own
    file and not on the other files in the batch.
    """
    padded_mtime = F.lpad(
        F.unix_micros("file_modification_time").cast("string"), 19, "0"
    )
    return with_row_number(
        _with_read_order(lines), ["file_path"], _ORDER_IN_FILE
    ).select(
        F.col("position").alias("line_id"),
        F.concat_ws(" ", padded_mtime, "file_path").alias("file_order"),
        F.col("file_name").alias("unit"),
        "file_name",
        "line_text",
    )


def _with_read_order(lines: DataFrame) -> DataFrame:
    """Record the order of lines within each file block. Apply directly after reading."""
    return lines.withColumn("read_order", F.monotonically_increasing_id())


def _with_file_metadata(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.select(
        F.col("value").alias("line_text"),
        "_metadata.file_name",
        "_metadata.file_path",
        "_metadata.file_modification_time",
        F.col("_metadata.file_block_start").alias("block_start"),
    )


def _is_one_json_object(text_col: str) -> Column:
    """Check whether the column contains exactly one complete JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is parsed
    as the first element of an array, and the second element must be an appended sentinel. The
    sentinel contains a hash of the text, so the text cannot forge it.
    """
    sentinel_hash = F.xxhash64(text_col).cast("string")
    wrapped_json = F.concat(
        F.lit("["), text_col, F.lit(',{"_seal":"'), sentinel_hash, F.lit('"}]')
    )
    elements = F.from_json(
        wrapped_json, "array<struct<_seal string>>", _STRICT_JSON_OPTIONS
    )
    return F.col(text_col).rlike(r"\A\s*+\{") & (
        F.get(elements, 1)["_seal"] == sentinel_hash
    )


def _variant_string_or_null(variant_col: str) -> str:
    return f"CASE WHEN schema_of_variant({variant_col}) = 'STRING' THEN CAST({variant_col} AS string) END"
