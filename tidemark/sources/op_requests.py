"""Parse batch requests with one ``<id>=insert``, ``<id>=update`` or ``<id>=delete`` per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import or_default

OPERATIONS = ("insert", "update", "delete")

ACCEPTED = "accepted"
EMPTY = "empty"
BAD_FORMAT = "bad_format"
BAD_OPERATION = "bad_operation"

# Matches from the first to the last character above U+0020.
_TRIMMED_TEXT_PATTERN = r"(?s)[^\x00-\x20](?:.*[^\x00-\x20])?"
_LINE_BREAK_PATTERN = r"\r\n|\r|\n"
# The ID may be empty, and trailing "=" characters are ignored.
_KEY_VALUE_PATTERN = r"\A[^=]*+=[^=]++=*+\z"
_KNOWN_OPERATION_PATTERN = rf"\A[^=]*+=(?:{'|'.join(OPERATIONS)})=*+\z"


def read_request_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one request per file, using the file's modification time as ``received_at``."""
    return (
        spark.read.format("binaryFile")
        .load(input_dir)
        .select(
            F.xxhash64("path").alias("request_id"),
            F.col("modificationTime").alias("received_at"),
            F.col("content").cast("string").alias("body"),
        )
    )


def check_requests(requests: DataFrame) -> DataFrame:
    """Validate requests, adding ``lines``, ``accepted``, ``status`` and ``bad_line_no``."""
    lines = F.split(
        F.regexp_extract(or_default("body", ""), _TRIMMED_TEXT_PATTERN, 0),
        _LINE_BREAK_PATTERN,
    )
    line_is_valid = F.transform(
        "lines", lambda line: line.rlike(_KNOWN_OPERATION_PATTERN)
    )
    first_invalid_pos = F.col("first_fault")
    is_empty = F.get("lines", 0) == ""
    status = (
        F.when(first_invalid_pos == 0, ACCEPTED)
        .when(is_empty, EMPTY)
        .when(
            F.element_at("lines", first_invalid_pos).rlike(_KEY_VALUE_PATTERN),
            BAD_OPERATION,
        )
        .otherwise(BAD_FORMAT)
    )
    validation_cols = {
        "accepted": first_invalid_pos == 0,
        "status": status,
        "bad_line_no": F.when((first_invalid_pos > 0) & ~is_empty, first_invalid_pos),
    }
    return (
        requests.withColumn("lines", lines)
        .withColumn("first_fault", F.array_position(line_is_valid, False).cast("int"))
        .withColumns(validation_cols)
        .drop("first_fault")
    )


def extract_accepted_operations(validated_requests: DataFrame) -> DataFrame:
    """Explode accepted requests into one row per line, with ``line_no, doc_id, operation``."""
    lines = F.when(F.col("accepted"), F.col("lines"))
    return validated_requests.select(
        "request_id", "received_at", F.posexplode(lines)
    ).select(
        "request_id",
        "received_at",
        (F.col("pos") + 1).alias("line_no"),
        F.substring_index("col", "=", 1).alias("doc_id"),
        F.split_part("col", F.lit("="), F.lit(2)).alias("operation"),
    )
