"""Read and write WARC archives of web pages, deduplicating payloads with revisit records."""

from __future__ import annotations

import base64
import hashlib
import itertools
import re
import string
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.files.paths import SharedPath
from tidemark.files.scratch import materialize
from tidemark.llm.blocks import arrow_schema, split_into_blocks, to_valid_utf8
from tidemark.llm.warc_records import (
    WarcRecord,
    compress_record,
    format_message,
    parse_message,
    read_records,
)
from tidemark.operators.skew import join_dimension

_CAPTURE_SCHEMA = """page_id long, url string, captured_at string, record_type string, payload_bytes long,
    payload_digest string, refers_to long, file string, offset long, length long, payload binary"""
_RECORDS_PER_BATCH = 1_000
_PLACEHOLDER_URL = "about:blank"


def write_archives(
    pages: DataFrame,
    directory: str,
    captured_at: Column,
    *,
    revisit_bytes: int = 1_000,
    archive_bytes: int = 32 << 20,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the files written.

    The payload is the UTF-8 encoded HTML, or empty for null HTML. Among duplicate payloads of at
    least ``revisit_bytes``, the row with the largest ID is written as a response and the others as
    revisits. Rows tied for that ID are all responses, and null IDs sort lowest. A null URL is
    written as ``about:blank``, and a null timestamp as the Unix epoch.

    Each task writes hidden staging files of about ``archive_bytes``. Only files from successful
    tasks are renamed to their final names, so task retries do not duplicate records. The directory
    must be on a file system accessible to both Spark and pyarrow.
    """
    timestamp = F.coalesce(captured_at.cast("timestamp"), F.timestamp_seconds(F.lit(0)))
    records = pages.select(
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload"),
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce(to_valid_utf8("url"), F.lit(_PLACEHOLDER_URL)).alias("url"),
        _format_utc_timestamp(timestamp).alias("date"),
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    responses = (
        records.filter(F.octet_length("payload") >= revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url", "date")).alias("response"),
            F.count("*").alias("n"),
        )
    )
    responses = materialize(responses.filter("n > 1").drop("n"), "responses")
    records = join_dimension(
        records, responses, ["digest"], spread_by=["page_id"], likely_small=True
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(directory)
        pending = (
            page for block in split_into_blocks(batches) for page in block.to_pylist()
        )
        for first_page in pending:
            name, n_records = f"{uuid.uuid4().hex}.warc.gz", 0
            with fs.open_output_stream(f"{root}/_{name}", None, 1 << 20) as archive:
                archive.write(_build_warcinfo_record(name, first_page["date"]))
                for page in itertools.chain([first_page], pending):
                    archive.write(_build_page_record(page))
                    n_records += 1
                    if archive.tell() >= archive_bytes:
                        break
            yield pa.record_batch({"name": [name], "n_records": [n_records]})

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(directory)
        for batch in batches:
            for name in batch["name"].to_pylist():
                if fs.get_file_info(f"{root}/{name}").type == FileType.NotFound:
                    fs.move(f"{root}/_{name}", f"{root}/{name}")
            yield batch

    SharedPath(pages.sparkSession, directory).make_folder()
    records = records.select("payload", "page_id", "url", "date", "response")
    staged_files = materialize(
        records.mapInArrow(write_partition, "name string, n_records long"), "drafts"
    )
    return materialize(
        staged_files.mapInArrow(commit_files, staged_files.schema), "archives"
    )


def read_archives(
    spark: SparkSession, directory: str, *, payloads: bool = False
) -> DataFrame:
    """Read one row per response or revisit from a directory's ``.warc.gz`` files.

    Each file is read by a single task. ``payload_bytes`` and the hex SHA-1 ``payload_digest``
    describe the full payload, even for a revisit, and ``refers_to`` is the ID of the revisited page.
    ``file``, ``offset`` and ``length`` locate the record. If ``payloads`` is true, responses include
    their ``payload``. A corrupt record or a payload digest mismatch fails the job.
    """
    schema = arrow_schema(_CAPTURE_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                captures = _read_captures(
                    path, memoryview(content.as_buffer()), payloads
                )
                for chunk in itertools.batched(captures, _RECORDS_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(list(chunk), schema)

    archives = spark.read.load(
        directory, format="binaryFile", pathGlobFilter="*.warc.gz"
    )
    captures = archives.select("path", "content").mapInArrow(
        read_partition, _CAPTURE_SCHEMA
    )
    captures = captures.withColumn(
        "captured_at", F.col("captured_at").cast("timestamp")
    )
    return captures if payloads else captures.drop("payload")


def read_pages(spark: SparkSession, directory: str) -> DataFrame:
    """Read the ``page_id``, ``url``, ``captured_at`` and ``html`` of every capture in a directory.

    A revisit resolves to the payload of the response with the same digest, or null if the directory
    has none. Only revisited payloads are shuffled, and revisits of a heavily skewed digest are
    spread across partitions.
    """
    metadata_cols = ["page_id", "url", "captured_at"]
    captures = read_archives(spark, directory, payloads=True)
    captures = captures.select(
        *metadata_cols, "file", "offset", "payload_digest", "payload"
    )
    captures = materialize(captures, "captures")
    responses = captures.filter("payload IS NOT NULL")
    revisits = captures.filter("payload IS NULL").drop("payload")
    referenced = responses.join(
        revisits.select("payload_digest").distinct(), "payload_digest"
    )
    payloads = referenced.groupBy("payload_digest").agg(
        F.first("payload").alias("payload")
    )
    payloads = materialize(payloads, "payloads")
    resolved = join_dimension(
        revisits, payloads, ["payload_digest"], spread_by=["file", "offset"]
    )
    return responses.unionByName(resolved).select(
        *metadata_cols, to_valid_utf8("payload").alias("html")
    )


def _format_utc_timestamp(timestamp: Column) -> Column:
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}
    return F.btrim(F.to_json(F.array(timestamp), options), F.lit('["]'))


def _resolve_filesystem(directory: str) -> tuple[FileSystem, str]:
    fs, root = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", directory))
    return fs, root.rstrip("/")


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return compress_record(
        fields, b"software: tidemark\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict) -> bytes:
    payload = page["payload"]
    response = page["response"]
    is_revisit = response is not None and response["page_id"] != page["page_id"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": page["date"],
        "WARC-Target-URI": quote(page["url"], safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To-Target-URI": quote(
                response["url"], safe=string.punctuation
            ),
            "WARC-Refers-To-Date": response["date"],
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": response["page_id"],
        }
    headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = format_message("HTTP/1.1 200 OK", headers, b"" if is_revisit else payload)
    return compress_record(fields, block)


def _read_captures(path: str, archive: memoryview, payloads: bool) -> Iterator[dict]:
    try:
        for record in read_records(archive):
            if record.fields.get("warc-type") in ("response", "revisit"):
                yield {"file": path, **_parse_capture(record, payloads)}
    except ValueError as error:
        raise ValueError(f"{path}: {error}") from error


def _parse_capture(record: WarcRecord, payloads: bool) -> dict:
    fields = record.fields
    _, headers, payload = parse_message(record.block)
    algorithm, _, encoded_digest = fields.get("warc-payload-digest", "").partition(":")
    digest = base64.b32decode(encoded_digest).hex() if algorithm == "sha1" else None
    is_response = fields["warc-type"] == "response"
    if is_response:
        expected_digest = digest
        digest = hashlib.sha1(payload).hexdigest()
        if expected_digest not in (None, digest):
            raise ValueError(
                f"the payload at offset {record.offset} does not have its digest"
            )
    return {
        "page_id": _parse_optional_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "record_type": fields["warc-type"],
        "payload_bytes": (
            len(payload)
            if is_response
            else _parse_optional_int(headers.get("content-length"))
        ),
        "payload_digest": digest,
        "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
        "offset": record.offset,
        "length": record.length,
        "payload": payload if payloads and is_response else None,
    }


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
