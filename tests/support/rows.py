"""Builders for small input tables. All names and contents are synthetic test data."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.queries.scenario import DESTINATION, SOURCE
from tidemark.sources.tables import DEST_DOCS, SOURCE_DOCS

START = datetime(2026, 3, 10, 8, 10, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after the sync start."""
    return START + timedelta(seconds=seconds)


def source_name(path: str) -> str:
    return SOURCE.prefix + path


def dest_name(path: str) -> str:
    return DESTINATION.prefix + path


def to_tagged_value(value: object) -> dict:
    """Encode a Python value as a tagged field value. A ``(type_tag, body)`` pair is used as is."""
    match value:
        case tuple((type_tag, body)):
            return {type_tag: body}
        case None:
            return {"nullValue": None}
        case bool():
            return {"booleanValue": value}
        case int():
            return {"integerValue": str(value)}
        case float():
            return {"doubleValue": value}
        case str():
            return {"stringValue": value}
        case list():
            return {
                "arrayValue": (
                    {"values": [to_tagged_value(item) for item in value]}
                    if value
                    else {}
                )
            }
        case _:
            nested_fields = {
                name: to_tagged_value(item) for name, item in value.items()
            }
            return {"mapValue": {"fields": nested_fields} if nested_fields else {}}


def fields(values: dict) -> str:
    """Serialize a dict of Python values as a document's ``fields_json``."""
    return json.dumps({name: to_tagged_value(value) for name, value in values.items()})


def reference_value(path: str) -> tuple[str, str]:
    """Build a field value that references a source document."""
    return ("referenceValue", source_name(path))


def change_feed_row(
    seq: int,
    time: datetime | None,
    payload: tuple | None,
    received: datetime | None = None,
    event_id: str | None = None,
) -> tuple:
    """Build a change feed row with an arbitrary payload."""
    return (
        seq,
        event_id or f"event-{seq}",
        "written",
        None,
        time,
        received or at(seq),
        payload,
    )


def write(
    seq: int, path: str, time: datetime | None, fields_json: str | None = "{}", **kwargs
) -> tuple:
    """Build a change feed row for a document write."""
    return change_feed_row(
        seq, time, ((source_name(path), fields_json, None, time), None), **kwargs
    )


def delete(seq: int, path: str, time: datetime | None, **kwargs) -> tuple:
    """Build a change feed row for a document delete."""
    return change_feed_row(
        seq, time, (None, (source_name(path), "{}", None, None)), **kwargs
    )


def response(
    seq: int, path: str, time: datetime | None, fields_json: str = "{}"
) -> tuple:
    """Build a scan response row containing a document."""
    return (
        seq,
        0,
        at(120),
        at(120 + seq),
        (source_name(path), fields_json, None, time),
    )


def event_line(path: str, time: str, fields_json: str = "{}") -> str:
    """Build the JSON line of an archived document write event."""
    document = {"name": source_name(path), "fields": json.loads(fields_json)}
    return json.dumps({"id": "event", "time": time, "data": {"value": document}})


def export(prefix: str, documents: dict[str, str]) -> list[tuple]:
    """Build export rows from a mapping of relative path to ``fields_json``."""
    return [
        (prefix + path, fields_json, at(-60), at(0))
        for path, fields_json in documents.items()
    ]


def log_entry(
    entry_id: int, time: datetime, message: str | None, instance: str = "i-1"
) -> tuple:
    """Build a log entry row for the live sink."""
    return (entry_id, time, time, "live-sink", instance, "INFO", message)


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
    return pa.Table.from_struct_array(pa.array(list(rows), row_type))


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_parquet(path: Path, schema: str, rows: Iterable[tuple]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, rows), path)
    return str(path)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (default: all) as sorted tuples, nulls first, with timestamps in UTC."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate(
    spark: SparkSession, column_fn: Callable[[str], Column], inputs: Iterable
) -> list:
    """Apply a column function to each input string and return the results in input order."""
    df = create_df(spark, "place int, text string", enumerate(inputs))
    return [
        result for _, result in sorted(df.select("place", column_fn("text")).collect())
    ]


def exports(
    spark: SparkSession, source: dict[str, str], destination: dict[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Build source and destination exports from mappings of relative path to ``fields_json``."""
    return (
        create_df(spark, SOURCE_DOCS.schema, export(SOURCE.prefix, source)),
        create_df(spark, DEST_DOCS.schema, export(DESTINATION.prefix, destination)),
    )
