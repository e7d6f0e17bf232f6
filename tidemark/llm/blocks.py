"""Apply vectorised functions to a DataFrame in blocks of bounded size, without a shuffle."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.functions.columns import quoted
from tidemark.llm.arrays import split_by_weight

# Working arrays use tens of bytes per input byte. A text over this limit gets its own block.
BLOCK_BYTES = 1 << 20
ROW_BYTES = 32


class _PickleByValue:
    """Unpickles as the wrapped object, even where that object's class is not installed."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast[T](spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a model of bounded size to all executors."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def to_valid_utf8(column: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.col(quoted(column)).cast("string"))


def passthrough_columns(keep: Sequence[str], result_names: Sequence[str]) -> list[str]:
    """Return the quoted names in ``keep`` that do not collide with a result column."""
    reserved = {name.lower() for name in result_names}
    return [
        quoted(name) for name in dict.fromkeys(keep) if name.lower() not in reserved
    ]


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists given in schema order."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def row_weights(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Estimate each row's size as its text or list length plus a fixed per-row overhead."""
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_func(column).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of whole rows, based on the size of the first column."""
    for batch in batches:
        for start, end in split_by_weight(row_weights(batch.column(0)), block_bytes):
            yield batch.slice(start, end - start)


def reduce_blocks(
    df: DataFrame,
    func: Callable[..., Iterable],
    ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block's columns, producing any number of output rows per block."""
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches, block_bytes):
            yield record_batch(func(*block.columns), schema)

    return df.mapInArrow(run, ddl)


def map_blocks(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Iterable],
    ddl: str,
    keep: Sequence[str],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to ``inputs`` block by block, producing one output row per input row.

    The output contains the ``keep`` columns followed by the computed columns.
    """
    result_schema = StructType.fromDDL(ddl)
    passthrough = passthrough_columns(keep, result_schema.names)
    output_schema = StructType(
        [*df.select(*passthrough).schema.toNullable(), *result_schema]
    )
    schema = to_arrow_schema(result_schema)
    names = output_schema.names
    n_inputs = len(inputs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches, block_bytes):
            computed = record_batch(func(*block.columns[:n_inputs]), schema)
            yield pa.RecordBatch.from_arrays(
                block.columns[n_inputs:] + computed.columns, names
            )

    columns = [*inputs, *map(F.col, passthrough)]
    aliased_columns = [
        column.alias(f"_{index}") for index, column in enumerate(columns)
    ]
    return df.select(*aliased_columns).mapInArrow(run, output_schema)
