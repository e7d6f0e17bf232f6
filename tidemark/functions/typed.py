"""Exact equality checks and digests for the columns of typed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tidemark.functions.columns import quoted


def canonical(value: Column, data_type: DataType) -> Column:
    """Canonicalise a value for exact comparison and lossless serialisation.

    Spark cannot compare maps or variants, treats -0.0 as 0.0, and formats timestamps to the
    millisecond in the session time zone. Maps are therefore converted to sorted entries, and the
    other affected types to exact strings or numbers.
    """
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return F.sort_array(canonical(F.map_entries(value), ArrayType(entry_type)))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: canonical(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [canonical(value[f.name], f.dataType).alias(f.name) for f in data_type]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, VariantType):
        return F.concat(
            F.schema_of_variant(value), F.to_json(value, {"timeZone": "UTC"})
        )
    if isinstance(data_type, TimestampType):
        return F.unix_micros(value)
    if isinstance(data_type, (FloatType, DoubleType, TimestampNTZType)):
        return value.cast("string")
    return value


def values_equal(left: Column, right: Column, data_type: DataType) -> Column:
    """Check null-safe equality, where NaN equals NaN and -0.0 differs from 0.0."""
    canonical_equal = canonical(left, data_type).eqNullSafe(canonical(right, data_type))
    if isinstance(data_type, (FloatType, DoubleType)):
        return F.when(left == 0, canonical_equal).otherwise(left.eqNullSafe(right))
    if isinstance(data_type, (MapType, ArrayType, StructType, VariantType)):
        return canonical_equal
    return left.eqNullSafe(right)


def row_digest(schema: StructType, columns: Sequence[str]) -> Column:
    """Compute a 32-byte digest of the columns' names, types and values, ignoring column order."""
    fields = [
        canonical(F.col(quoted(name)), schema[name].dataType).alias(name)
        for name in sorted(columns)
    ]
    type_signature = ",".join(
        schema[name].dataType.simpleString() for name in sorted(columns)
    )
    row_json = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return F.unhex(F.sha2(F.concat(F.lit(type_signature), row_json), 256))
