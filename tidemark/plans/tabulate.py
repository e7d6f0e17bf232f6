"""Convert a schemaless collection to a typed table using a declared schema."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.files.scratch import materialize
from tidemark.functions.columns import or_default
from tidemark.functions.fields import preserve_signed_zeros
from tidemark.functions.instants import parse_rfc3339
from tidemark.operators.comparison import key_by_path
from tidemark.sinks.store import Store

ROWS_TABLE = "rows"
TYPE_MISMATCHES_TABLE = "misfits"

# Maps each supported column type to its JSON type tag and the function that converts its value.
_CONVERTERS_BY_KIND: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "string": ("stringValue", lambda text: text),
    "reference": ("referenceValue", lambda text: text),
    "integer": ("integerValue", lambda text: text.cast("long")),
    "double": ("doubleValue", lambda text: text.cast("double")),
    "boolean": ("booleanValue", lambda text: text.cast("boolean")),
    "timestamp": ("timestampValue", lambda text: parse_rfc3339(text)[0]),
    "bytes": ("bytesValue", lambda text: F.unbase64(F.translate(text, "-_", "+/"))),
}
_RESERVED_COLUMNS = ("rel_path", "misfits", "undeclared")
_MEMBERS_SCHEMA = "map<string, string>"


@dataclass(frozen=True)
class Field:
    """A ``column`` of type ``kind``, read from the field of that name or a nested map ``path``."""

    column: str
    kind: str
    path: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.kind not in _CONVERTERS_BY_KIND:
            raise ValueError(
                f"the kind must be one of {', '.join(_CONVERTERS_BY_KIND)}, not {self.kind!r}"
            )

    @property
    def names(self) -> Sequence[str]:
        """The path segments from the document root to the value."""
        return self.path or [self.column]


def tabulate(
    documents: DataFrame, collection: str, schema: Sequence[Field], store: Store
) -> DataFrame:
    """Write a collection group to `ROWS_TABLE` and return the stored result.

    Each row has ``rel_path``, the declared columns, and sorted lists of its columns with type
    mismatches (``misfits``) and its ``undeclared`` top-level fields. Missing, null and unset values
    become null. Values of the wrong type are never coerced: they become null and are recorded in
    `TYPE_MISMATCHES_TABLE` with their document and field. Timestamps are floored to microseconds.
    """
    columns = [
        name.lower()
        for name in (*_RESERVED_COLUMNS, *(field.column for field in schema))
    ]
    if not schema or len(set(columns)) < len(columns):
        raise ValueError(
            f"declare some columns, with distinct names other than {_RESERVED_COLUMNS}"
        )
    fields_json = preserve_signed_zeros(or_default("fields_json", "{}"))
    top_level = F.from_json(fields_json, _MEMBERS_SCHEMA, {"mode": "FAILFAST"})
    undeclared = F.array_except(
        F.map_keys("fields"), F.lit([field.names[0] for field in schema])
    )
    extracted = (
        key_by_path(documents, collection)
        .withColumn("fields", top_level)
        .select(
            "rel_path",
            F.array(*[_extract_value_json(field) for field in schema]).alias("texts"),
            F.sort_array(undeclared).alias("undeclared"),
        )
    )
    parsed = extracted.withColumn(
        "values", F.transform("texts", lambda v: F.from_json(v, _MEMBERS_SCHEMA))
    )
    parsed = materialize(parsed, "values")

    typed_columns, mismatch_exprs = [], []
    for index, field in enumerate(schema):
        value, (type_tag, convert) = (
            F.col("values")[index],
            _CONVERTERS_BY_KIND[field.kind],
        )
        typed_columns.append(convert(value[type_tag]).alias(field.column))
        mismatch = F.struct(
            F.lit(field.column).alias("column"),
            F.lit(list(field.names)).alias("field"),
            F.col("texts")[index].alias("value_json"),
        )
        mismatch_exprs.append(
            F.when(~F.get(F.map_keys(value), 0).isin(type_tag, "nullValue"), mismatch)
        )
    mismatches = F.array_compact(F.array(*mismatch_exprs))
    mismatched_columns = F.sort_array(mismatches["column"]).alias("misfits")
    tables = {
        ROWS_TABLE: parsed.select(
            "rel_path", *typed_columns, mismatched_columns, "undeclared"
        ),
        TYPE_MISMATCHES_TABLE: parsed.select("rel_path", F.inline(mismatches)),
    }
    store.commit(tables, replace=tables, in_parallel=True)
    return store.read(ROWS_TABLE)


def _extract_value_json(field: Field) -> Column:
    """Return a field's tagged value as JSON, or null if any parent in its path is not a map."""
    value_json = F.col("fields")[field.names[0]]
    for name in field.names[1:]:
        value_json = F.from_json(
            value_json, f"mapValue struct<fields {_MEMBERS_SCHEMA}>"
        )["mapValue"]["fields"][name]
    return value_json
