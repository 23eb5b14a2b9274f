"""Map a feed's string fields to typed columns."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()

FieldPath = tuple[str, ...]


class Field(NamedTuple):
    """A column mapping: target column name, source field name and data type."""

    column: str
    source: str
    type: DataType = TEXT

    def read_from(self, *parent_path: str) -> str:
        """Build a SQL expression that casts the source string to the column's type, or null if it is invalid."""
        source_ref = quoted(*parent_path, self.source)
        expr = f"try_cast({source_ref} AS {self.type.simpleString()})"
        if self.type == DOUBLE:
            # "NaN" and "Infinity" are valid doubles but not valid measurements.
            expr = f"if(abs({expr}) < double('inf'), {expr}, NULL)"
        elif self.type == TIMESTAMP:
            # A plain cast would accept a year-only value, or assign today's date to a time-only value.
            expr = f"if(substring(ltrim({source_ref}), 8, 1) = '-', {expr}, NULL)"
        return f"{expr} AS {quoted(self.column)}"


def quoted(*path: str) -> str:
    """Quote and escape a field path as a SQL identifier."""
    return ".".join("`{}`".format(name.replace("`", "``")) for name in path)


def text_literal(text: str | None) -> str:
    """Return `text` as an escaped SQL string literal, or NULL for None."""
    return "NULL" if text is None else "'{}'".format(re.sub(r"[\\']", r"\\\g<0>", text))


def typed_select_exprs(fields: Iterable[Field], *parent_path: str) -> list[str]:
    """Build SQL expressions that select the `fields` under `parent_path` as typed columns."""
    return [field.read_from(*parent_path) for field in fields]


def all_not_null(columns: Iterable[str]) -> Column:
    """Build a predicate that is true when all `columns` are non-null."""
    return F.expr(" AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns))


def table_schema(fields: Iterable[Field]) -> StructType:
    """Build the target table schema for `fields`."""
    return StructType([StructField(field.column, field.type) for field in fields])


def struct_of(**types: DataType) -> StructType:
    """Build a struct type with nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def string_schema(fields: Iterable[Field], **children: DataType) -> StructType:
    """Build a schema that parses `fields` as strings, so one malformed value cannot affect the others."""
    return struct_of(**{field.source: TEXT for field in fields}, **children)


def with_string_leaves(data_type: DataType) -> DataType:
    """Replace every leaf type with string, preserving the nested structure."""
    if isinstance(data_type, StructType):
        return struct_of(
            **{field.name: with_string_leaves(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(with_string_leaves(data_type.elementType))
    return TEXT


def get_nested_type(schema: DataType, path: FieldPath) -> DataType | None:
    """Return the type of a nested field, or None if it is not in the schema."""
    for name in path:
        if not isinstance(schema, StructType) or name not in schema.names:
            return None
        schema = schema[name].dataType
    return schema


def iter_leaf_fields(
    schema: StructType, max_depth: int
) -> Iterator[tuple[FieldPath, DataType]]:
    """Yield the path and type of each non-struct field, treating structs at `max_depth` as leaves."""
    for field in schema:
        if isinstance(field.dataType, StructType) and max_depth > 1:
            for path, data_type in iter_leaf_fields(field.dataType, max_depth - 1):
                yield (field.name, *path), data_type
        else:
            yield (field.name,), field.dataType


def field_or_null(schema: StructType, path: FieldPath, data_type: DataType) -> str:
    """Build a SQL expression that casts a nested field to `data_type`, or a typed null if the field is missing."""
    expr = "NULL" if get_nested_type(schema, path) is None else quoted(*path)
    return f"try_cast({expr} AS {data_type.simpleString()})"
