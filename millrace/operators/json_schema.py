"""Nested schema inference for JSON Lines data.

Spark's JSON reader also infers schemas, but it drops empty objects, treats empty strings as nulls
and rejects field names that differ only in case. This module parses one nesting level at a time
and reduces each level to its distinct (path, type) pairs.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, explode, lit, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from millrace.functions.json_values import json_elements, json_members, json_type
from millrace.operators.json_objects import with_json_members
from millrace.workspace import materialize

_PRIMITIVE_TYPES = {
    "boolean": BooleanType(),
    "bigint": LongType(),
    "double": DoubleType(),
}


@dataclass
class _Place:
    """Schema tree node with a path's types and children. Array elements use the key ``None``."""

    types: set[str] = field(default_factory=set)
    below: dict[str | None, "_Place"] = field(
        default_factory=lambda: defaultdict(_Place)
    )

    def data_type(self) -> DataType:
        type_name = _common_type_name(self.types)
        if type_name == "struct":
            children = sorted(self.below.items())
            return StructType(
                [StructField(key, child.data_type()) for key, child in children]
            )
        if type_name == "array":
            return ArrayType(self.below[None].data_type())
        return _PRIMITIVE_TYPES.get(type_name, StringType())


def infer_schema(
    lines: DataFrame, json_col: str, max_fields: int = 1_000_000
) -> StructType:
    """Infer a schema that fits all JSON objects in a column, ignoring other lines.

    Numbers are ``bigint`` if all are 64-bit integers and ``double`` otherwise. Fields with
    conflicting types or only nulls become ``string``. Raises ``ValueError`` if one nesting level
    has more than ``max_fields`` fields, which indicates dynamic keys that no fixed schema can fit.
    """
    objects = with_json_members(lines, "members", col(json_col))
    fields = objects.select(
        array().cast("array<string>").alias("path"), explode("members")
    )
    root = _Place({"struct"})
    while True:
        level = _distinct_members(fields)
        path_types = level.select("path", "type").distinct().take(max_fields + 1)
        if len(path_types) > max_fields:
            raise ValueError(
                f"The lines have more than {max_fields} different members."
            )
        for path, type_name in path_types:
            node = root
            for name in path:
                node = node.below[name]
            node.types |= {type_name} - {None}
        if not any(type_name in ("struct", "array") for _, type_name in path_types):
            return root.data_type()
        fields = level.select("path", explode(json_members(col("nested")))).union(
            level.select("path", lit(None), explode(json_elements(col("nested"))))
        )


def member_types(schema: StructType) -> dict[str, str]:
    """Map each dotted field path in a schema to its type name. Does not recurse into arrays."""
    types_by_path = defaultdict(set)
    for path, data_type in _iter_members(schema, ""):
        types_by_path[path].add(
            "bigint" if data_type == LongType() else data_type.typeName()
        )
    # A field name containing a dot can collide with the path of a nested field.
    return {
        path: _common_type_name(type_names)
        for path, type_names in types_by_path.items()
    }


def _distinct_members(fields: DataFrame) -> DataFrame:
    """Return distinct fields as ``path``, ``type`` and, for objects and arrays, ``nested`` JSON."""
    value = col("value")
    typed_fields = fields.select(
        concat("path", array("key")).alias("path"),
        json_type(value).alias("type"),
        when(value.startswith("{") | value.startswith("["), value).alias("nested"),
    )
    return materialize(typed_fields.distinct(), "members")


def _iter_members(struct: StructType, prefix: str) -> Iterator[tuple[str, DataType]]:
    for struct_field in struct:
        yield prefix + struct_field.name, struct_field.dataType
        if isinstance(struct_field.dataType, StructType):
            yield from _iter_members(
                struct_field.dataType, f"{prefix}{struct_field.name}."
            )


def _common_type_name(type_names: set[str]) -> str:
    if len(type_names) == 1:
        return next(iter(type_names))
    return "double" if type_names == {"bigint", "double"} else "string"
