"""Flatten nested columns into top-level columns."""

from collections import Counter, deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode_outer
from pyspark.sql.types import ArrayType, StructType


def flatten(rows: DataFrame, arrays: Sequence[str] | None = None) -> DataFrame:
    """Flatten structs and arrays of any depth into columns named by their path, e.g. ``a_b_c``.

    Each array is exploded to one row per element, so sibling arrays produce a Cartesian product; a
    null or empty array yields one row of nulls. ``arrays`` restricts exploding to the arrays with
    those flattened names. Maps are left unchanged. Output columns are ordered shallowest first.

    Raises ``ValueError`` if two paths flatten to the same name.
    """
    # Use positional temporary names, so input names never need quoting or collide with them.
    flattened = rows.toDF(*(f"_{index}" for index in range(len(rows.columns))))
    pending = deque(
        (field.name, col(temp_name), field.dataType)
        for field, temp_name in zip(rows.schema, flattened.columns)
    )
    leaves: list[tuple[str, Column]] = []
    while pending:
        name, column, data_type = pending.popleft()
        if isinstance(data_type, StructType):
            pending.extend(
                (f"{name}_{field.name}", column.getField(field.name), field.dataType)
                for field in data_type
            )
        elif isinstance(data_type, ArrayType) and (arrays is None or name in arrays):
            element_col = f"_{len(flattened.columns)}"
            flattened = flattened.withColumn(element_col, explode_outer(column))
            pending.appendleft((name, col(element_col), data_type.elementType))
        else:
            leaves.append((name, column))

    name_counts = Counter(name.lower() for name, _ in leaves)
    if collisions := sorted(name for name, count in name_counts.items() if count > 1):
        raise ValueError(
            f"Flattening gives several columns the same name: {collisions}"
        )
    return flattened.select(*(column.alias(name) for name, column in leaves))
