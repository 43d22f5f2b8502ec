"""Column roles from the schema alone.

Every column gets one role:

* ``target``      -- the named target column; never a feature.
* ``numeric``     -- a double or 32-bit integer column.  Numerics are ordered
                     with all doubles first (schema order), then all integers
                     (schema order); integers are cast to double.
* ``categorical`` -- a string column; a candidate for one-hot encoding.
* ``ignored``     -- anything else (bigint, decimal, boolean, date, timestamp,
                     float, arrays, ...).  Such columns pass through untouched
                     and are never features.

Types are matched with ``isinstance`` on the Spark type objects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StringType, StructType

NUMERIC = "numeric"
CATEGORICAL = "categorical"
TARGET = "target"
IGNORED = "ignored"


@dataclass(frozen=True)
class ColumnRole:
    position: int  # 1-based schema position
    name: str
    data_type: str  # Spark simple type name, e.g. "bigint", "double"
    role: str
    role_order: int | None  # 0-based order within numeric / categorical


#: Types whose columns are numeric features, in the order of the feature vector.
NUMERIC_TYPES = ("double", "int")


def column_roles(
    schema: StructType, target: str | None, numeric_types: tuple[str, ...] = NUMERIC_TYPES, keys: tuple[str, ...] = ()
) -> list[ColumnRole]:
    """Classify every column of ``schema``; the result is in schema order.

    ``keys`` identify rows and are no features.
    """
    numeric = [
        (numeric_types.index(kind), pos, f.name)
        for pos, f in enumerate(schema.fields)
        if f.name != target and f.name not in keys and (kind := f.dataType.simpleString()) in numeric_types
    ]
    numeric_order = {name: i for i, (_, _, name) in enumerate(sorted(numeric))}
    categorical = [
        f.name for f in schema.fields
        if f.name != target and f.name not in keys and isinstance(f.dataType, StringType)
    ]
    categorical_order = {name: i for i, name in enumerate(categorical)}

    roles = []
    for pos, f in enumerate(schema.fields, start=1):
        if f.name == target:
            role, order = TARGET, None
        elif f.name in numeric_order:
            role, order = NUMERIC, numeric_order[f.name]
        elif f.name in categorical_order:
            role, order = CATEGORICAL, categorical_order[f.name]
        else:
            role, order = IGNORED, None
        roles.append(ColumnRole(pos, f.name, f.dataType.simpleString(), role, order))
    return roles


def numeric_columns(roles: list[ColumnRole]) -> list[str]:
    return [r.name for r in sorted((r for r in roles if r.role == NUMERIC), key=lambda r: r.role_order)]


def categorical_columns(roles: list[ColumnRole]) -> list[str]:
    return [
        r.name for r in sorted((r for r in roles if r.role == CATEGORICAL), key=lambda r: r.role_order)
    ]


def roles_frame(spark, roles: list[ColumnRole]):
    """The roles as a small DataFrame (one row per column)."""
    rows = [(r.position, r.name, r.data_type, r.role, r.role_order) for r in roles]
    return spark.createDataFrame(
        rows,
        "position int, column_name string, data_type string, role string, role_order int",
    )
