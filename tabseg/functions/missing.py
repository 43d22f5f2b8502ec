"""Column expressions for missing values.

A missing number is NULL or NaN; a missing string is NULL.  Categorical
columns are filled with one level, ``"unknown"`` by default, so that a stored
``"unknown"`` and a NULL become the same level.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

FILL_VALUE = "unknown"


def qcol(name: str) -> Column:
    """Reference a column by its exact name, dots and odd characters included."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_double(name: str) -> Column:
    return qcol(name).cast("double")


def present_number(c: Column, data_type: DataType | None = None) -> Column:
    """``c`` where it is neither NULL nor NaN, else NULL (as double)."""
    d = c.cast("double")
    if data_type is not None and not isinstance(data_type, (DoubleType, FloatType)):
        return d
    return F.when(~F.isnan(d), d)


def is_missing_number(c: Column) -> Column:
    d = c.cast("double")
    return d.isNull() | F.isnan(d)


def filled_level(c: Column, fill_value: str = FILL_VALUE) -> Column:
    """The categorical level of ``c``: the value itself, NULL becoming ``fill_value``."""
    return F.coalesce(c, F.lit(fill_value))
