"""Numeric column helpers that handle null, NaN and out-of-range values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, when

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap the value in a generator to block predicate pushdown, so a filter on it does not evaluate it twice."""
    return explode(array(value))


def double(value: ColumnOrName) -> Column:
    return to_column(value).cast("double")


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinite values, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), to_column(value))


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp the value to ``[lower, upper]``, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def truncate_to_int(value: ColumnOrName) -> Column:
    """Round toward zero; null for NaN or on integer overflow."""
    return double(value).try_cast("int")


def floor_to_int(value: ColumnOrName) -> Column:
    """Round down; null for NaN or on integer overflow."""
    return floor(finite(value)).try_cast("int")
