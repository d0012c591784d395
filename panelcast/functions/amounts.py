"""Arithmetic helpers for nullable numeric columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, rint, try_divide, when


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return nanvl(column, lit(None))


def total(column: Column | str) -> Column:
    """Sum the column, returning 0 if all values are null."""
    return coalesce(F.sum(column), lit(0.0))


def sum_columns(*col_names: str) -> list[Column]:
    """Return a ``total`` aggregate for each column, aliased to the column's name."""
    return [total(col_name).alias(col_name) for col_name in col_names]


def get_sales_component_columns(df: DataFrame) -> list[str]:
    """Return the ``<origin>_sales`` columns, which break down ``sales`` and propagate through pricing and delivery."""
    return [col_name for col_name in df.columns if col_name.endswith("_sales")]


def safe_divide(numerator: Column | str, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return try_divide(numerator, when(denominator > 0, denominator))


def ratio_or_one(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a scaling factor, defaulting to 1 when it is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(1.0))


def is_finite_positive(col_name: str) -> Column:
    """Check whether the value is finite and positive."""
    return (col(col_name) > 0) & (col(col_name) < float("inf"))


def round_half_even(column: Column | str) -> Column:
    """Round half to even, first rounding to six decimals so floating-point summation error cannot affect ties."""
    return rint(F.round(column, 6))


def zero_within_tolerance(value: Column, tolerance: float) -> Column:
    """Replace values within ``tolerance`` of zero with exactly 0 to suppress rounding error."""
    return when(F.abs(value) <= tolerance, 0.0).otherwise(value)
