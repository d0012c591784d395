"""Order-dependent expressions that are deterministic regardless of partitioning."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, min_by, struct, when


def first_non_null(col_name: str, order_by: Column) -> Column:
    """Aggregate to the first non-null value by ``order_by``, aliased to the column's name."""
    return min_by(col_name, when(isnotnull(col_name), order_by)).alias(col_name)


def asc_nulls_last(col_names: Iterable[str]) -> list[Column]:
    """Return ascending sort expressions for the columns, with nulls last."""
    return [F.asc_nulls_last(col_name) for col_name in col_names]


def sort_key(*col_names: str) -> Column:
    """Build a struct that sorts like ``asc_nulls_last(col_names)``, for use inside aggregates."""
    return struct(
        *[field for col_name in col_names for field in (isnull(col_name), col_name)]
    )
