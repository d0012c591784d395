"""Weighted quantiles for groups of any size, without sorting a whole group.

Spark's exact ``percentile`` holds a group's distinct values in a single task, so it only suits small inputs,
and ``percentile_approx`` does not support weights. Here each target position starts in a bracket that spans
its whole group. Each pass builds a histogram of the bracket's rows, using map-side aggregation, and keeps only
the bin containing the position. Bins have equal width on a log scale, so six passes separate any doubles.

A bracket is the value range from ``low`` to ``high``. ``rows`` is its row count, ``size`` is its weight,
``start`` is its first position within the group, and ``total`` is the weight of the whole group.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    percentile,
    signum,
    size,
    try_divide,
    when,
)

from panelcast.operators.joins import null_safe_join
from panelcast.sources.workspace import fits_broadcast_threshold, materialize

NUM_BINS = 4096
MAX_SORT_ROWS = 50_000
SMALLEST_EXPONENT = -1075


def _log_scale(column: str) -> Column:
    """Apply an order-preserving log transform to any double, including negative, zero and infinite values."""
    magnitude = log2(least(F.abs(column), lit(sys.float_info.max))) - SMALLEST_EXPONENT
    return coalesce(signum(column) * magnitude, lit(0.0))


def _bracket_aggregates() -> list[Column]:
    return [
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("rows"),
        F.sum("weight").alias("size"),
    ]


def _narrow_brackets(
    values: DataFrame, brackets: DataFrame, by: Sequence[str], bin_expr: Column
) -> DataFrame:
    """Split each bracket into bins and return them as new brackets, for the caller to filter by target position."""
    in_range = null_safe_join(values, brackets, by).filter("value BETWEEN low AND high")
    bins = in_range.groupBy(*by, "total", "start", bin_expr.alias("bin")).agg(
        *_bracket_aggregates()
    )
    running_window = (
        Window.partitionBy(*by, "start")
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return bins.withColumn(
        "start", col("start") + F.sum("size").over(running_window) - col("size")
    ).drop("bin")


def _contains_position(position: Column) -> Column:
    return (col("start") <= position) & (position < col("start") + col("size"))


def _find_brackets(
    values: DataFrame, by: Sequence[str], wanted: Column, too_wide: Column
) -> DataFrame:
    """Narrow the brackets matching ``wanted`` until each has a single value or is no longer ``too_wide``."""
    group_stats = values.groupBy(*by).agg(*_bracket_aggregates())
    brackets = materialize(
        group_stats.withColumns({"total": col("size"), "start": lit(0).cast("bigint")})
    )
    log_width = _log_scale("high") - _log_scale("low")
    # A bracket too narrow to resolve on a log scale has few distinct values, so each gets its own bin.
    bin_expr = coalesce(
        floor(
            try_divide(_log_scale("value") - _log_scale("low"), log_width) * NUM_BINS
        ),
        "value",
    )
    while not brackets.filter(too_wide).filter("low < high").isEmpty():
        brackets = materialize(
            _narrow_brackets(values, brackets, by, bin_expr).filter(wanted)
        )
    return brackets


def exact_quantile(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    weight: Column,
    quantile: float,
    sortable_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Compute each group's linearly interpolated quantile, using ``weight`` as a positive integer frequency weight.

    Returns the ``by`` columns, the group's ``total`` weight and its ``quantile``.
    """
    values = df.select(
        *by, col(value_col).alias("value"), weight.alias("weight")
    ).dropna(subset="value")
    if fits_broadcast_threshold(values):
        return values.groupBy(*by).agg(
            F.sum("weight").alias("total"),
            percentile("value", quantile, col("weight")).alias("quantile"),
        )
    position = (col("total") - 1) * quantile
    contains_target = _contains_position(floor(position)) | _contains_position(
        ceil(position)
    )
    brackets = _find_brackets(
        values, by, contains_target, too_wide=col("rows") > sortable_rows
    )
    bounding_values = _narrow_brackets(values, brackets, by, col("value")).filter(
        contains_target
    )
    lower = F.min("low")
    upper = F.max("high")
    fraction = position - floor(position)
    interpolated = when(lower == upper, lower).otherwise(
        (1 - fraction) * lower + fraction * upper
    )
    return materialize(
        bounding_values.groupBy(*by, "total").agg(interpolated.alias("quantile"))
    )


def approximate_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    weight: Column,
    percents: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Approximate each percentile with a value from the group, off in rank by at most ``rank_error`` times its total weight.

    Returns the ``by`` columns, the group's ``total`` weight, ``percent`` and ``percentile``.
    """
    values = df.select(
        *by, col(value_col).alias("value"), weight.alias("weight")
    ).dropna(subset="value")

    def contains_nearest_rank(percent: Column) -> Column:
        return _contains_position(
            greatest(ceil(col("total") * percent / 100) - 1, lit(0))
        )

    matched_percents = F.filter(lit(list(percents)), contains_nearest_rank)
    brackets = _find_brackets(
        values,
        by,
        size(matched_percents) > 0,
        too_wide=col("size") > col("total") * rank_error,
    )
    return brackets.select(
        *by,
        "total",
        explode(matched_percents).alias("percent"),
        col("high").alias("percentile"),
    )
