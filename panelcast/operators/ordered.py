"""Running aggregates, ranks and nearest values within groups of any size.

A window over a whole group would sort it in a single task. Unless the input is small, these operators
range-partition each group into consecutive slices, apply a window within each slice, and propagate
aggregates across slice boundaries through a summary with one row per group and slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    col,
    desc,
    greatest,
    least,
    spark_partition_id,
    when,
    zeroifnull,
)

from panelcast.operators.joins import null_safe_join
from panelcast.sources.workspace import fits_broadcast_threshold, materialize


class Scan(NamedTuple):
    """An exclusive running aggregate of ``column`` over the preceding rows, or the following rows if ``reverse``.

    ``aggregate`` must also work on its own partial results. ``merge`` combines two of them, either of which may be null.
    """

    column: str
    aggregate: Callable[[str], Column]
    merge: Callable[[str, str], Column]
    reverse: bool = False

    def over(
        self, column: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Return the scan as a window expression. It uses an expanding frame, which Spark evaluates in one pass."""
        window = Window.partitionBy(*partition_by).orderBy(
            *map(desc if self.reverse else asc, order_by)
        )
        return self.aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def _null_safe_add(left: str, right: str) -> Column:
    return zeroifnull(left) + zeroifnull(right)


def running_sum(column: str, reverse: bool = False) -> Scan:
    """Return a scan that sums a column over the preceding rows, or the following rows if ``reverse``."""
    return Scan(column, F.sum, _null_safe_add, reverse)


def with_scans(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], scans: Mapping[str, Scan]
) -> DataFrame:
    """Add a column for each named scan. The ``order_by`` columns must uniquely identify rows within a group."""
    if fits_broadcast_threshold(df):
        return df.withColumns(
            {name: scan.over(scan.column, by, order_by) for name, scan in scans.items()}
        )

    # Range boundaries are sampled, so materialize the slices to give both consumers the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_slice", spark_partition_id())
    )
    slice_key = [*by, "_slice"]
    local_scans = partitioned.withColumns(
        {
            name: scan.over(scan.column, slice_key, order_by)
            for name, scan in scans.items()
        }
    )
    summary = partitioned.groupBy(*slice_key).agg(
        *[scan.aggregate(scan.column).alias(name) for name, scan in scans.items()]
    )
    carry_cols = [
        scan.over(name, by, ["_slice"]).alias(f"_{name}")
        for name, scan in scans.items()
    ]
    merged_cols = [
        scan.merge(name, f"_{name}").alias(name) for name, scan in scans.items()
    ]
    return null_safe_join(
        local_scans, summary.select(*slice_key, *carry_cols), slice_key
    ).select(*df.columns, *merged_cols)


def with_offsets(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], weight_col: str
) -> DataFrame:
    """Add ``offset``, the sum of ``weight_col`` over the preceding rows in the group."""
    offsets = with_scans(df, by, order_by, {"offset": running_sum(weight_col)})
    return offsets.withColumn("offset", zeroifnull("offset"))


def with_leave_one_out_sums(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``other_<name>`` for each of ``columns``: its group total excluding the current row.

    Adds the preceding and following sums, because subtracting a very large value from the total would lose all precision.
    """
    directions = {"before": False, "after": True}
    scans = {
        f"{name}_{suffix}": running_sum(name, reverse)
        for name in columns
        for suffix, reverse in directions.items()
    }
    sum_cols = [
        _null_safe_add(f"{name}_before", f"{name}_after").alias(f"other_{name}")
        for name in columns
    ]
    return with_scans(df, by, order_by, scans).select(*df.columns, *sum_cols)


def compute_centred_ranks(
    df: DataFrame, by: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute the ``rank`` of each distinct value in a group, minus the group's mean rank.

    ``weight_col`` holds frequency weights, and ties share their average rank.
    """
    value_counts = df.groupBy(*by, value_col).agg(F.sum(weight_col).alias("ties"))
    scans = {"lower": running_sum("ties"), "higher": running_sum("ties", reverse=True)}
    rank = (zeroifnull("lower") - zeroifnull("higher")) / 2
    return with_scans(value_counts, by, [value_col], scans).select(
        *by, value_col, rank.alias("rank")
    )


def with_adjacent_candidates(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the previous non-null ``candidate`` as ``below`` and the next one as ``above``.

    A candidate is a struct whose first field is the first ``order_by`` column.
    """
    scans = {
        "below": Scan("candidate", F.max, greatest),
        "above": Scan("candidate", F.min, least, reverse=True),
    }
    return with_scans(df, by, order_by, scans)


def nearest_candidates(value_col: str, *candidates: Column) -> Column:
    """Return an array of the candidates whose ``value_col`` field is nearest to the row's value, including ties."""
    distances = [
        F.abs(candidate[value_col] - col(value_col)) for candidate in candidates
    ]
    nearest = [
        when(distance == least(*distances), candidate)
        for candidate, distance in zip(candidates, distances)
    ]
    return array_compact(array(*nearest))
