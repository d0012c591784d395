"""Exact 2D k-nearest-neighbour search without a cross join of targets and candidates.

Candidates are counted on progressively finer grids. Each target starts with its group's whole area and, at each
level, prunes the cells that cannot contain one of its neighbours. Distances to individual candidates are computed
once the remaining cells are small, so the work per target stays bounded both in dense clusters and far from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)

from panelcast.sources.workspace import materialize

AXES = ("x", "y")
CELL_SIZE = 32
COORDINATE_BITS = 52
BITS_PER_LEVEL = 2


def _squared_distance(dx: Column, dy: Column) -> Column:
    return dx * dx + dy * dy


def _top_k_per_group(
    df: DataFrame, k: int, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first ``k`` rows per group with their ``rank``. Spark also applies this limit before the shuffle."""
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(col("rank") <= k)


def _with_grid_position(candidates: DataFrame) -> DataFrame:
    """Add integer grid coordinates within the bounding square of all candidates."""
    extent = greatest(*[F.max(axis) - F.min(axis) for axis in AXES])
    *origin, side_length = candidates.agg(
        *[F.min(axis) for axis in AXES], extent
    ).first()
    scale = (2**COORDINATE_BITS - 2) / (side_length or 1.0)
    grid_cols = {
        f"grid_{axis}": floor((col(axis) - axis_min) * scale)
        for axis, axis_min in zip(AXES, origin)
    }
    return candidates.withColumns(grid_cols)


def _grid_cell(level: int) -> Column:
    shift_bits = COORDINATE_BITS - level * BITS_PER_LEVEL
    return struct(
        *[shiftright(f"grid_{axis}", shift_bits).alias(axis) for axis in AXES]
    )


def _refine_search_cells(
    search_cells: DataFrame,
    candidates: DataFrame,
    by: Sequence[str],
    level: int,
    k: int,
) -> DataFrame:
    """Split each search cell into subcells, pruning those provably farther from the target than ``k`` other candidates."""
    bbox_aggs = [
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
    ]
    by_subcell = candidates.groupBy(
        *by, _grid_cell(level - 1).alias("cell"), _grid_cell(level).alias("subcell")
    )
    subcells = search_cells.drop("size").join(
        by_subcell.agg(count("*").alias("size"), *bbox_aggs), [*by, "cell"]
    )

    offsets = [
        (col(f"min_{axis}") - col(axis), col(axis) - col(f"max_{axis}"))
        for axis in AXES
    ]
    min_distance = _squared_distance(
        *[greatest(before, after, lit(0.0)) for before, after in offsets]
    )
    max_distance = _squared_distance(
        *[least(before, after) for before, after in offsets]
    )
    target_window = Window.partitionBy(*by, "target")
    cumulative_count = F.sum("size").over(target_window.orderBy(max_distance))
    distance_bound = F.min(when(col("covered") >= k, max_distance)).over(target_window)
    bounded = subcells.withColumn("covered", cumulative_count).withColumn(
        "reach", distance_bound
    )
    cells_in_range = bounded.filter(isnull("reach") | (min_distance <= col("reach")))
    return materialize(
        cells_in_range.select(
            *by, "target", *AXES, col("subcell").alias("cell"), "size"
        )
    )


def find_nearest_neighbours(
    targets: DataFrame,
    candidates: DataFrame,
    by: Sequence[str],
    k: int,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Pair each target with the ``k`` nearest candidates in its group by (``x``, ``y``), or all if there are fewer.

    Both DataFrames must have non-null ``by`` columns and finite coordinates. The ``target`` and ``candidate``
    columns must uniquely identify rows within a group. Distance ties go to the lowest ``candidate``.
    Returns the ``by`` columns, ``target``, ``candidate`` and the target's neighbour count as ``neighbours``.
    """
    # No grid can separate candidates with identical coordinates, and only the first k of them can be selected.
    candidates = _with_grid_position(
        materialize(_top_k_per_group(candidates, k, [*by, *AXES], ["candidate"]))
    )

    search_cells = targets.withColumn(
        "cell", struct(*[lit(0).cast("bigint").alias(axis) for axis in AXES])
    )
    for level in range(1, COORDINATE_BITS // BITS_PER_LEVEL + 1):
        search_cells = _refine_search_cells(search_cells, candidates, by, level, k)
        if search_cells.filter(col("size") > cell_size).isEmpty():
            break

    candidate_cells = candidates.select(
        *by, _grid_cell(level).alias("cell"), "candidate", struct(*AXES).alias("at")
    )
    distance = _squared_distance(*[col("at")[axis] - col(axis) for axis in AXES])
    pairs = _top_k_per_group(
        search_cells.join(candidate_cells, [*by, "cell"]),
        k,
        [*by, "target"],
        [distance, "candidate"],
    )
    neighbour_count = F.max("rank").over(Window.partitionBy(*by, "target"))
    return pairs.select(*by, "target", "candidate", neighbour_count.alias("neighbours"))
