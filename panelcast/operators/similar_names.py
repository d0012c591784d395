"""Exact edit-distance matching without a cross join of names and candidates.

If a candidate is split into ``d + 1`` segments, ``d`` edits must leave one segment unchanged, with a bounded shift.
Names and candidates are therefore equi-joined on these segments, and edit distance is computed only for the matches
(Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    inline,
    length,
    levenshtein,
    lit,
    rank,
    when,
)

from panelcast.functions.names import ascii_upper
from panelcast.sources.workspace import materialize

_PIECE_KEY = ["length", "piece", "text"]


def _piece_text(column: str, num_segments: int, shift: Column) -> Column:
    """Extract the substring at segment index ``piece`` for a candidate of the row's ``length``, offset by ``shift``."""
    start, end = (
        floor(col("length") * (col("piece") + step) / num_segments).cast("int")
        for step in (0, 1)
    )
    return when(start + shift >= 0, col(column).substr(start + shift + 1, end - start))


def _alignments(max_distance: int) -> Column:
    """Enumerate the possible alignments of the first unchanged segment as (length difference, segment index, shift)."""
    offsets = range(-max_distance, max_distance + 1)
    struct_exprs = [
        f"struct({length_diff} AS longer, {segment_index} AS piece, {shift} AS shift)"
        for length_diff in offsets
        for segment_index in range(max_distance + 1)
        for shift in offsets
        if abs(shift) <= segment_index
        and abs(length_diff - shift) <= max_distance - segment_index
    ]
    return expr(f"array({', '.join(struct_exprs)})")


def find_closest_names(
    names: DataFrame, candidates: DataFrame, max_distance: int
) -> DataFrame:
    """Find all candidates at the minimum edit distance from each distinct ``name``, ignoring ASCII case.

    Both DataFrames have a single ``name`` column. Returns ``name``, ``candidate`` and
    ``distance``; the last two are null if no candidate is within ``max_distance``.
    """
    names = materialize(names.withColumn("folded", ascii_upper("name")))
    num_segments = max_distance + 1
    index = candidates.select(
        col("name").alias("candidate"),
        ascii_upper("name").alias("folded_candidate"),
        length("name").alias("length"),
        explode(lit(list(range(num_segments)))).alias("piece"),
    ).withColumn("text", _piece_text("folded_candidate", num_segments, lit(0)))
    probes = (
        names.select("*", inline(_alignments(max_distance)))
        .withColumn("length", length("name") - col("longer"))
        .withColumn("text", _piece_text("folded", num_segments, col("shift")))
    )
    distance = levenshtein("folded", "folded_candidate", max_distance).alias("distance")
    matches = (
        probes.join(index, _PIECE_KEY)
        .select("name", "candidate", distance)
        .filter("distance >= 0")
        .distinct()
    )
    best_matches = matches.withColumn(
        "rank", rank().over(Window.partitionBy("name").orderBy("distance"))
    ).filter("rank = 1")
    return names.join(best_matches, "name", "left").select(
        "name", "candidate", "distance"
    )
