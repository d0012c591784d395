"""Connected components by iterative graph contraction.

Each pass merges every node with its first neighbour in a new pseudo-random order, then rewrites the edges
to connect the merged groups. This shrinks both hubs and long chains by a constant factor, so
the number of passes is logarithmic (based on Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020). No step collects a node's full adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from panelcast.operators.joins import null_safe_join
from panelcast.sources.workspace import materialize, tidy

STEPS_PER_PASS = 3
# At or below this edge count, running a pass in a single task is cheaper than scheduling its ten shuffles.
FEW_LINKS = 100_000


def _coalesce_if_small(table: DataFrame, links: int) -> DataFrame:
    """Coalesce a materialized table to one partition if the edge count ``links`` is small, so grouping needs no shuffle."""
    return table.coalesce(1) if links <= FEW_LINKS else table


def _broadcast_if_few_edges(table: DataFrame, links: int) -> DataFrame:
    """Broadcast ``table`` if the edge count ``links`` is small. Assumes at most two rows per edge."""
    return broadcast(table) if links <= FEW_LINKS else table


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` using a two-column mapping, leaving unmapped nodes unchanged."""
    joined = df.join(mapping.toDF(column, "_group"), column, "left")
    return joined.withColumn(column, coalesce("_group", column)).select(*df.columns)


def _merge_neighbours(links: DataFrame, count: int, seed: int) -> DataFrame:
    """Assign each non-isolated ``node`` to a ``group`` identified by a node in the same component.

    Following first-neighbour pointers always leads to a two-node cycle. Each node follows
    a few pointers, and its group is the minimum of the last two nodes visited.
    """
    directed_edges = links.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b))) AS (node, neighbour)"
    )
    first_neighbour = min_by("neighbour", xxhash64(lit(seed), "neighbour")).alias(
        "reached"
    )
    walks = pointers = materialize(directed_edges.groupBy("node").agg(first_neighbour))
    for _ in range(STEPS_PER_PASS):
        walks = _relabel(
            walks.withColumn("previous", col("reached")),
            "reached",
            _broadcast_if_few_edges(pointers, count),
        )
    return materialize(
        walks.select("node", least("previous", "reached").alias("group"))
    )


def _normalize_edges(links: DataFrame) -> DataFrame:
    """Drop self-loops and order each edge's endpoints so that ``a < b``."""
    return links.filter("a != b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )


def _label_components(links: DataFrame) -> tuple[DataFrame, int]:
    """Return each non-isolated ``node`` with its component label (``group``), and the edge count excluding self-loops."""
    passes = []
    links = materialize(_normalize_edges(links))
    count = links.count()
    while count:
        links = _coalesce_if_small(links, count)
        passes.append((_merge_neighbours(links, count, seed=len(passes)), count))
        groups = _broadcast_if_few_edges(*passes[-1])
        links = materialize(
            _normalize_edges(
                _relabel(_relabel(links, "a", groups), "b", groups)
            ).distinct()
        )
        count = links.count()

    # Compose the mappings in reverse, starting from the last (smallest) pass, so each table is joined only once.
    labels, count = passes.pop() if passes else (links.toDF("node", "group"), 0)
    for groups, previous_count in reversed(passes):
        labels = _relabel(groups, "group", _broadcast_if_few_edges(labels, count))
        count = previous_count
    return materialize(labels) if passes else labels, count


@tidy
def least_linked(links: DataFrame) -> DataFrame:
    """Return a materialized mapping from each non-isolated ``node`` to its component's minimum node (``least``)."""
    labels, count = _label_components(links)
    components = (
        _coalesce_if_small(labels, count)
        .groupBy("group")
        .agg(F.min("node").alias("least"))
    )
    return materialize(
        labels.join(_broadcast_if_few_edges(components, count), "group").drop("group")
    )


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each ``node`` with its component's minimum node (``least``) and ``size``. Edges connect ``a`` and ``b``."""
    singletons = nodes.select("node", col("node").alias("group"))
    labels = materialize(
        _relabel(
            singletons, "group", _broadcast_if_few_edges(*_label_components(links))
        )
    )
    components = labels.groupBy("group").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    return null_safe_join(labels, components, ["group"]).drop("group")
