"""Size-balanced sharding using longest-processing-time (LPT) scheduling (Graham, 1969).

Groups are assigned to the least-loaded shard, largest first. Groups of equal size are interchangeable, so the scheduler
needs only a size histogram, whose row count is at most the square root of twice the total size, regardless of the
number of groups. The scheduler produces shard quotas per size, and each group looks up its shard by its rank among
groups of that size. The result is identical to assigning the groups one at a time.
"""

from __future__ import annotations

import bisect
import functools
import heapq
import itertools
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    get,
    greatest,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from panelcast.operators.joins import salted_left_join
from panelcast.operators.ordered import with_offsets
from panelcast.sources.workspace import materialize

# Approximate number of hash buckets (cells) across all shards. Bounds the size of the broadcast bucket count table.
NUM_CELLS = 1 << 16


def assign_to_least_loaded(
    heap: list[tuple[int, int]], size: int, count: int
) -> Counter[int]:
    """Greedily assign ``count`` equal-sized groups to the least-loaded shards and return the group count per shard.

    Updates the min-heap of (load, shard) pairs in place.
    """
    quotas: Counter[int] = Counter()
    if count > 16 * len(heap):
        # Fast path: binary search for the highest load these groups can bring every shard up to, and assign in bulk.
        def count_groups_needed(target: int) -> Counter[int]:
            return Counter(
                {
                    shard: -((load - target) // size)
                    for load, shard in heap
                    if load < target
                }
            )

        targets = range(heap[0][0], heap[0][0] + size * count + 1)
        quotas = count_groups_needed(
            targets[
                bisect.bisect_right(
                    targets,
                    count,
                    key=lambda target: count_groups_needed(target).total(),
                )
                - 1
            ]
        )
        heap[:] = sorted((load + size * quotas[shard], shard) for load, shard in heap)
    for _ in range(count - quotas.total()):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        quotas[shard] += 1
    return quotas


def _compute_shard_quotas(
    histogram: Iterable[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield shard quotas for a histogram sorted by descending size.

    In each output row, the groups ranked below ``ends[i]`` are assigned to ``shards[:i + 1]``.
    """
    heap = [(0, shard) for shard in range(shards)]
    for batch in histogram:
        quotas_by_size = [
            assign_to_least_loaded(heap, size, count)
            for size, count in zip(
                batch["size"].to_pylist(), batch["count"].to_pylist()
            )
        ]
        shard_ids = pa.array(
            [list(quotas) for quotas in quotas_by_size], pa.list_(pa.int32())
        )
        ends = pa.array(
            [list(itertools.accumulate(quotas.values())) for quotas in quotas_by_size],
            pa.list_(pa.int64()),
        )
        yield pa.record_batch(
            {"size": batch["size"], "shards": shard_ids, "ends": ends}
        )


def schedule_groups(groups_df: DataFrame, shards: int) -> DataFrame:
    """Return the ``shard`` for each ``group``. The input must be materialized and every ``size`` must be positive."""
    histogram_df = (
        groups_df.groupBy("size")
        .count()
        .repartition(1)
        .sortWithinPartitions(desc("size"))
    )
    schema = "size long, shards array<int>, ends array<long>"
    quotas_df = histogram_df.mapInArrow(
        functools.partial(_compute_shard_quotas, shards=shards), schema
    )
    ranked_df = with_offsets(
        groups_df.select("group", "size", lit(1).alias("one")),
        ["size"],
        ["group"],
        "one",
    )
    shard = get("shards", F.size(F.filter("ends", lambda end: end <= col("offset"))))
    return ranked_df.join(materialize(quotas_df), "size").select(
        "group", shard.alias("shard")
    )


def assign_shards(
    df: DataFrame, group: Column, size: Column, key: Column, shards: int = 16
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its contiguous, zero-based ``slot``, shuffled by a hash of ``key``.

    Rows with the same ``group``, which should be a narrow column, share a shard. The largest shard is within 4/3 of
    optimal. Slots are numbered within small hash buckets of a shard, then offset by the row count of preceding buckets.

    A null ``group`` or ``key`` is treated as a regular value, and a size that is null or below 1 counts as 1. Load ties
    go to the lowest shard ID, and groups of equal size are assigned in ``group`` order. Duplicate rows get consecutive
    slots. Other columns pass through regardless of length, existing ``shard`` and ``slot`` columns are overwritten, and
    empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    clamped_size = greatest(size.cast("long"), lit(1))
    keyed_df = df.select(group, clamped_size, xxhash64(key, group), struct("*")).toDF(
        "group", "size", "draw", "row"
    )
    groups_df = materialize(
        keyed_df.groupBy("group").agg(
            F.sum("size").alias("size"), F.count("*").alias("count")
        )
    )
    sharded_df = salted_left_join(
        keyed_df, schedule_groups(groups_df, shards), groups_df.select("group", "count")
    )
    bucket = pmod("draw", lit(NUM_CELLS // shards + 1)).alias("cell")
    sharded_df = materialize(sharded_df.select("shard", bucket, "draw", "row"))

    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("cell")
    ) - col("count")
    offsets_df = (
        sharded_df.groupBy("shard", "cell").count().withColumn("before", bucket_offset)
    )
    slot = (
        col("before")
        + row_number().over(Window.partitionBy("shard", "cell").orderBy("draw"))
        - 1
    )
    numbered_df = sharded_df.join(broadcast(offsets_df), ["shard", "cell"]).withColumn(
        "slot", slot
    )
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return numbered_df.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new Parquet dataset partitioned by shard. File names sort in slot order."""
    sharded_df.orderBy("shard", "slot").write.parquet(path, partitionBy="shard")
