"""Pre-filter potential duplicates by hash, without shuffling the remaining rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
)

from panelcast.operators.joins import BROADCAST_BYTES
from panelcast.sources.workspace import materialize

HASHES_PER_BLOCK = 64


class DuplicateHashes:
    """The duplicated 64-bit hashes in a single-column DataFrame, packed into blocks so that millions can be broadcast."""

    def __init__(self, hashes: DataFrame) -> None:
        duplicates = materialize(
            hashes.toDF("_hash")
            .groupBy("_hash")
            .count()
            .filter("count > 1")
            .drop("count")
        )
        duplicate_count = duplicates.count()
        self._block = pmod("_hash", lit(duplicate_count // HASHES_PER_BLOCK + 1))
        blocks = duplicates.groupBy(self._block.alias("_block")).agg(
            collect_list("_hash").alias("_hashes")
        )
        self._blocks = (
            broadcast(materialize(blocks))
            if duplicate_count * 8 <= BROADCAST_BYTES
            else None
        )

    def split(self, df: DataFrame, row_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Return (potential duplicates, unique rows). If the hashes are too large to broadcast, all rows go in the first."""
        if self._blocks is None:
            return df, df.limit(0)
        hashed = df.withColumn("_hash", row_hash).withColumn("_block", self._block)
        joined = hashed.join(self._blocks, "_block", "left")
        is_duplicate = coalesce(array_contains("_hashes", col("_hash")), lit(False))
        return joined.filter(is_duplicate).select(*df.columns), joined.filter(
            ~is_duplicate
        ).select(*df.columns)
