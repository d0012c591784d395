"""Shuffle many small records from numbered sources to numbered destinations, batched into few rows (parcels).

With one row per source and destination, the row count would grow quadratically with the data until each row held a
single record. Each source therefore writes at most ``FAN_OUT`` parcels. If there are more destinations, intermediate
levels merge parcels from several sources and repartition them, as in a butterfly network. Two levels reach
``FAN_OUT ** 2`` destinations.

Records are the columns of a ``uint64`` array. Its first row is the address, with the destination in the upper 32 bits.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.llm.batches import find_run_bounds

FAN_OUT = 1024

_PARCEL_ARROW_SCHEMA = pa.schema(
    {
        "place": pa.int64(),
        "source": pa.int64(),
        "records": pa.int64(),
        "content": pa.binary(),
    }
)
PARCEL_SCHEMA = from_arrow_schema(_PARCEL_ARROW_SCHEMA)


def unpack_records(parcels: pa.Table, fields: int) -> np.ndarray:
    """Decompress and delta-decode parcels into a single array of records."""
    parts = [np.empty((fields, 0), dtype=np.uint64)]
    for count, payload in zip(parcels["records"].to_pylist(), parcels["content"]):
        deltas = np.frombuffer(
            pa.decompress(payload.as_buffer(), 8 * fields * count, "zstd"), "<u8"
        )
        parts.append(deltas.reshape(fields, count).cumsum(axis=1))
    return np.hstack(parts)


@dataclass(frozen=True)
class ShuffleRoute:
    """A shuffle plan for records of ``fields`` values, with fan-in ``merged`` and fan-out ``divided`` at each level."""

    fields: int
    levels: int
    merged: int
    divided: int

    @classmethod
    def between(cls, n_sources: int, n_destinations: int, fields: int) -> ShuffleRoute:
        """Build the route with the fewest levels."""
        levels = next(
            levels
            for levels in itertools.count(1)
            if FAN_OUT**levels >= max(n_sources, n_destinations)
        )
        return cls(
            fields,
            levels,
            *[
                math.ceil(count ** (1 / levels))
                for count in (n_sources, n_destinations)
            ],
        )

    def send(self, records: np.ndarray, source_id: int, level: int = 1) -> pa.Table:
        """Pack records into parcels, preserving order. Delta encoding makes slowly varying fields compress well."""
        targets = (records[0] >> 32).astype(np.int64) // self.divided ** (
            self.levels - level
        )
        order = np.argsort(targets, kind="stable")
        records, targets = records.take(order, axis=1), targets[order]
        bounds = find_run_bounds(targets)
        payloads = [
            pa.compress(
                np.diff(records[:, start:end], prepend=np.uint64(0)).tobytes(),
                "zstd",
                asbytes=True,
            )
            for start, end in itertools.pairwise(bounds)
        ]
        source_groups = np.full(len(payloads), source_id // self.merged)
        return pa.table(
            [targets[bounds[:-1]], source_groups, np.diff(bounds), payloads],
            schema=_PARCEL_ARROW_SCHEMA,
        )

    def deliver(self, parcels: DataFrame) -> DataFrame:
        """Run the remaining shuffle levels, so each parcel holds only records for its destination (``place``)."""
        for level in range(2, self.levels + 1):
            parcels = self._relay(parcels, level)
        return parcels

    def _relay(self, parcels: DataFrame, level: int) -> DataFrame:
        def repartition_group(group: pa.Table) -> pa.Table:
            return self.send(
                unpack_records(group, self.fields), group["source"][0].as_py(), level
            )

        return parcels.groupBy("place", "source").applyInArrow(
            repartition_group, PARCEL_SCHEMA
        )
