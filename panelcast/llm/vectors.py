"""Quantise embeddings to integer vectors so that scores and distances are exact and reproducible across machines."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, floor, lit, size, transform

from panelcast.llm.batches import concat_ranges

SCALE = 256
# Limit on the squared norm that keeps scores and distances from overflowing a long.
MAX_SQUARED_NORM = 2.0**56


def quantize_embeddings(
    embeddings_df: DataFrame, *passthrough_cols: Column, scale: int = SCALE
) -> DataFrame:
    """Select ``passthrough_cols`` and a ``vector`` column holding the element-wise floor of ``embedding * scale``.

    Rows are dropped if the embedding is null, has a null or non-finite component, or could overflow 64-bit scores.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_df = embeddings_df.filter(squared_norm < MAX_SQUARED_NORM)
    return valid_df.select(
        *passthrough_cols,
        transform(scaled, lambda x: floor(x).cast("int")).alias("vector"),
    )


def padded_width(vectors_df: DataFrame, multiple: int) -> int:
    """Return the maximum ``vector`` size, rounded up to a positive multiple of ``multiple``."""
    max_size = vectors_df.agg(F.max(size("vector"))).first()[0] or 1
    return -(-max_size // multiple) * multiple


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to an int64 matrix with one row per vector, zero-padded to ``width`` columns."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros(len(vectors) * width, dtype=np.int64)
    matrix[
        concat_ranges(
            np.arange(len(vectors)) * width, vectors.value_lengths().to_numpy()
        )
    ] = vectors.flatten().to_numpy()
    return matrix.reshape(-1, width)


def slice_by_rows(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_rows`` rows."""
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )
