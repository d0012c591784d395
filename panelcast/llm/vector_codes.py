"""Product quantisation (Jégou, Douze and Schmid, 2011) in exact integer arithmetic, using dictionary encoding.

Each dimension of an integer vector has low cardinality, so the squared differences between its distinct values and the
subspace's centroids are precomputed in a lookup table. Subvector distances are then sums of table rows, indexed by
dictionary code. Dictionaries are built per batch, so they stay small regardless of the value range.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    conv,
    flatten,
    lit,
    sequence,
    split,
    struct,
    substring,
    transform,
)

from panelcast.llm.batches import pack_binary_column
from panelcast.llm.vectors import (
    SCALE,
    as_matrix,
    quantize_embeddings,
    padded_width,
    slice_by_rows,
)

SLICE_ROWS = 4096


@dataclass(frozen=True)
class Codebooks:
    """Centroids for vectors multiplied by ``scale``. ``entries`` has shape (subspace, centroid, dimension)."""

    entries: np.ndarray
    scale: int = SCALE

    def digest(self) -> str:
        """Return the SHA-256 of the comma-separated decimal components, to identify the codebooks behind a code."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Split integer vectors into subvectors, returning an array of shape (subspace, row, dimension)."""
        num_subspaces, _, subspace_dim = self.entries.shape
        if vectors.value_lengths().to_numpy().max() > num_subspaces * subspace_dim:
            raise ValueError(
                f"the codebooks were trained on vectors of at most {num_subspaces * subspace_dim} components"
            )
        return (
            as_matrix(vectors, num_subspaces * subspace_dim)
            .reshape(-1, num_subspaces, subspace_dim)
            .swapaxes(0, 1)
        )

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid and its squared distance per subspace and row. Ties go to the lowest index."""
        assignments, errors = np.empty((2, *parts.shape[:2]), dtype=np.int64)
        for subspace, (subvectors, centroids) in enumerate(zip(parts, self.entries)):
            distances = np.zeros((len(subvectors), len(centroids)), dtype=np.int64)
            for dimension_values, centroid_values in zip(subvectors.T, centroids.T):
                dictionary, codes = np.unique(dimension_values, return_inverse=True)
                distances += np.square(dictionary[:, None] - centroid_values)[codes]
            assignments[subspace], errors[subspace] = distances.argmin(
                axis=1
            ), distances.min(axis=1)
        return assignments, errors

    def decoded(self, code: Column) -> Column:
        """Reconstruct the integer vector that ``code`` represents."""
        num_subspaces, num_centroids, subspace_dim = self.entries.shape
        components = split(
            lit(",".join(map(str, self.entries.ravel().tolist()))), ","
        ).cast("array<int>")

        def lookup_centroid(subspace: Column) -> Column:
            index = conv(F.hex(substring(code, subspace + 1, 1)), 16, 10).cast("int")
            return F.slice(
                components,
                (subspace * num_centroids + index) * subspace_dim + 1,
                subspace_dim,
            )

        return flatten(
            transform(sequence(lit(0), lit(num_subspaces - 1)), lookup_centroid)
        )


def _partial_sums(
    batches: Iterable[pa.RecordBatch], codebooks: Codebooks
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's sum and count of assigned values per centroid component, omitting unused centroids."""
    totals, counts = np.zeros((2, *codebooks.entries.shape), dtype=np.int64)
    for batch in slice_by_rows(batches, SLICE_ROWS):
        subvectors = codebooks.cut(batch["vector"])
        centroid_indices = (
            np.arange(len(subvectors))[:, None],
            codebooks.assign(subvectors)[0],
        )
        np.add.at(totals, centroid_indices, subvectors)
        np.add.at(counts, centroid_indices, 1)
    used_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {
            "component": used_indices,
            "total": totals.ravel()[used_indices],
            "count": counts.ravel()[used_indices],
        }
    )


def _refine_codebooks(vectors_df: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one k-means iteration, setting centroids to floored cluster means. Collects one row per component."""
    partial_sums_df = vectors_df.mapInArrow(
        functools.partial(_partial_sums, codebooks=codebooks),
        "component long, total long, count long",
    )
    sums_df = partial_sums_df.groupBy("component").agg(
        F.sum(col("total").cast("decimal(28)")), F.sum("count")
    )
    centroids = codebooks.entries.copy()
    for component, total, count in sums_df.collect():
        centroids.flat[component] = int(total) // count
    return Codebooks(centroids, codebooks.scale)


def train_codebooks(
    embeddings_df: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = SCALE,
) -> Codebooks:
    """Initialise each subspace's codebook from the rows with the lowest ``vec_id``, then run k-means on all rows.

    Rows without a valid ``embedding`` are ignored. The rest are zero-padded to a common length divisible by ``parts``.
    Null ids sort last, ties on id are broken by vector, and duplicate rows are all counted. With fewer rows than
    ``entries`` there is one centroid per row, so empty input produces none. Unused centroids are left unchanged.
    """
    if parts < 1 or not 1 <= entries <= 256 or rounds < 0:
        raise ValueError(
            "need at least one part, 1 to 256 entries and no negative number of rounds"
        )
    vectors_df = quantize_embeddings(embeddings_df, col("vec_id"), scale=scale)
    width = padded_width(vectors_df, parts)
    seed_vectors = (
        vectors_df.orderBy(asc_nulls_last("vec_id"), "vector")
        .limit(entries)
        .toArrow()["vector"]
    )
    codebooks = Codebooks(
        as_matrix(seed_vectors, width)
        .reshape(-1, parts, width // parts)
        .swapaxes(0, 1),
        scale,
    )
    for _ in range(rounds):
        codebooks = _refine_codebooks(vectors_df.select("vector"), codebooks)
    return codebooks


def compress_vectors(embeddings_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Replace each ``embedding`` with a ``code`` of one byte per subspace and its squared reconstruction ``error``.

    Rows whose embedding is null or has a null or non-finite component are dropped. Ties go to the lowest centroid
    index, so duplicate rows get the same code. Other columns pass through, including nulls; an existing ``code`` or
    ``error`` column is overwritten. Empty input produces empty output.
    """

    @arrow_udf("struct<code: binary, error: long>")
    def encode(vectors: pa.Array) -> pa.Array:
        assignments, errors = codebooks.assign(codebooks.cut(vectors))
        codes = pack_binary_column(
            assignments.T.astype(np.uint8).ravel(),
            np.arange(len(vectors) + 1) * len(assignments),
        )
        return pa.StructArray.from_arrays(
            [codes, errors.sum(axis=0)], ["code", "error"]
        )

    vectors_df = quantize_embeddings(
        embeddings_df, struct("*").alias("row"), scale=codebooks.scale
    )
    encoded_df = vectors_df.select("row", encode("vector").alias("coded"))
    row = (
        col("row")
        .withField("code", col("coded.code"))
        .withField("error", col("coded.error"))
    )
    return encoded_df.select(row.alias("row")).select("row.*").drop("embedding")
