"""Exact hard negative mining: find rows with a different label that score almost as high as an anchor's positives.

Each row is materialized once with its binary-quantized code. Anchors are sent to every task in bounded-size passes,
so the rows are never shuffled. Each task tracks a local top-k per anchor. A pair is scored only if the score bounds
from its code overlap the range that could still change the top-k, so pruning never drops a result.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from panelcast.llm.batches import pack_binary_column, unpack_binary_column
from panelcast.llm.bit_codes import WORD_BITS, BinaryCodes, QuantizedQueries, Rotation
from panelcast.llm.vectors import (
    SCALE,
    as_matrix,
    quantize_embeddings,
    padded_width,
    slice_by_rows,
)
from panelcast.operators.joins import union_by_name
from panelcast.sources.workspace import materialize, tidy

TILE_ANCHORS = 64
TILE_ROWS = 1024
# Below this fraction of unpruned pairs, scoring them individually is faster than a dense matrix multiplication.
SPARSE_THRESHOLD = 1 / 16
SCORE_SENTINEL = 2**62


@dataclass(frozen=True)
class MiningSettings:
    """Configuration for hard negative mining.

    Attributes:
        positives: Maximum number of positives per anchor.
        negatives: Maximum number of negatives per positive.
        band: Minimum and maximum score of a negative, as a percentage of the positive's score.
        scale: Quantization factor. Vector components are multiplied by it and rounded down.
        pass_components: Approximate number of anchor vector components that the driver sends to every task per pass.
        seed: Seed for the random rotation. Like ``pass_components``, it does not affect the result.
    """

    positives: int = 5
    negatives: int = 5
    band: tuple[int, int] = (80, 100)
    scale: int = SCALE
    pass_components: int = 1 << 22
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.band[0] <= self.band[1] <= 100
        ):
            raise ValueError(
                "need at least one positive and one negative, and a band within 0 to 100 per cent"
            )


def _encode_vectors(
    batches: Iterable[pa.RecordBatch], rotation: Rotation
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_rows(batches, TILE_ROWS):
        codes = BinaryCodes.of(rotation(as_matrix(batch["vector"], rotation.width)))
        bits = pack_binary_column(
            codes.bits.ravel(), np.arange(len(batch) + 1) * codes.bits.shape[1]
        )
        code_columns = {
            "bits": bits,
            "length": codes.length,
            "alignment": codes.alignment,
        }
        yield pa.record_batch(
            dict(zip(batch.column_names, batch.columns)) | code_columns
        )


def compute_exact_scores(
    anchors: np.ndarray, rows: np.ndarray, anchor_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Compute the exact integer inner product of each (``anchor_idx``, ``row_idx``) pair."""
    fits_in_float64 = (
        float(np.abs(anchors).sum(axis=1).max()) * float(np.abs(rows).max()) < 2**53
    )
    if fits_in_float64 and len(anchor_idx) > SPARSE_THRESHOLD * len(anchors) * len(
        rows
    ):
        return (anchors.astype(float) @ rows.T.astype(float))[
            anchor_idx, row_idx
        ].astype(np.int64)
    scores = np.zeros(len(anchor_idx), dtype=np.int64)
    for anchor_component, row_component in zip(anchors.T, rows.T):
        scores += anchor_component[anchor_idx] * row_component[row_idx]
    return scores


class _TopKTracker:
    """Tracks the top-k rows in each score band, from ``low`` to ``high``, for every anchor in a tile."""

    def __init__(self, low: np.ndarray, high: np.ndarray, count: int) -> None:
        self.low, self.high = low, high
        self.scores = np.full((*low.shape, count), -SCORE_SENTINEL)
        self.ids = np.zeros_like(self.scores)

    def could_admit(
        self, lower_bounds: np.ndarray, upper_bounds: np.ndarray
    ) -> np.ndarray:
        """Return a mask, one row per anchor, of the candidates whose score bounds could place them in a top-k."""
        thresholds = np.maximum(self.low, self.scores[..., -1]).min(
            axis=1, keepdims=True
        )
        return (upper_bounds >= thresholds) & (
            lower_bounds <= self.high.max(axis=1, keepdims=True)
        )

    def offer(
        self, anchor_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge scored candidates into the top-k, preferring higher scores and breaking ties by smaller ID."""
        tile_size, num_bands, k = self.scores.shape
        for band in range(num_bands):
            kth_score = self.scores[anchor_idx, band, -1]
            kth_id = self.ids[anchor_idx, band, -1]
            qualifies = (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
            qualifies &= (self.low[anchor_idx, band] <= scores) & (
                scores <= self.high[anchor_idx, band]
            )
            if qualifies.any():
                all_anchor_idx = np.concatenate(
                    [np.repeat(np.arange(tile_size), k), anchor_idx[qualifies]]
                )
                all_scores = np.concatenate(
                    [self.scores[:, band].ravel(), scores[qualifies]]
                )
                all_ids = np.concatenate([self.ids[:, band].ravel(), ids[qualifies]])
                order = np.lexsort((all_ids, -all_scores, all_anchor_idx))
                top_k_idx = order[
                    np.searchsorted(all_anchor_idx[order], np.arange(tile_size))[
                        :, None
                    ]
                    + np.arange(k)
                ]
                self.scores[:, band], self.ids[:, band] = (
                    all_scores[top_k_idx],
                    all_ids[top_k_idx],
                )

    def as_batch(self, anchor_offset: int) -> pa.RecordBatch:
        """Return the current top-k entries as a record batch."""
        valid_mask = self.scores > -SCORE_SENTINEL
        anchor_idx, band, _ = np.nonzero(valid_mask)
        columns = [
            anchor_idx + anchor_offset,
            band,
            self.ids[valid_mask],
            self.scores[valid_mask],
        ]
        return pa.record_batch(columns, ["anchor", "band", "vec_id", "score"])


@dataclass(frozen=True)
class _TopKSearch:
    """A search for the top ``count`` rows per anchor and score band, among either same-label or other-label rows."""

    anchors: pa.Table
    rotation: Rotation
    low: np.ndarray
    high: np.ndarray
    count: int
    same_label: bool

    def over(self, coded: DataFrame) -> DataFrame:
        """Return the ``vec_id``, ``score`` and ``rank`` of the top rows for each ``anchor`` and ``band`` index."""
        local_top_k = coded.mapInArrow(
            self._in_partition, "anchor long, band long, vec_id long, score long"
        )
        rank = row_number().over(
            Window.partitionBy("anchor", "band").orderBy(desc("score"), "vec_id")
        )
        return local_top_k.withColumn("rank", rank).filter(col("rank") <= self.count)

    def _in_partition(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        unique_labels = self.anchors["label"].unique()

        def extract_arrays(
            rows: pa.Table | pa.RecordBatch,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            labels = pc.fill_null(
                pc.index_in(rows["label"], unique_labels), -1
            ).to_numpy()
            return (
                rows["vec_id"].to_numpy(),
                labels,
                as_matrix(rows["vector"], self.rotation.width),
            )

        anchor_ids, anchor_labels, anchor_vectors = extract_arrays(self.anchors)
        tiles = [
            slice(start, start + TILE_ANCHORS)
            for start in range(0, len(anchor_ids), TILE_ANCHORS)
        ]
        queries = [
            QuantizedQueries(self.rotation(anchor_vectors[tile])) for tile in tiles
        ]
        trackers = [
            _TopKTracker(self.low[tile], self.high[tile], self.count) for tile in tiles
        ]
        for batch in slice_by_rows(batches, TILE_ROWS):
            ids, labels, vectors = extract_arrays(batch)
            bits = unpack_binary_column(batch["bits"], "<u8")[0].reshape(len(batch), -1)
            codes = BinaryCodes(
                bits, batch["length"].to_numpy(), batch["alignment"].to_numpy()
            )
            for tile, query, tracker in zip(tiles, queries, trackers):
                eligible = (
                    (anchor_labels[tile, None] == labels) == self.same_label
                ) & (anchor_ids[tile, None] != ids)
                anchor_idx, row_idx = np.nonzero(
                    eligible & tracker.could_admit(*query.intervals(codes))
                )
                tracker.offer(
                    anchor_idx,
                    compute_exact_scores(
                        anchor_vectors[tile], vectors, anchor_idx, row_idx
                    ),
                    ids[row_idx],
                )
        yield from (
            tracker.as_batch(tile.start) for tile, tracker in zip(tiles, trackers)
        )


@tidy
def _run_mining_pass(
    coded: DataFrame, anchors: pa.Table, rotation: Rotation, mining: MiningSettings
) -> DataFrame:
    """Mine negatives for a bounded anchor batch, collecting its few positives to the driver to derive score bands."""
    search = functools.partial(_TopKSearch, anchors, rotation)
    unbounded = np.full((len(anchors), 1), SCORE_SENTINEL)
    positives = (
        search(-unbounded, unbounded, mining.positives, same_label=True)
        .over(coded)
        .toArrow()
    )
    anchor_idx = positives["anchor"].to_numpy()
    score = positives["score"].to_numpy()
    band = positives["rank"].to_numpy() - 1
    low, high = (np.tile(bound, mining.positives) for bound in (unbounded, -unbounded))
    low[anchor_idx, band], high[anchor_idx, band] = (
        -(-mining.band[0] * score // 100),
        mining.band[1] * score // 100,
    )

    columns = [
        anchor_idx,
        band,
        anchors["vec_id"].take(anchor_idx),
        positives["vec_id"],
        score,
    ]
    column_names = ["anchor", "band", "anchor_id", "positive_id", "positive_score"]
    pairs = coded.sparkSession.createDataFrame(pa.table(columns, column_names))
    triplets = (
        search(low, high, mining.negatives, same_label=False)
        .over(coded)
        .join(pairs, ["anchor", "band"])
    )
    triplets = triplets.withColumnsRenamed(
        {"vec_id": "negative_id", "score": "negative_score"}
    )
    return materialize(
        triplets.select(
            "anchor_id",
            "positive_id",
            "rank",
            "negative_id",
            "positive_score",
            "negative_score",
        )
    )


@tidy
def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, mining: MiningSettings = MiningSettings()
) -> DataFrame:
    """For each anchor-positive pair, find the top-scoring rows with a different label within the score band.

    Scores are inner products of the integer-quantized vectors, ranked in descending order with ties broken by smaller
    ``vec_id``. An anchor's positives are the top-ranked rows with the same ``label``. Returns ``anchor_id``,
    ``positive_id``, a one-based ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. A positive that
    scores below zero has no score band.

    Rows with a null ID, a null label or an invalid ``embedding`` are dropped. Shorter embeddings are zero-padded.
    Duplicate rows are counted separately, but rows sharing an anchor's ID are never its positives or negatives. Extra
    columns are used only by ``is_anchor``, and empty input returns an empty DataFrame.
    """
    metadata_cols = (
        col("vec_id").cast("long"),
        col("label").cast("string"),
        is_anchor.alias("is_anchor"),
    )
    vectors = quantize_embeddings(
        embeddings, *metadata_cols, scale=mining.scale
    ).dropna(subset=["vec_id", "label"])
    rotation = Rotation.draw(padded_width(vectors, WORD_BITS), mining.seed)
    schema = f"{vectors.schema.toDDL()}, bits binary, length double, alignment double"
    coded = vectors.mapInArrow(
        functools.partial(_encode_vectors, rotation=rotation), schema
    )
    coded = materialize(
        coded.withColumn("lot", xxhash64(monotonically_increasing_id()))
    )

    anchors = coded.filter("is_anchor")
    num_passes = anchors.count() * rotation.width // mining.pass_components + 1

    def run_pass(pass_idx: int) -> DataFrame:
        anchor_batch = anchors.filter(pmod("lot", lit(num_passes)) == pass_idx).select(
            "vec_id", "label", "vector"
        )
        return _run_mining_pass(
            coded.drop("is_anchor", "lot"), anchor_batch.toArrow(), rotation, mining
        )

    return union_by_name(map(run_pass, range(num_passes)))
