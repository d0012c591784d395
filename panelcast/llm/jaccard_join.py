"""Self-join on the Jaccard similarity of word shingles, with Bayesian pruning of candidate pairs.

Based on Satuluri and Parthasarathy, "Bayesian locality sensitive hashing", VLDB 2012. Texts that match on a MinHash
band form candidate pairs. Their signatures are compared incrementally, and a pair is pruned as soon as the posterior
probability of reaching the threshold falls below a tolerance. Texts are fetched and compared exactly only for the
remaining candidates.

Pairs are never materialized as rows, since their number is quadratic in the size of a near-duplicate cluster. Identical
texts collapse into one node. LSH buckets are split into bounded-size tiles for pruning. Nodes are also partitioned into
bounded-size cells that co-locate likely matches, and pruning emits only the cells each node must be compared with.
Verifying each pair of cells then yields link counts and a spanning forest.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
    zeroifnull,
)

from panelcast.llm import minhash
from panelcast.llm.batches import (
    split_by_weight,
    lengths_to_offsets,
    pack_binary_column,
    with_memory_release,
    find_run_bounds,
    slice_by_text_bytes,
    unpack_binary_column,
    rebatch_by_group,
)
from panelcast.operators.components import connected_components
from panelcast.operators.joins import (
    null_safe_join,
    salted_left_join,
    repartition_for_fan_out,
)
from panelcast.sources.workspace import materialize


@dataclass(frozen=True)
class JoinSettings:
    """Similarity threshold and LSH, pruning and tiling parameters for the join.

    With the defaults, the false negative rate from banding and pruning is about 1 in 100,000 at the threshold and below
    1 in 10**12 at a similarity of 0.9. ``tile_rows`` and ``tile_bytes`` limit the work per task.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    values_per_step: int = 32
    tolerance: float = 1e-6
    tile_rows: int = 1024
    tile_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 0 <= self.tolerance < 1:
            raise ValueError("need 0 < threshold <= 1 and 0 <= tolerance < 1")

    @property
    def signature_size(self) -> int:
        """The number of MinHash values per signature."""
        return self.bands * self.band_values

    def hurdles(self) -> list[tuple[int, int]]:
        """Return the cumulative (values compared, minimum matches required) for each pruning step."""
        steps = [
            *range(self.values_per_step, self.signature_size, self.values_per_step),
            self.signature_size,
        ]
        return [
            (n, minhash.min_required_matches(n, self.threshold, self.tolerance))
            for n in steps
        ]


def _row_identity() -> Column:
    """Build a row key from ``doc_id`` and a hash of the text. Only exact duplicates share a key."""
    digest = unhex(substring(sha2(col("text").cast("string"), 256), 1, 32))
    return struct(
        col("doc_id").cast("long").alias("doc_id"), digest.alias("digest")
    ).alias("identity")


def _compute_signature_batches(
    batches: Iterable[pa.RecordBatch], settings: JoinSettings
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches, 1 << 20):
        shingles, offsets = minhash.shingle_hashes(
            batch["text"], settings.shingle_words
        )
        has_words = np.diff(offsets) > 0
        signatures = minhash.compute_signatures(
            shingles, offsets[:-1][has_words], settings.signature_size
        )
        signature_col = pack_binary_column(
            signatures.ravel(), lengths_to_offsets(has_words * settings.signature_size)
        )
        yield batch.drop_columns("text").append_column("signature", signature_col)


def _prune_tiles(
    batches: Iterable[pa.RecordBatch], settings: JoinSettings
) -> Iterator[pa.RecordBatch]:
    """For each node in a tile, yield the cells that contain a candidate match after pruning.

    A tile pairs part ``low`` of a bucket with part ``high``. All tiles in a batch are processed together: each
    iteration pairs every row with the row ``step`` positions ahead.
    """
    pruning_steps = settings.hurdles()
    for batch, offsets in rebatch_by_group(batches, ["bucket", "low", "high"]):
        part, low, high, cell = (
            batch[name].to_numpy() for name in ("part", "low", "high", "cell")
        )
        signatures = unpack_binary_column(batch["signature"], minhash.SIGNATURE_TYPE)[
            0
        ].reshape(len(batch), -1)
        tile_ends = np.repeat(offsets[1:], np.diff(offsets))
        is_diagonal = low == high
        unique_cells, cell = np.unique(cell, return_inverse=True)
        last_right_cell, last_left_cell = np.full((2, len(batch)), -1)
        row_cell_pairs = [np.empty(0, dtype=np.int64)]
        active = np.flatnonzero(part == low)
        for step in range(1, np.diff(offsets).max()):
            active = active[active + step < tile_ends[active]]
            left, right = active, active + step
            is_new_pair = (last_right_cell[left] != cell[right]) | (
                last_left_cell[right] != cell[left]
            )
            mask = is_new_pair & (is_diagonal[left] | (part[left] != part[right]))
            left, right = minhash.prune_candidate_pairs(
                signatures, left[mask], right[mask], pruning_steps
            )
            last_right_cell[left], last_left_cell[right] = cell[right], cell[left]
            row_cell_pairs += [left << 32 | cell[right], right << 32 | cell[left]]
        row_idx, cell_idx = np.divmod(
            np.unique(np.concatenate(row_cell_pairs)), 1 << 32
        )
        run_offsets = find_run_bounds(row_idx)
        partners = pa.ListArray.from_arrays(run_offsets, unique_cells[cell_idx])
        yield pa.record_batch(
            {
                "node": batch["node"].to_numpy()[row_idx[run_offsets[:-1]]],
                "partners": partners,
            }
        )


def _verify_tile(
    shingles: np.ndarray, offsets: np.ndarray, tile: np.ndarray, threshold: float
) -> np.ndarray:
    """Compare a tile's texts exactly, mapping (node, cell, copies) to (node, root, links) for the linked nodes."""
    node, cell, copies = tile
    left_size = np.count_nonzero(cell == cell[0])
    right_start = left_size % len(node)
    is_linked = (
        minhash.exact_jaccard_similarities(
            shingles, offsets, slice(left_size), slice(right_start, None)
        )
        >= threshold
    )
    left, right = np.nonzero(is_linked if right_start else np.triu(is_linked, 1))
    right += right_start
    link_counts = np.bincount(left, copies[right], len(node)) + np.bincount(
        right, copies[left], len(node)
    )
    roots = node[minhash.least_connected(len(node), left, right)]
    return np.stack([node, roots, link_counts.astype(np.int64)])[:, link_counts > 0]


def _verify_tiles(
    batches: Iterable[pa.RecordBatch], settings: JoinSettings
) -> Iterator[pa.RecordBatch]:
    for batch, tile_offsets in rebatch_by_group(batches, ["low", "high"]):
        for start, end in split_by_weight(
            np.add.reduceat(batch["bytes"].to_numpy(), tile_offsets[:-1]),
            settings.tile_bytes,
        ):
            chunk = batch[tile_offsets[start] : tile_offsets[end]]
            shingles, offsets = minhash.shingle_hashes(
                chunk["text"], settings.shingle_words
            )
            metadata = np.stack(
                [chunk[name].to_numpy() for name in ("node", "cell", "copies")]
            )
            results = []
            for low, high in itertools.pairwise(
                tile_offsets[start : end + 1] - tile_offsets[start]
            ):
                shingle_sets = (
                    shingles[offsets[low] : offsets[high]],
                    offsets[low : high + 1],
                )
                results.append(
                    _verify_tile(
                        *shingle_sets, metadata[:, low:high], settings.threshold
                    )
                )
            yield pa.record_batch(list(np.hstack(results)), ["node", "root", "links"])


def _replicate_to_tiles(
    df: DataFrame, part_col: str, group_cols: list[str], order: str
) -> DataFrame:
    """Replicate each row to the tiles pairing its ``part_col`` with its ``partners``, keeping each tile contiguous."""
    exploded_df = df.withColumn("other", explode("partners")).drop("partners")
    tiles_df = exploded_df.withColumns(
        {"low": least(part_col, "other"), "high": greatest(part_col, "other")}
    ).drop("other")
    return repartition_for_fan_out(
        tiles_df, [*group_cols, "low", "high"]
    ).sortWithinPartitions(*group_cols, "low", "high", part_col, order)


def _find_candidates(nodes_df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the nodes that share an LSH bucket, with their shared ``buckets`` and a ``cell`` in the largest one."""
    band_bytes = 2 * settings.band_values
    starts = range(1, 2 * settings.signature_size, band_bytes)
    band_hashes = [
        xxhash64(lit(start), substring("signature", start, band_bytes))
        for start in starts
    ]
    entries_df = nodes_df.select(
        explode(array(*band_hashes)).alias("bucket"), "node", "bytes"
    )
    sizes_df = entries_df.groupBy("bucket").agg(
        count("*").alias("size"), F.sum("bytes").alias("bytes")
    )
    n_parts = ceil(col("size") / settings.tile_rows)
    n_cells = greatest(n_parts, ceil(col("bytes") / settings.tile_bytes))
    shared_df = materialize(
        sizes_df.filter("size > 1").select(
            "size", "bucket", n_parts.alias("parts"), n_cells.alias("cells")
        )
    )

    members_df = entries_df.drop("bytes").join(shared_df.hint("shuffle_hash"), "bucket")
    buckets_df = members_df.groupBy("node").agg(
        collect_list(struct(*shared_df.columns)).alias("buckets")
    )
    largest_bucket = array_max("buckets")
    cell = xxhash64(
        largest_bucket["bucket"], pmod(xxhash64("digest"), largest_bucket["cells"])
    )
    return materialize(nodes_df.join(buckets_df, "node").withColumn("cell", cell))


def _link_nodes(
    docs_df: DataFrame, nodes_df: DataFrame, settings: JoinSettings
) -> DataFrame:
    """For each cell pair, return each linked ``node``, its component ``root`` and its document count in ``links``."""
    candidates_df = _find_candidates(nodes_df, settings)
    members_df = candidates_df.select(
        "node", "cell", "signature", "digest", inline("buckets")
    )
    part_cols = expr("pmod(xxhash64(digest), parts) AS part"), expr(
        "sequence(0, parts - 1) AS partners"
    )
    tiles_df = _replicate_to_tiles(
        members_df.select("bucket", "node", "cell", "signature", *part_cols),
        "part",
        ["bucket"],
        order="cell",
    )
    prune = with_memory_release(functools.partial(_prune_tiles, settings=settings))
    pruned_df = tiles_df.mapInArrow(prune, "node long, partners array<long>")
    partners_df = pruned_df.groupBy("node").agg(
        array_distinct(flatten(collect_list("partners"))).alias("partners")
    )

    join_key = struct("doc_id", "digest").alias("identity")
    to_verify_df = materialize(
        candidates_df.select(join_key, "node", "cell", "copies", "bytes").join(
            partners_df, "node"
        )
    )
    # A sort-merge join leaves the rows in the order that deduplication needs.
    texts_df = _drop_exact_duplicates(
        docs_df.select("identity", "text").join(to_verify_df.hint("merge"), "identity")
    ).drop("identity")
    verify = with_memory_release(functools.partial(_verify_tiles, settings=settings))
    return materialize(
        _replicate_to_tiles(texts_df, "cell", [], order="node").mapInArrow(
            verify, "node long, root long, links long"
        )
    )


def _drop_exact_duplicates(df: DataFrame) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    return df.withColumn("number", row_number).filter("number = 1").drop("number")


def _assign_classes(docs_df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the ``identity``, ``class_id`` and ``n_links`` of each row."""
    text = make_valid_utf8("text").alias("text")
    keyed_df = docs_df.select(
        _row_identity(), octet_length("text").cast("long").alias("bytes"), text
    )
    schema = (
        "identity struct<doc_id: long, digest: binary>, bytes long, signature binary"
    )
    signatures_df = materialize(
        keyed_df.mapInArrow(
            with_memory_release(
                functools.partial(_compute_signature_batches, settings=settings)
            ),
            schema,
        )
    )
    unique_texts = signatures_df.filter(length("signature") > 0).groupBy(
        "identity.digest", "bytes", "signature"
    )
    unique_texts = unique_texts.agg(
        F.min("identity.doc_id").alias("doc_id"), count("*").alias("copies")
    )
    nodes_df = materialize(
        unique_texts.withColumn("node", monotonically_increasing_id())
    )

    edges_df = _link_nodes(keyed_df, nodes_df, settings)
    link_counts_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = connected_components(
        link_counts_df, edges_df.selectExpr("node AS a", "root AS b")
    ).join(link_counts_df, "node")
    duplicates_df = (
        nodes_df.drop("signature")
        .join(components_df, "node", "left")
        .filter("links IS NOT NULL OR copies > 1")
    )
    duplicates_df = materialize(
        duplicates_df.withColumn("least", coalesce("least", "node"))
    )
    class_ids_df = duplicates_df.groupBy("least").agg(F.min("doc_id").alias("class_id"))
    n_links = (zeroifnull("links") + col("copies") - 1).alias("n_links")
    assignments_df = materialize(
        null_safe_join(duplicates_df, class_ids_df, ["least"]).select(
            "digest", "class_id", n_links
        )
    )

    key_counts_df = duplicates_df.select("digest", col("copies").alias("count"))
    result_df = salted_left_join(
        signatures_df.select("identity", "identity.digest"),
        assignments_df,
        key_counts_df,
    ).fillna({"n_links": 0})
    return result_df.select(
        "identity", coalesce("class_id", "identity.doc_id").alias("class_id"), "n_links"
    )


def find_similarity_classes(
    docs_df: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the minimum ``doc_id`` in its connected component) and ``n_links``.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least the threshold. ``n_links`` counts a
    row's links, including exact duplicates. Words are split on ASCII whitespace and lowercased.

    A text shorter than one shingle is treated as a single shingle. Null texts and texts without words have no links.
    Long texts are not truncated. Repeated rows count as duplicates of each other, and ``class_id`` is null only if
    every ``doc_id`` in the class is null. Other columns are ignored, and empty input yields empty output.
    """
    return _assign_classes(docs_df, settings).select(
        "identity.doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    docs_df: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return the rows whose ``doc_id`` equals their ``class_id``, unmodified and deduplicated by id and text."""
    duplicates_df = (
        _assign_classes(docs_df, settings)
        .filter("identity.doc_id IS DISTINCT FROM class_id")
        .select("identity")
    )
    keyed_df = docs_df.select(_row_identity(), struct("*").alias("row"))
    return _drop_exact_duplicates(
        keyed_df.join(materialize(duplicates_df), "identity", "anti")
    ).select("row.*")
