"""Cross-document passage deduplication with a count-min sketch prefilter.

Most windows in a corpus occur only once, so grouping all of them would be wasteful. A count-min sketch (Cormode and
Muthukrishnan, 2005) never underestimates, so windows with an estimate of 1 are unique and only the rest are grouped.

To keep false positives low, the sketch must grow with the corpus, so it cannot be collected or broadcast. It is
partitioned into fixed-width shards instead. Documents are shuffled once into blocks, and each block is read in three
passes:

1. Send the block's sparse sketch to the shards, which merge the sketches and return the repeated keys.
2. Send the fingerprints of the windows with those keys. The shards return those that occur in an earlier document.
3. Remove the duplicate windows from the text.

All messages are packed into batches (parcels), whose number is proportional to the number of blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64, zeroifnull

from panelcast.llm.batches import (
    lengths_to_offsets,
    pack_binary_column,
    find_run_bounds,
    unpack_binary_column,
)
from panelcast.llm.parcels import PARCEL_SCHEMA, ShuffleRoute, unpack_records
from panelcast.llm.words import (
    combine,
    window_coverage_mask,
    split_words,
    window_hashes,
)
from panelcast.operators.joins import repartition_for_fan_out

BLOCK_BYTES = 4 << 20
SHARD_BYTES = 8 << 20
# Per-row overhead in bytes, excluding the text.
ROW_BYTES = 32
SKETCH_DEPTH = 3

RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"


def count_min_estimates(
    keys: np.ndarray, width: int, depth: int = SKETCH_DEPTH
) -> np.ndarray:
    """Estimate each key's count with a count-min sketch. Counters saturate at 2, which is enough to flag duplicates."""
    estimates = np.full(len(keys), 2, dtype=np.uint8)
    for row in range(depth):
        buckets = (
            combine(keys.astype(np.uint64), np.uint64(row)) % np.uint64(width)
        ).astype(np.uint32)
        sorted_buckets = np.sort(buckets)
        counters = np.zeros(width, dtype=np.uint8)
        counters[sorted_buckets] = 1
        counters[sorted_buckets[1:][sorted_buckets[1:] == sorted_buckets[:-1]]] = 2
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def _is_later_duplicate(
    addresses: np.ndarray, checksums: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows whose address and checksum also occur with a smaller ``doc_id``."""
    order = np.lexsort((checksums, addresses))
    group_offsets = find_run_bounds(addresses[order], checksums[order])
    sorted_ids = doc_ids.view(np.int64)[order]
    is_duplicate = np.empty(len(order), dtype=bool)
    is_duplicate[order] = sorted_ids > np.repeat(
        np.minimum.reduceat(sorted_ids, group_offsets[:-1]), np.diff(group_offsets)
    )
    return is_duplicate


def _sort_block(block: pa.Table) -> tuple[int, pa.Table]:
    """Return the block ID and its rows in a deterministic order, with null ``doc_id`` values last."""
    return block["block"][0].as_py(), block.sort_by(
        [("doc_id", "ascending"), ("version", "ascending")]
    )


@dataclass(frozen=True)
class PassageDeduplicator:
    """Deduplication stages for a given number of corpus ``blocks`` and sketch ``shards``."""

    window: int
    blocks: int
    shards: int
    sketch_width: int
    sketches: ShuffleRoute
    repeated_keys: ShuffleRoute
    suspects: ShuffleRoute
    verdicts: ShuffleRoute

    @classmethod
    def sized(
        cls, window: int, blocks: int, shards: int, sketch_width: int
    ) -> PassageDeduplicator:
        """Create a deduplicator with a shuffle route for each of the four message types."""
        routes = [
            (blocks, shards, 2),
            (shards, blocks, 2),
            (blocks, shards, 5),
            (shards, blocks, 1),
        ]
        return cls(
            window,
            blocks,
            shards,
            sketch_width,
            *[ShuffleRoute.between(*route) for route in routes],
        )

    def dealt(self, df: DataFrame) -> DataFrame:
        """Hash-partition the rows into blocks. Spark reuses this shuffle for every read within a query."""
        versioned_df = df.withColumn("version", xxhash64("text"))
        return repartition_for_fan_out(
            versioned_df.withColumn(
                "block", pmod(xxhash64("doc_id", "version"), self.blocks)
            ),
            ["block"],
        )

    def suspect_windows(self, blocks_df: DataFrame) -> DataFrame:
        """Return parcels of candidate duplicates: one record per window that the merged sketch estimates above 1."""
        sketches_df = blocks_df.groupBy("block").applyInArrow(
            lambda block: self._sketch(block), PARCEL_SCHEMA
        )
        by_shard = self.sketches.deliver(sketches_df).groupBy("place")
        repeated_keys_df = self.repeated_keys.deliver(
            by_shard.applyInArrow(lambda sketches: self._merge(sketches), PARCEL_SCHEMA)
        )
        cogrouped = blocks_df.groupBy("block").cogroup(
            repeated_keys_df.groupBy("place")
        )
        return cogrouped.applyInArrow(
            lambda block, keys: self._fingerprint(block, keys), PARCEL_SCHEMA
        )

    def result(self, blocks_df: DataFrame) -> DataFrame:
        """Return the documents with duplicate passages removed."""
        by_shard = self.suspects.deliver(self.suspect_windows(blocks_df)).groupBy(
            "place"
        )
        duplicates_df = self.verdicts.deliver(
            by_shard.applyInArrow(lambda windows: self._compare(windows), PARCEL_SCHEMA)
        )
        cogrouped = blocks_df.groupBy("block").cogroup(duplicates_df.groupBy("place"))
        return cogrouped.applyInArrow(
            lambda block, duplicates: self._cut(block, duplicates), RESULT_SCHEMA
        )

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Pack each window's shard ID into the upper 32 bits and its sketch key into the lower 32 bits."""
        return (hashes >> 32) % np.uint64(self.shards) << 32 | hashes & 0xFFFFFFFF

    def _sketch(self, block: pa.Table) -> pa.Table:
        """Build a block's sparse sketch, emitting each key once per occurrence but at most twice, even for hot keys."""
        block_id = block["block"][0].as_py()
        words = split_words(block["text"].filter(block["doc_id"].is_valid()))
        starts, _ = words.windows(self.window)
        addresses = np.sort(
            self._addresses(window_hashes(words.hashes()[0], self.window)[starts])
        )
        addresses = np.concatenate(
            [addresses[:2], addresses[2:][addresses[2:] != addresses[:-2]]]
        )
        return self.sketches.send(
            np.stack([addresses, np.full_like(addresses, block_id << 32)]), block_id
        )

    def _merge(self, sketches: pa.Table) -> pa.Table:
        """Merge one shard's sketches and send the keys with an estimate above 1 back to their source blocks."""
        records = unpack_records(sketches, self.sketches.fields)
        is_repeated = count_min_estimates(records[0], self.sketch_width) > 1
        return self.repeated_keys.send(
            records[::-1].compress(is_repeated, axis=1), sketches["place"][0].as_py()
        )

    def _fingerprint(self, block: pa.Table, key_parcels: pa.Table) -> pa.Table:
        """Fingerprint a block's candidate windows, flagging those found in an earlier document of the same block."""
        block_id, rows = _sort_block(block)
        rows = rows.filter(rows["doc_id"].is_valid())
        words = split_words(rows["text"])
        starts, doc_indices = words.windows(self.window)
        hashes, checksums = (
            window_hashes(word_hashes, self.window)[starts]
            for word_hashes in words.hashes()
        )
        addresses = self._addresses(hashes)
        repeated_keys = unpack_records(key_parcels, self.repeated_keys.fields)[1]
        candidates = np.flatnonzero(
            pc.is_in(addresses, pa.array(repeated_keys)).to_numpy(zero_copy_only=False)
        )

        windows = np.stack(
            [
                addresses[candidates],
                checksums[candidates],
                rows["doc_id"].to_numpy()[doc_indices[candidates]].view("u8"),
            ]
        )
        is_local_duplicate = _is_later_duplicate(*windows)
        # Local duplicates need no further comparison, so a hot window's shard gets only each block's first document.
        windows[:, is_local_duplicate] = np.array(
            [[block_id % self.shards << 32], [0], [0]], dtype=np.uint64
        )
        metadata = np.stack(
            [starts[candidates] + (block_id << 32), is_local_duplicate]
        ).astype(np.uint64)
        return self.suspects.send(np.vstack([windows, metadata]), block_id)

    def _compare(self, candidates: pa.Table) -> pa.Table:
        """Send each block the positions of its windows that also occur in an earlier document."""
        addresses, checksums, doc_ids, origins, local_duplicate_flags = unpack_records(
            candidates, self.suspects.fields
        )
        is_duplicate = local_duplicate_flags > 0
        is_unresolved = local_duplicate_flags == 0
        is_duplicate[is_unresolved] = _is_later_duplicate(
            addresses[is_unresolved], checksums[is_unresolved], doc_ids[is_unresolved]
        )
        return self.verdicts.send(
            origins[None, is_duplicate], candidates["place"][0].as_py()
        )

    def _cut(self, block: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Remove the words covered by duplicate windows, and their trailing whitespace, from a block's texts."""
        _, rows = _sort_block(block)
        data, offsets = unpack_binary_column(rows["text"], np.uint8)
        in_word = (data != 32) & ((data < 9) | (data > 13))
        follows_boundary = np.concatenate([[True], ~in_word])
        follows_boundary[offsets] = True
        word_starts = np.flatnonzero(in_word & follows_boundary[:-1])
        word_offsets = np.searchsorted(word_starts, offsets)
        starts = (
            unpack_records(duplicates, self.verdicts.fields)[0] & 0xFFFFFFFF
        ).astype(np.int64)
        is_removed = window_coverage_mask(starts, self.window, len(word_starts))
        n_removed = np.diff(lengths_to_offsets(is_removed)[word_offsets])

        keep_mask = np.ones(len(data), dtype=bool)
        byte_lengths = np.diff(offsets)
        spans: list[list[tuple[int, int]]] = [[] for _ in range(len(rows))]
        for row in np.flatnonzero(n_removed):
            word_slice = slice(word_offsets[row], word_offsets[row + 1])
            byte_offsets = np.append(word_starts[word_slice], offsets[row + 1])
            for start, end in np.flatnonzero(
                np.diff(is_removed[word_slice], prepend=False, append=False)
            ).reshape(-1, 2):
                keep_mask[byte_offsets[start] : byte_offsets[end]] = False
                byte_lengths[row] -= byte_offsets[end] - byte_offsets[start]
                spans[row].append((start, end))
        text = pack_binary_column(
            data[keep_mask], lengths_to_offsets(byte_lengths)
        ).view(pa.string())
        columns = {
            "doc_id": rows["doc_id"],
            "text": pc.if_else(rows["text"].is_valid(), text, None),
            "n_words": np.diff(word_offsets),
            "n_removed": n_removed,
            "spans": pa.array(
                spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
            ),
        }
        return pa.table(columns)


def remove_repeated_passages(
    docs_df: DataFrame,
    window: int = 50,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
    sketch_width: int = 1 << 23,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are delimited by ASCII whitespace and compared exactly. Windows are matched against the original input and
    identified within their shard by 96-bit fingerprints. Each output row has the ``doc_id``, the remaining ``text``,
    ``n_words``, ``n_removed`` and the removed ``spans`` as word positions. Each sketch shard covers ``shard_bytes`` of
    text with ``sketch_width`` counters per row. These sizes and ``block_bytes`` affect performance, never the result.

    Null texts stay null and have no words; long texts are not truncated. Repeats within a document are preserved. Rows
    with the same ``doc_id`` are not deduplicated against each other, and rows with a null ``doc_id`` are excluded from
    matching and keep their text. Other columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts_df = docs_df.select(col("doc_id").cast("long"), col("text").cast("string"))
    total_bytes = (
        texts_df.agg(
            F.sum(zeroifnull(octet_length("text")).cast("long") + ROW_BYTES)
        ).first()[0]
        or 0
    )
    deduplicator = PassageDeduplicator.sized(
        window,
        total_bytes // block_bytes + 1,
        total_bytes // shard_bytes + 1,
        sketch_width,
    )
    return deduplicator.result(deduplicator.dealt(texts_df))
