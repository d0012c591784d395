"""Harmonic bin packing of tokenised documents into training sequences (based on Lee and Lee, JACM 1985).

A piece longer than 1/(k+1) and at most 1/k of the capacity belongs to size class k, and a sequence of that class holds
exactly k pieces. Pieces are classified independently, so each task packs its own partition without a shuffle.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.llm.batches import (
    pack_binary_column,
    with_memory_release,
    slice_by_text_bytes,
)
from panelcast.llm.tokens import ID_BYTES, Encoder, broadcast_tokenizer

SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, input_ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)
OUTPUT_BATCH_TOKENS = 1 << 20


class Piece(NamedTuple):
    """A contiguous slice of token ids, beginning at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def piece_lengths(length: int, capacity: int, min_fill: float) -> Iterator[int]:
    """Split a document length into pieces that each fill at least ``min_fill`` of a slot, or as much as possible."""
    while length:
        size_class = capacity // length
        fills_slot = size_class and (
            size_class * length >= min_fill * capacity
            or length == capacity // size_class
        )
        piece_length = length if fills_slot else capacity // (size_class + 1)
        yield piece_length
        length -= piece_length


def harmonic_bin_pack(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Pack pieces using one open bin per size class, then pack the leftovers with first-fit decreasing."""
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    for piece in pieces:
        size_class = capacity // piece.length
        open_bins[size_class].append(piece)
        if len(open_bins[size_class]) == size_class:
            yield open_bins.pop(size_class)

    leftovers = sorted(
        itertools.chain(*open_bins.values()), key=lambda piece: -piece.length
    )
    while leftovers:
        free_capacity, packed, deferred = capacity, [], []
        for piece in leftovers:
            if piece.length <= free_capacity:
                packed.append(piece)
                free_capacity -= piece.length
            else:
                deferred.append(piece)
        yield packed
        leftovers = deferred


def _build_sequence(
    sequence_id: int, pieces: list[Piece], capacity: int, padding: bytes
) -> dict:
    *offsets, n_tokens = itertools.accumulate(
        (piece.length for piece in pieces), initial=0
    )
    pad_length = 0 if n_tokens.bit_count() == 1 else capacity - n_tokens
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "input_ids": b"".join(piece.ids for piece in pieces) + padding * pad_length,
        "pieces": [(*piece[:-1], offset) for piece, offset in zip(pieces, offsets)],
    }


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 1024,
    end_id: int = 0,
    min_fill: float = 0.9,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and return one row per sequence of at most ``capacity`` tokens.

    ``input_ids`` holds little-endian 32-bit token ids, padded with ``end_id`` unless ``n_tokens`` is a power of two.
    ``pieces`` records each piece's ``doc_id``, token range and offset in the sequence. A piece that would fill less
    than ``min_fill`` of its slot is split to fit the next size class, so 0 minimises splits and 1 minimises padding.
    ``sequence_id`` is unique but not consecutive, and is deterministic for given partitions regardless of row order.

    A null or empty text is encoded as just ``end_id``, and a long text spans as many sequences as needed. Every row is
    packed, even with a null or duplicate ``doc_id``. Other columns are ignored, and empty input gives empty output.
    """
    if capacity < 1 or not 0 <= min_fill <= 1:
        raise ValueError("capacity must be positive and min_fill between 0 and 1")
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA))
    end_bytes = end_id.to_bytes(ID_BYTES, "little")

    def tokenize_and_split(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = Encoder(tokenizer_broadcast.value)
        for batch in slice_by_text_bytes(batches):
            for doc_id, encoded in zip(
                batch["doc_id"].to_pylist(),
                pack_binary_column(*encoder.encode(batch["text"])),
            ):
                ids = encoded.as_py() + end_bytes
                start, doc_tokens = 0, len(ids) // ID_BYTES
                for length in piece_lengths(doc_tokens, capacity, min_fill):
                    yield Piece(
                        doc_id,
                        start,
                        length,
                        doc_tokens,
                        ids[start * ID_BYTES : (start + length) * ID_BYTES],
                    )
                    start += length

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = enumerate(
            harmonic_bin_pack(tokenize_and_split(batches), capacity),
            start=TaskContext.get().partitionId() << 32,
        )
        for group in itertools.batched(bins, OUTPUT_BATCH_TOKENS // capacity + 1):
            yield pa.RecordBatch.from_pylist(
                [
                    _build_sequence(*indexed_bin, capacity, end_bytes)
                    for indexed_bin in group
                ],
                schema,
            )

    input_df = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return input_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        with_memory_release(pack_partition), SEQUENCE_SCHEMA
    )
