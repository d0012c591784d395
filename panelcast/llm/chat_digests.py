"""Digests of formatted conversations, used to verify that all turns and all training text are preserved.

Partial SHA-256 hashes cannot be merged, so the parts of a split conversation are streamed in order through one task.
Unsplit conversations are hashed map-side, so their text is not shuffled.
"""

from __future__ import annotations

import hashlib
import itertools
from collections import Counter
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    isnotnull,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

ROWS_PER_BATCH = 10_000

_DIGEST_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string()}
    | {
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def _merge_conversation_parts(parts: Iterable[dict]) -> dict:
    """Merge the ordered parts of a conversation into a single digest row."""
    counts: Counter[str] = Counter()
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for part in parts:
        if part["part"] is None:
            return part
        counts.update(
            {name: part[name] for name in ("n_turns", "loss_chars", "formatted_chars")}
        )
        turns_hash.update(part["transcript"].encode())
        loss_hash.update(part["loss_text"].encode())
    return {
        **part,
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    conversations = (
        _merge_conversation_parts(parts)
        for _, parts in itertools.groupby(rows, itemgetter("conv_id"))
    )
    for batch_rows in itertools.batched(
        map(itemgetter(*_DIGEST_SCHEMA.names), conversations), ROWS_PER_BATCH
    ):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=_DIGEST_SCHEMA)


def digest_conversations(parts: DataFrame) -> DataFrame:
    """Compute one digest row per conversation from ``chat_trees.read_conversations``, regardless of how it was split.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` hashes the text
    selected by the loss mask. ``n_turns``, ``loss_chars`` and ``formatted_chars`` are summed across parts. Empty input
    returns an empty DataFrame.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    digests = parts.withColumn("transcript", array_join(lines, "")).select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        sha2("transcript", 256).alias("turns_sha256"),
        length("loss_text").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").alias("formatted_chars"),
        *[
            when(isnotnull("part"), col(name)).alias(name)
            for name in ("transcript", "loss_text")
        ],
    )
    sorted_digests = digests.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_digests.mapInArrow(_digest_batches, from_arrow_schema(_DIGEST_SCHEMA))
