"""Pack conversations into prefix trees for training with tree attention.

Conversations with a common prefix of turns share that prefix's tokens. Sorting by turns puts them in depth-first
order, so a task needs only the current path to build a tree. The sort is range-partitioned to handle skew: a system
prompt shared by a third of all conversations is spread across many tasks and trees. So is a conversation containing
a third of all turns, because it is split into parts before its turns are aggregated. A conversation with a unique
first turn has no prefix to share, so it skips the global sort and its text is shuffled only once.

A turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. Text is escaped by adding one backslash after the ``<``
of every ``<|``, ``<\\|`` and so on, so that it cannot contain a special token. Roles are URL-encoded.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.llm.batches import batch_by_weight, split_by_weight, find_run_bounds
from panelcast.llm.tokens import ENCODER_BYTES, Encoder, broadcast_tokenizer
from panelcast.operators.joins import broadcast_if_compact, null_safe_join
from panelcast.operators.ordered import Scan, with_offsets, with_scans
from panelcast.sources.workspace import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
_RENDERED_TURN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)

TREE_SCHEMA = (
    "tree_id long, input_ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
    "turns array<struct<start: int, end: int, ancestors: array<struct<start: int, end: int>>>>, "
    "conversations array<struct<conv_id: long, part: long, last_turn: int, offset: long, previous_part: long>>"
)
CONVERSATION_SCHEMA = "conv_id long, part long, turns array<struct<role: string, text: string>>, loss_text string, formatted string"

OUTPUT_BATCH_CHARS = 1 << 21
OUTPUT_BATCH_TOKENS = 1 << 19
PART_BYTES = 1 << 20
# Length of the text prefix in a turn's sort key, limited to keep the key small.
KEY_CHARS = 32
TEMPLATE_BYTES = len(f"{TURN_START}\n{TURN_END}\n")


def escape(text: str) -> str:
    """Escape every ``<|`` sequence. Other text, including backslashes, is unchanged."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


class _Turn(NamedTuple):
    """A tokenized turn: its (role, text) key, token IDs and loss mask."""

    key: tuple[str, str]
    ids: np.ndarray
    trained: np.ndarray


class _Part(NamedTuple):
    """A whole conversation, or part ``number`` of a split conversation starting at token ``offset``."""

    conv_id: int | None
    number: int | None
    turns: list[_Turn]
    offset: int = 0
    previous: int | None = None


_TokeniseFn = Callable[[Iterable[pa.RecordBatch]], Iterator[_Part]]


class _Node(NamedTuple):
    """A turn's token range within its tree, and the ancestor token ranges it attends to."""

    start: int
    end: int
    ancestors: list[tuple[int, int]]

    def lineage(self) -> list[tuple[int, int]]:
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        return [*self.ancestors, (self.start, self.end)]


class _Tree:
    """A prefix tree builder that expects conversations in depth-first order."""

    def __init__(self) -> None:
        self.size = 0
        self.conversations: list[
            tuple[int | None, int | None, int, int, int | None]
        ] = []
        self._offset = 0
        self._turns: list[_Turn] = []
        self._nodes: list[_Node] = []
        self._path: list[int] = []

    def shared_turns(self, part: _Part) -> int:
        # A continuation part depends on its own conversation's context, so even identical turns cannot be shared.
        if self._offset or part.offset:
            return 0
        matches = (
            self._turns[index].key == turn.key
            for index, turn in zip(self._path, part.turns)
        )
        return sum(itertools.takewhile(bool, matches))

    def add(self, part: _Part) -> None:
        del self._path[self.shared_turns(part) :]
        self._offset = part.offset
        for turn in part.turns[len(self._path) :]:
            ancestors = self._nodes[self._path[-1]].lineage() if self._path else []
            self._path.append(len(self._nodes))
            self._nodes.append(_Node(self.size, self.size + len(turn.ids), ancestors))
            self._turns.append(turn)
            self.size += len(turn.ids)
        self.conversations.append(
            (part.conv_id, part.number, self._path[-1], part.offset, part.previous)
        )

    def row(self, tree_id: int) -> dict:
        depths = (
            self._offset + sum(end - start for start, end in node.ancestors)
            for node in self._nodes
        )
        return {
            "tree_id": tree_id,
            "input_ids": np.concatenate([turn.ids for turn in self._turns]),
            "position_ids": np.concatenate(
                [
                    np.arange(depth, depth + len(turn.ids), dtype=np.int32)
                    for depth, turn in zip(depths, self._turns)
                ]
            ),
            "loss_mask": np.concatenate([turn.trained for turn in self._turns]),
            "turns": [tuple(node) for node in self._nodes],
            "conversations": self.conversations,
        }


@functools.lru_cache(maxsize=1)
def _get_chat_encoder(definition: str) -> Encoder:
    """Return an encoder cached per worker across tasks. Missing turn markers are appended to its vocabulary."""
    encoder = Encoder(definition)
    encoder.tokenizer.add_special_tokens([TURN_START, TURN_END])
    return encoder


def _tokenise_batch(
    batch: pa.RecordBatch,
    encoder: Encoder,
    trained_roles: Sequence[str],
    train_on_end: bool,
) -> Iterator[_Part]:
    start_id, end_id = map(encoder.tokenizer.token_to_id, (TURN_START, TURN_END))
    keys = [
        (turn["role"], turn["text"]) for turn in batch["turns"].flatten().to_pylist()
    ]
    segments = [
        segment for role, text in keys for segment in (f"{quote(role)}\n", escape(text))
    ]
    token_ids, offsets = encoder.encode(pa.array([*segments, "\n"]))
    *encoded, newline_ids = np.split(token_ids.astype(np.int32), offsets[1:-1])

    def build_turn(
        key: tuple[str, str], header_ids: np.ndarray, text_ids: np.ndarray
    ) -> _Turn:
        tokens = np.concatenate(
            [[start_id], header_ids, text_ids, [end_id], newline_ids], dtype=np.int32
        )
        loss_mask = np.zeros(len(tokens), dtype=bool)
        loss_mask[1 + len(header_ids) :][: len(text_ids) + train_on_end] = (
            key[0] in trained_roles
        )
        return _Turn(key, tokens, loss_mask)

    turns = map(build_turn, keys, encoded[::2], encoded[1::2])
    turn_counts = batch["turns"].value_lengths().to_pylist()
    part_metadata = zip(
        *(
            batch[name].to_pylist()
            for name in ("conv_id", "part", "offset", "previous_part")
        )
    )
    for (conv_id, part_number, offset, previous_part), num_turns in zip(
        part_metadata, turn_counts
    ):
        yield _Part(
            conv_id,
            part_number,
            list(itertools.islice(turns, num_turns)),
            offset or 0,
            previous_part,
        )


def _pack_into_trees(parts: Iterable[_Part], max_tokens: int) -> Iterator[_Tree]:
    tree = _Tree()
    for part in parts:
        prefix_length = tree.shared_turns(part)
        new_tokens = sum(len(turn.ids) for turn in part.turns[prefix_length:])
        is_full = (new_tokens and tree.size + new_tokens > max_tokens) or len(
            tree.conversations
        ) >= max_tokens
        if tree.size and (is_full or not prefix_length):
            yield tree
            tree = _Tree()
        tree.add(part)
    if tree.size:
        yield tree


def _with_exact_order(turns: DataFrame) -> DataFrame:
    """Add an ``exact_order`` sort key that includes the full text only where it is needed to break ties."""
    rows = turns.withColumn("alike", col("order").dropFields("hash"))
    ties = rows.groupBy("conv_id", "alike").agg(
        (F.min("order.hash") != F.max("order.hash")).alias("tied")
    )
    rows = null_safe_join(
        rows,
        broadcast_if_compact(materialize(ties.filter("tied"))),
        ["conv_id", "alike"],
        "left",
    )
    sort_key = col("alike").withField("text", when(col("tied"), col("said.text")))
    return rows.withColumn("exact_order", sort_key).drop("alike", "tied")


def _with_part_numbers(
    turns: DataFrame, conv_stats: DataFrame, part_bytes: int
) -> DataFrame:
    """Add the ``part`` number in which each turn starts, or null if its conversation does not need splitting."""
    oversized_ids = conv_stats.filter(col("bytes") > part_bytes).select("conv_id")
    unsplit_turns = turns.withColumn("part", lit(None).cast("long"))
    if oversized_ids.isEmpty():
        return unsplit_turns
    oversized_ids = broadcast_if_compact(oversized_ids)
    keyed_turns = _with_exact_order(
        null_safe_join(turns, oversized_ids, ["conv_id"], "semi")
    )
    turn_offsets = with_offsets(keyed_turns, ["conv_id"], ["exact_order"], "bytes")
    split_turns = turn_offsets.withColumn(
        "part", floor(col("offset") / part_bytes)
    ).drop("offset", "exact_order")
    return null_safe_join(
        unsplit_turns, oversized_ids, ["conv_id"], "anti"
    ).unionByName(split_turns)


def _find_unique_opening_keys(conv_stats: DataFrame) -> DataFrame:
    """Return the join ``key``, with a null ``part``, of each conversation whose first turn is unique."""
    turn_counts = conv_stats.groupBy("opening").agg(
        count("*").alias("count"), F.min("conv_id").alias("conv_id")
    )
    join_key = struct("conv_id", lit(None).cast("long").alias("part")).alias("key")
    return materialize(turn_counts.filter("count = 1").select(join_key))


def _with_part_offsets(parts: DataFrame, tokenise: _TokeniseFn) -> DataFrame:
    """Populate the token ``offset`` and ``previous_part`` for each part of a split conversation."""
    schema = pa.schema(
        {"conv_id": pa.int64(), "part": pa.int64(), "tokens": pa.int64()}
    )

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tokenise(batches):
            num_tokens = sum(len(turn.ids) for turn in part.turns)
            yield pa.record_batch(
                [[part.conv_id], [part.number], [num_tokens]], schema=schema
            )

    token_counts = materialize(
        parts.select("key.*", "*").mapInArrow(count_tokens, from_arrow_schema(schema))
    )
    linked_parts = with_scans(
        token_counts,
        ["conv_id"],
        ["part"],
        {"previous_part": Scan("part", F.max, greatest)},
    )
    offsets = with_offsets(linked_parts, ["conv_id"], ["part"], "tokens")
    offsets = materialize(
        offsets.select(
            struct("conv_id", "part").alias("key"), "offset", "previous_part"
        )
    )
    return parts.drop("offset", "previous_part").join(
        broadcast_if_compact(offsets), "key"
    )


def _build_depth_first_parts(
    turns: DataFrame, part_bytes: int, tokenise: _TokeniseFn
) -> DataFrame:
    """Aggregate ``turns`` and ``bytes`` per ``conv_id`` and ``part``, sorted so that common prefixes are adjacent."""
    role, text = (
        coalesce(make_valid_utf8(name), lit("")).alias(name)
        for name in ("role", "text")
    )
    text_key = substring("text", 1, KEY_CHARS).alias("beginning"), xxhash64(
        "text"
    ).alias("hash")
    rows = turns.select(col("conv_id").cast("long"), "turn", role, text).select(
        "conv_id",
        struct(isnull("turn").alias("last"), "turn", "role", *text_key).alias("order"),
        struct("role", "text").alias("said"),
        (
            octet_length("text").cast("long") + octet_length("role") + TEMPLATE_BYTES
        ).alias("bytes"),
    )
    size = F.sum("bytes").alias("bytes")
    first_turn_hash = xxhash64(F.min("order")["role"], F.min("order")["hash"])
    conv_stats = materialize(
        rows.groupBy("conv_id").agg(size, first_turn_hash.alias("opening"))
    )
    keyed_turns = _with_part_numbers(rows, conv_stats, part_bytes).withColumn(
        "key", struct("conv_id", "part")
    )
    sorted_turns = sort_array(collect_list(struct("order.last", "order.turn", "said")))[
        "said"
    ]
    offset_cols = dict.fromkeys(("offset", "previous_part"), lit(None).cast("long"))

    def aggregate_turns(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("key")
            .agg(sorted_turns.alias("turns"), size)
            .withColumns(offset_cols)
        )

    parts = aggregate_turns(keyed_turns.filter("part IS NULL"))
    unshared_keys = _find_unique_opening_keys(conv_stats)
    if not conv_stats.filter(col("bytes") > part_bytes).isEmpty():
        parts = parts.unionByName(
            _with_part_offsets(
                aggregate_turns(keyed_turns.filter("part IS NOT NULL")), tokenise
            )
        )

    paths = parts.join(unshared_keys, "key", "anti").withColumn(
        "path", transform("turns", lambda t: xxhash64(t))
    )
    unshared = parts.join(unshared_keys, "key", "semi").sortWithinPartitions("key")
    return unshared.union(paths.orderBy("path", "key").drop("path")).select(
        "key.*", "turns", "bytes", *offset_cols
    )


def build_trees(
    turns: DataFrame,
    tokenizer_path: str | None = None,
    max_tokens: int = 16_384,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_end: bool = False,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Build prefix trees from rows of ``conv_id``, ``turn``, ``role`` and ``text``, returning one row per tree.

    ``position_ids`` holds each token's position within its conversations. A token attends causally within its entry in
    ``turns`` and to that entry's ``ancestors``. ``loss_mask`` selects the text of ``trained_roles``, plus the
    end-of-turn marker if ``train_on_end`` is set. ``conversations`` records each conversation's last turn. A new tree
    is started before the current one would exceed ``max_tokens`` tokens or conversations, and a conversation longer
    than that gets its own tree.

    Only conversations larger than ``part_bytes`` (a few hundred thousand tokens by default) are split. Each zero-based
    ``part`` contains the turns that start within its byte range, so turns are never split or dropped. Every part after
    the first gets its own tree. Its positions continue from ``offset``, the number of preceding tokens, and its tokens
    also attend to the last turn of ``previous_part`` and everything that turn attends to. For unsplit conversations,
    ``part`` and ``previous_part`` are null and ``offset`` is 0.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by role and text,
    regardless of part boundaries. Duplicate rows are kept as repeated turns, and rows with a null ``conv_id`` form one
    conversation. Extra columns are ignored, and empty input returns an empty DataFrame.
    """
    if part_bytes < 1:
        raise ValueError("part_bytes must be positive")
    definition = broadcast_tokenizer(turns.sparkSession, tokenizer_path)
    schema = to_arrow_schema(StructType.fromDDL(TREE_SCHEMA))

    def tokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[_Part]:
        return (
            part
            for batch in batches
            for start, end in split_by_weight(batch["bytes"].to_numpy(), ENCODER_BYTES)
            for part in _tokenise_batch(
                batch[start:end],
                _get_chat_encoder(definition.value),
                trained_roles,
                train_on_end,
            )
        )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = enumerate(
            _pack_into_trees(tokenise(batches), max_tokens),
            start=TaskContext.get().partitionId() << 32,
        )
        rows = (tree.row(tree_id) for tree_id, tree in trees)
        for batch_rows in batch_by_weight(
            rows, lambda row: len(row["input_ids"]), OUTPUT_BATCH_TOKENS
        ):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    return _build_depth_first_parts(turns, part_bytes, tokenise).mapInArrow(
        pack_partition, TREE_SCHEMA
    )


def read_conversations(
    trees: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode each conversation as the model would see it, to validate the output of ``build_trees``.

    Returns one row per ``conv_id`` and ``part``, with the ``formatted`` text of the tokens its last turn attends to,
    the ``turns`` parsed from that text, and the unescaped ``loss_text`` selected by the loss mask.
    """
    definition = broadcast_tokenizer(trees.sparkSession, tokenizer_path)
    schema = to_arrow_schema(StructType.fromDDL(CONVERSATION_SCHEMA))

    def decode_tree(tree: pa.StructScalar, encoder: Encoder) -> Iterator[dict]:
        token_ids, loss_mask = (
            tree[name].values.to_numpy(zero_copy_only=False)
            for name in ("input_ids", "loss_mask")
        )
        for conversation in tree["conversations"].as_py():
            node = tree["turns"][conversation["last_turn"]].as_py()
            path_idx = np.concatenate(
                [
                    np.arange(span["start"], span["end"])
                    for span in [*node["ancestors"], node]
                ]
            )
            texts = encoder.decode(
                token_ids[path_idx], find_run_bounds(loss_mask[path_idx])
            )
            formatted = "".join(texts)
            yield {
                "conv_id": conversation["conv_id"],
                "part": conversation["part"],
                "turns": [
                    (unquote(role), unescape(text))
                    for role, text in _RENDERED_TURN.findall(formatted)
                ],
                "loss_text": "".join(map(unescape, texts[1::2])),
                "formatted": formatted,
            }

    def decode_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoder = _get_chat_encoder(definition.value)
            rows = (
                row
                for tree in batch.to_struct_array()
                for row in decode_tree(tree, encoder)
            )
            for batch_rows in batch_by_weight(
                rows, lambda row: len(row["formatted"]), OUTPUT_BATCH_CHARS
            ):
                yield pa.RecordBatch.from_pylist(batch_rows, schema)

    return trees.select("input_ids", "loss_mask", "turns", "conversations").mapInArrow(
        decode_trees, CONVERSATION_SCHEMA
    )
