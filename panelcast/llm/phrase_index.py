"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned into segments of consecutive documents rather than by term. This bounds the size of each
posting list, even for the most frequent term, and lets the index be built without a shuffle.

Phrases are never cross-joined with segments. They are deduplicated, dictionary-encoded and broadcast in batches of
bounded size. Each segment prunes phrases with a term it does not contain. For the rest, the positions of the rarest
term, minus its offset in the phrase, are intersected with those of the next rarest. Only matches are materialised.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_remove,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.llm.batches import (
    split_by_weight,
    lengths_to_offsets,
    pack_binary_column,
    concat_ranges,
    with_memory_release,
    slice_by_text_bytes,
    unpack_binary_column,
)
from panelcast.llm.words import split_terms
from panelcast.operators.joins import broadcast_if_compact, union_by_name
from panelcast.sources.workspace import materialize, tidy

SEGMENT_BYTES = 16 << 20
PHRASES_PER_TASK = 500_000
PHRASE_BYTES_PER_TASK = 64 << 20

# Sentinel term indexed at the first position of every document.
DOCUMENT_START = ""
DOCUMENT_KEY = ["segment", "row"]

_INDEX_ENTRY_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "count": pa.int64(),
        "gaps": pa.binary(),
    }
    | {"row": pa.int64(), "doc_id": pa.int64()}
)


@dataclass(frozen=True)
class PhraseIndex:
    """A persisted index with one entry per segment and term, plus one entry with a null term per document."""

    entries: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PhraseIndex:
        """Load the index that ``build_index`` wrote to ``path``."""
        return cls(
            spark.read.schema(from_arrow_schema(_INDEX_ENTRY_SCHEMA)).parquet(path)
        )

    @property
    def postings(self) -> DataFrame:
        """The occurrence ``count`` and delta-encoded positions (``gaps``) for each ``segment`` and ``term``."""
        return self.entries.filter("term IS NOT NULL").select(
            "segment", "term", "count", "gaps"
        )

    @property
    def documents(self) -> DataFrame:
        """The ``doc_id`` and ``n_words`` of each document, keyed by ``segment`` and ``row``."""
        return self.entries.filter("row IS NOT NULL").select(
            *DOCUMENT_KEY, "doc_id", col("count").alias("n_words")
        )


def _entries(segment: int, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    n_rows = len(columns["count"])
    columns["segment"] = np.full(n_rows, segment)
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in _INDEX_ENTRY_SCHEMA
        ],
        schema=_INDEX_ENTRY_SCHEMA,
    )


def _index_segments(
    batches: Iterable[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    for segment, batch in enumerate(
        slice_by_text_bytes(batches, segment_bytes),
        TaskContext.get().partitionId() << 32,
    ):
        terms = split_terms(batch["text"])
        sort_keys = terms.codes.astype(np.int64) << 32
        sort_keys |= np.arange(len(sort_keys))
        sort_keys.sort()
        positions = np.concatenate(
            [sort_keys, terms.bounds[:-1]], dtype="<u4", casting="unsafe"
        )
        counts = np.append(np.bincount(terms.codes), len(batch))
        bounds = lengths_to_offsets(counts)
        gaps = np.diff(positions, prepend=np.uint32(0))
        gaps[bounds[:-1]] = positions[bounds[:-1]]
        vocabulary = pa.concat_arrays([terms.vocabulary, pa.array([DOCUMENT_START])])
        yield _entries(
            segment,
            term=vocabulary,
            count=counts,
            gaps=pack_binary_column(gaps, bounds),
        )
        yield _entries(
            segment,
            row=np.arange(len(batch)),
            doc_id=batch["doc_id"],
            count=terms.counts,
        )


def build_index(
    docs: DataFrame, path: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> PhraseIndex:
    """Index the ``text`` column into a new table at ``path``, or into a working table if no path is given.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A null text has no terms.
    Each row is a separate document, even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    input_df = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    index_segments = functools.partial(_index_segments, segment_bytes=segment_bytes)
    entries = input_df.mapInArrow(
        with_memory_release(index_segments), from_arrow_schema(_INDEX_ENTRY_SCHEMA)
    )
    if path is None:
        return PhraseIndex(materialize(entries))
    entries.write.parquet(path)
    return PhraseIndex.open(docs.sparkSession, path)


class _PostingLists:
    """A segment's posting lists as one sorted array of (list id, position) keys. The last list is an empty sentinel."""

    def __init__(self, postings: pa.Table) -> None:
        gaps, bounds = unpack_binary_column(postings["gaps"], "<u4")
        self._terms = postings["term"].combine_chunks()
        self._bounds = bounds
        self.sizes = np.append(np.diff(bounds), 0)
        prefix_sums = lengths_to_offsets(gaps)
        bases = (np.arange(len(postings)) << 32) - prefix_sums[bounds[:-1]]
        self._keys = np.append(
            prefix_sums[1:] + np.repeat(bases, self.sizes[:-1]), np.iinfo(np.int64).max
        )

    def numbers(self, terms: pa.Array) -> np.ndarray:
        """Return the posting list id of each term. Unknown terms map to the empty list."""
        indices = pc.index_in(terms, self._terms.cast(terms.type))
        return pc.fill_null(indices, len(self._terms)).to_numpy().astype(np.int64)

    def positions(self, numbers: np.ndarray) -> np.ndarray:
        """Return the concatenated positions of the given posting lists."""
        return (
            self._keys[concat_ranges(self._bounds[numbers], self.sizes[numbers])]
            & 0xFFFFFFFF
        )

    def next_from(self, numbers: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each list's first position at or after the given one, or 2**31 if there is none."""
        bases = numbers << 32
        return np.minimum(
            self._keys[np.searchsorted(self._keys, bases + positions)] - bases, 1 << 31
        )


class _EncodedPhrases(NamedTuple):
    """Dictionary-encoded phrases: their ``ids``, ``lengths`` and flattened terms as ``codes`` into ``vocabulary``."""

    ids: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, table: pa.Table) -> _EncodedPhrases:
        term_lists = table["terms"].combine_chunks()
        terms = term_lists.flatten().dictionary_encode()
        ids = table["phrase"].to_numpy()
        lengths = term_lists.value_lengths().to_numpy()
        return cls(ids, lengths, terms.indices.to_numpy(), terms.dictionary)

    def having_only(self, is_present: np.ndarray) -> _EncodedPhrases:
        """Return the phrases whose terms are all set in the vocabulary mask ``is_present``."""
        mask = np.logical_and.reduceat(
            is_present[self.codes], lengths_to_offsets(self.lengths)[:-1]
        )
        return _EncodedPhrases(
            self.ids[mask],
            self.lengths[mask],
            self.codes[np.repeat(mask, self.lengths)],
            self.vocabulary,
        )


def _search_segment(
    postings: pa.Table, phrases: _EncodedPhrases, slop: int
) -> pa.Table:
    posting_lists = _PostingLists(postings)
    code_to_list_id = posting_lists.numbers(phrases.vocabulary)
    ids, lengths, codes, _ = phrases.having_only(
        posting_lists.sizes[code_to_list_id] > 0
    )
    list_ids = code_to_list_id[codes]
    phrase_offsets = lengths_to_offsets(lengths)[:-1]
    term_to_phrase = np.repeat(np.arange(len(ids)), lengths)
    # Term offsets within each phrase, ordered from the rarest term to the most frequent.
    by_rarity = (
        np.lexsort((posting_lists.sizes[list_ids], term_to_phrase))
        - phrase_offsets[term_to_phrase]
    )
    rarest = list_ids[phrase_offsets + by_rarity[phrase_offsets]]

    matches = [np.empty((3, 0), dtype=np.int64)]
    for low, high in split_by_weight(posting_lists.sizes[rarest] * (slop + 1), 1 << 20):
        phrase = np.repeat(np.arange(low, high), posting_lists.sizes[rarest[low:high]])
        starts = (
            posting_lists.positions(rarest[low:high])
            - by_rarity[phrase_offsets[phrase]]
        )[:, None] - np.arange(slop + 1)
        phrase, start = np.divmod(
            np.unique(((phrase[:, None] << 32) + starts)[starts >= 0]), 1 << 32
        )
        for rank in range(1, lengths[low:high].max()):
            offset = by_rarity[
                phrase_offsets[phrase] + np.minimum(rank, lengths[phrase] - 1)
            ]
            within_slop = (
                posting_lists.next_from(
                    list_ids[phrase_offsets[phrase] + offset], start + offset
                )
                <= start + offset + slop
            )
            phrase, start = phrase[within_slop], start[within_slop]
        end = start + lengths[phrase]
        if slop:
            # Every term is within slop of its expected position. Greedily take the earliest occurrences to check order.
            end = np.where(
                posting_lists.next_from(list_ids[phrase_offsets[phrase]], start)
                == start,
                start + 1,
                1 << 31,
            )
            for offset in range(1, lengths[low:high].max()):
                active = lengths[phrase] > offset
                end[active] = (
                    posting_lists.next_from(
                        list_ids[phrase_offsets[phrase[active]] + offset], end[active]
                    )
                    + 1
                )
        matches.append(
            np.stack([phrase, start, end])[:, end - start <= lengths[phrase] + slop]
        )

    phrase, start, end = np.hstack(matches)
    doc_starts = posting_lists.positions(
        posting_lists.numbers(pa.array([DOCUMENT_START]))
    )
    row, last_row = (
        np.searchsorted(doc_starts, position, side="right") - 1
        for position in (start, end - 1)
    )
    key_columns = {
        "phrase": ids[phrase],
        "segment": np.full(len(row), postings["segment"][0].as_py()),
        "row": row,
    }
    return pa.table(
        key_columns | {"start": start - doc_starts[row], "end": end - doc_starts[row]}
    ).filter(row == last_row)


@tidy
def _match_phrase_batch(index: PhraseIndex, phrases: DataFrame, slop: int) -> DataFrame:
    """Find and materialise the matches for a batch of phrases small enough to broadcast."""
    query_terms = materialize(
        phrases.select(
            explode(array_append("terms", DOCUMENT_START)).alias("term")
        ).distinct()
    )
    query_postings = index.postings.select("segment", "term", "gaps").join(
        broadcast_if_compact(query_terms), "term", "semi"
    )
    phrases_broadcast = phrases.sparkSession.sparkContext.broadcast(
        tuple(_EncodedPhrases.of(phrases.toArrow()))
    )
    matches = query_postings.groupBy("segment").applyInArrow(
        lambda postings: _search_segment(
            postings, _EncodedPhrases(*phrases_broadcast.value), slop
        ),
        "phrase long, segment long, row long, start long, end long",
    )
    try:
        return materialize(matches)
    finally:
        phrases_broadcast.destroy()


@tidy
def locate_phrases(
    index: PhraseIndex,
    phrases: DataFrame,
    slop: int = 0,
    per_task: int = PHRASES_PER_TASK,
) -> DataFrame:
    """Like ``find_phrases``, but identify each document by ``segment`` and ``row`` instead of ``doc_id``."""
    if slop < 0:
        raise ValueError("slop must not be negative")
    terms = array_remove(array_compact("terms"), DOCUMENT_START).alias("terms")
    items = materialize(
        phrases.select(col("item_id").cast("string"), terms)
        .filter(size("terms") > 0)
        .distinct()
    )
    distinct_phrases = materialize(
        items.select("terms")
        .distinct()
        .withColumn("phrase", monotonically_increasing_id())
    )
    n_phrases, total_bytes = distinct_phrases.agg(
        count("*"), F.sum(octet_length(to_json("terms")))
    ).first()
    n_batches = (
        max(n_phrases // per_task, (total_bytes or 0) // PHRASE_BYTES_PER_TASK) + 1
    )
    batch_id = pmod(xxhash64("terms"), lit(n_batches))
    matches = union_by_name(
        _match_phrase_batch(index, distinct_phrases.filter(batch_id == i), slop)
        for i in range(n_batches)
    )
    phrase_items = materialize(
        items.join(distinct_phrases, "terms").select("phrase", "item_id")
    )
    return matches.join(broadcast_if_compact(phrase_items), "phrase").select(
        "segment", "item_id", "row", "start", "end"
    )


def find_phrases(
    index: PhraseIndex,
    phrases: DataFrame,
    slop: int = 0,
    per_task: int = PHRASES_PER_TASK,
) -> DataFrame:
    """Return every match of each ``item_id``'s ``terms`` as a ``doc_id`` and a word range [``start``, ``end``).

    The terms must occur in order within one document, with at most ``slop`` intervening words in total. The shortest
    match is reported for each start position. Phrases are deduplicated, and empty phrases match nothing. Each task
    searches one segment for about ``per_task`` phrases, so the total number of phrases is not limited.
    """
    matches = locate_phrases(index, phrases, slop, per_task)
    return matches.join(index.documents, DOCUMENT_KEY).select(
        "doc_id", "item_id", "start", "end"
    )
