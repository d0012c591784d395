"""Detect and mask PII, using regex patterns for standard formats and a character-level model for the rest.

The model scores every character of every text in overlapping windows. Each character takes its scores from the window
whose central region contains it. The CRF then decodes the whole text, so spans are never split at window boundaries.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    concat,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    substr,
    substring,
    upper,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from panelcast.llm import char_tagger
from panelcast.llm.batches import (
    split_by_weight,
    slice_by_text_bytes,
    unpack_binary_column,
)
from panelcast.llm.char_tagger import Tagger, encode_symbols
from panelcast.llm.pii_patterns import (
    KINDS,
    Span,
    is_card,
    is_phone,
    find_pattern_spans,
)
from panelcast.sources.workspace import working_table

SLICE_BYTES = 1 << 21

_WINDOW_TYPE = pa.struct({"symbols": pa.binary(), "tags": pa.binary()})
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class TrainingSettings:
    """Model and training hyperparameters.

    Training runs on the driver, on a hash sample of at most ``max_windows`` labelled windows of ``window`` characters.
    """

    kinds: tuple[str, ...] = KINDS
    hidden: int = 12
    features: int = 8
    window: int = 80
    max_windows: int = 20_000
    steps: int = 600
    batch: int = 32
    rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class InferenceSettings:
    """Settings for sliding-window inference.

    Attributes:
        stride: Number of characters scored by each window.
        margin: Number of extra context characters on each side.
        min_chars: Minimum length of a predicted span. Shorter spans are dropped as fragments.
    """

    stride: int = 448
    margin: int = 32
    min_chars: int = 7


def _iter_tagged_windows(
    text: str, spans: Sequence[dict | None], training: TrainingSettings
) -> Iterator[tuple[bytes, bytes]]:
    """Yield each window's symbols and tags. A window ends early rather than split a span that fits in the next."""
    symbols = encode_symbols([text])[0]
    tags = np.zeros(len(text), dtype=np.uint8)
    for span in filter(None, spans):
        start, end = span["start"], span["end"]
        if (
            span["kind"] in training.kinds
            and None not in (start, end)
            and 0 <= start < min(end, len(text))
        ):
            if not tags[start:end].any():
                tags[start:end] = 2 * training.kinds.index(span["kind"]) + 2
                tags[start] -= 1
    split_points = np.flatnonzero(np.append((tags == 0) | (tags % 2 == 1), True))
    start = 0
    while start < len(text):
        end = split_points[
            np.searchsorted(split_points, start + training.window, side="right") - 1
        ]
        end = end if end > start else start + training.window
        yield tuple(
            values[start:end].tobytes().ljust(training.window, b"\0")
            for values in (symbols, tags)
        )
        start = end


def _build_training_windows(
    batches: Iterable[pa.RecordBatch], training: TrainingSettings
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        windows_by_row = (
            _iter_tagged_windows(row["text"] or "", row["spans"] or (), training)
            for row in batch.to_pylist()
        )
        yield pa.RecordBatch.from_struct_array(
            pa.array(
                [window for windows in windows_by_row for window in windows],
                _WINDOW_TYPE,
            )
        )


def fit_tagger(
    labelled: DataFrame, training: TrainingSettings = TrainingSettings()
) -> Tagger:
    """Train a tagger on rows with a ``text`` and all its ``spans``, each with a ``kind``, ``start`` and ``end``.

    Null texts and null span lists are treated as empty. A span is ignored if it is incomplete, has a kind outside
    ``training.kinds`` or overlaps an earlier span. Windows are deduplicated. With no windows, the model finds no spans.
    """
    input_df = labelled.select(make_valid_utf8("text").alias("text"), "spans")
    all_windows = input_df.mapInArrow(
        functools.partial(_build_training_windows, training=training),
        from_arrow_type(_WINDOW_TYPE),
    )
    with working_table(all_windows.distinct()) as windows:
        hash_bucket = pmod(xxhash64("symbols", "tags"), lit(max(windows.count(), 1)))
        candidates = windows.filter(hash_bucket < training.max_windows).orderBy(
            hash_bucket, "symbols", "tags"
        )
        sample = candidates.limit(training.max_windows).toArrow()

    rng = np.random.default_rng(training.seed)
    tagger = Tagger.untrained(training.kinds, training.hidden, training.features, rng)
    if len(sample):
        symbols, tags = (
            unpack_binary_column(column, np.uint8)[0].reshape(len(sample), -1).T
            for column in sample.columns
        )
        batches = (
            rng.integers(len(sample), size=training.batch)
            for _ in range(training.steps)
        )
        char_tagger.train(
            tagger,
            [(symbols[:, batch], tags[:, batch]) for batch in batches],
            training.rate,
        )
    return tagger


def predict_spans(
    texts: Sequence[str],
    tagger: Tagger,
    inference: InferenceSettings = InferenceSettings(),
) -> list[list[Span]]:
    """Return the model's predicted spans for each text."""
    symbols, bounds = encode_symbols(texts)
    tags = tagger.best_tags(
        tagger.text_scores(symbols, bounds, inference.stride, inference.margin), bounds
    )
    positions = np.flatnonzero(tags)
    kinds, is_inside_tag = np.divmod(tags[positions].astype(np.int64) - 1, 2)
    can_extend_span = (
        (np.diff(positions, prepend=-2) == 1)
        & (np.diff(kinds, prepend=-1) == 0)
        & ~np.isin(positions, bounds)
    )
    start_indices = np.flatnonzero((is_inside_tag == 0) | ~can_extend_span)

    spans_by_text: list[list[Span]] = [[] for _ in texts]
    for start_index, length in zip(
        start_indices, np.diff(start_indices, append=len(positions))
    ):
        if length >= inference.min_chars:
            text_index = (
                np.searchsorted(bounds, positions[start_index], side="right") - 1
            )
            start = int(positions[start_index] - bounds[text_index])
            spans_by_text[text_index].append(
                Span(tagger.kinds[kinds[start_index]], start, start + int(length))
            )
    return spans_by_text


def _filter_model_spans(
    text: str, model_spans: list[Span], pattern_spans: list[Span]
) -> Iterator[Span]:
    covered = {
        position for span in pattern_spans for position in range(span.start, span.end)
    }
    for span in model_spans:
        adds_coverage = any(
            text[position].isalnum() and position not in covered
            for position in range(span.start, span.end)
        )
        span_text = text[span.start : span.end]
        if adds_coverage and (span.kind != "card" or is_card(span_text)):
            # The model counts digits poorly, and some card numbers differ from phone numbers only in digit count.
            is_misclassified = (
                span.kind == "phone" and is_card(span_text) and not is_phone(span_text)
            )
            yield span._replace(kind="card") if is_misclassified else span


def _detect_spans(
    texts: pa.Array, tagger: Tagger, inference: InferenceSettings
) -> Iterator[list[tuple]]:
    strings = texts.to_pylist()
    kind_order = (*KINDS, *tagger.kinds)
    could_match = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    for text, is_candidate, model_spans in zip(
        strings, could_match, predict_spans(strings, tagger, inference)
    ):
        pattern_spans = find_pattern_spans(text) if is_candidate else []
        spans = [(*span, True) for span in pattern_spans] + [
            (*span, False)
            for span in _filter_model_spans(text, model_spans, pattern_spans)
        ]
        yield sorted(spans, key=lambda span: (span[1], kind_order.index(span[0])))


def find_pii(
    docs: DataFrame, tagger: Tagger, inference: InferenceSettings = InferenceSettings()
) -> DataFrame:
    """Add the PII ``spans`` of each ``text``: ``kind``, code point range [``start``, ``end``) and ``by_pattern``.

    All pattern matches are included. A model span is added if it covers a letter or digit outside those matches and,
    for a card, has a valid check digit. A predicted phone number is relabelled as a card if it is a valid card number
    with too many digits for a phone. Spans are sorted by start, then by kind (email, ip, card, phone), with pattern
    matches first on ties.

    Null or empty texts have no spans, and long texts are not truncated. Rows are processed independently, so duplicates
    get the same spans. Other columns pass through unchanged, an existing ``spans`` column is replaced, and empty input
    gives empty output.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def detect_spans_udf(texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts, "")
        slices = split_by_weight(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
        return pa.array(
            [
                row
                for start, end in slices
                for row in _detect_spans(texts[start:end], tagger, inference)
            ],
            _SPANS_TYPE,
        )

    return docs.withColumn("spans", detect_spans_udf(make_valid_utf8("text")))


def mask_pii(docs: DataFrame) -> DataFrame:
    """Replace the ``spans`` in ``text`` with placeholders such as '<EMAIL>'. Overlapping spans share a placeholder."""

    def mask_span(acc: Column, span: Column) -> Column:
        gap_text = substring(
            "text",
            (acc["end"] + 1).cast("int"),
            (span["start"] - acc["end"]).cast("int"),
        )
        masked = concat(acc["text"], gap_text, lit("<"), upper(span["kind"]), lit(">"))
        text = when(span["start"] >= acc["end"], masked).otherwise(acc["text"])
        return struct(
            text.alias("text"), greatest(acc["end"], span["end"]).alias("end")
        )

    def append_remaining_text(acc: Column) -> Column:
        return concat(acc["text"], substr("text", (acc["end"] + 1).cast("int")))

    initial = struct(lit("").alias("text"), lit(0).cast("long").alias("end"))
    return docs.withColumn(
        "text", aggregate("spans", initial, mask_span, append_remaining_text)
    ).drop("spans")
