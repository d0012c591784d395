"""Quality filtering that compares a document's character and common-word distributions with those of its language.

Reference profiles are fitted on the corpus itself in one pass. A second, shuffle-free pass computes each document's
Jensen-Shannon distances from them, along with the repetition metrics used by the base rules.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    lit,
    make_valid_utf8,
    row_number,
    sort_array,
    sqrt,
    struct,
    when,
)

from panelcast.llm.batches import (
    lengths_to_offsets,
    find_run_bounds,
    slice_by_text_bytes,
    unpack_binary_column,
)
from panelcast.llm.words import (
    TokenizedTexts,
    combine,
    window_coverage_mask,
    split_terms,
    split_words,
    window_hashes,
)
from panelcast.sources.workspace import materialize

# Character classes, defined by Unicode category prefix. The last one is a catch-all.
CHAR_CLASSES = (
    ("Ll",),
    ("Lu", "Lt"),
    ("L", "M"),
    ("N",),
    ("Z",),
    ("P",),
    ("S",),
    ("",),
)
# Characters that Unicode classifies as punctuation or controls, but that are used as symbols or whitespace.
CHAR_CLASS_OVERRIDES = dict.fromkeys("#%&*/@\\_[]{}", "S") | dict.fromkeys(
    "\t\n\v\f\r", "Z"
)
COUNTED_SYMBOLS = b"#*$%&|<>"

REPEAT_WINDOW = 8
MAX_LANGUAGES = 10_000
POOLED_LANGUAGE = "all"

MEASURES_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "reference_lang string, char_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Histograms of small samples deviate from their source distribution through sampling noise alone. A distance is
    therefore checked only for documents with at least ``min_chars`` characters or ``min_common_words`` words, and its
    squared threshold is increased by ``noise`` times the expected sampling divergence at that length.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.3
    max_word_distance: float = 0.2
    min_chars: int = 50
    min_common_words: int = 40
    noise: float = 1.25


class ReferenceProfile(NamedTuple):
    """A language's character class and common-word distributions. The last word bin covers all other words."""

    char_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the distance (0 to 1) of each row of counts from the reference distribution, or NaN for all-zero rows."""
    with np.errstate(divide="ignore", invalid="ignore"):
        observed = counts / counts.sum(axis=1, keepdims=True)
        mixture = (observed + reference) / 2
        divergence = sum(
            np.where(p == 0, 0, p * np.log2(p / mixture)).sum(axis=1)
            for p in (observed, reference)
        )
    return np.sqrt(np.maximum(divergence / 2, 0))


def _histograms(bins: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    num_rows = len(offsets) - 1
    flat_indices = np.repeat(np.arange(num_rows) * size, np.diff(offsets)) + bins
    return np.bincount(flat_indices, minlength=num_rows * size).reshape(num_rows, size)


def _char_histograms(texts: pa.Array) -> np.ndarray:
    data, _ = unpack_binary_column(texts, np.uint8)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    counts = np.bincount(code_points)
    classes = np.zeros(len(counts), dtype=np.uint8)
    for code_point in np.flatnonzero(counts).tolist():
        category = CHAR_CLASS_OVERRIDES.get(chr(code_point)) or unicodedata.category(
            chr(code_point)
        )
        classes[code_point] = next(
            i
            for i, prefixes in enumerate(CHAR_CLASSES)
            if category.startswith(prefixes)
        )
    return _histograms(
        classes[code_points],
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
        len(CHAR_CLASSES),
    )


def _group_by_language(
    batch: pa.RecordBatch,
) -> Iterator[tuple[str, np.ndarray, pa.Array]]:
    """Yield each language in the batch with its row indices and texts."""
    languages = batch["lang"].dictionary_encode()
    codes = languages.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    for language, indices in zip(
        languages.dictionary.to_pylist(),
        np.split(order, find_run_bounds(codes[order])[1:-1]),
    ):
        yield language, indices, batch["text"].take(indices)


def _build_usage_batch(
    language: str,
    is_word: bool,
    items: pa.Array,
    doc_counts: np.ndarray,
    amounts: np.ndarray,
) -> pa.RecordBatch:
    labels = {
        "lang": pa.repeat(language, len(items)),
        "is_word": pa.repeat(is_word, len(items)),
    }
    return pa.record_batch(
        labels
        | {"item": items, "documents": doc_counts, "amount": amounts.astype(np.int64)}
    )


def _count_usage(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts and character class statistics per language.

    The item '' holds the total word count. Each character class gets the sum of the square roots of its per-document
    proportions, scaled by 1e6.
    """
    for batch in slice_by_text_bytes(batches, 4 << 20):
        for language, _, texts in _group_by_language(batch):
            terms = split_terms(texts)
            doc_terms = np.sort(terms.owners << 32 | terms.codes)
            doc_counts = np.append(
                np.bincount(doc_terms[find_run_bounds(doc_terms)[:-1]] & 0xFFFFFFFF),
                len(texts),
            )
            words = pa.concat_arrays([terms.vocabulary, pa.array([""])])
            yield _build_usage_batch(
                language,
                True,
                words,
                doc_counts,
                np.append(np.bincount(terms.codes), len(doc_terms)),
            )

            char_counts = _char_histograms(texts)
            sqrt_sums = np.rint(
                1e6 * np.sqrt(char_counts / char_counts.sum(axis=1, keepdims=True))
            ).sum(axis=0)
            classes = pa.array(map(str, range(len(sqrt_sums))))
            yield _build_usage_batch(
                language, False, classes, np.full(len(sqrt_sums), len(texts)), sqrt_sums
            )


def _lang_and_text() -> tuple[Column, Column]:
    return tuple(
        coalesce(make_valid_utf8(name), lit("")).alias(name)
        for name in ("lang", "text")
    )


def fit_references(
    docs_df: DataFrame, common_words: int = 16, min_documents: int = 10
) -> dict[str, ReferenceProfile]:
    """Fit a reference profile on the full corpus for each ``lang`` with at least ``min_documents`` non-empty texts.

    For robustness to low-quality documents, common words are ranked by document frequency, with ties broken
    lexicographically, and character proportions are averaged as square roots to reduce the influence of outliers. If no
    language qualifies, all documents are pooled into one profile named ``POOLED_LANGUAGE``. Raises ``ValueError`` if
    more than ``MAX_LANGUAGES`` qualify.
    """
    texts_df = docs_df.select(*_lang_and_text()).filter("text != ''")
    references = _build_references(
        texts_df.filter("lang != ''"), common_words, min_documents
    )
    return references or _build_references(
        texts_df.withColumn("lang", lit(POOLED_LANGUAGE)), common_words, min_documents=1
    )


def _build_references(
    df: DataFrame, common_words: int, min_documents: int
) -> dict[str, ReferenceProfile]:
    counts_df = df.mapInArrow(
        _count_usage,
        "lang string, is_word boolean, item string, documents long, amount long",
    )
    totals = [F.sum(name).alias(name) for name in ("documents", "amount")]
    rank = row_number().over(
        Window.partitionBy("lang", "is_word").orderBy(desc("documents"), "item")
    )
    # Spark also applies the rank limit before the shuffle, so no task sorts a language's whole vocabulary.
    ranked_df = (
        counts_df.groupBy("lang", "is_word", "item")
        .agg(*totals)
        .withColumn("rank", rank)
    )
    top_items_df = ranked_df.filter(
        col("rank") <= max(common_words + 1, len(CHAR_CLASSES))
    )

    entry = struct("rank", "item", "amount")
    item_lists = [
        sort_array(collect_list(when(col("is_word") == is_word, entry)))
        for is_word in (False, True)
    ]
    languages_df = top_items_df.groupBy("lang").agg(
        *item_lists, F.max("documents").alias("texts")
    )
    eligible_df = materialize(
        languages_df.toDF("lang", "classes", "words", "texts").filter(
            col("texts") >= min_documents
        )
    )
    if eligible_df.count() > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} frequent values; is it the right column?"
        )

    references = {}
    for language, classes, (word_total, *words), _ in eligible_df.collect():
        if top_words := words[:common_words]:
            char_weights = (
                np.array([entry.amount for entry in classes], dtype=float) ** 2
            )
            word_counts = [entry.amount for entry in top_words]
            word_shares = (
                np.array([*word_counts, word_total.amount - sum(word_counts)])
                / word_total.amount
            )
            references[language] = ReferenceProfile(
                char_weights / char_weights.sum(),
                [entry.item for entry in top_words],
                word_shares,
            )
    return references


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that are covered by a window occurring more than once in that text."""
    starts, doc_indices = words.windows(REPEAT_WINDOW)
    hashes = combine(
        window_hashes(words.codes.astype(np.uint64), REPEAT_WINDOW)[starts],
        doc_indices.astype(np.uint64),
    )
    window_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
    is_repeated = window_coverage_mask(
        starts[np.bincount(window_ids)[window_ids] > 1], REPEAT_WINDOW, len(words.codes)
    )
    return np.diff(lengths_to_offsets(is_repeated)[words.bounds])


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _listed_word_counts(terms: TokenizedTexts, words: list[str]) -> np.ndarray:
    """Count the occurrences of each given word per text, with a final bin for all other words."""
    bins = pc.fill_null(
        pc.index_in(terms.vocabulary, pa.array(words)), len(words)
    ).to_numpy()
    return _histograms(bins[terms.codes], terms.bounds, len(words) + 1)


def _ranked_word_counts(terms: TokenizedTexts, size: int) -> np.ndarray:
    """Count the occurrences of each text's ``size`` most frequent words, with a final bin for all other words."""
    doc_terms, term_counts = np.unique(
        terms.owners << 32 | terms.codes, return_counts=True
    )
    doc_indices = doc_terms >> 32
    ranks = np.minimum(
        np.arange(len(doc_indices)) - np.searchsorted(doc_indices, doc_indices), size
    )
    counts = np.zeros((len(terms.counts), size + 1))
    np.add.at(
        counts,
        (doc_indices, ranks),
        term_counts[np.lexsort((-term_counts, doc_indices))],
    )
    return counts


def _find_nearest_references(
    texts: pa.Array, language: str, references: Mapping[str, ReferenceProfile]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected reference name and the character and word distances for each text of one language."""
    char_counts = _char_histograms(texts)
    terms = split_terms(texts)
    get_ranked_counts = functools.cache(functools.partial(_ranked_word_counts, terms))
    reference_langs = np.full(len(texts), None)
    distances = np.full((2, len(texts)), np.nan)
    best_scores = np.full(len(texts), np.inf)
    for name in [language] if language in references else sorted(references):
        char_shares, words, word_shares = references[name]
        if language in (name, ""):
            word_counts = _listed_word_counts(terms, words)
        else:
            word_counts = get_ranked_counts(len(words))
            word_shares = np.append(np.sort(word_shares[:-1])[::-1], word_shares[-1])
        candidate_distances = np.stack(
            [
                jensen_shannon_distance(char_counts, char_shares),
                jensen_shannon_distance(word_counts, word_shares),
            ]
        )
        scores = np.nansum(candidate_distances**2, axis=0)
        is_closer = scores < best_scores
        reference_langs[is_closer], distances[:, is_closer], best_scores[is_closer] = (
            name,
            candidate_distances[:, is_closer],
            scores[is_closer],
        )
    return reference_langs, distances


def _compute_quality_metrics(
    batch: pa.RecordBatch, references: Mapping[str, ReferenceProfile]
) -> pa.StructArray:
    texts = batch["text"]
    reference_langs = np.full(len(batch), None)
    distances = np.empty((2, len(batch)))
    for language, indices, language_texts in _group_by_language(batch):
        reference_langs[indices], distances[:, indices] = _find_nearest_references(
            language_texts, language, references
        )

    words = split_words(texts)
    data, offsets = unpack_binary_column(texts, np.uint8)
    symbol_positions = np.flatnonzero(
        np.isin(np.arange(256), list(COUNTED_SYMBOLS))[data]
    )
    columns = {
        "n_words": words.counts,
        "word_chars": np.diff(
            lengths_to_offsets(
                pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
            )[words.bounds]
        ),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, offsets)),
        "n_dup_lines": np.array(
            [
                _count_duplicate_lines(text)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ),
        "n_repeat_words": _count_repeated_words(words),
        "reference_lang": pa.array(reference_langs, pa.string()),
        "char_distance": pa.array(distances[0], from_pandas=True),
        "word_distance": pa.array(distances[1], from_pandas=True),
    }
    return pa.record_batch(columns).to_struct_array()


def evaluate_quality(
    docs_df: DataFrame,
    references: Mapping[str, ReferenceProfile] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics for each ``text``, plus ``base_failed``, the rejection ``reason`` (if any) and ``kept``.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    in repeated 8-word windows. If ``references`` is omitted, the profiles are fitted on ``docs_df``.

    ``reference_lang`` names the profile used. If ``lang`` is null or has no profile, the nearest one is used, with ties
    broken by name. The common words of a named language without a profile are unknown, so the document's own most
    frequent words are compared by rank instead.

    Null texts are treated as empty and rejected as too short; long texts are not truncated. Thresholds are inclusive.
    Duplicate rows are preserved, other columns pass through unless a result column overwrites them, and empty input
    produces empty output.
    """
    references = fit_references(docs_df) if references is None else references
    references_bc = docs_df.sparkSession.sparkContext.broadcast(
        {name: tuple(entry) for name, entry in references.items()}
    )

    @arrow_udf(MEASURES_SCHEMA)
    def compute_metrics(lang: pa.Array, text: pa.Array) -> pa.Array:
        profiles = {
            name: ReferenceProfile(*entry)
            for name, entry in references_bc.value.items()
        }
        slices = slice_by_text_bytes([pa.record_batch({"lang": lang, "text": text})])
        return pa.concat_arrays(
            [_compute_quality_metrics(batch, profiles) for batch in slices]
        )

    def exceeds_threshold(
        distance_col: str,
        threshold: float,
        num_bins: int,
        count_col: str,
        min_count: int,
    ) -> Column:
        sampling_divergence = (num_bins - 1) / (
            8 * np.log(2) * greatest(count_col, lit(1))
        )
        return (col(count_col) >= min_count) & (
            col(distance_col) > sqrt(threshold**2 + rules.noise * sampling_divergence)
        )

    num_word_bins = 1 + max(
        (len(reference.words) for reference in references.values()), default=0
    )
    is_too_short = col("n_words") < rules.min_words
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    is_char_outlier = exceeds_threshold(
        "char_distance",
        rules.max_char_distance,
        len(CHAR_CLASSES),
        "word_chars",
        rules.min_chars,
    )
    is_word_outlier = exceeds_threshold(
        "word_distance",
        rules.max_word_distance,
        num_word_bins,
        "n_words",
        rules.min_common_words,
    )
    base_reason = when(is_too_short, "short").when(is_repetitive, "repetitive")
    reason = base_reason.when(is_char_outlier, "characters").when(
        is_word_outlier, "words"
    )

    metrics = compute_metrics(*_lang_and_text())
    metrics_df = docs_df.withColumns(
        {name: metrics[name] for name in compute_metrics.returnType.names}
    )
    return metrics_df.withColumns(
        {
            "base_failed": is_too_short | is_repetitive,
            "reason": reason,
            "kept": reason.isNull(),
        }
    )
