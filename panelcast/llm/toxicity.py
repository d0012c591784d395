"""Toxicity scoring with a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Each category has a logistic regression model over a document's words, word prefixes and the predicted probabilities of
the preceding categories. Training uses out-of-fold probabilities to avoid label leakage: in-sample probabilities are
more accurate than those seen at inference time, so downstream models would give them too much weight.

Feature selection runs on the executors, sharded by feature id. Only the selected features are collected for fitting.
"""

from __future__ import annotations

import functools
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    make_valid_utf8,
    row_number,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from panelcast.llm.batches import (
    lengths_to_offsets,
    pack_binary_column,
    concat_ranges,
    release_memory,
    with_memory_release,
    find_run_bounds,
    slice_by_text_bytes,
    unpack_binary_column,
)
from panelcast.llm.words import combine, split_terms
from panelcast.sources.workspace import materialize

FEATURE_BITS = 22
# Word prefixes of these lengths let the model learn a stem across its inflections and compounds.
STEM_LENGTHS = (4, 5, 6, 7)

FEATURE_SLICES = 8
NEWTON_STEPS = 25
HESSIAN_BLOCKS = 16

VECTOR_SCHEMA = (
    "draw long, version long, answers array<double>, ids binary, values binary"
)


class SparseFeatures(NamedTuple):
    """CSR feature matrix: text ``i`` has the feature ``ids`` and ``values`` from ``bounds[i]`` to ``bounds[i + 1]``."""

    ids: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def only(self, mask: np.ndarray) -> SparseFeatures:
        """Filter the entries by ``mask``, keeping one row per text."""
        indices = np.flatnonzero(mask)
        return SparseFeatures(
            self.ids[indices],
            self.values[indices],
            np.searchsorted(indices, self.bounds),
        )

    def columns(self, wanted: np.ndarray) -> np.ndarray:
        """Return a dense matrix with one row per text and one column per id in ``wanted``, which must be sorted."""
        is_wanted = np.zeros(1 << FEATURE_BITS, dtype=bool)
        is_wanted[wanted] = True
        indices = np.flatnonzero(is_wanted[self.ids])
        matrix = np.zeros((len(self.bounds) - 1, len(wanted)), dtype=self.values.dtype)
        rows = np.searchsorted(self.bounds, indices, side="right") - 1
        matrix[rows, np.searchsorted(wanted, self.ids[indices])] = self.values[indices]
        return matrix

    def texts_with_feature(self, row_mask: np.ndarray) -> np.ndarray:
        """Return the document frequency of every feature id among the texts selected by ``row_mask``."""
        counts = np.zeros(1 << FEATURE_BITS, dtype=np.int32)
        for row in np.flatnonzero(row_mask):
            counts[self.ids[self.bounds[row] : self.bounds[row + 1]]] += 1
        return counts


def _word_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened feature ids of all words and the number of features per word."""
    lowered = pc.utf8_lower(vocabulary)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, lowered.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )
    lengths = pc.utf8_length(lowered).to_numpy()
    code_points = np.frombuffer(
        unpack_binary_column(lowered, np.uint8)[0]
        .tobytes()
        .decode()
        .encode("utf-32-le"),
        "<u4",
    )
    starts = lengths_to_offsets(lengths)[:-1]
    prefix_hashes = np.zeros(len(lowered), dtype=np.uint64)
    hashes = [word_hashes]
    for length in range(1, max(STEM_LENGTHS) + 1):
        prefix_hashes = combine(
            prefix_hashes, code_points.take(starts + length - 1, mode="clip")
        )
        if length in STEM_LENGTHS:
            hashes.append(prefix_hashes)
    has_feature = lengths[:, None] >= (0, *STEM_LENGTHS)
    return (np.stack(hashes, axis=1)[has_feature] >> (64 - FEATURE_BITS)).astype(
        np.int64
    ), has_feature.sum(axis=1)


def extract_text_features(texts: pa.Array) -> SparseFeatures:
    """Extract hashed word, prefix and punctuation features, weighted by log frequency per 100 words."""
    terms = split_terms(texts)
    ids, features_per_word = _word_features(terms.vocabulary)
    features_per_term = features_per_word[terms.codes]
    occurrences = (
        np.repeat(terms.owners << FEATURE_BITS, features_per_term)
        | ids[
            concat_ranges(
                lengths_to_offsets(features_per_word)[terms.codes], features_per_term
            )
        ]
    )
    data, offsets = unpack_binary_column(texts, np.uint8)
    punct_positions = np.flatnonzero(
        np.isin(np.arange(256), list(string.punctuation.encode()))[data]
    )
    occurrences = np.append(
        occurrences,
        (np.searchsorted(offsets, punct_positions, side="right") - 1) << FEATURE_BITS
        | data[punct_positions],
    )
    occurrences.sort()
    run_bounds = find_run_bounds(occurrences)
    text_indices, ids = np.divmod(occurrences[run_bounds[:-1]], 1 << FEATURE_BITS)
    values = np.log1p(100 * np.diff(run_bounds) / (terms.counts[text_indices] + 20))
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return SparseFeatures(ids.astype(np.uint32), values.astype(np.float16), offsets)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class CategoryClassifier(NamedTuple):
    """Logistic model for one category. ``weights`` covers the feature ``ids``, upstream probabilities and intercept."""

    ids: np.ndarray
    weights: np.ndarray

    def predict(
        self, features: SparseFeatures, upstream_probs: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return the predicted probability for each text."""
        return _sigmoid(
            _build_design_matrix(features.columns(self.ids), upstream_probs)
            @ self.weights
        )


def _build_design_matrix(
    text_features: np.ndarray, upstream_probs: Sequence[np.ndarray]
) -> np.ndarray:
    return np.column_stack(
        [text_features, *upstream_probs, np.ones(len(text_features))]
    )


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters and sample limits for fitting a classifier chain.

    The sample is capped at ``max_documents`` labelled documents and ``max_entries`` feature values of six bytes each.
    Each classifier uses up to ``max_features`` features: those most significantly overrepresented in its category, with
    a G-test statistic of at least ``min_evidence``. ``penalty`` is the L2 regularisation strength.
    """

    max_documents: int = 10_000
    max_entries: int = 16_000_000
    folds: int = 5
    max_features: int = 384
    min_evidence: float = 8.0
    penalty: float = 0.02


def _select_features(
    features: SparseFeatures,
    labels: np.ndarray,
    train_mask: np.ndarray,
    training: TrainingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids of the selected features and their G-test statistics. Ties are broken by lowest id."""
    class_masks = train_mask & (labels == 1), train_mask & (labels == 0)
    class_sizes = np.array([[mask.sum()] for mask in class_masks])
    doc_freqs = [features.texts_with_feature(mask) for mask in class_masks]
    ids = np.flatnonzero(doc_freqs[0])
    present_counts = np.stack([doc_freq[ids] for doc_freq in doc_freqs])
    observed = np.stack([present_counts, class_sizes - present_counts])
    expected = (
        observed.sum(axis=1, keepdims=True) * class_sizes / max(class_sizes.sum(), 1)
    )
    g_scores = 2 * (
        observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
    ).sum(axis=(0, 1))
    g_scores[present_counts[0] <= expected[0, 0]] = 0
    top_indices = np.argsort(-g_scores, kind="stable")[: training.max_features]
    top_indices = np.sort(top_indices[g_scores[top_indices] >= training.min_evidence])
    return ids[top_indices], g_scores[top_indices]


def _hessian(design_matrix: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    """Compute the log-loss Hessian in row blocks to avoid holding a second copy of the design matrix."""
    row_weights = np.sqrt(probabilities * (1 - probabilities))[:, None]
    blocks = map(
        np.multiply,
        np.array_split(design_matrix, HESSIAN_BLOCKS),
        np.array_split(row_weights, HESSIAN_BLOCKS),
    )
    return sum(block.T @ block for block in blocks)


def _fit_classifier(
    features: SparseFeatures,
    upstream_probs: Sequence[np.ndarray],
    labels: np.ndarray,
    train_mask: np.ndarray,
    training: TrainingSettings,
) -> CategoryClassifier:
    """Select features and fit their weights with Newton's method, using only the rows in ``train_mask``."""
    ids, _ = _select_features(features, labels, train_mask, training)
    design_matrix = _build_design_matrix(
        features.columns(ids)[train_mask],
        [column[train_mask] for column in upstream_probs],
    )
    targets = labels[train_mask]
    ridge = training.penalty * np.eye(design_matrix.shape[1])

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * targets) * (design_matrix @ weights)).sum()
            + weights @ ridge @ weights / 2
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(NEWTON_STEPS):
        probabilities = _sigmoid(design_matrix @ weights)
        step = np.linalg.solve(
            _hessian(design_matrix, probabilities) + ridge,
            design_matrix.T @ (probabilities - targets) + ridge @ weights,
        )
        if np.abs(step).max() < 1e-3:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return CategoryClassifier(ids, weights)


def fit_classifiers(
    features: SparseFeatures,
    labels: np.ndarray,
    folds: np.ndarray,
    training: TrainingSettings,
) -> list[CategoryClassifier]:
    """Fit one chained classifier per row of ``labels``, which holds 1, 0 or NaN for every text."""
    classifiers: list[CategoryClassifier] = []
    out_of_fold_probs: list[np.ndarray] = []
    for targets in labels:
        is_labelled = ~np.isnan(targets)
        classifiers.append(
            _fit_classifier(features, out_of_fold_probs, targets, is_labelled, training)
        )
        if len(classifiers) < len(labels):
            probabilities = np.empty(len(targets))
            for holdout_mask in (folds == fold for fold in np.unique(folds)):
                fold_classifier = _fit_classifier(
                    features,
                    out_of_fold_probs,
                    targets,
                    is_labelled & ~holdout_mask,
                    training,
                )
                probabilities[holdout_mask] = fold_classifier.predict(
                    features, out_of_fold_probs
                )[holdout_mask]
            out_of_fold_probs.append(probabilities)
    return classifiers


class ClassifierChain(NamedTuple):
    """One classifier per category, in chain order. Each receives the predictions of those before it."""

    categories: Sequence[str]
    links: Sequence[CategoryClassifier]

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return an array of per-text probabilities for each category."""
        features = extract_text_features(texts)
        probabilities: list[np.ndarray] = []
        for classifier in self.links:
            probabilities.append(classifier.predict(features, probabilities))
        return probabilities


def _pack_features(batch: pa.RecordBatch, features: SparseFeatures) -> pa.RecordBatch:
    ids, values, offsets = features
    metadata = batch.select(["draw", "version", "answers"])
    return metadata.append_column(
        "ids", pack_binary_column(ids, offsets)
    ).append_column("values", pack_binary_column(values, offsets))


def _unpack_features(vectors: pa.RecordBatch | pa.Table) -> SparseFeatures:
    ids, offsets = unpack_binary_column(vectors["ids"], np.uint32)
    return SparseFeatures(
        ids, unpack_binary_column(vectors["values"], np.float16)[0], offsets
    )


def _get_training_examples(
    vectors: pa.Table, num_categories: int, training: TrainingSettings
) -> tuple[SparseFeatures, np.ndarray, np.ndarray]:
    """Return the features, labels and fold assignments in the format ``fit_classifiers`` expects."""
    labels = (
        pc.list_flatten(vectors["answers"]).to_numpy().reshape(-1, num_categories).T
    )
    return (
        _unpack_features(vectors),
        labels,
        vectors["version"].to_numpy() % training.folds,
    )


def _featurise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        yield _pack_features(batch, extract_text_features(batch["text"]))


def _slice_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = _unpack_features(batch)
        slice_ids = features.ids % FEATURE_SLICES
        for slice_id in range(FEATURE_SLICES):
            yield _pack_features(
                batch, features.only(slice_ids == slice_id)
            ).append_column("slice", pa.repeat(slice_id, len(batch)))


def _filter_features(
    batches: Iterable[pa.RecordBatch], wanted: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = _unpack_features(batch)
        yield _pack_features(batch, features.only(np.isin(features.ids, wanted)))


def _select_candidate_features(
    vectors_df: DataFrame, num_categories: int, training: TrainingSettings
) -> np.ndarray:
    """Return the ids of all features ``fit_classifiers`` would select, across all categories and held-out folds."""

    def select_slice_features(table: pa.Table) -> pa.Table:
        features, labels, folds = _get_training_examples(
            table, num_categories, training
        )
        train_sets = [(targets, ~np.isnan(targets)) for targets in labels]
        train_sets += [
            (targets, is_labelled & (folds != fold))
            for targets, is_labelled in train_sets[:-1]
            for fold in np.unique(folds)
        ]
        ids, g_scores = zip(
            *(
                _select_features(features, *train_set, training)
                for train_set in train_sets
            )
        )
        model_ids = np.repeat(np.arange(len(train_sets)), list(map(len, ids)))
        return pa.table(
            {
                "model": model_ids,
                "id": np.concatenate(ids),
                "evidence": np.concatenate(g_scores),
            }
        )

    slices_df = vectors_df.mapInArrow(
        _slice_features, f"{VECTOR_SCHEMA}, slice long"
    ).repartition(FEATURE_SLICES, "slice")
    candidates_df = slices_df.groupBy("slice").applyInArrow(
        select_slice_features, "model long, id long, evidence double"
    )
    rank = row_number().over(
        Window.partitionBy("model").orderBy(desc("evidence"), "id")
    )
    selected_df = candidates_df.withColumn("rank", rank).filter(
        col("rank") <= training.max_features
    )
    return np.unique([row.id for row in selected_df.collect()]).astype(np.uint32)


def fit_chain(
    docs_df: DataFrame,
    labels_df: DataFrame,
    categories: Sequence[str],
    training: TrainingSettings = TrainingSettings(),
) -> ClassifierChain:
    """Train a classifier chain on a hash-based sample of the documents whose ``doc_id`` appears in ``labels_df``.

    ``labels_df`` has a 0/1 column per category. A null label excludes the document from that category only, and
    conflicting labels resolve to 1. Duplicate texts share a fold. A category without examples is never predicted.
    """
    label_array = array(
        *[F.max((col(name).cast("int") > 0).cast("double")) for name in categories]
    ).alias("answers")
    doc_labels_df = (
        labels_df.filter(col("doc_id").isNotNull()).groupBy("doc_id").agg(label_array)
    )
    sampled_labels_df = (
        doc_labels_df.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(training.max_documents)
    )
    sample_df = docs_df.select("doc_id", make_valid_utf8("text").alias("text")).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    sample_df = sample_df.select(
        "draw", xxhash64("text").alias("version"), "answers", "text"
    ).distinct()
    vectors_df = materialize(
        sample_df.mapInArrow(with_memory_release(_featurise), VECTOR_SCHEMA)
    )

    cumulative_window = Window.orderBy("draw", "version")
    cumulative_docs = count("*").over(cumulative_window)
    cumulative_entries = F.sum(F.length("ids") / 4).over(cumulative_window)
    within_limits = (cumulative_docs <= training.max_documents) & (
        cumulative_entries <= training.max_entries
    )
    retained_keys_df = (
        vectors_df.withColumn("fits", within_limits)
        .filter("fits")
        .select("draw", "version")
    )
    vectors_df = vectors_df.join(
        broadcast(retained_keys_df), ["draw", "version"], "semi"
    )

    filter_to_candidates = functools.partial(
        _filter_features,
        wanted=_select_candidate_features(vectors_df, len(categories), training),
    )
    table = vectors_df.mapInArrow(
        with_memory_release(filter_to_candidates), VECTOR_SCHEMA
    ).toArrow()
    table = table.sort_by([("draw", "ascending"), ("version", "ascending")])
    return ClassifierChain(
        tuple(categories),
        fit_classifiers(
            *_get_training_examples(table, len(categories), training), training
        ),
    )


def score_toxicity(
    docs_df: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add each category's probability as ``p_<category>``, and flag ``rejected`` if the last exceeds ``threshold``.

    Null texts are scored as empty, and long texts are not truncated. A probability equal to the threshold is not
    rejected. Duplicate rows are preserved, other columns pass through unless an output column overwrites them, and
    empty input produces empty output. No shuffle is required.
    """
    output_cols = [f"p_{category}" for category in chain.categories]

    @arrow_udf(StructType([StructField(name, DoubleType()) for name in output_cols]))
    def score(text: pa.Array) -> pa.Array:
        batches = slice_by_text_bytes([pa.record_batch({"text": text})])
        probabilities = np.hstack([chain.predict(batch["text"]) for batch in batches])
        release_memory()
        return pa.StructArray.from_arrays(list(probabilities), output_cols)

    scores = score(make_valid_utf8("text"))
    return docs_df.withColumns(
        {name: scores[name] for name in output_cols}
        | {"rejected": scores[output_cols[-1]] > threshold}
    )
