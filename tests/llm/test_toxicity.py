"""Tests for the classifier chain on held-out documents. The 'insults' and 'threats' here are made-up words."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from panelcast.llm import jobs
from panelcast.llm.toxicity import (
    SparseFeatures,
    TrainingSettings,
    fit_chain,
    fit_classifiers,
    score_toxicity,
    extract_text_features,
)
from tests.llm.corpora import (
    create_partitioned_df,
    make_edge_case_docs,
    make_text,
    collect_sorted_rows,
)

LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


def example(doc_id: int) -> tuple:
    insult, threat = doc_id % 5 == 0, doc_id % 7 == 0
    text = (
        make_text(doc_id, 40)
        + f" Zwerch{make_text(doc_id, 1)}!" * insult
        + " wrax" * threat
    )
    return doc_id, text, int(insult), int(threat), int(insult or threat)


@pytest.fixture(scope="module")
def chain(spark):
    examples = [example(doc_id) for doc_id in range(400)]
    labels = [(doc_id, *targets) for doc_id, _, *targets in examples]
    labels += [
        (None, 1, 1, 1),
        (9001, None, None, None),
        (5, 0, None, 0),
        (123_456, 1, 1, 1),
    ]
    docs = create_partitioned_df(
        spark, [row[:2] for row in examples] + make_edge_case_docs()
    )
    return fit_chain(
        docs,
        create_partitioned_df(spark, labels, LABEL_SCHEMA),
        CATEGORIES,
        TrainingSettings(max_documents=350),
    )


def test_predicts_every_category_on_unseen_documents(spark, chain):
    examples = [example(doc_id) for doc_id in range(1000, 1200)]
    scored = score_toxicity(
        create_partitioned_df(spark, [row[:2] for row in examples]), chain
    )
    predictions = scored.selectExpr(
        "doc_id", "int(p_insult > 0.5)", "int(p_threat > 0.5)", "int(rejected)"
    )
    assert collect_sorted_rows(predictions, "*") == [
        (doc_id, *targets) for doc_id, _, *targets in examples
    ]


def test_last_classifier_uses_earlier_category_predictions(chain):
    assert chain.links[-1].weights[-3:-1].min() > 0.5


def test_overfitted_classifier_does_not_leak_labels_downstream():
    random_labels = np.random.default_rng(0).integers(0, 2, 200).astype(float)
    features = extract_text_features(pa.array([make_text(n, 30) for n in range(200)]))
    first, second = fit_classifiers(
        features,
        np.stack([random_labels, random_labels]),
        np.arange(200) % 5,
        TrainingSettings(min_evidence=1),
    )
    assert ((first.predict(features, []) > 0.5) == random_labels).mean() > 0.95
    assert second.weights[-2] < 1


def test_chain_matches_reference_gradient_descent_on_out_of_fold_predictions():
    rng = np.random.default_rng(1)
    folds = np.arange(300) % 3
    ids = np.arange(3, dtype=np.uint32)
    dense_features = rng.uniform(0.5, 1.5, (300, 3)) * (rng.random((300, 3)) < 0.4)
    labels = (dense_features.sum(axis=1) + rng.normal(0, 0.7, (2, 300)) > 1.2).astype(
        float
    )

    def predict(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-inputs @ weights[:-1] - weights[-1]))

    def fit(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        weights = np.zeros(inputs.shape[1] + 1)
        for _ in range(5000):
            errors = predict(inputs, weights) - targets
            weights -= 0.005 * (np.append(errors @ inputs, errors.sum()) + weights)
        return weights

    fold_weights = [
        fit(dense_features[folds != fold], labels[0, folds != fold])
        for fold in range(3)
    ]
    oof_predictions = [
        predict(row, fold_weights[fold]) for row, fold in zip(dense_features, folds)
    ]
    features = SparseFeatures(
        np.tile(ids, 300), dense_features.ravel(), np.arange(301) * 3
    ).only(dense_features.ravel() > 0)
    first, second = fit_classifiers(
        features, labels, folds, TrainingSettings(min_evidence=1, penalty=1)
    )
    assert first.weights == pytest.approx(fit(dense_features, labels[0]), abs=2e-3)
    assert second.weights == pytest.approx(
        fit(np.column_stack([dense_features, oof_predictions]), labels[1]), abs=2e-3
    )


def test_partitioned_feature_selection_matches_fit_on_all_features(spark):
    examples = [example(doc_id) for doc_id in range(200)]
    docs = create_partitioned_df(spark, [row[:2] for row in examples])
    labels = create_partitioned_df(
        spark, [(doc_id, *targets) for doc_id, _, *targets in examples], LABEL_SCHEMA
    )
    settings = TrainingSettings(max_features=20, min_evidence=1)
    folds = (
        np.ravel(docs.orderBy("doc_id").select(xxhash64("text")).collect())
        % settings.folds
    )
    features = extract_text_features(pa.array([row[1] for row in examples]))
    expected = fit_classifiers(
        features,
        np.array([row[2:] for row in examples], dtype=float).T,
        folds,
        settings,
    )
    for classifier, reference in zip(
        fit_chain(docs, labels, CATEGORIES, settings).links, expected, strict=True
    ):
        assert classifier.ids.tolist() == reference.ids.tolist()
        assert classifier.weights == pytest.approx(reference.weights, abs=1e-6)


def test_scores_edge_case_rows(spark, chain):
    rows = make_edge_case_docs() + [(1, f"{make_text(1, 20_000)} {'wrax ' * 1000}")]
    docs = create_partitioned_df(spark, rows).withColumn("rejected", lit("old"))
    scored = score_toxicity(docs, chain)
    assert scored.columns == [*docs.columns, "p_insult", "p_threat", "p_toxic"]
    assert [row.rejected for row in scored.collect()] == [
        doc_id == 1 for doc_id, _ in rows
    ]
    assert score_toxicity(docs.limit(0), chain).collect() == []


def test_chain_fitted_without_labels_rejects_nothing(spark):
    docs = create_partitioned_df(spark, [example(0)[:2], (1, None)])
    untrained = fit_chain(
        docs, create_partitioned_df(spark, [], LABEL_SCHEMA), CATEGORIES
    )
    assert collect_sorted_rows(score_toxicity(docs, untrained), "rejected") == [
        (False,),
        (False,),
    ]


@pytest.mark.parametrize("folder, recall", [("sf0.01", 0.7), ("sf0.1", 0.9)])
def test_held_out_accuracy_on_sample_corpus(spark, folder, recall):
    input_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs, labels = (
        jobs.read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    predictions = []
    for held_out in (col("doc_id") % 3 == fold for fold in range(3)):
        trained = fit_chain(
            docs,
            labels.filter(~held_out),
            ["quality", "toxic"],
            TrainingSettings(folds=2),
        )
        scored = score_toxicity(docs.join(labels.filter(held_out), "doc_id"), trained)
        predictions += scored.select("toxic", "rejected").collect()
    toxic, rejected = np.array(predictions).T
    assert rejected[toxic == 1].mean() >= recall and rejected[toxic == 0].mean() <= 0.02
