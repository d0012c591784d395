"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

from __future__ import annotations

import dataclasses
import hashlib
import itertools
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from panelcast.llm import pii
from panelcast.llm.char_tagger import SOFTSIGN_SCALE, Tagger, encode_symbols
from panelcast.llm.jobs import detect_document_pii, read_table
from panelcast.llm.pii import (
    InferenceSettings,
    TrainingSettings,
    find_pii,
    fit_tagger,
    mask_pii,
    predict_spans,
)
from panelcast.llm.pii_labels import (
    EXTRA_PII_TEMPLATES,
    PII_TEMPLATES,
    generate_weak_labels,
)
from panelcast.llm.pii_patterns import KINDS, Span, find_pattern_spans
from tests.llm.corpora import (
    create_partitioned_df,
    sort_rows,
    make_edge_case_docs,
    make_text,
    collect_sorted_rows,
)

FRAGMENTS = [
    *"a.@-_+ (é01",
    "a@b.c",
    ".255",
    ".0256",
    ".0001",
    "4111 1111",
    "1111 1111",
    "+49 30",
]
LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(digits[::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def make_random_tagger(seed: int) -> Tagger:
    rng = np.random.default_rng(seed)
    initial_weights = Tagger.untrained(
        ["kind"], hidden=3, features=2, chance=rng
    ).weights
    model = Tagger(
        ("kind",), *[rng.normal(0, 0.7, weights.shape) for weights in initial_weights]
    )
    model.embeddings[:, 0] = 0
    return model


def score_all_paths(
    model: Tagger, emissions: np.ndarray
) -> dict[tuple[int, ...], float]:
    def score_path(path: tuple[int, ...]) -> float:
        transition_score = sum(
            model.transitions[transition]
            for transition in itertools.pairwise((0, *path, 0))
        )
        return emissions[path, range(len(path))].sum() + transition_score

    return {
        path: score_path(path)
        for path in itertools.product(range(len(emissions)), repeat=emissions.shape[1])
    }


@pytest.fixture(scope="module")
def tagger(spark, medium_dir):
    return fit_tagger(
        generate_weak_labels(
            read_table(spark, medium_dir, "documents").filter("doc_id % 5 != 0")
        )
    )


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8))
def test_pattern_spans_match_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == find_reference_spans(
        "".join(fragments)
    )


def test_patterns_take_linear_time_on_long_character_runs():
    text = " ".join(["x" * 300_000, "7" * 300_000, "0" * 5000 + "1.2.3.4", "@"])
    assert find_pattern_spans(text) == [("ip", 600_002, 605_009)]


def test_loss_matches_brute_force_and_gradients_match_finite_differences():
    model = make_random_tagger(0)
    windows = np.array([[97, 48, 64, 97, 0]]).T
    tags = np.array([[0, 1, 2, 0, 0]]).T
    loss, gradients = model.loss_and_gradients(windows, tags)
    path_scores = score_all_paths(model, model.window_scores(windows)[..., 0].T)
    assert loss == pytest.approx(
        np.logaddexp.reduce(list(path_scores.values())) - path_scores[0, 1, 2, 0, 0]
    )
    for weights, gradient in zip(model.weights, gradients):
        delta = np.random.default_rng(1).normal(0, 1e-7, weights.shape) * (weights != 0)
        weights += delta
        assert model.loss_and_gradients(windows, tags)[0] - loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
        weights -= delta


@pytest.mark.parametrize("lead", [0, 2, 4])
def test_decoding_finds_highest_scoring_path(lead):
    offsets = np.array([0, 6, 6, 7, 12])
    for seed in range(15):
        model, emissions = make_random_tagger(seed), np.random.default_rng(seed).normal(
            0, 2, (3, 12)
        ) + [[lead], [0], [0]]
        path_scores_per_text = [
            score_all_paths(model, emissions[:, start:end])
            for start, end in itertools.pairwise(offsets)
            if end > start
        ]
        assert model.best_tags(emissions, offsets).tolist() == [
            tag
            for scores in path_scores_per_text
            for tag in max(scores, key=scores.get)
        ]


def test_windowed_scores_match_per_character_reference_lstm():
    model = make_random_tagger(2)
    texts = [make_text(1, 9), "", "a@b", make_text(2, 4)]

    def softsign(values: np.ndarray) -> np.ndarray:
        return values / (SOFTSIGN_SCALE + np.abs(values))

    def compute_final_output(direction: int, text: str) -> np.ndarray:
        hidden = cell = np.zeros(3)
        for symbol in encode_symbols([text])[0]:
            gates = softsign(
                model.gates[direction] @ [*hidden, *model.embeddings[:, symbol]]
            )
            input_gate, forget_gate, output_gate, candidate = np.split(gates, 4)
            cell = (forget_gate + 1) / 2 * cell + (input_gate + 1) / 2 * candidate
            hidden = (output_gate + 1) / 2 * softsign(cell)
        return model.output[direction] @ hidden

    def score_position(text: str, position: int) -> np.ndarray:
        start = position - position % 10
        left_context = text[max(start - 3, 0) : position + 1]
        right_context = text[position : start + 13]
        return (
            compute_final_output(0, left_context)
            + compute_final_output(1, right_context[::-1])
            + model.bias[:, 0]
        )

    expected = [
        score_position(text, position)
        for text in texts
        for position in range(len(text))
    ]
    np.testing.assert_allclose(
        model.text_scores(*encode_symbols(texts), stride=10, margin=3).T, expected
    )


def test_scores_are_unchanged_when_batched_with_longer_text():
    model = make_random_tagger(0)
    single_scores, batch_scores = (
        model.text_scores(*encode_symbols(texts), 40, 8)
        for texts in (["ab 12"], ["ab 12", make_text(1, 50)])
    )
    np.testing.assert_allclose(single_scores, batch_scores[:, :5])


def test_exact_match_precision_and_recall_on_held_out_spans(spark, medium_dir, tagger):
    rows = generate_weak_labels(
        read_table(spark, medium_dir, "documents").filter("doc_id % 5 = 0"), seed=1
    ).collect()
    expected = {(n, *span) for n, row in enumerate(rows) for span in row.spans}
    actual = {
        (n, *span)
        for n, spans in enumerate(predict_spans([row.text for row in rows], tagger))
        for span in spans
    }
    assert len(expected) > 300 and len(expected & actual) > 0.92 * max(
        len(expected), len(actual)
    )


def test_detects_held_out_names_addresses_and_accounts_when_enabled(spark, medium_dir):
    docs_df = read_table(spark, medium_dir, "documents")
    templates = PII_TEMPLATES | EXTRA_PII_TEMPLATES
    training_settings = TrainingSettings(
        kinds=tuple(templates), hidden=24, features=12, steps=1200
    )
    model = fit_tagger(
        generate_weak_labels(docs_df.filter("doc_id % 5 != 0"), writings=templates),
        training_settings,
    )
    rows = generate_weak_labels(
        docs_df.filter("doc_id % 5 = 0"), seed=1, writings=templates
    ).collect()
    predictions = predict_spans([row.text for row in rows], model)
    for kind in EXTRA_PII_TEMPLATES:
        expected, actual = (
            {
                (n, *span)
                for n, spans in enumerate(spans_per_doc)
                for span in spans
                if span.kind == kind
            }
            for spans_per_doc in ([row.spans for row in rows], predictions)
        )
        assert len(expected) > 50 and len(expected & actual) > 0.85 * max(
            len(expected), len(actual)
        ), kind

    text = "the note of Dr. Marten Hale and the house at 12 Linden Street, Ashton 40231 in the end"
    masked_df = mask_pii(find_pii(create_partitioned_df(spark, [(1, text)]), model))
    assert (
        masked_df.first().text
        == "the note of <NAME> and the house at <ADDRESS> in the end"
    )


def test_spans_are_not_split_at_window_boundaries(tagger):
    address = "marten [at] example [dot] com"
    texts = [
        f"{make_text(1, 99)[-prefix_length:]} {address} {make_text(2, 30)}"
        for prefix_length in range(400, 460)
    ]
    expected = [
        [("email", text.index(address), text.index(address) + len(address))]
        for text in texts
    ]
    assert (
        predict_spans(texts, tagger)
        == predict_spans(texts, tagger, InferenceSettings(stride=10_000))
        == expected
    )


@pytest.mark.parametrize(
    "number, kind",
    [
        ("4111.1111.1111.1111", "card"),
        ("4111.1111.1111.1112", "phone"),
        ("3782.822463.10005", "phone"),
    ],
)
def test_reclassifies_phone_as_card_when_too_long_and_luhn_valid(number, kind):
    assert list(
        pii._filter_model_spans(number, [Span("phone", 0, len(number))], [])
    ) == [(kind, 0, len(number))]


def test_detection_and_masking_handle_edge_case_rows(spark, tagger):
    pii_text = "\U0001f600 the mail ann@example.org or the line (202) 555-0147 and 4111.1111.1111.1111 on the day"
    clean_text = "the order 4111111111111112 of the day 2020-06-30 at 12:30 for $19.99 with v1.20.3 in it"
    long_text = f"{make_text(9005, 40_000)} 10.0.0.1"
    docs_df = create_partitioned_df(
        spark, [*make_edge_case_docs(), (1, pii_text), (2, clean_text), (3, long_text)]
    ).withColumn("spans", lit(0))
    detected_df = find_pii(docs_df, tagger)
    assert detected_df.columns == docs_df.columns
    spans = [("email", 11, 26, True), ("phone", 39, 53, False), ("card", 58, 77, False)]
    expected = [
        (1, spans),
        (2, []),
        (3, [("ip", len(long_text) - 8, len(long_text), True)]),
    ]
    rows = [
        (doc_id, list(map(tuple, spans)))
        for doc_id, spans in collect_sorted_rows(detected_df, "doc_id", "spans")
    ]
    assert rows == sort_rows(
        expected + [(doc_id, []) for doc_id, _ in make_edge_case_docs()]
    )

    expected_masked = [
        (1, "\U0001f600 the mail <EMAIL> or the line <PHONE> and <CARD> on the day"),
        (3, f"{long_text[:-8]}<IP>"),
    ]
    assert collect_sorted_rows(mask_pii(detected_df), "doc_id", "text") == sort_rows(
        [*expected_masked, (2, clean_text), *make_edge_case_docs()]
    )


def test_learns_custom_pii_kinds_from_labels_regardless_of_partitioning(spark):
    rows = [
        (f"{make_text(n, 3, 999)} ID/{n:05} {make_text(-n, 3)}", [("badge", 21, 29)])
        for n in range(200)
    ]
    rows += [
        (None, None),
        ("odd labels", [None, ("badge", None, 3), ("badge", 50, 60), ("other", 0, 3)]),
    ]
    training_settings = TrainingSettings(kinds=("badge",), max_windows=150, steps=80)
    model, retrained_model = (
        fit_tagger(
            create_partitioned_df(spark, ordered_rows, LABELLED_SCHEMA),
            training_settings,
        )
        for ordered_rows in (rows, rows[::-1])
    )
    np.testing.assert_equal(
        dataclasses.asdict(model), dataclasses.asdict(retrained_model)
    )
    assert predict_spans(
        [f"{make_text(999, 5, 999)} ID/12345 {make_text(998, 9)}"], model
    ) == [[("badge", 35, 43)]]


def test_job_counts_and_checksums_match_reference_regexes(
    spark, medium_dir, tagger, monkeypatch
):
    monkeypatch.setattr(pii, "fit_tagger", lambda labelled: tagger)
    rows_by_doc_id = {
        row.doc_id: row for row in detect_document_pii(spark, medium_dir).collect()
    }
    for doc in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist():
        row, spans = rows_by_doc_id.pop(doc["doc_id"]), find_reference_spans(
            doc["text"] or ""
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            sum(span[0] == kind for span in spans) for kind in KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
    assert not rows_by_doc_id


def test_handles_empty_input(spark):
    empty_df = create_partitioned_df(spark, [])
    untrained_model = fit_tagger(generate_weak_labels(empty_df))
    assert find_pii(empty_df, untrained_model).collect() == [] and predict_spans(
        ["a@b.org"], untrained_model
    ) == [[]]
