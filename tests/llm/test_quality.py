"""Tests for quality metrics against a reference implementation, and filter decisions against labels."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from panelcast.llm import jobs
from panelcast.llm.quality import (
    fit_references,
    jensen_shannon_distance,
    evaluate_quality,
)
from tests.llm.corpora import (
    create_partitioned_df,
    sort_rows,
    make_edge_case_docs,
    make_text,
    collect_sorted_rows,
    split_words,
)

SCHEMA = "doc_id long, text string, lang string"


def generate_sentences(
    seed: int, n_words: int, function_words: str = "the of and"
) -> str:
    """Generate synthetic text in which every second word is a function word."""
    common_words = function_words.split()
    return " ".join(
        f"{common_words[n % len(common_words)]} {word}"
        for n, word in enumerate(make_text(seed, n_words // 2).split())
    )


def compute_reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon_distance(
        np.array([[4, 0], [0, 9], [1, 1], [0, 0]]), np.array([1.0, 0.0])
    )
    assert distances[:3] == pytest.approx([0, 1, 0.311278**0.5], abs=1e-6)
    assert np.isnan(distances[3])


def test_fit_references_counts_every_document(spark):
    rows = [
        (1, "the cat, The dog", "en"),
        (2, "the spam spam spam spam dog", "en"),
        (3, "el", "es"),
        (4, "x", None),
    ]
    references = fit_references(
        create_partitioned_df(spark, rows, SCHEMA), common_words=2, min_documents=2
    )
    assert list(references) == ["en"]
    assert references["en"].words == ["dog", "the"]
    assert references["en"].word_shares == pytest.approx([0.2, 0.3, 0.5])


def test_metrics_match_reference_implementation_on_edge_case_rows(spark):
    phrase = make_text(1, 9)
    docs = make_edge_case_docs() + [
        (1, f"{phrase} {make_text(2, 42)} {phrase}"),
        (2, f"{phrase} {make_text(2, 41)} {phrase}"),
        (3, "a # b\n\n \n \na # b\na # b\r\n<&>|$%*"),
        (4, "ha " * 9),
        (5, make_text(5, 19)),
        (6, make_text(6, 20)),
    ]
    result_df = evaluate_quality(
        create_partitioned_df(
            spark, [(*doc, lang) for doc in docs for lang in ("en", None)], SCHEMA
        )
    )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert collect_sorted_rows(result_df, *columns) == sort_rows(
        [(doc_id, *compute_reference_metrics(text)) for doc_id, text in docs] * 2
    )


def test_each_rule_reports_its_rejection_reason(spark):
    corpus = [(None, generate_sentences(seed, 200), "en") for seed in range(60)]
    # Synthetic texts, deliberately degraded to trigger each rule.
    cases = {
        1: (generate_sentences(100, 300), "en", None),
        2: (generate_sentences(101, 300).upper(), "en", "characters"),
        3: (generate_sentences(102, 300).replace(" ", "$$$ "), "en", "characters"),
        4: (make_text(103, 300), "en", "words"),
        5: (generate_sentences(104, 300, "der die und"), "en", "words"),
        6: (make_text(105, 30), "en", None),
        7: (make_text(106, 300).upper(), "rare", "characters"),
        8: (generate_sentences(107, 20) * 5, "en", "repetitive"),
        9: (None, None, "short"),
        10: (generate_sentences(108, 300).replace(" ", "$$$ "), None, "characters"),
        11: (make_text(109, 300), None, "words"),
        12: (make_text(110, 300), "rare", "words"),
        13: (generate_sentences(111, 300), None, None),
        14: (generate_sentences(112, 300, "der die und"), "rare", None),
    }
    docs_df = create_partitioned_df(
        spark, corpus + [(doc_id, *case[:2]) for doc_id, case in cases.items()], SCHEMA
    )
    result_df = evaluate_quality(docs_df.withColumn("kept", lit("old"))).filter(
        "doc_id IS NOT NULL"
    )
    expected = [(doc_id, case[2], case[2] is None) for doc_id, case in cases.items()]
    assert collect_sorted_rows(result_df, "doc_id", "reason", "kept") == sort_rows(
        expected
    )
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns


def test_distances_and_filter_decisions_match_reference_implementation(spark):
    def compute_js_distance(counts: list[int], probs: list[float]) -> float:
        pairs = [
            (count / sum(counts), prob)
            for count, prob in zip(counts, probs, strict=True)
        ]
        return math.sqrt(
            sum(x * math.log2(2 * x / sum(pair)) for pair in pairs for x in pair if x)
            / 2
        )

    def compute_distances(
        text: str, lang: str | None, reference_lang: str
    ) -> tuple[float, float]:
        char_probs, common_words, word_probs = references[reference_lang]
        word_counts = Counter(text.lower().split())
        common_counts = [word_counts[word] for word in common_words]
        if lang not in (reference_lang, None):
            common_counts = [n for _, n in word_counts.most_common(16)]
            word_probs = [*sorted(word_probs[:-1], reverse=True), word_probs[-1]]
        char_counts = [
            sum(map(str.islower, text)),
            sum(map(str.isupper, text)),
            0,
            0,
            text.count(" "),
            0,
            0,
            0,
        ]
        return compute_js_distance(char_counts, char_probs), compute_js_distance(
            [*common_counts, word_counts.total() - sum(common_counts)], word_probs
        )

    function_words = {"en": "the of and", "de": "der die und", "it": "il di che la"}
    rows = [
        (n, generate_sentences(n, 200, function_words[lang]), lang)
        for lang in ("en", "de")
        for n in range(12)
    ]
    references = fit_references(create_partitioned_df(spark, rows, SCHEMA))
    texts = [
        generate_sentences(n, length, words)
        for n, words in enumerate(function_words.values())
        for length in (36, 60, 400)
    ]
    texts += [texts[2].upper(), texts[2].title(), make_text(1, 300)]
    docs_df = create_partitioned_df(
        spark,
        [(1, text, lang) for text in texts for lang in ("en", "it", None)],
        SCHEMA,
    )
    for row in evaluate_quality(docs_df, references).collect():
        distances = {
            lang: compute_distances(row.text, row.lang, lang)
            for lang in sorted(references)
        }
        expected_lang = (
            row.lang
            if row.lang in distances
            else min(distances, key=lambda lang: math.hypot(*distances[lang]))
        )
        assert (row.reference_lang, (row.char_distance, row.word_distance)) == (
            expected_lang,
            pytest.approx(distances[expected_lang]),
        )
        checks = zip(
            distances[expected_lang],
            (0.3, 0.2),
            (7, 16),
            (row.word_chars, row.n_words),
            (50, 40),
        )
        exceeds_threshold = [
            n >= min_count
            and x**2 > max_distance**2 + 1.25 * bins / (n * math.log(256))
            for x, max_distance, bins, n, min_count in checks
        ]
        assert row.kept == (not any(exceeds_threshold))


def test_falls_back_to_corpus_wide_reference_when_no_language_is_frequent(spark):
    # The last text is deliberately degraded.
    texts = [generate_sentences(n, 200) for n in range(6)] + [
        generate_sentences(9, 200).replace(" ", "$$$ ")
    ]
    result_df = evaluate_quality(
        create_partitioned_df(
            spark, [(n, text, None) for n, text in enumerate(texts)], SCHEMA
        )
    )
    assert collect_sorted_rows(result_df, "doc_id", "reference_lang", "kept") == [
        (n, "all", n < 6) for n in range(7)
    ]


def test_handles_empty_input(spark):
    assert evaluate_quality(create_partitioned_df(spark, [], SCHEMA)).collect() == []


def test_filter_decisions_agree_with_held_out_labels(spark, medium_dir):
    result_df = jobs.evaluate_document_quality(spark, medium_dir).filter(
        "NOT base_failed"
    )
    labelled_df = result_df.join(jobs.read_table(spark, medium_dir, "labels"), "doc_id")
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.15
