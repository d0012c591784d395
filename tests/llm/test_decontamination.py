"""Tests that compare phrase search and contamination reports with a brute-force scan."""

from __future__ import annotations

import re

import pytest

from panelcast.llm import jobs, phrase_index
from panelcast.llm.decontamination import (
    TERM_PATTERN,
    drop_contaminated,
    find_contamination,
)
from panelcast.llm.phrase_index import PhraseIndex, build_index, find_phrases
from panelcast.llm.statements import BENCHMARK_OVERLAP_SQL
from panelcast.sources.workspace import materialize
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    create_partitioned_df,
    sort_rows,
    make_edge_case_docs,
    make_text,
    collect_sorted_rows,
    run_duckdb_query,
)

ITEM_SCHEMA = "item_id long, text string"


def extract_terms(text: str | None) -> list[str]:
    return re.findall(
        TERM_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def find_phrase_matches(
    words: list[str], phrase: list[str], slop: int = 0
) -> list[tuple[int, int]]:
    matches = []
    for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
        remaining = list(phrase)
        for pos, word in enumerate(words[start : start + len(phrase) + slop], start):
            remaining = remaining[word == remaining[0] :]
            if not remaining:
                matches.append((start, pos + 1))
                break
    return matches


@pytest.fixture(scope="module")
def dense(spark, tmp_path_factory):
    """Return documents and their multi-segment index. The five-word vocabulary produces many partial matches."""
    docs = [
        (doc_id, make_text(doc_id, doc_id % 7 * 15, vocabulary=5))
        for doc_id in range(40)
    ]
    path = str(tmp_path_factory.mktemp("index") / "entries")
    build_index(create_partitioned_df(spark, docs), path, segment_bytes=1500)
    return docs, PhraseIndex.open(spark, path)


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_match_brute_force(spark, dense, slop):
    docs, index = dense
    phrases = [
        (str(n), make_text(100 + n, 1 + n % 6, vocabulary=6).split()) for n in range(30)
    ]
    queries_df = create_partitioned_df(
        spark,
        [*phrases, phrases[0], ("empty", []), ("null", None)],
        "item_id string, terms array<string>",
    )
    expected = [
        (doc_id, item_id, *span)
        for doc_id, text in docs
        for item_id, phrase in phrases
        for span in find_phrase_matches(text.split(), phrase, slop)
    ]
    assert collect_sorted_rows(
        find_phrases(index, queries_df, slop, per_task=12), "*"
    ) == sort_rows(expected)


def test_contamination_report_matches_brute_force_on_edge_cases(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("panelcast.operators.joins.BROADCAST_BYTES", 0)
    question = make_text(1, 30).split()
    items = [
        (10, " ".join(question)),
        (9, " ".join(question[5:20])),
        (9, " ".join(question[5:20])),
        (3, "It's 1"),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (None, make_text(9007, 12)),
        (6, "école"),
        (7, make_text(9005, 2000)),
    ]
    docs = make_edge_case_docs() + [
        (1, f"{make_text(2, 5)} {', '.join(question).upper()}."),
        (2, " ".join([*question[:12], "gap", *question[15:]])),
        (3, " ".join(question[:9])),
        (4, " ".join(question[9:18])),
    ]

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        words = extract_terms(text)
        hits = set()
        matched_ids = set()
        for item_id, terms in (
            (item_id, extract_terms(text))
            for item_id, text in items
            if extract_terms(text)
        ):
            ngram_size = min(len(terms), 10)
            ngrams = {
                tuple(terms[start : start + ngram_size])
                for start in range(len(terms) - ngram_size + 1)
            }
            for start in (
                start
                for start in range(len(words))
                if tuple(words[start : start + ngram_size]) in ngrams
            ):
                hits.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
        spans = zip(
            sorted(n for n in hits if n - 1 not in hits),
            sorted(n + 1 for n in hits if n + 1 not in hits),
        )
        return (
            doc_id,
            len(words),
            len(hits),
            list(spans),
            sorted(map(str, matched_ids - {None})),
            bool(hits),
        )

    result = find_contamination(
        build_index(create_partitioned_df(spark, docs)),
        create_partitioned_df(spark, items, ITEM_SCHEMA),
    ).collect()
    actual = [
        (*row[:3], [(span.start, span.end) for span in row.spans], *row[4:])
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(build_expected_row(*doc) for doc in docs)


def test_materialized_rows_scale_with_ngrams_and_matches_not_segment_count(
    spark, monkeypatch
):
    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    # Every segment contains every word, so no segment can be pruned by term.
    docs = [(n, make_text(n, 400, vocabulary=20)) for n in range(60)]
    row_counts = []
    items = [(n, make_text(1000 + n, 29, vocabulary=20)) for n in range(100)] + [
        (100, make_text(7, 12, vocabulary=20))
    ]
    index = build_index(create_partitioned_df(spark, docs), segment_bytes=2000)
    monkeypatch.setattr(phrase_index, "materialize", materialize_and_count)
    contaminated_df = find_contamination(
        index, create_partitioned_df(spark, items, ITEM_SCHEMA)
    ).filter("contaminated")
    assert collect_sorted_rows(contaminated_df, "doc_id", "n_hit", "item_ids") == [
        (7, 12, ["100"])
    ]
    assert (
        index.documents.select("segment").distinct().count() == 60
        and max(row_counts) == 100 * 20 + 3
    )


def test_empty_tables(spark):
    docs = create_partitioned_df(spark, [(1, "some words"), (2, None)])
    assert (
        drop_contaminated(docs, create_partitioned_df(spark, [], ITEM_SCHEMA))
        .orderBy("doc_id")
        .collect()
        == docs.collect()
    )
    assert (
        drop_contaminated(
            docs.limit(0),
            create_partitioned_df(spark, [(1, "some words")], ITEM_SCHEMA),
        ).collect()
        == []
    )


def test_benchmark_overlap_job_matches_reference_sql(spark, medium_dir):
    expected = run_duckdb_query(BENCHMARK_OVERLAP_SQL, medium_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(jobs.measure_benchmark_overlap(spark, medium_dir), expected)
