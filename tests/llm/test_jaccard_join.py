"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import minhash
from panelcast.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_similarity_classes,
)
from tests.llm.corpora import (
    apply_random_edits,
    create_partitioned_df,
    find_connected_components,
    sort_rows,
    make_edge_case_docs,
    make_text,
    collect_sorted_rows,
    split_words,
)


def brute_force_jaccard_join(docs: list[tuple]) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = split_words(text and text.lower())
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = enumerate(get_shingles(text) for _, text in docs)
    edges = [
        (i, j)
        for (i, x), (j, y) in itertools.combinations(shingle_sets, 2)
        if x & y and 5 * len(x & y) >= 4 * len(x | y)
    ]
    components = find_connected_components(edges)
    degrees = Counter(itertools.chain(*edges))
    member_ids = [
        {docs[member][0] for member in components[index] | {index}} - {None}
        for index in range(len(docs))
    ]
    return sort_rows(
        (doc_id, min(member_ids[index], default=None), degrees[index])
        for index, (doc_id, _) in enumerate(docs)
    )


def test_min_required_matches_is_where_posterior_crosses_tolerance():
    grid = np.linspace(0, 1, 200_001)

    def compute_posterior(matches: int) -> float:
        density = grid**matches * (1 - grid) ** (64 - matches)
        return density[grid >= 0.8].sum() / density.sum()

    min_matches = minhash.min_required_matches(64, 0.8, 1e-4)
    assert compute_posterior(min_matches - 1) < 1e-4 <= compute_posterior(min_matches)


@pytest.mark.parametrize(
    "kept_words, similarity, survivors", [(84, 0.8, 500), (44, 0.4, 0)]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    kept_words, similarity, survivors
):
    texts = [
        make_text(seed, length) for length in (104, kept_words) for seed in range(500)
    ]
    shingles, offsets = minhash.shingle_hashes(pa.array(texts), 5)
    signatures = minhash.compute_signatures(shingles, offsets[:-1], 160)
    match_rates = (signatures[:500] == signatures[500:]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(similarity, abs=0.01)
    assert match_rates.var() == pytest.approx(
        similarity * (1 - similarity) / 160, rel=0.25
    )
    assert (
        len(
            minhash.prune_candidate_pairs(
                signatures,
                np.arange(500),
                np.arange(500, 1000),
                JoinSettings().hurdles(),
            )[0]
        )
        == survivors
    )


def test_clusters_spanning_multiple_tiles_match_brute_force(
    spark, as_if_large, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    texts = [apply_random_edits(make_text(0, 150), n, n % 5) for n in range(70)]
    texts += [
        apply_random_edits(make_text(1 + n % 15, 120), n, n % 4) for n in range(45)
    ]
    texts += [f"{make_text(50, 80)} {make_text(100 + n, 5 + n)}" for n in range(25)]
    texts += itertools.accumulate(
        range(20),
        lambda text, seed: apply_random_edits(text, seed, 2),
        initial=make_text(60, 120),
    )
    docs = list(enumerate(texts))
    result_df = find_similarity_classes(
        create_partitioned_df(spark, docs), JoinSettings(tile_rows=12, tile_bytes=8000)
    )
    assert collect_sorted_rows(result_df, "*") == brute_force_jaccard_join(docs)


def test_edge_case_rows_and_threshold_boundary_match_brute_force(spark):
    docs = make_edge_case_docs() + [
        (1, None),
        (2, ""),
        (3, "Two words"),
        (4, "two\nWORDS "),
        (5, "two words more"),
    ]
    docs += [
        (6, make_text(6, 104)),
        (7, make_text(6, 84)),
        (8, make_text(8, 104)),
        (9, make_text(8, 83)),
    ]
    docs += [
        (10, apply_random_edits(make_text(9005, 40_000), 1, 50)),
        (11, make_text(9009, 70)),
    ]
    assert collect_sorted_rows(
        find_similarity_classes(create_partitioned_df(spark, docs)), "*"
    ) == brute_force_jaccard_join(docs)


def test_handles_empty_input(spark):
    docs_df = create_partitioned_df(spark, [])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (
        deduplicated_df.collect() == [] and deduplicated_df.columns == docs_df.columns
    )
