"""Tests that compare hard-negative mining with brute-force scoring of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col, lit

from panelcast.llm.bit_codes import BinaryCodes, QuantizedQueries, Rotation
from panelcast.llm.hard_negatives import MiningSettings, mine_hard_negatives
from tests.llm.corpora import create_partitioned_df, sort_rows, collect_sorted_rows
from tests.llm.embeddings import SCHEMA, Row, clustered, integers, make_edge_case_rows


def brute_force_hard_negatives(
    rows: list[Row], anchor_stride: int, mining: MiningSettings
) -> list[tuple]:
    valid_rows = [
        row
        for row in ((vec_id, integers(vector), label) for vec_id, vector, label in rows)
        if None not in row
    ]
    result = []
    for anchor_id, anchor, anchor_label in (
        row for row in valid_rows if row[0] % anchor_stride == 0
    ):
        scored = [
            (sum(x * y for x, y in zip(anchor, vector)), vec_id, label)
            for vec_id, vector, label in valid_rows
        ]
        ranked = sorted(
            (row for row in scored if row[1] != anchor_id),
            key=lambda row: (-row[0], row[1]),
        )
        for positive_score, positive_id, _ in [
            row for row in ranked if row[2] == anchor_label
        ][: mining.positives]:
            low, high = (percent * positive_score for percent in mining.band)
            negatives = [
                row
                for row in ranked
                if row[2] != anchor_label and low <= 100 * row[0] <= high
            ][: mining.negatives]
            result += [
                (anchor_id, positive_id, n + 1, row[1], positive_score, row[0])
                for n, row in enumerate(negatives)
            ]
    return sort_rows(result)


def collect_hard_negatives(
    spark, rows: list[Row], anchor_stride: int, mining: MiningSettings
) -> list[tuple]:
    df = create_partitioned_df(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(["vector", "is_anchor", "bits", "rank"], lit(1))
    )
    result = mine_hard_negatives(df, col("vec_id") % anchor_stride == 0, mining)
    return collect_sorted_rows(result, *result.columns)


@settings(deadline=None)
@given(
    arrays(np.int64, (6, 128), elements=st.integers(-(2**22), 2**22)), st.integers(0, 9)
)
def test_score_bounds_contain_exact_score(vectors, seed):
    rotated = Rotation.draw(128, seed)(vectors)
    lower_bounds, upper_bounds = QuantizedQueries(rotated).intervals(
        BinaryCodes.of(rotated)
    )
    scores = vectors @ vectors.T
    assert (lower_bounds <= scores).all() and (scores <= upper_bounds).all()


def test_score_bounds_prune_most_rows_from_other_clusters():
    vectors = np.array(
        [integers(vector) for _, vector, _ in clustered(500, 64, spread=0.2)]
    )
    rotated = Rotation.draw(64, 0)(vectors)
    _, upper_bounds = QuantizedQueries(rotated[:5]).intervals(BinaryCodes.of(rotated))
    fifth_best = np.sort(vectors[:5] @ vectors.T)[:, [-5]]
    assert (upper_bounds < fifth_best).mean() > 0.7


@pytest.mark.parametrize(
    "count, dimensions, every, mining",
    [
        (3300, 8, 40, MiningSettings()),
        (300, 70, 10, MiningSettings(2, 7, (50, 95), pass_components=2000, seed=3)),
    ],
)
def test_mining_matches_brute_force(spark, count, dimensions, every, mining):
    rows = clustered(count, dimensions)
    # A third of the rows share one vector.
    rows = [
        (vec_id, rows[0][1] if vec_id % 9 < 3 else vector, label)
        for vec_id, vector, label in rows
    ]
    expected = brute_force_hard_negatives(rows, every, mining)
    assert (
        len(expected) > 100
        and collect_hard_negatives(spark, rows, every, mining) == expected
    )


def test_mining_matches_brute_force_on_edge_cases(spark):
    rows = clustered(20, 64) + make_edge_case_rows(64)
    assert collect_hard_negatives(
        spark, rows, 1, MiningSettings()
    ) == brute_force_hard_negatives(rows, 1, MiningSettings())


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0), (3, [1.0], 0)]])
def test_returns_empty_result_without_rows_or_anchors(spark, rows):
    assert collect_hard_negatives(spark, rows, 2, MiningSettings()) == []
