"""Tests for the generic operators against brute-force references, covering ties, hot keys and extreme values."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id

from panelcast.operators import components
from panelcast.operators.components import connected_components
from panelcast.operators.joins import fan_out_join, null_safe_join, salted_left_join
from panelcast.operators.neighbours import find_nearest_neighbours
from panelcast.operators.ordered import compute_centred_ranks
from panelcast.operators.quantiles import approximate_percentiles, exact_quantile
from panelcast.operators.similar_names import find_closest_names
from tests.builders import make_dataframe, values
from tests.compare import assert_same_rows


def test_null_keys_match_each_other_but_not_empty_strings(spark):
    left = make_dataframe(spark, "k string, a int", [(None, 1), ("", 2)])
    right = make_dataframe(spark, "k string, b int", [(None, 3), ("x", 4)])
    assert values(null_safe_join(left, right, ["k"], "full"), "k", "a", "b") == [
        (None, 1, 3),
        ("", 2, None),
        ("x", None, 4),
    ]
    assert values(null_safe_join(left, right, ["k"], "anti"), "a") == [2]


def test_fan_out_join_matches_inner_join_and_distributes_hot_key(spark, either_size):
    left = make_dataframe(
        spark,
        "k string, a int",
        [(None, n) for n in range(400)] + [("cold", 0), ("alone", 0)],
    )
    right = make_dataframe(
        spark,
        "k string, b int",
        [(key, n) for key in (None, "cold") for n in range(60)],
    )
    joined = fan_out_join(left, right, ["k"], block=10)
    assert_same_rows(joined, null_safe_join(left, right, ["k"]))
    assert (
        max(values(joined.groupBy(spark_partition_id()).count(), "count"))
        < 400 * 60 / 3
    )


def test_salted_join_matches_left_join_and_distributes_matched_and_unmatched_hot_keys(
    spark, as_if_large
):
    left = make_dataframe(
        spark,
        "k string, a int",
        [(key, n) for key in (None, "unlisted") for n in range(500)] + [("cold", 0)],
    )
    right = make_dataframe(
        spark, "k string, b int", [(None, 1), ("cold", 2), ("unused", 3)]
    )
    joined = salted_left_join(left, right, left.groupBy("k").count(), block=10)
    assert_same_rows(joined, null_safe_join(left, right, ["k"], "left"))
    assert max(values(joined.groupBy(spark_partition_id()).count(), "count")) < 300


@pytest.fixture(scope="module")
def weighted_groups():
    rng = random.Random(1)
    return {
        "wide": [
            (rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300), rng.randint(1, 5))
            for _ in range(200)
        ],
        "narrow": [(1 + rng.random() * 1e-12, 1) for _ in range(200)] + [(1e9, 1)],
        "tied": [(0.0, 40), (-0.0, 40), (5.0, 1), (7.0, 8)] * 10,
        "four": [(1.0, 1), (2.0, 1), (3.0, 1), (10.0, 1)],
        None: [(42.0, 1)],
    }


def create_weighted_df(spark, groups):
    return make_dataframe(
        spark,
        "g string, v double, w long",
        [(name, *pair) for name, pairs in groups.items() for pair in pairs],
    )


@pytest.mark.parametrize("quantile", [0.5, 0.9])
def test_exact_quantile_matches_numpy(spark, either_size, weighted_groups, quantile):
    result = exact_quantile(
        create_weighted_df(spark, weighted_groups),
        ["g"],
        "v",
        col("w"),
        quantile,
        sortable_rows=3,
    )
    expected = {
        name: np.quantile(np.repeat(*zip(*pairs)), quantile)
        for name, pairs in weighted_groups.items()
    }
    assert dict(values(result, "g", "quantile")) == pytest.approx(
        expected, rel=1e-13, abs=0
    )


def test_approximate_percentiles_stay_within_rank_error_bound(spark, weighted_groups):
    percents = [0, 50, 90, 99, 100]
    df = create_weighted_df(spark, weighted_groups)
    result = approximate_percentiles(df, ["g"], "v", col("w"), percents, 0.02).collect()
    assert len(result) == len(weighted_groups) * len(percents)
    for row in result:
        samples = np.repeat(*zip(*weighted_groups[row.g]))
        assert row.percentile in samples and row.total == len(samples)
        assert (samples < row.percentile).mean() <= row.percent / 100 + 0.02
        assert (samples <= row.percentile).mean() >= row.percent / 100 - 0.02


def test_centred_ranks_match_pandas_average_ranks(spark, either_size, weighted_groups):
    expected = {}
    for name, pairs in weighted_groups.items():
        samples = pd.Series(np.repeat(*zip(*pairs)))
        expected |= {
            (name, value): rank - (len(samples) + 1) / 2
            for value, rank in zip(samples, samples.rank())
        }
    result = compute_centred_ranks(
        create_weighted_df(spark, weighted_groups), ["g"], "v", "w"
    ).collect()
    assert {(row.g, row.v): row.rank for row in result} == expected


def test_nearest_neighbours_match_brute_force(spark):
    rng = random.Random(2)
    points = [(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(150)]
    points += [(rng.gauss(3, 1e-3), rng.gauss(3, 1e-3)) for _ in range(100)] + [
        (1.0, 1.0)
    ] * 50
    candidates = [(1, n, *point) for n, point in enumerate(points)] + [
        (2, 0, 0.0, 1.0),
        (2, 1, 0.0, -1.0),
    ]
    queries = [(rng.gauss(1, 3), rng.gauss(1, 3)) for _ in range(100)] + [
        (1.0, 1.0),
        (3.0, 3.0),
        (500.0, 500.0),
    ]
    targets = [(1, n, *query) for n, query in enumerate(queries)] + [
        (2, 0, 0.0, 0.0),
        (3, 0, 0.0, 0.0),
    ]

    expected = []
    for group, target, *query in targets:
        nearest = sorted(
            (math.dist(query, point), candidate_id)
            for g, candidate_id, *point in candidates
            if g == group
        )[:3]
        expected += [
            (group, target, candidate_id, len(nearest)) for _, candidate_id in nearest
        ]
    result = find_nearest_neighbours(
        make_dataframe(spark, "g int, target int, x double, y double", targets),
        make_dataframe(spark, "g int, candidate int, x double, y double", candidates),
        ["g"],
        k=3,
        cell_size=8,
    )
    assert values(result, "g", "target", "candidate", "neighbours") == sorted(expected)


def test_connected_components_handle_long_chains_and_hubs(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(300)] + [(400, n) for n in range(400, 600)]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(200)]
    members = {node: {node} for node in range(1000)}
    for a, b in edges:
        merged = members[a] | members[b]
        members |= dict.fromkeys(merged, merged)
    result = connected_components(
        make_dataframe(spark, "node int", zip(members)),
        make_dataframe(spark, "a int, b int", edges),
    )
    assert values(result, "node", "least", "size") == [
        (node, min(component), len(component)) for node, component in members.items()
    ]


@pytest.mark.parametrize("few_links", [0, 40, 1000])
def test_connected_components_shuffle_only_above_edge_threshold(
    spark, as_if_large, monkeypatch, few_links
):
    plans, materialize = [], components.materialize

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(components, "materialize", materialize_spy)
    monkeypatch.setattr(components, "FEW_LINKS", few_links)
    edges = [(n, n + 1) for n in range(100) if n != 50] + [(200, 200)]
    result = components.least_linked(make_dataframe(spark, "a int, b int", edges))
    assert values(result, "node", "least") == [
        (n, 0 if n <= 50 else 51) for n in range(101)
    ]
    assert any("hashpartitioning" in plan for plan in plans) == (few_links < len(edges))


def edit_distance(a: str, b: str) -> int:
    previous_row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        row = [i]
        for j, y in enumerate(b, start=1):
            row.append(
                min(row[-1] + 1, previous_row[j] + 1, previous_row[j - 1] + (x != y))
            )
        previous_row = row
    return previous_row[-1]


@pytest.mark.parametrize("max_distance", [1, 3])
def test_closest_names_match_brute_force(spark, max_distance):
    rng = random.Random(4)
    words = sorted(
        {"".join(rng.choices("aAbc µ片😀", k=rng.randint(0, 13))) for _ in range(400)}
    )
    rng.shuffle(words)
    names, candidates = words[60:], words[:60]

    expected = []
    for name in names:
        by_distance = defaultdict(list)
        for candidate in candidates:
            by_distance[
                edit_distance(name.replace("a", "A"), candidate.replace("a", "A"))
            ].append(candidate)
        min_distance = min(by_distance)
        matches = [(name, match, min_distance) for match in by_distance[min_distance]]
        expected += matches if min_distance <= max_distance else [(name, None, None)]
    result = find_closest_names(
        make_dataframe(spark, "name string", zip(names)),
        make_dataframe(spark, "name string", zip(candidates)),
        max_distance,
    )
    assert values(result, "name", "candidate", "distance") == sorted(expected)
