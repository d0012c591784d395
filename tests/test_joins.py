"""Tests for joins on composite keys."""

from __future__ import annotations

import re

import pytest

from panelcast.operators.joins import null_safe_join, replace_matching
from tests.builders import make_dataframe
from tests.test_plans import get_physical_plan

# Spark's hash functions skip nulls, so the first two left-side keys collide.
LEFT_ROWS = [("x", None, 1), (None, "x", 2), (None, None, 3)]
RIGHT_ROWS = [("x", None, 10), ("x", None, 11), (None, None, 30), ("y", "z", 40)]
EXPECTED_MATCHES = {("x", None, 1, 10), ("x", None, 1, 11), (None, None, 3, 30)}
LEFT_ONLY = (None, "x", 2, None)
RIGHT_ONLY = ("y", "z", None, 40)


def has_single_sort_key(df) -> bool:
    sort_nodes = re.findall(r"Sort \[.*", get_physical_plan(df))
    return bool(sort_nodes) and all(node.count(" ASC ") == 1 for node in sort_nodes)


@pytest.mark.parametrize(
    "how, unmatched",
    [("inner", []), ("left", [LEFT_ONLY]), ("full", [LEFT_ONLY, RIGHT_ONLY])],
)
def test_composite_key_join_sorts_by_hash_and_compares_all_keys(
    spark, as_if_large, how, unmatched
):
    left_df = make_dataframe(spark, "a string, b string, n int", LEFT_ROWS)
    right_df = make_dataframe(spark, "a string, b string, m int", RIGHT_ROWS)
    joined_df = null_safe_join(left_df, right_df, ["a", "b"], how)
    assert has_single_sort_key(joined_df)
    assert sorted(map(tuple, joined_df.collect()), key=str) == sorted(
        [*EXPECTED_MATCHES, *unmatched], key=str
    )


def test_equal_keys_of_different_types_match(spark):
    left_df = make_dataframe(spark, "a string, b int", [("x", 1)])
    right_df = make_dataframe(spark, "a string, b long", [("x", 1)])
    assert null_safe_join(left_df, right_df, ["a", "b"]).count() == 1


def test_replace_matching_keeps_existing_row_on_hash_collision(spark, as_if_large):
    existing_df, changes_df = (
        make_dataframe(spark, "a string, b string, n int", rows)
        for rows in (LEFT_ROWS, RIGHT_ROWS)
    )
    result_df = replace_matching(existing_df, changes_df, ["a", "b"])
    assert has_single_sort_key(result_df)
    assert sorted(row.n for row in result_df.collect()) == [2, 10, 11, 30, 40]
