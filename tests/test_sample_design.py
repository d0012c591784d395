"""Tests for calibration site influence and panel recruitment, using synthetic sites."""

from __future__ import annotations

import random

import pytest

from panelcast.models.influence import calibration_site_influence
from panelcast.reports.recruitment import (
    plan_panel_recruitment,
    select_sites_to_recruit,
)
from panelcast.specs import build_spec_sql
from tests.builders import (
    make_dataframe,
    make_feed_line,
    make_site,
    values,
    write_inputs,
)
from tests.compare import assert_same_rows, run_sql

UNIVERSE_SCHEMA = "pchc string, province string, city string, district string, est double, in_panel boolean"


def test_site_influences_slopes_of_packs_it_does_not_sell(spark, tmp_path):
    """Mean income is 200, so the slopes are 20 / 200 and 8 / 200, and unobserved site T2 is projected at 100 + 40.

    Excluding S1 gives slopes of 30 / 250 and 8 / 250. Excluding S2 changes the first to 10 / 150 and drops the second.
    """
    feed = [
        make_feed_line(sales=10.0),
        make_feed_line(sales=30.0, pchc="S2"),
        make_feed_line(sales=8.0, pchc="S2", packid="0000102"),
    ]
    feed += [
        make_feed_line(pchc="T1", city="T", packid=packid)
        for packid in ("0000101", "0000102")
    ]
    input_dir = write_inputs(
        tmp_path,
        panel_feed=[*feed, make_feed_line("202004", packid="0000103")],
        site_register=[
            make_site("S1"),
            make_site("S2", 300.0),
            make_site("S3", 200.0),
            make_site("T2", 1000.0, city="T"),
        ],
        city_segments=[
            {"city": "C", "district": "D", "seg_up": "S"},
            {"city": "T", "seg_up": "S"},
        ],
        analyst_rules=[{"kind": "calibration_city", "city": "C"}],
    )
    influence_df = calibration_site_influence(spark, input_dir)
    assert values(influence_df, *influence_df.columns) == [
        pytest.approx(("2020Q1", "S1", 1, 0, 140, 152, 152 / 140)),
        pytest.approx(("2020Q1", "S2", 2, 1, 140, 200 / 3, 200 / 3 / 140)),
        ("2020Q2", "S1", 1, 1, 0, 0, None),
    ]


def test_influence_matches_refit_with_two_calibration_cities_and_edge_case_incomes(
    spark, tmp_path, as_if_large
):
    rng = random.Random(3)
    incomes = [
        None,
        0.0,
        -700.0,
        -30.0,
        1e22,
        *(rng.uniform(1, 200) for _ in range(25)),
    ]
    register = [
        make_site(
            f"S{index}" if index else None,
            income,
            city="ABTU"[index % 4],
            district="DE"[index % 8 // 4],
        )
        for index, income in enumerate([*incomes, -50.0, -20.0])
    ]
    feed = [
        make_feed_line(
            date,
            rng.uniform(-30, 60),
            packid=rng.choice([None, *"12345678"]),
            atc3=rng.choice("XXXXY"),
        )
        | {column: site[column] for column in ("pchc", "city", "district")}
        for site in register[:20]
        for date in ("202001", "202004") * 3
    ]
    segments = [
        ("A", "D", "S"),
        ("A", "E", "S"),
        ("A", "E", "S"),
        ("B", "D", "S"),
        ("B", "D", None),
        ("B", "E", None),
    ]
    segments += [
        ("T", None, "S"),
        ("T", None, None),
        ("U", None, "S"),
        ("U", None, "S"),
    ]
    register[1]["est"] = -5000.0
    input_dir = write_inputs(
        tmp_path,
        panel_feed=feed,
        site_register=register,
        city_segments=[
            dict(zip(("city", "district", "seg_up"), segment)) for segment in segments
        ],
        analyst_rules=[{"kind": "calibration_city", "city": city} for city in "AB"],
    )
    expected = run_sql(build_spec_sql("calibration_site_influence"), input_dir)
    assert expected.num_rows == 20
    assert_same_rows(calibration_site_influence(spark, input_dir), expected)


def test_recruits_largest_sites_until_target_coverage_is_reached(spark, tmp_path):
    register = [
        make_site("S1", 10.0),
        make_site("b", 30.0),
        make_site("a", 30.0),
        make_site("c", 30.0),
        make_site("far", 5.0, province=None),
    ]
    register += [
        make_site(None),
        make_site("x", float("inf")),
        make_site("y", -50.0),
        make_site("z", city=None),
        make_site("T1", city="T"),
    ]
    input_dir = write_inputs(
        tmp_path,
        site_register=register,
        panel_feed=[make_feed_line(), make_feed_line(pchc="T1", city="T")],
    )
    selected_df = plan_panel_recruitment(spark, input_dir, target=0.5)
    assert values(
        selected_df, "pchc", "pick_no", "coverage_before", "coverage_after"
    ) == [("a", 1, 0.1, 0.4), ("b", 2, 0.4, 0.7), ("far", 1, 0, 1)]


def test_recruitment_stops_when_coverage_equals_target(spark, either_size):
    incomes = (0.1, 0.7, 1234.56, 1e308, 5e-324)
    sites = [
        (f"{income} {index:03d}", "P", str(income), None, income, index < 3)
        for income in incomes
        for index in range(400)
    ]
    selected_df = select_sites_to_recruit(
        make_dataframe(spark, UNIVERSE_SCHEMA, sites), 0.25
    )
    assert values(selected_df, "pchc", "pick_no", "coverage_after") == sorted(
        (f"{income} {index:03d}", index - 2, (index + 1) / 400)
        for income in incomes
        for index in range(3, 100)
    )
