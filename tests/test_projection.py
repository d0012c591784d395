"""Tests for the projection method, using hand-computed examples."""

from __future__ import annotations

import math

import pytest

from panelcast import Settings
from panelcast.operators import donors, imputation, panel, pricing
from panelcast.operators.ratio_model import RatioModel
from panelcast.plans import outputs, steps
from panelcast.settings import DEFAULT_SETTINGS
from tests.builders import (
    NAN,
    make_dataframe,
    make_feed_line,
    make_site,
    table,
    values,
    write_inputs,
)


def monthly(spark, lines, settings=DEFAULT_SETTINGS):
    return panel.build_monthly_panel(table(spark, "panel_feed", lines), settings)


def get_imputed_rows(spark, lines, settings=DEFAULT_SETTINGS):
    observed_df = monthly(spark, lines, settings)
    return imputation.impute(
        observed_df, imputation.pivot_sales_by_year(observed_df, settings), settings
    ).filter("flag1 = 1")


def test_panel_aggregates_market_sales_and_takes_first_non_null_location(
    spark, tmp_path
):
    lines = [
        make_feed_line(
            packid="4777501", sales=NAN, units=None, province=None, city="first"
        ),
        make_feed_line(
            packid="5890601", sales=-4.0, units=None, province="second", city="second"
        ),
        make_feed_line(market="oad"),
        make_feed_line(molecule="ALPHA "),
        make_feed_line(molecule="BETA"),
    ]
    molecules = [{"molecule": "alpha", "molecule_cn": "甲"}] * 2 + [
        {"molecule": "beta"}
    ]
    result_df = outputs.normalize_panel(
        spark, write_inputs(tmp_path, panel_feed=lines, market_molecules=molecules)
    )
    assert values(result_df, "packid", "province", "city", "units", "sales") == [
        ("5890601", "second", "first", 0.0, -4.0)
    ]


def test_out_of_range_growth_is_reset_not_clipped(spark):
    totals_df = make_dataframe(
        spark,
        "a double, b double",
        [(0, 0), (0, 5), (100, 5), (1, 11), (1, -2), (10, 1), (1, 10), (1, 2)],
    )
    growth_df = totals_df.select(
        imputation.growth_ratio_or_default("a", "b", DEFAULT_SETTINGS)
    )
    assert [row[0] for row in growth_df.collect()] == [1, 1, 1, 1, 1, 0.1, 10, 2]


def test_missing_months_are_imputed_in_both_directions_using_continuing_site_growth(
    spark,
):
    continuing_site_lines = [
        make_feed_line(date, sales)
        for date, sales in [
            ("201901", 10.0),
            ("201902", 10.0),
            ("202001", 20.0),
            ("202002", 20.0),
        ]
    ]
    churned_site_lines = [
        make_feed_line("201901", 5.0, pchc="left", district=None),
        make_feed_line("201902", -1.0, pchc="left", district=None),
    ]
    new_site_lines = [
        make_feed_line("202001", 8.0, pchc="joined"),
        make_feed_line("202003", 0.0, pchc="joined"),
    ]
    sparse_site_lines = [
        make_feed_line("201901", pchc="thin"),
        make_feed_line("201802", pchc="thin"),
    ]
    assert values(
        get_imputed_rows(
            spark,
            continuing_site_lines
            + churned_site_lines
            + new_site_lines
            + sparse_site_lines,
        ),
        "pchc",
        "date",
        "quarter",
        "sales",
    ) == [
        ("joined", "201901", "2019Q1", 4.0),
        ("joined", "201903", "2019Q1", 0.0),
        ("left", "202001", "2020Q1", 10.0),
        ("left", "202002", "2020Q1", -2.0),
    ]


def test_imputation_respects_custom_settings(spark):
    settings = Settings(
        baseline_year="2022", current_year="2023", quarters=("2023Q4",), min_months=1
    )
    assert values(
        get_imputed_rows(
            spark, [make_feed_line("202212"), make_feed_line("201901")], settings
        ),
        "date",
        "sales",
    ) == [("202312", 10.0)]


def ratio_model(spark, sites, sales):
    site_rows = [
        (pchc, "P", city, "D", est, "S", city == "C", copies)
        for pchc, city, est, copies in sites
    ]
    sales_rows = [
        ("2020", "2020Q1", "P", city, district, pchc, "OAD", "A1", "ALPHA", "1", value)
        for pchc, city, district, value in sales
    ]
    location_schema = "province string, city string, district string"
    pack_schema = "market string, atc3 string, molecule string, packid string"
    return RatioModel(
        make_dataframe(
            spark,
            f"year string, quarter string, {location_schema}, pchc string, {pack_schema}, sales double",
            sales_rows,
        ),
        make_dataframe(
            spark,
            f"pchc string, {location_schema}, est double, segment string, calibration boolean, copies long",
            site_rows,
        ),
    )


def test_unobserved_site_sales_are_estimated_as_income_times_slope(spark):
    sites = [("c1", "C", 100, 1), ("c2", "C", 300, 1)]
    sites += [
        ("returned", "X", 50, 1),
        ("twice", "X", 10, 2),
        ("moved", "X", 20, 1),
        ("debt", "X", -99, 1),
        ("blank", "X", None, 1),
    ]
    model = ratio_model(
        spark,
        sites,
        [
            ("c1", "C", "D", 40),
            ("returned", "X", "D", -5),
            ("moved", "X", "elsewhere", 999),
        ],
    )
    assert values(model.parameters(), "frame_rows", "observed_rows", "slope") == [
        (2, 1, 0.2)
    ]
    assert values(model.city_sales(), "city", "sales") == [
        ("C", 40 + 60),
        ("X", 2 * 2 + 4),
    ]
    assert values(model.site_sales(), "pchc", "observed_sales", "estimated_sales") == [
        ("c1", 40, 0),
        ("c2", 0, 60),
        ("moved", 0, 4),
        ("twice", 0, 4),
    ]


def test_negative_slope_projects_only_sites_with_negative_income(spark):
    model = ratio_model(
        spark,
        [("c1", "C", 250, 1), ("c2", "C", 100, 1), ("c3", "C", -50, 1)],
        [("c1", "C", "D", -10)],
    )
    assert values(model.city_sales(), "sales") == [5]


@pytest.mark.parametrize("income", [1e18, -1e18, math.inf])
def test_extreme_income_of_observed_site_does_not_affect_city_sales(spark, income):
    sites = [("c1", "C", 100, 1), ("huge", "X", income, 1), ("unobserved", "X", 50, 1)]
    model = ratio_model(spark, sites, [("c1", "C", "D", 40), ("huge", "X", "D", 7)])
    assert values(model.city_sales(), "city", "sales") == [("C", 40), ("X", 27)]
    assert values(model.site_sales(), "pchc", "sales") == [
        ("c1", 40),
        ("huge", 7),
        ("unobserved", 20),
    ]


def test_rounding_error_adds_no_sales_to_fully_observed_city(spark):
    sites = [("c1", "C", 100, 1)] + [(f"x{n}", "X", 0.1 * n, 1) for n in range(1, 30)]
    sales = [("c1", "C", "D", 40)] + [(f"x{n}", "X", "D", 0) for n in range(29, 0, -1)]
    assert values(ratio_model(spark, sites, sales).city_sales(), "city") == ["C"]


def test_default_tier_differs_for_missing_values_and_unlisted_cities(spark, tmp_path):
    register = [
        make_site(city, city=city) for city in ("absent", "blank", "filled", "two")
    ] + [make_site("no pop", pop=None)]
    city_tier_pairs = [
        ("blank", NAN),
        ("filled", None),
        ("filled", 3.0),
        ("two", 2.0),
        ("two", 4.0),
        ("two", 2.0),
    ]
    tiers = [{"city": city, "city_tier": tier} for city, tier in city_tier_pairs]
    cities_df = steps.city_universe(
        spark, write_inputs(tmp_path, site_register=register, city_tiers=tiers)
    )
    assert values(cities_df, "city", "tier") == [
        ("absent", 1),
        ("blank", 5),
        ("filled", 3),
        ("two", 2),
        ("two", 4),
    ]


def test_nearest_donors_are_matched_within_tier_and_include_ties(spark, either_size):
    donor_rows = [
        ("zero", 1, 0),
        ("ten", 1, 10),
        ("twenty", 1, 20),
        (None, 1, 20),
        ("other tier", 2, 15),
    ]
    recipient_rows = [
        ("midway", 1, 15),
        ("below all", 1, -7),
        ("near ten", 1, 11),
        ("no donor", 3, 15),
    ]
    schema = "city string, tier double, est double"
    cities_df = make_dataframe(spark, schema, donor_rows + recipient_rows).selectExpr(
        "*", "'P' AS province"
    )
    sales_df = make_dataframe(spark, schema, donor_rows).selectExpr(
        "*", "'P' AS province", "'OAD' AS market", "1D AS sales"
    )
    pairs_df = donors.build_donor_pairs(
        donors.match_nearest_incomes(cities_df, sales_df), donors.donor_cities(sales_df)
    )
    assert values(pairs_df, "city", "donor_city", "slope") == [
        (None, None, 1),
        (None, "twenty", 1),
        ("below all", "zero", 1),
        ("midway", None, 0.75),
        ("midway", "ten", 1.5),
        ("midway", "twenty", 0.75),
        ("near ten", "ten", 1.1),
        ("other tier", "other tier", 1),
        ("ten", "ten", 1),
        ("twenty", None, 1),
        ("twenty", "twenty", 1),
        ("zero", "zero", 1),
    ]


def test_unsampled_cities_use_donor_sales_scaled_by_capped_slope(spark, tmp_path):
    register = [
        make_site("S1", 100.0),
        make_site("a", 200.0, city="A"),
        make_site("b", 300.0, city="B"),
        make_site("z", 1000.0, city="Z"),
    ]
    input_dir = write_inputs(
        tmp_path,
        panel_feed=[make_feed_line()],
        site_register=register,
        city_segments=[{"city": "C", "seg_up": "S"}],
    )
    projected = values(
        outputs.project_universe(spark, input_dir), "city", "flag", "sales"
    )
    assert projected == [
        ("A", 1, 20),
        ("B", 1, 30),
        ("C", 0, 10),
        ("Z", 1, pytest.approx(79)),
    ]


def test_prices_fall_back_level_by_level(spark):
    lines = [
        make_feed_line("202001", 10.0),
        make_feed_line("202004", 30.0),
        make_feed_line("202002", -5.0),
        make_feed_line("202007", 999.0),
    ]
    lines += [
        make_feed_line("202001", 50.0, pchc="S2", city=None),
        make_feed_line("202001", 120.0, pchc="S3", province="Q"),
    ]
    price_lookup = pricing.price_book(
        pricing.compute_level_prices(monthly(spark, lines), DEFAULT_SETTINGS)
    )
    lookup_keys = [
        (quarter, *location)
        for location in [("P", "C"), ("P", "other"), (None, None)]
        for quarter in ("2020Q1", "2020Q3")
    ]
    df = make_dataframe(
        spark,
        "quarter string, province string, city string",
        [*lookup_keys, ("2020Q1", "P", None)],
    )
    df = df.selectExpr(
        "*",
        "'2020' AS year",
        "'OAD' AS market",
        "explode(array('0000101', 'unsold')) AS packid",
    )
    prices_df = pricing.with_price(df, price_lookup).select("level", "price").distinct()
    assert values(prices_df, "level", "price") == [
        (0, None),
        (1, 10),
        (1, 50),
        (2, 20),
        (3, 30),
        (4, 30),
        (5, 60),
        (6, 52.5),
    ]
