"""Tests for audits and reports on small synthetic inputs, with hand-calculated expected results."""

from __future__ import annotations

import pytest

from panelcast.models import backtests
from panelcast.quality import lookups, prices, sites
from panelcast.reports import coverage
from panelcast.reports.market_table import build_market_table
from panelcast.settings import Settings
from tests.builders import NAN, make_feed_line, make_site, table, values, write_inputs


@pytest.fixture
def rows(spark, tmp_path):
    """Run a job on the given input tables and return its sorted rows. Unspecified tables are empty."""

    def run_job(job, **tables):
        result_df = job(spark, write_inputs(tmp_path, **tables))
        return values(result_df, *result_df.columns)

    return run_job


def test_calibration_slope_is_evaluated_on_sites_in_other_cities(rows):
    """A slope of 10 / 100 predicts 20 for T1 (actual 25) and 10 for T2 (actual -5). T3 has no income to predict from."""
    holdout_sites = {"T1": (200.0, 25.0), "T2": (100.0, -5.0), "T3": (None, 99.0)}
    assert rows(
        backtests.slope_transfer_error,
        panel_feed=[
            make_feed_line(),
            *(
                make_feed_line(sales=sales, pchc=code, city="T")
                for code, (_, sales) in holdout_sites.items()
            ),
        ],
        site_register=[
            make_site("S1"),
            *(
                make_site(code, income, city="T")
                for code, (income, _) in holdout_sites.items()
            ),
        ],
        city_segments=[
            {"city": "C", "district": "D", "seg_up": "S"},
            {"city": "T", "seg_up": "S"},
        ],
        analyst_rules=[{"kind": "calibration_city", "city": "C"}],
    ) == [("2020Q1", "P", "T", "S", 3, 2, 20, 30, 20, 20 / 30)]


def test_lookup_conflicts_use_same_keys_as_pipeline(rows):
    assert rows(
        lookups.lookup_key_conflicts,
        product_names=[{"pack_id": code} for code in ("101", "0000101", "00000101")],
        master_lines=[
            {"file_kind": "pack", "line_text": f"102|PILL|TAB|7|{size}|2001"}
            for size in (10, 20)
        ],
        city_tiers=[
            {"city": city, "city_tier": tier}
            for city, tier in zip("CCCTT", (1.0, 1.0, NAN, 1.0, 2.0))
        ],
        city_segments=[
            {"city": city, "district": district} for city in "CT" for district in "DE"
        ],
        delivery_labels=[
            {"atc3": "A1"},
            {"atc3": "A1", "province": "P"},
            {"province": "P"},
            {},
            {},
        ],
        analyst_rules=[{"kind": "calibration_city", "city": "C"}],
    ) == [
        ("category", "A1", None, 2),
        ("pack", "0000102", None, 2),
        ("place", None, "P", 2),
        ("product", "0000101", None, 2),
        ("segment", "T", None, 2),
        ("tier", "T", None, 2),
    ]


def test_unmatched_pack_report_flags_missing_reference_data(rows):
    file_kind_by_line = {
        "101|PILL|TAB|7|10|2001": "pack",
        "102|PILL|TAB|7|0|2001": "pack",
        "7|MAKER": "corp",
    }
    feed = [
        make_feed_line(),
        make_feed_line(packid="0000102"),
        make_feed_line(packid="0000102", pchc=None),
        make_feed_line("201901", packid="0000103"),
    ]
    assert rows(
        lookups.unmatched_pack_report,
        panel_feed=[*feed, make_feed_line("201812", packid="0000104")],
        product_names=[
            {"pack_id": code, "prd_desc": "PILL"} for code in ("101", "102", "102")
        ],
        master_lines=[
            {"file_kind": kind, "line_text": text}
            for text, kind in file_kind_by_line.items()
        ],
    ) == [
        ("0000102", 1, 20, True, False, True, True),
        ("0000103", 1, 10, False, False, False, False),
    ]


def test_reports_sales_that_conflict_with_first_reported_geography(rows):
    feed = [
        make_feed_line(),
        make_feed_line("202002", 7.0, district=None),
        make_feed_line("202004", -2.0, district=None),
        make_feed_line(pchc="S2", city="T"),
    ]
    assert rows(sites.site_geography_conflicts, panel_feed=feed) == [
        ("S1", "P", "C", None, "P", "C", "D", 2, 5)
    ]


def test_price_outliers_require_five_observations_and_over_3x_deviation_from_median(
    rows,
):
    prices_by_pack = {
        "0000101": (3.0, 4.0, 10.0, 14.0, 36.0, 37.0),
        "0000102": (1.0, 1.0, 1.0, 100.0, -1.0),
    }
    feed = [
        make_feed_line(sales=price, pchc=f"S{n}", packid=pack)
        for pack in prices_by_pack
        for n, price in enumerate(prices_by_pack[pack])
    ]
    outliers = [row[-3:] for row in rows(prices.price_outliers, panel_feed=feed)]
    assert outliers == [("0000101", 3, 12), ("0000101", 37, 12)]


def test_coverage_rollup_distinguishes_null_city_from_subtotal(rows):
    register = [
        make_site("S1"),
        make_site("S2", 300.0),
        make_site("S3", -200.0, city=None),
        make_site("S4", None, province="Q"),
    ]
    assert rows(
        coverage.panel_coverage,
        panel_feed=[make_feed_line()],
        site_register=[*register, make_site(None)],
    ) == [
        ("city", "P", None, 1, 0, -200, 0, None),
        ("city", "P", "C", 2, 1, 400, 100, 0.25),
        ("city", "Q", "C", 1, 0, 0, 0, None),
        ("national", None, None, 4, 1, 200, 100, 0.5),
        ("province", "P", None, 3, 1, 200, 100, 0.5),
        ("province", "Q", None, 1, 0, 0, 0, None),
    ]


def test_imputation_share_includes_month_imputed_from_prior_year(rows):
    """Sales grew from 25 to 50, so the prior March's sales of 5 are imputed as 10."""
    sales_by_month = {
        "201901": 10.0,
        "201902": 10.0,
        "201903": 5.0,
        "202001": 25.0,
        "202002": 25.0,
    }
    assert rows(
        coverage.imputation_share,
        panel_feed=[
            make_feed_line(*month_and_sales)
            for month_and_sales in sales_by_month.items()
        ],
    ) == [
        ("2019", "2019Q1", "P", "C", "ALPHA", 3, 0, 0, 25, 0, 0),
        ("2020", "2020Q1", "P", "C", "ALPHA", 3, 1, 1, 60, 10, 10 / 60),
    ]


def test_price_source_mix_groups_sales_by_fallback_level(rows):
    """Only the first line has units. Its price applies at city, province and national level, but not to other packs."""
    feed = [
        make_feed_line(),
        make_feed_line(sales=30.0, units=None, packid="0000102"),
        make_feed_line("202004", 20.0, units=None),
    ]
    feed += [
        make_feed_line(sales=60.0, units=None, pchc="T1", city="T"),
        make_feed_line(units=None, pchc="U1", city="U", province="Q"),
    ]
    segments = [{"city": city, "seg_up": "S"} for city in "CTU"]
    assert rows(coverage.price_source_mix, panel_feed=feed, city_segments=segments) == [
        ("2020Q1", "P", 0, 0, 1, 30, 0.3),
        ("2020Q1", "P", 0, 1, 1, 10, 0.1),
        ("2020Q1", "P", 0, 3, 1, 60, 0.6),
        ("2020Q1", "Q", 0, 5, 1, 10, 1),
        ("2020Q2", "P", 0, 2, 1, 20, 1),
    ]


def test_market_table_distinguishes_null_labels_from_subtotals(spark):
    sales_rows = [
        ("K", "PILL", "2019", 7.0),
        ("K", "PILL", "2020Q1", 15.0),
        ("K", "PILL", "2020Q1", 15.0),
    ]
    sales_rows += [
        ("K", "PILL", "2020Q2", 45.0),
        ("K", None, "2020Q1", -10.0),
        ("K", None, "2020Q2", 5.0),
    ]
    sales_rows += [(None, "DROPS", "2020Q2", None), ("OLD", "PILL", "2019Q4", 99.0)]
    records = [
        dict(zip(("category", "prod_desc", "date", "value"), row), molecule_desc="M")
        for row in sales_rows
    ]
    dashboard_df = table(spark, "dashboard_history", records)
    market_df = build_market_table(dashboard_df)
    null_metrics = (None,) * 6
    assert values(market_df, *market_df.columns[5:]) == [
        ("category", None, None, None, *null_metrics),
        ("category", "K", None, None, 7, 20, 50, 1, 1, 2.5),
        ("market", None, None, None, 7, 20, 50, 1, 1, 2.5),
        ("molecule", None, "M", None, *null_metrics),
        ("molecule", "K", "M", None, 7, 20, 50, 1, 1, 2.5),
        ("product", None, "M", "DROPS", *null_metrics),
        ("product", "K", "M", None, None, -10, 5, -0.5, 0.1, None),
        ("product", "K", "M", "PILL", 7, 30, 45, 1.5, 0.9, 1.5),
    ]
    first_quarter_df = build_market_table(
        dashboard_df, Settings(quarters=("2020Q1",))
    ).filter("level = 'market'")
    assert values(first_quarter_df, *first_quarter_df.columns[9:]) == [(7, 20, 1, None)]
