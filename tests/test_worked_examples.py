"""Test jobs on small synthetic inputs against expected rows calculated by hand, independently of the SQL statements."""

from __future__ import annotations

import csv
import json
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from panelcast.cli import main
from panelcast.models import backtests, sensitivity
from panelcast.plans import handover, outputs, steps
from panelcast.quality import audits, feed, lookups, profile, release, sites
from panelcast.reports import coverage, market, provenance
from panelcast.settings import Settings
from tests.builders import (
    NAN,
    make_delivery_row,
    make_feed_line,
    read_inputs,
    make_site,
    values,
    write_inputs,
)
from tests.compare import assert_same_rows

CALIBRATION_RULE = {"kind": "calibration_city", "city": "C"}
MASTER_LINES = [
    {"file_kind": "pack", "line_text": "101|PILL|TAB 10|7|10|2001"},
    {"file_kind": "pack", "line_text": "102|PILL|TAB 20|7|20|2001"},
    {"file_kind": "corp", "line_text": "7|MAKER"},
]


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given input tables, leaving all other inputs empty."""
    return lambda job, **tables: job(spark, write_inputs(tmp_path / "in", **tables))


def make_two_year_lines(
    pchc: str, baseline_sales: float, current_sales: float
) -> list[dict]:
    """Build feed lines for January and February of both years, so the site qualifies as a continuous reporter."""
    sales_by_year = {2019: baseline_sales, 2020: current_sales}
    return [
        make_feed_line(f"{year}0{month}", sales, pchc=pchc)
        for year, sales in sales_by_year.items()
        for month in (1, 2)
    ]


def test_site_name_maps_to_first_code_and_geography_prefers_official_names(run):
    register = [
        make_site("a", hospital="One", district=None),
        make_site("b", hospital="One", district=None),
        make_site("c", hospital_alias="One", district=None),
        make_site("a", hospital_alias="Uno", city="B", district="E"),
        make_site(None, hospital="Two"),
    ]
    mapping_df = run(steps.site_name_mapping, site_register=register)
    assert values(mapping_df, "hospital", "pchc", "official") == [
        ("One", "a", True),
        ("One", "c", False),
        ("Uno", "a", False),
    ]
    geography_df = run(steps.site_geography, site_register=register)
    assert values(geography_df, "pchc", "city", "district") == [
        ("a", "C", "E"),
        ("c", "C", None),
    ]


def test_feed_qc_report_counts_sites_by_city_and_fans_out_on_duplicate_product_names(
    run,
):
    lines = [
        make_feed_line("201901"),
        make_feed_line("201901", NAN, pchc=None),
        make_feed_line("201901", packid="4777501", province="Q"),
        make_feed_line(),
    ]
    product_names = [{"pack_id": "101", "prd_desc": "PILL"}] * 2 + [
        {"pack_id": "5890601", "prd_desc": "NEW"}
    ]
    report_df = run(
        outputs.feed_qc_report, panel_feed=lines, product_names=product_names
    )
    assert values(report_df, "province", "prd_desc", "pchc_n", "units", "sales") == [
        ("P", "PILL", 2, 4, 20),
        ("Q", None, 2, 1, 10),
    ]


def test_continuity_counts_distinct_months_per_reported_location(run):
    lines = [
        make_feed_line("201810"),
        make_feed_line("201901"),
        make_feed_line("201901", packid="2"),
        make_feed_line("201903", 0.0),
    ]
    lines += [make_feed_line("202001"), make_feed_line("202002", district="E")]
    continuity_df = run(steps.panel_continuity, panel_feed=lines)
    assert values(
        continuity_df,
        "district",
        "qtr",
        "months_2019",
        "months_2020",
        "cnt_min",
        "cnt_max",
    ) == [
        ("D", "Q1", 2, 1, 1, 2),
        ("D", "Q4", 0, 0, 0, 0),
        ("E", "Q1", 0, 1, 0, 1),
    ]


def test_site_universe_prefers_earliest_reported_location(run):
    lines = [
        make_feed_line(city="later", district=None),
        make_feed_line("201901", city="earlier", district=None),
        make_feed_line(pchc=None),
    ]
    universe_df = run(
        steps.site_universe,
        panel_feed=lines,
        site_register=[make_site("S1", district="R"), make_site("S2", 5.0)],
    )
    assert values(universe_df, "pchc", "city", "district", "est", "in_panel") == [
        (None, "C", "D", None, True),
        ("S1", "earlier", "R", 100, True),
        ("S2", "C", "D", 5, False),
    ]


def test_segments_join_on_district_only_in_calibration_city(run):
    register = [
        make_site("d"),
        make_site("blank", district=None),
        make_site("unlisted", district="E"),
        make_site("x", city="X"),
    ]
    entries = [
        ("C", "D", "S1"),
        ("C", "NA", "S2"),
        ("X", "other", "S3"),
        ("X", None, "S3"),
    ]
    segments = [dict(zip(("city", "district", "seg_up"), entry)) for entry in entries]
    result_df = run(
        steps.site_segments,
        site_register=register,
        city_segments=segments,
        analyst_rules=[CALIBRATION_RULE],
    )
    assert values(result_df, "pchc", "segment", "calibration") == [
        ("blank", "S2", True),
        ("d", "S1", True),
        *[("x", "S3", False)] * 2,
    ]


def test_unprojected_sites_are_listed_with_reason(run):
    cities = ["C", "absent", "blank", "odd", "two"]
    entries = [("C", "S"), ("blank", None), ("odd", "S6"), ("two", "S6"), ("two", "S")]
    unprojected_df = run(
        sites.unprojected_sites,
        panel_feed=[make_feed_line(pchc=city, city=city) for city in cities],
        site_register=[
            *(make_site(city, city=city) for city in [*cities, "unsampled"]),
            make_site("poor", 0.0),
        ],
        city_segments=[
            {"city": city, "district": "D", "seg_up": segment}
            for city, segment in entries
        ],
        analyst_rules=[CALIBRATION_RULE],
    )
    assert values(unprojected_df, "pchc", "reason") == [
        ("absent", "no segment"),
        ("blank", "blank segment"),
        ("odd", "uncalibrated segment"),
        ("poor", "no income"),
    ]


def test_partner_rows_are_filtered_and_padded_but_not_remapped(run):
    excluded_overrides = [
        {"channel": "HOSPITAL"},
        {"mkt": None},
        {"date": "2019Q4"},
        {"molecule_desc": "Alpha"},
    ]
    rows = [make_delivery_row(pack_id="647001", sales=NAN)] * 2 + [
        make_delivery_row(pack_id="12345678", sales=-1.0)
    ]
    result_df = run(
        steps.load_partner_results,
        partner_results=rows
        + [make_delivery_row(**overrides) for overrides in excluded_overrides],
    )
    assert values(result_df, "pack_id", "sales") == [
        ("0647001", None),
        ("0647001", None),
        ("12345678", -1),
    ]


def test_uncoded_row_is_resolved_when_name_matches_exactly_one_code(run, either_size):
    register = [
        make_site("d", hospital="Old Town"),
        make_site("e", hospital="OldTown", district="E"),
        make_site("z", hospital=" "),
    ]
    reported_sites = [
        ("Old　Town", "D"),
        ("OldTown", None),
        ("oldtown", "D"),
        (None, "D"),
        ("", "D"),
    ]
    lines = [
        make_feed_line(pchc=None, hospital=name, district=district)
        for name, district in reported_sites
    ] + [make_feed_line()]
    result_df = run(feed.resolve_uncoded_rows, panel_feed=lines, site_register=register)
    assert values(result_df, "row_no", "candidates", "pchc") == [
        (1, 1, "d"),
        (2, 2, None),
        *[(n, 0, None) for n in (3, 4, 5)],
    ]


def test_reporting_gaps_start_after_first_report_and_span_year_boundary(run):
    lines = [
        make_feed_line(month) for month in ("201810", "201911", "202002", "202007")
    ] + [make_feed_line("202006", pchc="new")]
    gaps_df = run(coverage.reporting_gaps, panel_feed=lines)
    assert values(gaps_df, *gaps_df.columns) == [
        ("S1", "201912", "202001", 2, False),
        ("S1", "202003", "202006", 4, True),
    ]


def test_moving_annual_total_spans_twelve_calendar_months(run):
    lines = [
        make_feed_line("201901", 1.0),
        make_feed_line("201904", 2.0),
        make_feed_line("201913", 99.0),
        make_feed_line("202003", 4.0),
        make_feed_line("202004", 8.0),
    ]
    totals_df = run(market.moving_annual_total, panel_feed=lines)
    assert values(totals_df, "date", "ytd_sales", "mat_sales", "mat_months") == [
        ("201901", 1, 1, 1),
        ("201904", 3, 3, 2),
        ("202003", 4, 6, 2),
        ("202004", 12, 12, 2),
    ]


def test_bridge_splits_sales_change_into_volume_price_and_assortment(run):
    lines = [
        make_feed_line("201901", 20.0, units=2.0),
        make_feed_line("202004", 36.0, units=3.0),
        make_feed_line("202002", -5.0),
    ]
    lines += [
        make_feed_line("201906", 7.0, packid="lost"),
        make_feed_line("202001", 9.0, packid="new"),
        make_feed_line("201907", packid="new"),
    ]
    bridge_df = run(market.price_volume_bridge, panel_feed=lines)
    assert values(bridge_df, *bridge_df.columns) == [("P", "C", 27, 45, 10, 6, 9, 7)]


@pytest.mark.parametrize("scale", [1.0, 1e20])
def test_imputation_backtest_uses_leave_one_out_growth(run, scale):
    errors_df = run(
        backtests.imputation_backtest,
        panel_feed=make_two_year_lines("a", 10 * scale, 20 * scale)
        + make_two_year_lines("b", 1.0, 3.0),
    )
    expected = (4, 40 * scale + 6, 60 * scale + 4, 20 * scale + 2)
    assert values(
        errors_df, "cells", "actual_sales", "predicted_sales", "abs_error"
    ) == [pytest.approx(expected)]


def test_donor_backtest_uses_nearest_other_donors(run):
    donors = {
        "A": (100.0, 10.0),
        "B": (200.0, 30.0),
        "Z": (300.0, 90.0),
        "alone": (200.0, 5.0),
    }
    errors_df = run(
        backtests.donor_backtest,
        panel_feed=[
            make_feed_line(sales=sales, pchc=city, city=city)
            for city, (_, sales) in donors.items()
        ],
        site_register=[
            make_site(city, est, city=city) for city, (est, _) in donors.items()
        ],
        city_tiers=[{"city": "alone", "city_tier": 2.0}],
    )
    expected = [("A", 1, 15), ("B", 2, 80), ("Z", 1, 45), ("alone", 0, None)]
    assert values(errors_df, "city", "stand_ins", "predicted_sales") == expected


def test_resent_sales_counts_duplicates_after_first_occurrence(run):
    result_df = run(
        feed.resent_sales,
        panel_feed=[make_feed_line()] * 3
        + [make_feed_line(sales=70.0), make_feed_line(city="clean")],
    )
    assert values(
        result_df, "city", "line_count", "resent_lines", "resent_sales", "resent_share"
    ) == [("C", 4, 2, 20, 0.2)]


def test_pack_remap_requires_majority_of_sites(run):
    packs_by_site = {
        "a": ["old", "0000101", "0000102", "half"],
        "b": ["old", "0000101", "0000102"],
        "c": ["old", "half"],
    }
    lines = [
        make_feed_line(pchc=pchc, packid=pack_id)
        for pchc, pack_ids in packs_by_site.items()
        for pack_id in pack_ids
    ]
    lines += [
        make_feed_line(pchc=None, packid="lone"),
        make_feed_line(pchc="c", molecule="OTHER"),
    ]
    remaps_df = run(
        lookups.suggest_pack_remaps, panel_feed=lines, master_lines=MASTER_LINES
    )
    assert values(remaps_df, *remaps_df.columns) == [
        ("half", None, 2, None),
        ("lone", None, 0, None),
        ("old", "0000101", 3, 2),
        ("old", "0000102", 3, 2),
    ]


def test_profile_counts_missing_distinct_and_blank_or_untrimmed_values(run):
    register = [
        make_site("a", 0.0),
        make_site("a", -0.0),
        make_site("a\n", NAN),
        make_site("", math.inf),
        make_site(None, -2.5),
    ]
    profile_df = run(profile.check_run_inputs, site_register=register)
    filtered_df = profile_df.filter("column_name IN ('pchc', 'est', 'city_tier')")
    assert values(filtered_df, *filtered_df.columns) == [
        ("city_tiers", "city_tier", 0, 0, 0, None, None, None),
        ("panel_feed", "pchc", 0, 0, 0, 0, None, None),
        ("site_register", "est", 5, 1, 3, None, -2.5, 0),
        ("site_register", "pchc", 5, 1, 3, 2, None, None),
    ]


@pytest.fixture(scope="module")
def quarter(tmp_path_factory):
    """Write the inputs for a small end-to-end run. Expected 2020Q1 sales, at a unit price of 10:

    - S1 in city C sells 20 + 20 of one pack, and March is imputed from last year's 5 at a growth of 40 / 25: 48.
    - S2 has three times S1's income, and the slope is 48 / 200: 72. C totals 120, then is adjusted by a factor of 2.
    - City T has half of C's income, so it is projected at half of C's panel sales: 24. The partner adds 100 of
      another product.
    - S1 also sells 8 of a pack that is missing from the master data and is excluded from every delivery.
    """
    history_row = {
        "channel": "CHC",
        "mkt": "OAD",
        "province": "Pe",
        "city": "Ce",
        "pack_id": "0000101",
    }
    history_row |= {"prod_desc": "PILL", "category": "OLD", "measurement": "Sales"}
    return write_inputs(
        tmp_path_factory.mktemp("quarter"),
        panel_feed=[
            *(
                row | {"units": row["sales"] / 10}
                for row in make_two_year_lines("S1", 10.0, 20.0)
            ),
            make_feed_line("201903", 5.0),
            make_feed_line(sales=8.0, packid="4777501", atc3="A2"),
        ],
        site_register=[
            make_site("S1"),
            make_site("S2", 300.0),
            make_site("T1", 200.0, city="T"),
        ],
        city_segments=[{"city": "C", "district": "D", "seg_up": "S"}],
        partner_results=[
            make_delivery_row(city="T", pack_id="0000201", prod_desc='DROPS, "NEW"')
        ],
        master_lines=MASTER_LINES,
        product_names=[{"pack_id": "101", "prd_desc": "PILL"}],
        daily_doses=[{"sheet": "manual1", "pack_id": "0000101", "dly_dosage": 4.0}],
        delivery_labels=[
            {
                "atc3": "A1",
                "category": "K",
                "province": "P",
                "city": "C",
                "province_en": "Pe",
                "city_en": "Ce",
            }
        ],
        dashboard_history=[
            history_row | {"date": "2019", "value": 2.5},
            history_row | {"date": "2020Q1", "value": 7.0},
        ],
        analyst_rules=[
            CALIBRATION_RULE,
            {"kind": "target_city", "city": "C"},
            {"kind": "adjust", "city": "C", "prod_desc": "PILL", "factor": 2.0},
            {"kind": "extrapolate", "city": "Ce", "prod_desc": "PILL", "factor": 1.5},
        ],
    )


def test_exports_both_dashboards_and_delivery_as_client_csv_files(
    spark, quarter, tmp_path
):
    totals_df = handover.export_client_files(spark, quarter, str(tmp_path))

    def read_export(name: str) -> list[dict]:
        files = sorted((tmp_path / "client_files" / name).glob("*.csv"))
        return [
            row
            for file in files
            for row in csv.DictReader(file.read_text(encoding="utf-8").splitlines())
        ]

    def read_city_metrics(name: str) -> list[tuple]:
        return sorted(
            (row["date"], row["measurement"], float(row["value"]))
            for row in read_export(name)
            if row["city"]
        )

    current_metrics = [
        ("2020Q1", *metric)
        for metric in (
            ("DosageUnits", 240),
            ("PDot", 60),
            ("Sales", 240),
            ("Units", 24),
        )
    ]
    assert read_city_metrics("dashboard_full") == [
        ("2019", "Sales", 2),
        *current_metrics,
        ("2020Q2", "Sales", 10),
    ]
    assert read_city_metrics("dashboard_latest_quarter") == [
        ("2019", "Sales", 2),
        ("2020Q1", "Sales", 7),
        ("2020Q2", "Sales", 10),
    ]
    assert [
        (row["city"], row["pack_id"], row["prod_desc"])
        for row in read_export("adjusted_delivery")
    ] == [
        ("National", "0000101", "PILL"),
        ("National", "0000201", 'DROPS, "NEW"'),
        ("C", "0000101", "PILL"),
    ]
    sales_df = totals_df.filter(
        "output_name = 'adjusted_delivery' AND measurement = 'Sales'"
    )
    assert values(sales_df, "row_count", "missing_values", "packs", "total") == [
        (3, 0, 2, 240 + 144 + 100)
    ]


def test_provenance_breaks_down_delivered_sales_by_source(spark, quarter):
    provenance_df = provenance.delivery_provenance(spark, quarter)
    assert values(provenance_df, "city", *provenance_df.columns[3:]) == [
        ("C", "PILL", 40, 8, 72, 0, 0, 120, 240),
        ("National", 'DROPS, "NEW"', 0, 0, 0, 0, 100, 0, 100),
        ("National", "PILL", 40, 8, 72, 24, 0, 0, 144),
    ]


def test_products_are_ranked_by_market_share_within_city(spark, quarter):
    ranking_df = market.product_share_ranking(spark, quarter)
    assert values(ranking_df, "city", "sales_rank", "sales", "market_share") == [
        ("C", 1, 120, 1),
        ("T", 1, 100, 100 / 124),
        ("T", 2, 24, 24 / 124),
    ]


def test_audits_report_donor_reliance_and_rows_missing_pack_size(spark, quarter):
    reliance_df = coverage.donor_reliance(spark, quarter)
    assert values(
        reliance_df, "city", "cities", "panel_sales", "projected_sales", "leverage"
    ) == [("C", 1, 56, 28, 0.5)]
    dropped_df = audits.dropped_delivery_rows(spark, quarter)
    assert values(dropped_df, "city", "sales", "missing_measure") == [
        ("C", 20, "dosage_units"),
        ("T", 4, "dosage_units"),
    ]


def test_release_check_flags_restated_value(spark, quarter):
    failures_df = release.dashboard_release_check(spark, quarter).filter(
        "city IS NOT NULL"
    )
    assert values(failures_df, "date", "measurement", "failed_check", "total") == [
        ("2020Q1", "Sales", "restated", 240)
    ]


def test_release_check_flags_overlaps_missing_labels_invalid_values_and_duplicates(
    run, quarter
):
    tables = read_inputs(quarter)
    history_row = tables["dashboard_history"][0]
    invalid_cases = [
        ("a", {"category": None}),
        ("b", {"value": -1.0}),
        ("c", {"value": NAN}),
        ("d", {}),
        ("d", {}),
    ]
    tables["dashboard_history"] += [
        history_row | {"pack_id": pack_id} | overrides
        for pack_id, overrides in invalid_cases
    ]
    tables["panel_feed"].append(make_feed_line("202004"))
    failures_df = run(release.dashboard_release_check, **tables).filter(
        "city IS NOT NULL AND failed_check != 'restated'"
    )
    assert values(failures_df, "pack_id", "date", "failed_check", "row_count") == [
        ("0000101", "2020Q2", "overlap", 2),
        ("a", "2019", "label", 1),
        ("b", "2019", "value", 1),
        ("c", "2019", "value", 1),
        ("d", "2019", "repeated", 2),
    ]


def test_stage_reconciliation_tracks_sales_from_panel_to_delivery(spark, quarter):
    reconciliation_df = audits.stage_reconciliation(spark, quarter)
    assert values(reconciliation_df, *reconciliation_df.columns[2:]) == [
        ("C", 48, 56, 140, 140, 120),
        ("T", None, None, 28, 28, 124),
    ]


def test_partner_comparison_includes_only_partner_cities(run, quarter):
    tables = read_inputs(quarter)
    tables["analyst_rules"] += [{"kind": "partner_city", "city": "T"}] * 2
    tables["partner_results"] += [
        make_delivery_row(),
        make_delivery_row(city="T", province="Q"),
        make_delivery_row(city="T", date="2020Q2"),
    ]
    comparison_df = run(audits.partner_comparison, **tables)
    assert values(comparison_df, *comparison_df.columns) == [
        ("T", "2020Q1", "ALPHA", 28, 200, 0.14),
        ("T", "2020Q2", "ALPHA", None, 100, None),
    ]


def test_each_default_scenario_matches_standalone_run(spark, small_dir):
    comparison_df = sensitivity.settings_sensitivity(spark, small_dir)
    agg_exprs = (
        count("*").alias("row_count"),
        F.sum("sales").alias("sales"),
        F.sum("units").alias("units"),
    )
    for name, overrides in sensitivity.SCENARIOS.items():
        priced_df = outputs.price_projection(
            spark, small_dir, settings=Settings(**overrides)
        )
        expected_df = priced_df.groupBy(*sensitivity.CITY_QUARTER_KEY).agg(*agg_exprs)
        scenario_df = comparison_df.filter(col("scenario") == name)
        assert_same_rows(scenario_df.select(*expected_df.columns), expected_df)
        assert not scenario_df.filter("abs(sales_ratio - 1) > 1e-6").isEmpty()


def test_cli_overrides_are_isolated_per_scenario(spark, quarter, tmp_path, monkeypatch):
    monkeypatch.setattr("panelcast.cli.build_session", lambda name: spark)
    scenarios = {
        "no growth": {"growth_bounds": [0.9, 1.1]},
        "no remap": {"retired_prefixes": []},
    }
    main(
        [
            "settings_sensitivity",
            "--input",
            quarter,
            "--output",
            str(tmp_path),
            "--scenarios",
            json.dumps(scenarios),
        ]
    )
    comparison_df = spark.read.parquet(str(tmp_path / "settings_sensitivity")).filter(
        "city = 'T'"
    )
    expected = [("base", 28, 1), ("no growth", 26.5, 26.5 / 28), ("no remap", 28, 1)]
    assert values(comparison_df, "scenario", "sales", "sales_ratio") == expected
    saved_settings = json.loads(
        (tmp_path / "settings_sensitivity" / sensitivity.SETTINGS_FILE).read_text()
    )
    assert [
        saved_settings[name]["growth_bounds"] for name in ("base", "no growth")
    ] == [[0.1, 10], [0.9, 1.1]]


@pytest.mark.parametrize("changes", [{"cap_quantile": 2}, {"market": "HTN"}])
def test_invalid_scenario_is_rejected_before_reading_inputs(spark, changes):
    with pytest.raises(ValueError, match="cap_quantile"):
        sensitivity.settings_sensitivity(spark, "nowhere", scenarios={"wrong": changes})
