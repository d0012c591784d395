"""Tests that optimizations which avoid a scan or sort preserve results. All test data is synthetic."""

from __future__ import annotations

import dataclasses
import random
import re

import pytest
from pyspark.sql.functions import col, lit

from panelcast.models.sensitivity import ScenarioPlan
from panelcast.operators import imputation, sites
from panelcast.operators.panel import build_monthly_panel, build_early_and_final_panels
from panelcast.plans.projection import ProjectionPlan
from panelcast.settings import DEFAULT_SETTINGS
from panelcast.sources import drops
from panelcast.sources.delimited import csv_writer
from panelcast.sources.workspace import materialize
from tests.builders import make_feed_line, make_site, table, write_inputs
from tests.compare import assert_same_rows
from tests.test_plans import get_physical_plan


def make_edge_case_lines() -> list[dict]:
    """Build feed lines with duplicate keys, nulls, retired pack codes and conflicting geographies."""
    choice = random.Random(1).choice
    return [
        make_feed_line(
            choice(["201901", "201902", "201903", "202001", "202002", "202003"]),
            choice([None, -2.0, 5.0, 30.0]),
            pchc=choice([None, "S1", "S2", f"T{n % 40}"]),
            city=choice(["C", "C", "C", "E", None]),
            district=choice(["D", "D", None]),
            packid=choice([None, "0000101", "4777501", "5890601", "0647002"]),
        )
        for n in range(400)
    ]


@pytest.mark.parametrize(
    "changes",
    [
        {"min_months": 3},
        {"retired_prefixes": ()},
        {"retired_prefixes": (("00001", "47775"),), "min_months": 1},
    ],
)
def test_scenario_reuses_unaffected_site_rows(spark, tmp_path, changes):
    base_plan = ProjectionPlan.over(
        spark,
        write_inputs(
            tmp_path, panel_feed=make_edge_case_lines(), site_register=[make_site("S1")]
        ),
    )
    base_plan.gather("quarter_parts", "city_sizes", "segmented_sites", "price_book")
    settings = dataclasses.replace(DEFAULT_SETTINGS, **changes)
    scenario = ScenarioPlan(base_plan, settings)
    panel_df = build_monthly_panel(base_plan.lines, settings)
    assert_same_rows(scenario.panel, panel_df)
    assert_same_rows(
        scenario.quarter_parts, imputation.quarter_parts(panel_df, settings)
    )
    reused_stage = "panel" if "retired_prefixes" in changes else "quarter_parts"
    assert set(getattr(base_plan, reused_stage).inputFiles()) <= set(
        getattr(scenario, reused_stage).inputFiles()
    )


def test_reported_geography_sorts_only_sites_with_multiple_geographies(
    spark, configure
):
    panel_df = materialize(
        build_monthly_panel(
            table(spark, "panel_feed", make_edge_case_lines()), DEFAULT_SETTINGS
        )
    )
    expected = sites.get_reported_geography(panel_df).toArrow()
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    actual_df = sites.get_reported_geography(panel_df)
    assert "LeftSemi" in get_physical_plan(actual_df)
    assert_same_rows(actual_df, expected)


def test_early_and_final_panels_share_one_shuffle(spark):
    lines_df = table(spark, "panel_feed", make_edge_case_lines())
    is_early = col("row_no") % 3 == 0
    early_df, final_df = (
        build_monthly_panel(df.withColumn("market", lit(name)), DEFAULT_SETTINGS)
        for name, df in {"early": lines_df.filter(is_early), "final": lines_df}.items()
    )
    panels_df = build_early_and_final_panels(lines_df, is_early, DEFAULT_SETTINGS)
    assert "Generate" not in get_physical_plan(panels_df).partition("Exchange")[2]
    assert_same_rows(panels_df, early_df.union(final_df))


def test_feed_load_uses_concurrent_writers_and_restores_session_config(
    spark, tmp_path, monkeypatch
):
    for month in ("202001", "202002"):
        csv_writer(table(spark, "panel_feed", [make_feed_line(month)])).save(
            str(tmp_path / "drops" / month)
        )
    feed = drops.LoadedFeed(spark, str(tmp_path / "table"))
    writer_limits = []
    original_commit = feed.table.commit

    def commit_spy(*args, **kwargs):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_commit(*args, **kwargs)

    monkeypatch.setattr(feed.table, "commit", commit_spy)
    feed.load(str(tmp_path / "drops"))
    assert writer_limits == [64] and feed.rows().count() == 2
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_quarter_parts_aggregates_months_before_sorting(spark):
    choice = random.Random(2).choice
    months = ["01", "02", "03", "04", "12", "13", "00", "1", "xy", ""]
    quarters = ["2019Q1", "2020Q1", "2020Q2"]
    lines = [
        make_feed_line(
            "202001",
            choice([0.0, -2.0, 5.0, 30.0]),
            pchc=choice([None, "S1", f"T{n % 40}"]),
            packid=choice([None, "1"]),
        )
        | {
            "year": (year := choice(["2018", "2019", "2020"])),
            "date": year + choice(months),
            "quarter": choice(quarters),
        }
        for n in range(600)
    ]
    panel_df = materialize(
        build_monthly_panel(table(spark, "panel_feed", lines), DEFAULT_SETTINGS)
    )
    parts_df = imputation.quarter_parts(panel_df, DEFAULT_SETTINGS)
    plan = get_physical_plan(parts_df)
    assert plan.count("Sort [") == 1 and "partial_sum" in plan.partition("Sort [")[2]

    imputed_df = imputation.impute(
        panel_df,
        imputation.pivot_sales_by_year(panel_df, DEFAULT_SETTINGS),
        DEFAULT_SETTINGS,
    )
    assert_same_rows(
        imputation.compute_imputed_quarter_totals(parts_df, DEFAULT_SETTINGS),
        imputation.sum_sales_by_quarter(imputed_df, DEFAULT_SETTINGS),
    )


def test_site_string_columns_are_not_individual_grouping_or_sort_keys(spark):
    panel_df = materialize(
        build_monthly_panel(
            table(spark, "panel_feed", make_edge_case_lines()), DEFAULT_SETTINGS
        )
    )
    plan = get_physical_plan(imputation.quarter_parts(panel_df, DEFAULT_SETTINGS))
    key_lists = re.findall(r"(?:keys=|Sort )\[(.*?)\]", plan)
    assert key_lists and not [keys for keys in key_lists if "district" in keys]


def test_reported_geography_avoids_sorting_large_panel(spark, configure, monkeypatch):
    panel_df = materialize(
        build_monthly_panel(
            table(spark, "panel_feed", make_edge_case_lines()), DEFAULT_SETTINGS
        )
    )
    plans = []

    def materialize_spy(df):
        if set(df.inputFiles()) & set(panel_df.inputFiles()):
            plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(sites, "materialize", materialize_spy)
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    sites.get_reported_geography(panel_df)
    assert plans and not [plan for plan in plans if "Sort" in plan]
