"""Tests that each job with a SQL spec returns the same rows as that spec."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pyarrow as pa
import pytest

from panelcast.jobs import JOBS
from panelcast.plans.delivery import DeliveryPlan
from panelcast.plans.markets import all_markets_run
from panelcast.plans.projection import ProjectionPlan
from panelcast.plans.quarterly import quarterly_run
from panelcast.plans.stages import Plan
from panelcast.quality.audits import restatement_report
from panelcast.sources.inputs import Inputs
from panelcast.specs import list_spec_names, build_spec_sql
from tests.compare import assert_same_rows, run_sql

# The quarterly run must build every stage itself, so it is checked against its spec in test_runs.py.
JOBS_WITH_SPECS = [
    job
    for job in JOBS
    if job.__name__ in list_spec_names() and job is not quarterly_run
]


@pytest.fixture(scope="module")
def results(request, spark, damaged_dir):
    """Return a completed future per selected job. To save time, jobs run concurrently and share common stages."""
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    # Build the shared stages up front so that no job owns their tables and deletes them during cleanup.
    shared_plan = DeliveryPlan.over(spark, damaged_dir)
    shared_plan.gather("measures", "imputed")

    def create_plan(plan_cls, spark, input_dir, *args, **kwargs):
        plan = plan_cls(spark, Inputs(spark, input_dir), *args, **kwargs)
        if not kwargs and plan_cls in (ProjectionPlan, DeliveryPlan):
            plan.results, plan.finish = shared_plan.results, plan.gather
        return plan

    with mock.patch.object(Plan, "over", classmethod(create_plan)), ThreadPoolExecutor(
        4
    ) as pool:
        return {
            job: pool.submit(lambda job: job(spark, damaged_dir).toArrow(), job)
            for job in selected_jobs
        }


@pytest.mark.parametrize("job", JOBS_WITH_SPECS)
def test_job_matches_sql_spec_on_dirty_inputs(results, damaged_dir, job):
    expected = run_sql(build_spec_sql(job.__name__), damaged_dir)
    assert expected.num_rows > 0
    assert_same_rows(results[job].result(), expected)


def test_markets_are_projected_independently(spark, damaged_dir):
    markets = run_sql(
        "SELECT DISTINCT market FROM panel_feed WHERE market IS NOT NULL", damaged_dir
    )["market"]
    amounts_sql = (
        "if(isnan(units), NULL, units) AS units, if(isnan(sales), NULL, sales) AS sales"
    )
    expected_totals = []
    for market in markets.to_pylist():
        market_lines_sql = f"SELECT * REPLACE ({amounts_sql}) FROM panel_feed WHERE market = '{market}'"
        expected_totals.append(
            run_sql(
                build_spec_sql("market_totals", market_lines=market_lines_sql),
                damaged_dir,
            )
        )
    assert_same_rows(
        all_markets_run(spark, damaged_dir), pa.concat_tables(expected_totals)
    )


def test_restatement_compares_two_separate_projections(spark, damaged_dir):
    early_projection_sql = build_spec_sql(
        "project_universe", market_lines=build_spec_sql("early_market_lines")
    )
    restatement_sql = build_spec_sql(
        "projection_restatement", early_projection=early_projection_sql
    )
    assert_same_rows(
        restatement_report(spark, damaged_dir), run_sql(restatement_sql, damaged_dir)
    )
