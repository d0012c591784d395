"""Test that working tables are retained while referenced and deleted once they are no longer needed."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import avg, col, lit, raise_error

from panelcast.models.calibration import calibration_rank_correlation
from panelcast.models.forecast import forecast_next_quarter
from panelcast.models.site_income import predict_site_income
from panelcast.plans.handover import export_client_files
from panelcast.plans.markets import all_markets_run
from panelcast.plans.outputs import adjusted_delivery
from panelcast.plans.quarterly import quarterly_run
from panelcast.plans.stages import Plan, shared_stage, stage
from panelcast.quality.audits import stage_reconciliation
from panelcast.quality.feed import resolve_uncoded_rows, validate_panel_feed
from panelcast.reports.provenance import delivery_provenance
from panelcast.sources.workspace import (
    materialize,
    new_scratch_path,
    tidy,
    working_tables,
)
from tests.builders import (
    make_delivery_row,
    make_feed_line,
    make_site,
    values,
    write_inputs,
)


@pytest.fixture
def new_tables(spark):
    """Return a function that counts the working tables created during the test that still exist."""
    scratch_dir = Path(new_scratch_path(spark).removeprefix("file:")).parent
    initial_paths = set(scratch_dir.iterdir())
    return lambda: len(set(scratch_dir.iterdir()) - initial_paths)


def test_step_retains_only_tables_referenced_by_result(spark, new_tables):
    @tidy
    def filter_doubled_above_mean(df):
        doubled_df = materialize(materialize(df).selectExpr("id * 2 AS id"))
        mean_df = materialize(df.agg(avg("id")))
        return doubled_df.filter(col("id") > mean_df.scalar())

    with working_tables():
        input_df = materialize(spark.range(4))
        result_df = filter_doubled_above_mean(input_df)
        assert new_tables() == 3
        assert (values(result_df, "id"), input_df.count()) == ([2, 4, 6], 4)
    assert new_tables() == 0


def test_failed_step_cleans_up_working_tables_and_preserves_input(
    spark, new_tables, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    with pytest.raises(Exception, match="broken row"), working_tables():
        materialize(
            materialize(input_df).select(
                raise_error(lit("broken row")).cast("int").alias("n")
            )
        )
    assert (new_tables(), input_df.count()) == (0, 3)


def test_table_is_deleted_after_last_consumer_is_materialized(spark, new_tables):
    table_counts = {}

    class BranchingPlan(Plan):
        @shared_stage
        def source(self):
            return materialize(self.spark.range(3))

        @stage
        def view(self, source):
            return source.selectExpr("id + 10 AS id")

        @shared_stage
        def copy(self, source):
            return source

        @shared_stage
        def both(self, view, copy):
            table_counts["both"] = new_tables()
            return view.union(copy)

        @stage
        def last(self, both):
            table_counts["last"] = new_tables()
            return both

    with BranchingPlan(spark, {}, goals=["last"]) as plan:
        assert values(plan.last, "id") == [0, 1, 2, 10, 11, 12]
        with pytest.raises(
            ValueError, match="source is not, or no longer, on the way to last"
        ):
            plan.gather("source")
    assert (table_counts, new_tables()) == ({"both": 2, "last": 1}, 0)


class SampleStages(Plan):
    @shared_stage
    def first(self):
        return self.spark.range(3)

    @shared_stage
    def second(self, first):
        return first.selectExpr("id + 10 AS id")

    @stage
    def view(self, second):
        return second.filter("id > 10")

    @stage
    def broken(self, second):
        raise OSError("unreadable")


def test_finished_plan_retains_only_tables_referenced_by_goals(spark, new_tables):
    with working_tables():
        view_df = SampleStages(spark, {}).only("view")
        assert (new_tables(), values(view_df, "id")) == (1, [11, 12])
    assert new_tables() == 0


def test_failed_plan_cleans_up_working_tables(spark, new_tables):
    with pytest.raises(OSError, match="unreadable"):
        SampleStages(spark, {}).finish("view", "broken")
    assert new_tables() == 0


def test_partially_built_plan_rejects_new_goals_and_preserves_built_stages(spark):
    plan = SampleStages(spark, {})
    first_df = plan.first
    with pytest.raises(ValueError, match="already built"):
        plan.only("view")
    assert first_df.count() == 3


@pytest.mark.parametrize(
    "job",
    [
        delivery_provenance,
        stage_reconciliation,
        calibration_rank_correlation,
        predict_site_income,
        forecast_next_quarter,
        resolve_uncoded_rows,
    ],
)
def test_report_retains_only_tables_referenced_by_result(
    spark, new_tables, small_dir, job
):
    scratch_dir_name = Path(new_scratch_path(spark)).parent.name
    with working_tables():
        result_df = job(spark, small_dir)
        referenced_tables = {
            Path(file).parent
            for file in result_df.inputFiles()
            if Path(file).parent.parent.name == scratch_dir_name
        }
        assert new_tables() == len(referenced_tables) > 0
        assert result_df.collect()
    assert new_tables() == 0


@pytest.mark.parametrize(
    "job", [adjusted_delivery, export_client_files, all_markets_run, quarterly_run]
)
def test_job_cleans_up_working_tables_after_writing_output(
    spark, new_tables, tmp_path, job
):
    tables = {
        "panel_feed": [make_feed_line()],
        "site_register": [make_site("S1")],
        "partner_results": [make_delivery_row()],
    }
    result_df = job(
        spark, write_inputs(tmp_path / "in", **tables), str(tmp_path / "out")
    )
    assert new_tables() == 0
    assert result_df.collect()


def test_validation_cleans_up_working_tables(spark, new_tables, small_dir, tmp_path):
    failures_df = validate_panel_feed(spark, small_dir, str(tmp_path))
    assert new_tables() == 0
    assert failures_df.collect()
