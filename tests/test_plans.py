"""Tests for the physical plan properties that jobs need to run at scale."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import asc, col, lit, spark_partition_id

from panelcast.models.backtests import transfer_errors
from panelcast.operators import ratio_model
from panelcast.plans.delivery import DeliveryPlan
from panelcast.plans.incremental import StoredPanel
from panelcast.plans.stages import Plan, stage
from panelcast.quality.feed import validate_panel_feed
from panelcast.quality.profile import profile_columns
from panelcast.sources.accumulated import PartialAggregateTable
from panelcast.sources.outputs import sort_for_writing, write_table
from panelcast.sources.versioned import Batch, VersionedTable
from panelcast.sources.workspace import materialize
from tests.builders import (
    make_large_feed_lines,
    make_dataframe,
    get_shuffle_file_sizes,
    make_site,
    values,
    write_inputs,
)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_uses_predicate_pushdown_column_pruning_and_one_shuffle(
    spark, configure, small_dir
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(DeliveryPlan.over(spark, small_dir).unstored("panel"))
    assert "EqualTo(market,OAD)" in plan
    assert "hospital" not in plan and "received_at" not in plan
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_sum" in plan


def test_quarterly_imputation_shuffles_site_rows_once(spark, small_dir):
    delivery_plan = DeliveryPlan.over(spark, small_dir)
    plan_text = get_physical_plan(
        delivery_plan.unstored("quarter_parts")
    ) + get_physical_plan(delivery_plan.unstored("site_sales"))
    assert len(re.findall("Exchange hashpartitioning.*pchc", plan_text)) == 1
    assert not {"cells", "imputed"} & delivery_plan.results.keys()


def test_stored_rows_are_matched_to_batch_without_shuffle(spark, as_if_large, tmp_path):
    df = spark.range(1000).selectExpr("md5(string(id)) AS fingerprint")
    aggregate_table = PartialAggregateTable(
        VersionedTable(spark, str(tmp_path), df.schema, lit("all")),
        lambda partials_df: partials_df,
    )
    aggregate_table.add(df, Batch("test"))
    matched_df = aggregate_table.parts_matching(
        materialize(df.limit(10)), ["fingerprint"]
    )
    assert matched_df.count() == 10 and "hashpartitioning" not in get_physical_plan(
        matched_df
    )


def test_stages_avoid_unbounded_broadcasts_cross_joins_and_single_partitions(
    spark, as_if_large, small_dir, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    plans.append(get_physical_plan(DeliveryPlan.over(spark, small_dir).full_dashboard))
    assert len(plans) > 10
    plan_text = "\n".join(plans)
    assert not re.findall(
        "NestedLoop|CartesianProduct|SinglePartition|Python", plan_text
    )
    broadcast_inputs = re.findall("BroadcastExchange.*\n(.*)", plan_text)
    assert all(
        "_salts" in source for source in broadcast_inputs
    ), "only the counted list of hot keys may be broadcast"


def test_skewed_sort_key_is_split_across_files(spark, as_if_large):
    skewed_df = spark.range(8000, numPartitions=8).select((col("id") < 10).alias("key"))
    partition_sizes_df = (
        sort_for_writing(skewed_df, [asc("key")])
        .select(spark_partition_id().alias("file"))
        .groupBy("file")
        .count()
    )
    assert max(values(partition_sizes_df, "count")) <= 3000


def test_sorted_write_evaluates_input_once_and_sorts_globally(
    spark, either_size, tmp_path
):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    df = spark.range(500, numPartitions=4).selectExpr("nullif(id * 7 % 500, 0) AS key")
    write_table(df.mapInArrow(count_rows, df.schema), str(tmp_path / "sorted"), ["key"])
    files = sorted((tmp_path / "sorted").glob("part-*"))
    assert [
        key for file in files for key in pq.read_table(file)["key"].to_pylist()
    ] == [*range(1, 500), None]
    assert rows_processed.value == 500


def test_stage_runs_once_and_propagates_failure_to_all_consumers(spark):
    attempts = []

    class FailingPlan(Plan):
        @stage
        def source(self):
            attempts.append(1)
            raise OSError("unreadable")

        @stage
        def left(self):
            return self.source

    with pytest.raises(OSError, match="unreadable"):
        FailingPlan(spark, {}).gather("left", "source")
    assert len(attempts) == 1


def test_validation_shuffles_only_candidate_duplicates(spark, configure, tmp_path):
    configure("spark.sql.autoBroadcastJoinThreshold", "1500")
    lines = make_large_feed_lines(3000)
    existing_shuffle_files = get_shuffle_file_sizes(spark)
    input_dir = write_inputs(
        tmp_path, panel_feed=lines + lines[:50], site_register=[make_site("S1")]
    )
    failures_df = validate_panel_feed(spark, input_dir)
    assert (
        sum(
            size
            for name, size in get_shuffle_file_sizes(spark).items()
            if name not in existing_shuffle_files
        )
        < 1_500_000
    )
    assert values(failures_df, "failed_check") == ["resent"] * 50


def test_profile_counts_values_without_grouping_by_column_name(spark):
    profile_df = profile_columns(
        {"numbers": spark.range(5).selectExpr("id", "string(id % 2) AS parity")}
    )
    value_grouping_keys = [
        keys
        for keys in re.findall(r"keys=\[(.*?)\]", get_physical_plan(profile_df))
        if "value" in keys
    ]
    assert value_grouping_keys and not [
        keys for keys in value_grouping_keys if "_name" in keys
    ]
    assert values(profile_df, "column_name", "distinct_values") == [
        ("id", 5),
        ("parity", 2),
    ]


def test_merging_batch_into_stored_panel_shuffles_once(
    spark, small_dir, tmp_path, monkeypatch
):
    tables = DeliveryPlan.over(spark, small_dir).tables
    plans = []
    stored_panel = StoredPanel(spark, str(tmp_path), tables["market_molecules"])
    monkeypatch.setattr(
        stored_panel.table,
        "commit",
        lambda rows, batch: plans.append(get_physical_plan(rows)),
    )
    stored_panel.absorb(tables["panel_feed"], Batch("test"))
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1]


@pytest.mark.parametrize("city", ["A", None])
def test_transfer_errors_fit_on_calibration_cities_and_evaluate_on_others(
    spark, monkeypatch, city
):
    site_rows = [("s1", city, True, 100.0, 10.0), ("s2", "B", False, 200.0, 25.0)]
    df = make_dataframe(
        spark,
        "pchc string, city string, calibration boolean, est double, sales double",
        site_rows,
    )
    dimension_columns = (
        "province",
        "district",
        "segment",
        "year",
        "quarter",
        "market",
        "atc3",
        "molecule",
        "packid",
    )
    df = df.withColumns({name: lit("x") for name in dimension_columns})
    sites_df = df.select(
        "pchc",
        "city",
        *dimension_columns[:3],
        "calibration",
        "est",
        lit(1).alias("copies"),
    )
    materialized_dfs = []
    monkeypatch.setattr(
        ratio_model,
        "materialize",
        lambda stage_df: materialized_dfs.append(materialize(stage_df))
        or materialized_dfs[-1],
    )
    errors_df = transfer_errors(
        ratio_model.RatioModel(df.drop("segment", "calibration", "est"), sites_df)
    )
    assert values(errors_df, "city", "pairs", "predicted_sales", "abs_error") == [
        ("B", 1, 20.0, 5.0)
    ]
    assert {
        row.city for stage_df in materialized_dfs for row in stage_df.collect()
    } == {city}
