"""Tests for incremental table updates."""

from __future__ import annotations

import re
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from panelcast.plans.incremental import StoredHistory, StoredPanel, merge_late_feed
from panelcast.plans.outputs import normalize_panel
from panelcast.sources.accumulated import PartialAggregateTable
from panelcast.sources.inputs import InputError, Inputs
from panelcast.sources.versioned import Batch, VersionedTable, period_label
from tests.builders import (
    MOLECULES,
    make_feed_folder,
    make_dataframe,
    make_feed_line,
    table,
    unreadable,
    values,
    write_feed_file,
    write_inputs,
)
from tests.compare import assert_same_rows
from tests.test_plans import get_physical_plan

SCHEMA = "date string, n long"


@pytest.fixture
def stored(spark, tmp_path):
    df = make_dataframe(
        spark, SCHEMA, [("202001", 1), ("202002", 2), ("../odd", 3), (None, 4)]
    )
    versioned_table = VersionedTable(
        spark, str(tmp_path), df.schema, period_label(col("date"))
    )
    versioned_table.commit(df)
    return versioned_table


def add(stored_rows, changes):
    return stored_rows.union(changes).groupBy("date").agg(F.sum("n").alias("n"))


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(spark, stored):
    february_files = stored.read(["202002"]).inputFiles()
    for _ in range(2):
        stored.upsert(
            make_dataframe(spark, SCHEMA, [("202001", 10), ("", 5)]),
            add,
            Batch("late", 0),
        )
    assert values(stored.read(), "date", "n") == [
        (None, 4),
        ("", 5),
        ("../odd", 3),
        ("202001", 11),
        ("202002", 2),
    ]
    assert stored.read(["202002"]).inputFiles() == february_files
    assert [path.rpartition("=")[2] for path in stored.superseded_folders()] == [
        "202001",
        "other",
    ]


def test_failed_upsert_preserves_data_and_can_be_retried(spark, stored):
    def failing_merge(stored_rows, changes):
        return add(stored_rows, changes).withColumn(
            "n", when(col("n") > 10, raise_error("lost executor")).otherwise(col("n"))
        )

    changes = make_dataframe(spark, SCHEMA, [("202001", 10), ("202002", 1)])
    with pytest.raises(Exception, match="lost executor"):
        stored.upsert(changes, failing_merge, Batch("late"))
    assert values(stored.read(), "n") == [1, 2, 3, 4]
    stored.upsert(changes, add, Batch("late"))
    assert values(stored.read(), "n") == [3, 3, 4, 11]


def test_late_arriving_rows_are_merged_incrementally(spark, tmp_path):
    july, august = (datetime(2020, month, 1, tzinfo=UTC) for month in (7, 8))
    lines = [
        make_feed_line("202001", city="late but first", received_at=july),
        make_feed_line("202001"),
        make_feed_line("202002", pchc=None),
    ]
    columns = ("date", "city", "sales", "merge_state")

    merged_df = merge_late_feed(
        spark, write_inputs(tmp_path / "in", panel_feed=lines), str(tmp_path)
    )
    assert values(merged_df, *columns) == [
        ("202001", "late but first", 20, "updated"),
        ("202002", "C", 10, "kept"),
    ]

    lines += [
        make_feed_line("202002", pchc=None, received_at=august),
        make_feed_line("202003", received_at=august),
    ]
    merged_df = merge_late_feed(
        spark, write_inputs(tmp_path / "in", panel_feed=lines), str(tmp_path)
    )
    assert values(merged_df, *columns) == [
        ("202001", "late but first", 20, "updated"),
        ("202002", "C", 20, "updated"),
        ("202003", "C", 10, "inserted"),
    ]


def test_new_rows_with_equal_or_earlier_timestamps_are_merged(spark, tmp_path):
    june, july, august = (datetime(2020, month, 1, tzinfo=UTC) for month in (6, 7, 8))
    lines = [make_feed_line(received_at=august, row_no=50)]
    merge_late_feed(
        spark, write_inputs(tmp_path / "in", panel_feed=lines), str(tmp_path)
    )
    lines += [
        make_feed_line(received_at=august),
        make_feed_line("202002", received_at=july),
        make_feed_line("202003", received_at=june),
    ]
    for _ in range(2):
        merged_df = merge_late_feed(
            spark, write_inputs(tmp_path / "in", panel_feed=lines), str(tmp_path)
        )
        assert values(merged_df, "date", "sales") == [
            ("202001", 20),
            ("202002", 10),
            ("202003", 10),
        ]


def test_uncommitted_batch_is_returned_on_retry(spark, tmp_path):
    stored_panel = StoredPanel(
        spark, str(tmp_path), table(spark, "market_molecules", MOLECULES)
    )
    feed_df = table(spark, "panel_feed", [make_feed_line()])
    stored_panel.next_batch(feed_df)
    retried_batch = stored_panel.next_batch(feed_df)
    for _ in range(2):
        stored_panel.absorb(*retried_batch)
    assert values(stored_panel.rows(), "sales") == [10]


def test_merge_reads_only_new_files_and_matches_full_rebuild(spark, tmp_path):
    feed_dir = make_feed_folder(tmp_path / "in")
    input_dir = str(tmp_path / "in")
    old_file = write_feed_file(
        feed_dir / "old.parquet",
        [make_feed_line(row_no=5), make_feed_line("202002", row_no=9)],
    )
    merge_late_feed(spark, input_dir, str(tmp_path))

    write_feed_file(
        feed_dir / "new [1].parquet",
        [
            make_feed_line(city="late but first", row_no=2),
            make_feed_line("202003", row_no=7),
        ],
    )
    with unreadable(old_file):
        merged = (
            merge_late_feed(spark, input_dir, str(tmp_path))
            .drop("merge_state")
            .toArrow()
        )
    assert merged.num_rows == 3
    assert_same_rows(merged, normalize_panel(spark, input_dir))

    old_file.rename(feed_dir / "compacted.parquet")
    assert_same_rows(
        merge_late_feed(spark, input_dir, str(tmp_path)).drop("merge_state"), merged
    )


def test_files_from_failed_merge_are_reprocessed(spark, tmp_path):
    feed_dir = make_feed_folder(tmp_path / "in")
    tables = Inputs(spark, str(tmp_path / "in"))
    stored_panel = StoredPanel(
        spark, str(tmp_path / "panel"), tables["market_molecules"]
    )
    write_feed_file(
        feed_dir / "market=OAD" / "a.parquet",
        [make_feed_line(row_no=1)],
        without=["market"],
    )
    write_feed_file(
        feed_dir / "market=OAD" / "b.parquet",
        [make_feed_line(row_no=2)],
        without=["market", "sales"],
    )
    with pytest.raises(
        InputError, match="^panel_feed lacks column sales in [^;]*b.parquet$"
    ):
        stored_panel.next_files(tables)

    stored_panel.absorb(
        *stored_panel.next_batch(table(spark, "panel_feed", [make_feed_line(row_no=3)]))
    )
    write_feed_file(
        feed_dir / "market=OAD" / "b.parquet",
        [make_feed_line(row_no=2)],
        without=["market"],
    )
    stored_panel.absorb(*stored_panel.next_files(tables))
    assert values(stored_panel.rows(), "sales") == [30]


def test_small_batches_are_compacted_without_rewriting_large_batch(
    spark, stored, monkeypatch
):
    monkeypatch.setattr("panelcast.sources.accumulated.FOLDERS_PER_PARTITION", 4)
    aggregate_table = PartialAggregateTable(
        stored, lambda df: df.groupBy("date").agg(F.sum("n").alias("n"))
    )
    stored.commit(
        spark.range(5000).selectExpr("md5(string(id)) AS date", "0L AS n"),
        replacing=["other"],
    )
    (large_batch_dir,) = stored.folders(["other"])
    for batch_id in range(6):
        aggregate_table.add(
            make_dataframe(spark, SCHEMA, [(None, 1)]), Batch("small", batch_id)
        )
    assert (
        stored.folders(["other"])[0] == large_batch_dir
        and len(stored.folders(["other"])) <= 4
    )
    assert values(aggregate_table.read().filter("n > 0"), "date", "n") == [
        (None, 6),
        ("202001", 1),
        ("202002", 2),
    ]


def test_history_restatement_is_idempotent(spark, tmp_path):
    base_row = {"date": "2020Q1", "city": None, "pack_id": "1", "measurement": "Sales"}
    history = [
        base_row | {"value": 1.0},
        base_row | {"value": 2.0},
        *[base_row | {"measurement": "Units", "value": 3.0}] * 2,
    ]
    stored_history = StoredHistory(spark, str(tmp_path))
    for _ in range(2):
        stored_history.start_from(table(spark, "dashboard_history", history))
        stored_history.restate(
            table(spark, "dashboard_history", [base_row, base_row | {"value": 9.0}])
        )
        assert values(stored_history.table.read(), "origin", "value") == [
            ("batch", None),
            ("batch", 9),
            *[("history", 3)] * 2,
        ]


def test_deduplication_join_is_skipped_for_increasing_row_numbers(spark, tmp_path):
    stored_panel = StoredPanel(
        spark, str(tmp_path), table(spark, "market_molecules", MOLECULES)
    )
    for row_numbers, expect_join in [
        ((1, 3), False),
        ((4, 5), False),
        ((2, 3, 6), True),
    ]:
        batch_df, batch = stored_panel.next_batch(
            table(spark, "panel_feed", [make_feed_line(row_no=n) for n in row_numbers])
        )
        assert (
            bool(re.search(r"Join \[row_no", get_physical_plan(batch_df)))
            == expect_join
        )
        stored_panel.absorb(batch_df, batch)
    assert values(stored_panel.rows(), "sales") == [60]
