"""Tests for multi-file tables: per-file schema validation and exactly-once ingestion."""

from __future__ import annotations

from datetime import UTC, datetime

import pyarrow as pa
import pytest

from panelcast import cli
from panelcast.plans.incremental import merge_late_feed
from panelcast.plans.outputs import normalize_panel
from panelcast.plans.quarterly import quarterly_run
from panelcast.quality.profile import check_run_inputs
from panelcast.sources import files
from panelcast.sources.inputs import InputError, Inputs
from panelcast.sources.intake import FeedIntake
from panelcast.sources.versioned import VersionedTable
from panelcast.streaming import CityPrices
from tests.builders import (
    NAN,
    make_feed_folder,
    make_feed_line,
    unreadable,
    values,
    write_feed_file,
)

END_OF_MARCH = datetime(2020, 3, 31, 23, tzinfo=UTC)


@pytest.mark.parametrize(
    "job", [check_run_inputs, normalize_panel, quarterly_run, merge_late_feed]
)
def test_job_fails_before_writing_and_reports_each_invalid_file(spark, tmp_path, job):
    feed_dir = make_feed_folder(tmp_path / "in")
    write_feed_file(feed_dir / "1.parquet", [make_feed_line(row_no=1)])
    write_feed_file(
        feed_dir / "2.parquet", [make_feed_line(row_no=2)], without=["sales"]
    )
    write_feed_file(feed_dir / "3 [50%].parquet", [], units=pa.string())
    # Deliberately not Parquet.
    (feed_dir / "4.parquet").write_text("row_no,year\n1,2020\n")
    with pytest.raises(InputError) as exc_info:
        job(spark, str(feed_dir.parent), str(tmp_path / "out"))
    assert str(exc_info.value).replace(f"file:{feed_dir}/", "").split("; ") == [
        "panel_feed lacks column sales in 2.parquet",
        "panel_feed.units is string, not double in 3 [50%].parquet",
        "panel_feed cannot be read as Parquet in 4.parquet",
    ]
    assert not (tmp_path / "out").exists()


def test_valid_files_are_checked_once_per_distinct_schema(spark, tmp_path, monkeypatch):
    feed_dir = make_feed_folder(tmp_path)
    calls = []
    validate = files._file_faults
    monkeypatch.setattr(
        files, "_file_faults", lambda *args: calls.append(args) or validate(*args)
    )
    for i in range(30):
        write_feed_file(
            feed_dir / f"{i}.parquet",
            [make_feed_line(row_no=i, sales=None)] * (1 + i % 2),
        )
    write_feed_file(
        feed_dir / "narrow.parquet",
        [make_feed_line(row_no=99)],
        row_no=pa.int32(),
        sales=pa.float32(),
    )
    assert values(Inputs(spark, str(tmp_path))["panel_feed"], "sales") == [
        None
    ] * 45 + [10]
    assert len(calls) == 2


def test_validates_files_accessible_only_through_spark(spark, tmp_path):
    feed_dir = make_feed_folder(tmp_path)
    write_feed_file(feed_dir / "1.parquet", [make_feed_line()])
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.inputs.link./quarter", tmp_path.as_uri()
    )
    assert Inputs(spark, "viewfs://inputs/quarter")["panel_feed"].count() == 1
    write_feed_file(feed_dir / "2.parquet", [make_feed_line()], without=["sales"])
    with pytest.raises(
        InputError,
        match="lacks column sales in viewfs://inputs/quarter/panel_feed.parquet/2.parquet$",
    ):
        normalize_panel(spark, "viewfs://inputs/quarter")


def test_table_without_files_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="panel_feed has no files"):
        normalize_panel(spark, str(make_feed_folder(tmp_path).parent))


def test_stream_does_not_start_with_invalid_file(spark, tmp_path):
    write_feed_file(
        tmp_path / "inbox" / "day" / "1.parquet", [make_feed_line()], without=["units"]
    )
    with pytest.raises(InputError, match="lacks column units"):
        CityPrices(spark, str(tmp_path / "prices")).catch_up(str(tmp_path / "inbox"))


def test_invalid_file_blocks_ingestion_of_all_pending_files(spark, tmp_path):
    inbox = tmp_path / "inbox [new]"
    intake = FeedIntake(spark, str(tmp_path / "feed"))
    first_file = write_feed_file(
        inbox / "202002" / "a.parquet",
        [make_feed_line(), make_feed_line(), make_feed_line(sales=NAN)],
    )
    assert values(intake.admit(str(inbox)), "name", "status") == [
        ("202002/a.parquet", "admitted")
    ]

    write_feed_file(
        inbox / "202003" / "a.parquet", [make_feed_line(received_at=END_OF_MARCH)]
    )
    write_feed_file(
        inbox / "202004" / "a.parquet",
        [make_feed_line()],
        without=["packid"],
        units=pa.string(),
    )
    with unreadable(first_file):
        summary = intake.monthly_summary(intake.admit(str(inbox)))
        assert values(summary, *summary.columns) == [
            ("202002", "kept", None, 3, 20),
            ("202003", "held", None, 0, 0),
            ("202004", "faulty", "packid,units", 0, 0),
        ]
    assert intake.table.version == 1

    write_feed_file(inbox / "202004" / "a.parquet", [make_feed_line(sales=1.0)])
    write_feed_file(first_file, [make_feed_line(sales=500.0)])
    report = intake.admit(str(inbox.rename(tmp_path / "moved")))
    assert values(report, "status", "resized") == [
        ("admitted", False),
        ("admitted", False),
        ("kept", True),
    ]
    assert values(intake.rows().filter("NOT isnan(sales)"), "sales") == [1, 10, 10, 10]


def test_ingestion_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    def raise_connection_error(*args, **kwargs):
        raise OSError("lost connection")

    inbox = tmp_path / "inbox"
    intake = FeedIntake(spark, str(tmp_path / "feed"))
    write_feed_file(inbox / "202002" / "a.parquet", [make_feed_line()])
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost connection"
    ):
        patch.setattr(VersionedTable, "_partition_folders", raise_connection_error)
        intake.admit(str(inbox))
    assert intake.rows().isEmpty()
    assert [values(intake.admit(str(inbox)), "status") for _ in range(2)] == [
        ["admitted"],
        ["kept"],
    ]
    assert values(intake.rows(), "sales") == [10]


def test_ingestion_command_logs_validation_errors_and_fails(
    spark, tmp_path, caplog, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    write_feed_file(
        tmp_path / "inbox" / "202002" / "a.parquet",
        [make_feed_line()],
        without=["sales"],
    )
    with pytest.raises(SystemExit, match="no file was admitted"):
        cli.main(
            [
                "admit_feed_files",
                str(tmp_path / "inbox"),
                "--table",
                str(tmp_path / "feed"),
            ]
        )
    assert "202002/a.parquet: lacks column sales" in caplog.messages
