"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from panelcast.cli import build_parser, main
from panelcast.jobs import JOBS
from panelcast.sources.delimited import csv_writer
from tests.builders import make_feed_line, table, values, write_inputs


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr("panelcast.cli.build_session", lambda name: spark)


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(job.__name__ in help_text for job in JOBS)


def test_builds_report_from_csv_files_for_custom_market_and_year(spark, tmp_path):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    csv_writer(
        table(
            spark,
            "panel_feed",
            [make_feed_line("202301", market="HTN"), make_feed_line()],
        )
    ).save(str(tmp_path / "drops" / "first"))
    (tmp_path / "molecules.csv").write_text(
        "Molecule,Molecule_CN\nalpha,甲\n", encoding="utf-8"
    )

    main(
        [
            "load_drops",
            str(tmp_path / "drops"),
            "--table",
            str(tmp_path / "loaded"),
            "--input",
            input_dir,
        ]
    )
    main(
        [
            "import_sheet",
            "market_molecules",
            str(tmp_path / "molecules.csv"),
            "--input",
            input_dir,
        ]
    )
    main(
        [
            "panel_continuity",
            "--input",
            input_dir,
            "--output",
            output_dir,
            "--market",
            "HTN",
            "--current-year",
            "2023",
            "--quarters",
            "2023Q1",
        ]
    )
    assert values(
        spark.read.parquet(f"{output_dir}/panel_continuity"), "market", "months_2023"
    ) == [("HTN", 1)]


def test_stream_command_processes_backlog_and_prints_result(spark, tmp_path, capsys):
    table(spark, "panel_feed", [make_feed_line(pchc="STREAMED")]).write.parquet(
        str(tmp_path / "inbox")
    )
    main(
        [
            "stream",
            "panel",
            "--input",
            write_inputs(tmp_path / "in"),
            "--inbox",
            str(tmp_path / "inbox"),
            "--output",
            str(tmp_path),
        ]
    )
    assert "STREAMED" in capsys.readouterr().out


def test_missing_inputs_exit_with_clear_message(tmp_path):
    with pytest.raises(SystemExit, match="panel_feed cannot be read"):
        main(
            [
                "quarterly_run",
                "--input",
                str(tmp_path),
                "--output",
                str(tmp_path / "out"),
            ]
        )


def test_code_remaps_can_be_overridden(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in",
        panel_feed=[make_feed_line(packid="1111101"), make_feed_line(packid="4777501")],
    )
    main(
        [
            "normalize_panel",
            "--input",
            input_dir,
            "--output",
            str(tmp_path),
            "--remaps",
            "11111=22222",
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "normalize_panel")), "packid") == [
        "2222201",
        "4777501",
    ]


def test_invalid_settings_exit_with_clear_message(tmp_path):
    with pytest.raises(
        SystemExit, match="growth bounds must be positive and ascending"
    ):
        main(["city_growth", "--input", str(tmp_path), "--growth-bounds", "5", "0.2"])
