"""Tests for text file ingestion, feed validation and the workspace."""

from __future__ import annotations

from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from panelcast.operators.catalogue import build_pack_master
from panelcast.plans.outputs import normalize_panel
from panelcast.quality.feed import validate_panel_feed
from panelcast.sources import sheets, workspace
from panelcast.sources.delimited import csv_writer
from panelcast.sources.drops import LoadedFeed
from panelcast.sources.inputs import InputError
from panelcast.sources.schemas import FEED_SCHEMA
from tests.builders import (
    NAN,
    make_arrow_table,
    make_feed_line,
    make_site,
    table,
    values,
    write_inputs,
)

VALID_RECORD = (
    "1,2020,202001,2020Q1,S1,Site,P,C,D,OAD,A1,ALPHA,0000101,1,10,2020-02-01 00:00:00"
)


def write_text(path: Path, *lines: str, newline: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(newline.join(lines) + newline, encoding="utf-8", newline="")
    return str(path)


def test_feed_drops_round_trip_through_csv(spark, tmp_path):
    # Synthetic hospital names that cover CSV parsing edge cases.
    names = [
        ' 卫生院, "东" ',
        "two\nlines",
        "cr\rand\r\ncrlf",
        "\\",
        '"',
        " ",
        "null",
        "NaN",
        "😀",
        None,
    ]
    lines = [
        make_feed_line(
            hospital=name,
            sales=0.1 + 0.2,
            received_at=datetime(2020, 1, 1, 0, 0, 0, 123456, UTC),
        )
        for name in names
    ]
    lines.append(make_feed_line(sales=float("inf"), units=float("-inf")))
    source_df = table(
        spark, "panel_feed", [*lines, make_feed_line(hospital="", sales=NAN)]
    )
    csv_writer(source_df).save(str(tmp_path / "drops" / "2020+01 [100%]"))

    feed = LoadedFeed(spark, str(tmp_path / "table"))
    for _ in range(2):
        feed.load(str(tmp_path / "drops"))
    expected_df = table(
        spark, "panel_feed", [*lines, make_feed_line(hospital=None, sales=None)]
    )
    assert values(feed.rows(), *FEED_SCHEMA.names) == values(
        expected_df, *FEED_SCHEMA.names
    )
    assert feed.quarantine().isEmpty()


def test_malformed_records_are_quarantined_until_their_drop_is_corrected(
    spark, tmp_path
):
    header = ",".join(FEED_SCHEMA.names)
    malformed_records = [
        "2,2020,too short",
        VALID_RECORD + ",too long",
        VALID_RECORD.replace(",10,", ",ten,"),
    ]
    write_text(
        tmp_path / "drops" / "january" / "a.csv",
        header,
        VALID_RECORD,
        *malformed_records,
    )
    write_text(
        tmp_path / "drops" / "february" / "a.csv", header, VALID_RECORD, newline="\r\n"
    )
    feed = LoadedFeed(spark, str(tmp_path / "table"))
    feed.load(str(tmp_path / "drops"))
    assert values(feed.quarantine(), "drop", "malformed_record") == sorted(
        ("january", record) for record in malformed_records
    )
    assert values(
        feed.control_totals(), "row_count", "packs", "name_chars", "sales"
    ) == [(2, 1, 8, 20)]

    write_text(
        tmp_path / "drops" / "january" / "a.csv", header, VALID_RECORD, VALID_RECORD
    )
    feed.load(str(tmp_path / "drops"), ["january"])
    assert (feed.rows().count(), feed.quarantine().count()) == (3, 0)


def test_validation_reports_all_failed_checks_and_preserves_rows(
    spark, either_size, tmp_path
):
    lines = [
        make_feed_line(),
        make_feed_line(),
        make_feed_line("202013"),
        make_feed_line(quarter="2020Q2"),
        make_feed_line(pchc="s1"),
        make_feed_line(packid="101", atc3=None),
    ]
    lines += [
        make_feed_line(sales=NAN),
        make_feed_line(sales=None),
        make_feed_line(units=float("-inf")),
        make_feed_line(sales=-1.0),
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        panel_feed=lines,
        site_register=[make_site("S1"), make_site("S1"), make_site(None)],
    )
    failures_df = validate_panel_feed(spark, input_dir, str(tmp_path))
    assert values(failures_df, "row_no", "failed_check") == [
        (2, "resent"),
        (3, "period"),
        (4, "period"),
        (5, "site"),
        (6, "packid"),
        (6, "product"),
        (7, "amount"),
        (8, "amount"),
        (8, "resent"),
        (9, "amount"),
    ]
    valid_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/validated_feed/verdict={verdict}")
        for verdict in ("passed", "quarantined")
    )
    assert values(valid_df, "row_no") == [1, 10]
    assert values(quarantined_df.filter("row_no = 6"), "packid", "failed_checks") == [
        ("101", ["packid", "product"])
    ]


def test_read_sheet_maps_localized_headers_and_preserves_row_order(spark, tmp_path):
    path = write_text(
        tmp_path / "register.csv",
        "﻿省,地级市,区[县/县级市】,单位名称,Notes,Other.name,PCHC_Code,人口,其中：西药药品收入（千元）",
        '甲省,乙市,,"丙, 卫生院",skip,丙,007,1200,35.5',
        "甲省,乙市,丁区,戊站,,,008,,",
    )
    register_df = sheets.read_sheet(
        spark, "site_register", path, headers={"Other.name": "hospital_alias"}
    )
    assert values(register_df, *register_df.columns) == [
        (2, "007", "甲省", "乙市", None, "丙, 卫生院", "丙", 1200, 35.5),
        (3, "008", "甲省", "乙市", "丁区", "戊站", None, None, None),
    ]
    with pytest.raises(InputError, match="no header for hospital_alias"):
        sheets.read_sheet(spark, "site_register", path)


def test_read_sheet_finds_columns_in_wide_sheet(spark, tmp_path):
    path = write_text(
        tmp_path / "wide.csv",
        'city,"two\nlines"' + "," * 300 + "city_tier",
        '"A\nB",' + "," * 300 + "2",
    )
    assert values(
        sheets.read_sheet(spark, "city_tiers", path), "city", "city_tier"
    ) == [("A\nB", 2)]


def test_job_fails_on_missing_column_before_writing(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in")
    pq.write_table(
        make_arrow_table("panel_feed", [make_feed_line()]).drop_columns("sales"),
        Path(input_dir, "panel_feed.parquet"),
    )
    with pytest.raises(InputError, match="panel_feed lacks column sales"):
        normalize_panel(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_dose_sheets_are_unioned_without_title_rows(spark, tmp_path):
    chart_path = write_text(
        tmp_path / "chart.csv",
        "Daily doses",
        ",",
        "PROD_NAME,DLY_DOSAGE",
        "PILL TAB 10 MKR,2",
    )
    manual_path = write_text(tmp_path / "manual.csv", "DLY_DOSAGE,Pack_ID", "3,0000101")
    doses_df = sheets.read_dose_sheets(
        spark, chart_path, {"manual1": manual_path}, chart_header_row=3
    )
    assert values(doses_df, *doses_df.columns) == [
        ("chart", "PILL TAB 10 MKR", None, 2),
        ("manual1", None, "0000101", 3),
    ]


def test_master_line_order_is_preserved_across_input_partitions(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "200")
    pack_lines = [f"{code}|PILL|TAB|7|10|2001" for code in range(60)]
    lines_df = sheets.read_master_files(
        spark,
        write_text(tmp_path / "p.txt", *pack_lines),
        write_text(tmp_path / "c.txt", "7|MAKER"),
    )
    assert [text for _, text in values(lines_df, "line_no", "line_text")] == [
        *pack_lines,
        "7|MAKER",
    ]
    assert len(set(values(lines_df, "line_no"))) == 61
    assert values(build_pack_master(lines_df), "corp_desc") == ["MAKER"] * 60


def test_materialized_tables_use_shared_folder_and_have_known_size(spark, configure):
    materialized_df = workspace.materialize(spark.range(1000))
    assert all(
        workspace.get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert workspace.fits_broadcast_threshold(materialized_df)
    configure("spark.sql.autoBroadcastJoinThreshold", "100")
    assert not workspace.fits_broadcast_threshold(materialized_df)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)
