"""Tests for panel feed repair. The invalid values used here are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from panelcast.quality.repair import repair_panel_feed
from panelcast.sources.inputs import Inputs
from panelcast.specs import build_spec_sql
from tests.builders import make_feed_line, make_site, values, write_inputs
from tests.compare import assert_same_rows, run_sql


def test_repair_changes_only_recoverable_values(spark, tmp_path, either_size):
    feed = [
        make_feed_line(),
        make_feed_line("202004", year="2019", quarter="2020Q1", packid="101"),
        make_feed_line(
            "202013", year="1999", packid="12345678", market=None, molecule=""
        ),
        make_feed_line(packid="１０１", market=" oad ", molecule="\tétre "),
        make_feed_line(pchc=None, hospital="O ne", province=None, district=None),
        make_feed_line(city=None, district="", packid=""),
        make_feed_line(pchc=None, hospital="Twin", province=None),
    ]
    register = [
        make_site("S1", hospital="One"),
        make_site("a", hospital="Twin"),
        make_site("b", hospital_alias="Twin"),
        make_site(None),
    ]
    repair_log_df = repair_panel_feed(
        spark, write_inputs(tmp_path / "in", panel_feed=feed, site_register=register)
    )
    assert values(repair_log_df, *repair_log_df.columns) == [
        (2, "packid", "101", "0000101"),
        (2, "quarter", "2020Q1", "2020Q2"),
        (2, "year", "2019", "2020"),
        (4, "market", " oad ", "OAD"),
        (4, "molecule", "\tétre ", "\tÉTRE"),
        (5, "district", None, "D"),
        (5, "pchc", None, "S1"),
        (5, "province", None, "P"),
        (6, "city", None, "C"),
    ]


def test_repaired_feed_matches_spec_and_rerun_overwrites_both_tables(
    spark, damaged_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    repair_panel_feed(spark, damaged_dir, output_dir)
    assert_same_rows(
        Inputs(spark, output_dir).as_received("panel_feed"),
        run_sql(build_spec_sql("mended_feed"), damaged_dir),
    )

    assert (
        repair_panel_feed(spark, write_inputs(tmp_path / "empty"), output_dir).collect()
        == []
    )
    assert Inputs(spark, output_dir)["panel_feed"].collect() == []


@pytest.mark.parametrize("output", ["", "/.", "/panel_feed.parquet/mended"])
def test_raw_feed_is_never_overwritten(spark, tmp_path, output):
    input_dir = write_inputs(tmp_path, panel_feed=[make_feed_line(packid="101")])
    original_bytes = Path(input_dir, "panel_feed.parquet").read_bytes()
    with pytest.raises(ValueError, match="another folder"):
        repair_panel_feed(spark, input_dir, f"file:{input_dir}{output}")
    assert Path(input_dir, "panel_feed.parquet").read_bytes() == original_bytes
