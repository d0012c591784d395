"""End-to-end pipeline tests: written outputs, reruns and crash recovery."""

from __future__ import annotations

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from panelcast import Settings
from panelcast.plans.handover import control_totals, write_province_files
from panelcast.plans.markets import all_markets_run
from panelcast.plans.outputs import OUTPUTS, PANEL, PRICED, normalize_panel
from panelcast.plans.quarterly import (
    OutputStore,
    QuarterlyRun,
    quarterly_run,
    resume_quarterly_run,
)
from panelcast.sources.inputs import InputError
from panelcast.sources.schemas import SCHEMAS
from panelcast.specs import build_spec_sql
from tests.builders import (
    make_arrow_table,
    make_delivery_row,
    make_dataframe,
    make_feed_line,
    make_site,
    table,
    values,
    write_inputs,
)
from tests.compare import assert_same_rows, run_sql


def get_part_file_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in sorted(directory.rglob("part-*"))}


def is_sorted(rows: list[dict], sort_columns: tuple[str, ...]) -> bool:
    keys = [
        [(row[name] is None, row[name] or "") for name in sort_columns] for row in rows
    ]
    return keys == sorted(keys)


@pytest.fixture
def tiny_dir(tmp_path):
    return write_inputs(
        tmp_path / "in",
        panel_feed=[
            make_feed_line(),
            make_feed_line(market="HTN"),
            make_feed_line(market="a/b 市"),
        ],
        site_register=[make_site("S1"), make_site("S2", city="other")],
        partner_results=[make_delivery_row()],
    )


def test_outputs_match_specs_and_are_sorted_with_large_table_plans(
    spark, as_if_large, medium_dir, tmp_path
):
    assert_same_rows(
        quarterly_run(spark, medium_dir, str(tmp_path)),
        run_sql(build_spec_sql("quarterly_run"), medium_dir),
    )
    for output in OUTPUTS:
        assert_same_rows(
            OutputStore(spark, str(tmp_path)).read(output),
            run_sql(build_spec_sql(output.name), medium_dir),
        )
        rows_in_file_order = [
            row
            for path in get_part_file_mtimes(tmp_path / output.name)
            for row in pq.read_table(path).to_pylist()
        ]
        assert is_sorted(rows_in_file_order, output.order)


def test_run_on_empty_inputs_overwrites_existing_outputs(spark, tiny_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    assert normalize_panel(spark, tiny_dir, output_dir).count() == 1
    summary_df = quarterly_run(spark, write_inputs(tmp_path / "empty"), output_dir)
    assert values(summary_df, "row_count", "total_sales") == [(0, 0)] * len(OUTPUTS)


def test_invalid_input_schemas_fail_before_any_write(spark, tiny_dir, tmp_path):
    pq.write_table(
        make_arrow_table("daily_doses", []).drop_columns("dly_dosage"),
        Path(tiny_dir, "daily_doses.parquet"),
    )
    pq.write_table(
        make_dataframe(
            spark, "pack_id long, prd_desc string", [(101, "PILL")]
        ).toArrow(),
        Path(tiny_dir, "product_names.parquet"),
    )
    with pytest.raises(
        InputError,
        match="product_names.pack_id is bigint, not string; daily_doses lacks column dly_dosage",
    ):
        quarterly_run(spark, tiny_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


class FailingPricingWorkspace(OutputStore):
    def write(self, output, df, signature):
        if output is PRICED:
            df.limit(1).write.parquet(f"{self.folder}/{output.name}")
            raise OSError("disk full")
        return super().write(output, df, signature)


def test_resume_recomputes_only_incomplete_or_stale_outputs(spark, tiny_dir, tmp_path):
    output_dir = tmp_path / "out"
    output_names = [output.name for output in OUTPUTS]

    def resume_and_get_recomputed(**settings):
        return set(
            values(
                resume_quarterly_run(
                    spark, tiny_dir, str(output_dir), Settings(**settings)
                ).filter("NOT reused"),
                "output_name",
            )
        )

    with pytest.raises(OSError, match="disk full"):
        QuarterlyRun.over(
            spark, tiny_dir, store=FailingPricingWorkspace(spark, str(output_dir))
        ).run()
    assert OutputStore(spark, str(output_dir)).read(PRICED) is None
    panel_mtimes = get_part_file_mtimes(output_dir / PANEL.name)

    assert resume_and_get_recomputed() == set(output_names[5:])
    assert_same_rows(
        OutputStore(spark, str(output_dir)).read(PRICED),
        run_sql(build_spec_sql(PRICED.name), tiny_dir),
    )
    assert resume_and_get_recomputed() == set()
    pq.write_table(
        make_arrow_table("daily_doses", [{"sheet": "chart"}]),
        Path(tiny_dir, "daily_doses.parquet"),
    )
    assert resume_and_get_recomputed() == set(output_names[8:])
    assert resume_and_get_recomputed(channel="HOSPITAL") == set(output_names[6:])
    assert get_part_file_mtimes(output_dir / PANEL.name) == panel_mtimes


def test_output_dependencies_cover_all_inputs_and_settings():
    assert {name for output in OUTPUTS for name in output.tables} == set(SCHEMAS)
    assert {name for output in OUTPUTS for name in output.parameters} == set(
        vars(Settings())
    )


def test_output_with_missing_part_file_is_incomplete(spark, tmp_path):
    store = OutputStore(spark, str(tmp_path))
    store.write(PANEL, spark.range(10), "signature")
    assert store.read(PANEL, "signature").count() == 10
    next(iter(get_part_file_mtimes(tmp_path))).unlink()
    assert store.read(PANEL, "signature") is None


def test_rerun_overwrites_only_selected_market_partitions(spark, tiny_dir, tmp_path):
    output_dir = tmp_path / "out"
    assert set(values(all_markets_run(spark, tiny_dir, str(output_dir)), "market")) == {
        "OAD",
        "HTN",
        "a/b 市",
    }
    oad_mtimes = get_part_file_mtimes(output_dir / "priced_markets" / "for_market=OAD")

    pq.write_table(
        make_arrow_table(
            "panel_feed",
            [make_feed_line(sales=99.0), make_feed_line(market="HTN", sales=7.0)],
        ),
        Path(tiny_dir, "panel_feed.parquet"),
    )
    totals_df = all_markets_run(
        spark, tiny_dir, str(output_dir), markets=["HTN", "a/b 市"]
    )
    assert values(totals_df.filter("city = 'C'"), "market", "sales") == [
        ("HTN", 7),
        ("OAD", 10),
    ]
    assert (
        oad_mtimes
        and get_part_file_mtimes(output_dir / "priced_markets" / "for_market=OAD")
        == oad_mtimes
    )


def test_province_export_is_sorted_lossless_and_removes_stale_files(
    spark, as_if_large, tmp_path
):
    write_province_files(
        table(spark, "partner_results", [make_delivery_row(province="stale")]),
        str(tmp_path),
    )
    # Synthetic pack descriptions that cover CSV quoting and escaping edge cases.
    descriptions = [
        ' A,  "B" ',
        "back\\slash\\",
        "two\nlines",
        "carriage\rreturn\r\n",
        "#hash",
    ]
    records = [
        make_delivery_row(
            province="省", city=city, pck_desc=description, sales=1 / 3e-9
        )
        for city in ("B", None, "A")
        for description in descriptions
    ]
    source_df = table(
        spark,
        "partner_results",
        [*records, make_delivery_row(province=None), make_delivery_row(province="")],
    )

    exported_df = write_province_files(source_df, str(tmp_path))
    assert values(exported_df.filter("province = '省'"), *source_df.columns) == values(
        source_df.filter("province = '省'"), *source_df.columns
    )
    assert values(control_totals(exported_df), "province", "row_count", "cities") == [
        (None, 2, 1),
        ("省", 15, 2),
    ]
    assert len({path.parent for path in get_part_file_mtimes(tmp_path)}) == 2
    cities = []
    for path in get_part_file_mtimes(tmp_path):
        with path.open(encoding="utf-8", newline="") as file:
            cities += [
                row["city"] for row in csv.DictReader(file) if row["province"] == "省"
            ]
    assert cities == ["A"] * 5 + ["B"] * 5 + [""] * 5
