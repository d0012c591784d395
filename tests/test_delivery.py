"""Lookups, analysts' rules and dashboards on hand-computed examples."""

from __future__ import annotations

from panelcast.operators import catalogue, dashboard, delivery, rules
from panelcast.plans.steps import load_pack_master
from panelcast.quality.audits import compute_rule_effects
from panelcast.settings import DEFAULT_SETTINGS
from tests.builders import (
    make_delivery_row,
    make_feed_line,
    table,
    values,
    write_inputs,
)


def rows(spark, *records):
    return table(spark, "partner_results", records)


def create_rules_df(spark, kind, *records):
    return table(
        spark, "analyst_rules", [{"kind": kind} | record for record in records]
    )


def master_lines(packs, corps):
    return [
        {"file_kind": kind, "line_text": text}
        for kind, texts in (("pack", packs), ("corp", corps))
        for text in texts
    ]


def test_master_files_are_parsed_and_bad_lines_quarantined(spark, tmp_path):
    packs = [
        "Pack_Id|a|b|c|d|e",
        " 101 |PILL|TAB  10|7| 10.0 |2001",
        "0000101|PILL|TAB  10|7|10|2002",
        "202|X||8|1e3|",
    ]
    packs += ["too|short", None]
    folder = write_inputs(
        tmp_path / "in",
        master_lines=master_lines(packs, ["Corp_ID|Corp_Desc", "7|MAKER", "7|MAKER"]),
    )
    master = load_pack_master(spark, folder, str(tmp_path / "out"))
    assert values(master, *master.columns) == [
        ("0000101", "TAB  10", "MAKER", 10),
        ("0000202", None, None, None),
    ]
    quarantine = spark.read.parquet(str(tmp_path / "out" / "pack_master_quarantine"))
    assert values(quarantine, "line_no", "reason") == [
        (5, "wrong number of fields"),
        (6, "no text"),
    ]


def test_repeated_listings_multiply_amounts_and_partner_cities_are_left_out(spark):
    amounts = [
        make_feed_line(sales=100.0, units=10.0, city=city)
        for city in ("C", None, "partner")
    ]
    priced = table(spark, "panel_feed", amounts).drop("date")
    lines = table(
        spark, "master_lines", master_lines(["101|A|TAB|1|6|", "101|B|TAB|1|none|"], [])
    )
    packs = catalogue.build_pack_lookup(catalogue.build_pack_master(lines))
    products = catalogue.build_product_lookup(
        table(spark, "product_names", [{"pack_id": "101", "prd_desc": "PILL"}] * 3)
    )
    own = delivery.build_internal_rows(
        priced,
        packs,
        products,
        create_rules_df(spark, "partner_city", {"city": "partner"}, {}),
        DEFAULT_SETTINGS,
    )
    assert values(own, "city", "sales", "units", "dosage_units") == [
        (None, 600, 60, 180),
        ("C", 600, 60, 180),
    ]


def test_corporations_are_reassigned_and_then_renamed(spark):
    owners = create_rules_df(
        spark,
        "product_corp",
        {"prod_desc": "PILL", "new_corp": "OLD"},
        {"prod_desc": "PILL", "new_corp": "LATE"},
    )
    renames = create_rules_df(
        spark,
        "corp_rename",
        {"corp_desc": "OLD", "new_corp": "NEW"},
        {"new_corp": "FROM NULL"},
    )
    corrected = rules.correct_corporations(
        rows(
            spark,
            make_delivery_row(),
            make_delivery_row(prod_desc=None),
            make_delivery_row(prod_desc="SYRUP"),
        ),
        owners.union(renames),
    )
    assert values(corrected, "prod_desc", "corp_desc") == [
        (None, None),
        ("PILL", "NEW"),
        ("SYRUP", "MAKER"),
    ]


def test_repricing_leaves_volumes_unknown_where_only_a_null_prevents_a_match(spark):
    fixed = create_rules_df(
        spark,
        "reprice",
        {"city": "C", "pack_id": "1", "price": 4.0, "pack_size": 2.0},
        {"city": "C", "pack_id": "1", "price": 5.0, "pack_size": 9.0},
        {"city": "C", "pack_id": "free", "price": 0.0, "pack_size": 2.0},
    )
    keys = [
        (None, None),
        (None, "1"),
        (None, "2"),
        ("C", None),
        ("C", "1"),
        ("C", "free"),
        ("X", None),
        ("X", "1"),
    ]
    repriced = rules.reprice(
        rows(
            spark, *[make_delivery_row(city=city, pack_id=pack) for city, pack in keys]
        ),
        fixed,
    )
    unknown, kept = (None, None), (10, 50)
    expected = [unknown, unknown, kept, unknown, (25, 50), unknown, kept, kept]
    assert values(repriced, "city", "pack_id", "units", "dosage_units") == [
        key + volumes for key, volumes in zip(keys, expected)
    ]


def test_the_first_matching_adjustment_wins_and_blank_conditions_match_anything(spark):
    adjustments = create_rules_df(
        spark,
        "adjust",
        {"city": "C"},
        {"city": "C", "pack_id": "1", "factor": 2.0},
        {"prod_desc": "PILL", "factor": 3.0},
        {"city": "nowhere", "factor": 5.0},
    )
    unadjusted = rows(
        spark,
        make_delivery_row(pack_id="1"),
        make_delivery_row(pack_id=None),
        make_delivery_row(pack_id="3", prod_desc=None),
    )
    assert values(
        rules.apply_adjustments(unadjusted, adjustments), "pack_id", "sales", "units"
    ) == [
        (None, 300, 30),
        ("1", 200, 20),
        ("3", 100, 10),
    ]
    audit = values(
        compute_rule_effects(unadjusted, adjustments),
        "rule_no",
        "rows_matched",
        "rows_won",
        "sales_after",
    )
    assert audit == [(2, 1, 1, 200), (3, 2, 1, 300), (4, 0, 0, 0)]


def test_the_nation_sums_all_cities_but_only_targets_are_delivered(spark):
    cities = rows(
        spark,
        make_delivery_row(),
        make_delivery_row(city="other"),
        make_delivery_row(city=None),
    )
    result = delivery.aggregate_targets_and_national(
        cities, create_rules_df(spark, "target_city", {"city": "C"}, {"city": "C"}, {})
    )
    assert values(result, "province", "city", "sales") == [
        ("National", "National", 300),
        ("P", "C", 100),
    ]


def test_measures_repeat_per_dose_and_have_no_patient_days_for_a_zero_dose(spark):
    doses = [
        {"sheet": "chart", "prod_name": "PILL TAB 10 MKR", "dly_dosage": 2.0},
        {"sheet": "manual1", "pack_id": "0000101", "dly_dosage": 0.0},
    ]
    labels = [
        {"atc3": "A1", "category": "Pills"},
        {"province": "P", "city": "C", "province_en": "Pe", "city_en": "Ce"},
    ]
    adjusted = rows(spark, make_delivery_row(pck_desc="TAB   10"))
    long = dashboard.unpivot_measures(
        adjusted,
        dashboard.daily_doses(adjusted, table(spark, "daily_doses", doses)),
        table(spark, "delivery_labels", labels),
    )
    assert values(long, "category", "city") == [("Pills", "Ce")] * 8
    assert values(long.filter("measurement = 'PDot'"), "value") == [None, 25]


def test_only_history_with_a_rule_is_carried_forward(spark):
    figure = {"date": "2020Q1", "city": "Ce", "prod_desc": "PILL", "value": 10.0}
    history = [
        figure,
        figure,
        figure | {"date": "2019"},
        figure | {"value": None},
        figure | {"city": "blank"},
        figure | {"city": None},
    ]
    growth = create_rules_df(
        spark,
        "extrapolate",
        {"city": "Ce", "prod_desc": "PILL", "factor": 1.5},
        {"city": "blank", "prod_desc": "PILL"},
        {"city": "blank", "prod_desc": "PILL", "factor": 2.0},
        {"prod_desc": "PILL", "factor": 2.0},
    )
    carried = dashboard.extrapolate(
        table(spark, "dashboard_history", history), growth, DEFAULT_SETTINGS
    )
    assert values(carried, "date", "value") == [("2020Q2", 15)] * 2
