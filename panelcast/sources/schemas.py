"""Declared schemas of the twelve input tables. Codes and periods are always strings."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(data_type: DataType, names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names.split()]


def _string_fields(names: str) -> list[StructField]:
    return _fields(StringType(), names)


def _double_fields(names: str) -> list[StructField]:
    return _fields(DoubleType(), names)


def _long_fields(names: str) -> list[StructField]:
    return _fields(LongType(), names)


SCHEMAS = {
    "panel_feed": StructType(
        _long_fields("row_no")
        + _string_fields(
            "year date quarter pchc hospital province city district market atc3 molecule packid"
        )
        + _double_fields("units sales")
        + _fields(TimestampType(), "received_at")
    ),
    "site_register": StructType(
        _long_fields("row_no")
        + _string_fields("pchc province city district hospital hospital_alias")
        + _double_fields("pop est")
    ),
    "city_tiers": StructType(
        _long_fields("row_no") + _string_fields("city") + _double_fields("city_tier")
    ),
    "city_segments": StructType(_string_fields("city district seg_up")),
    "delivery_labels": StructType(
        _string_fields("atc3 category province city province_en city_en")
    ),
    "partner_results": StructType(
        _string_fields(
            "pack_id channel province city date atc3 mkt molecule_desc prod_desc pck_desc corp_desc"
        )
        + _double_fields("sales units dosage_units")
    ),
    "dashboard_history": StructType(
        _string_fields(
            "channel mkt date province city atc3 category molecule_desc prod_desc pck_desc pack_id corp_desc"
        )
        + _string_fields("measurement")
        + _double_fields("value")
    ),
    "market_molecules": StructType(_string_fields("molecule molecule_cn")),
    "product_names": StructType(_string_fields("pack_id prd_desc")),
    "master_lines": StructType(
        _long_fields("line_no") + _string_fields("file_kind line_text")
    ),
    "daily_doses": StructType(
        _string_fields("sheet prod_name pack_id") + _double_fields("dly_dosage")
    ),
    "analyst_rules": StructType(
        _long_fields("rule_no")
        + _string_fields("kind city pack_id prod_desc corp_desc new_corp")
        + _double_fields("factor price pack_size")
    ),
}

FEED_SCHEMA = SCHEMAS["panel_feed"]

# The daily_doses sheet that lists doses by product name. All other sheets contain manual matches.
CHART_SHEET = "chart"
