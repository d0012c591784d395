"""Tests for column expressions and settings, covering edge cases that break naive implementations."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from panelcast import Settings
from panelcast.functions import amounts, codes, names, ordering, periods
from panelcast.functions.fingerprints import line_fingerprint
from tests.builders import NAN, make_dataframe, make_feed_line, table


def apply(spark, expression, inputs, data_type="string"):
    return [
        row[0]
        for row in make_dataframe(
            spark, f"v {data_type}", [(value,) for value in inputs]
        )
        .select(expression)
        .collect()
    ]


def test_padding_never_truncates(spark):
    assert apply(spark, codes.pad_code("v"), ["12", "12345678", "", None]) == [
        "0000012",
        "12345678",
        "0000000",
        None,
    ]


def test_remapping_retired_prefixes_keeps_only_two_pack_digits(spark):
    remapped = apply(
        spark,
        codes.remap_retired_code("v", Settings().retired_prefixes),
        ["4777502", "06470019", "47775", "1234567", None],
    )
    assert remapped == ["5890602", "6489501", "58906", "1234567", None]


def test_valid_codes_are_exactly_seven_ascii_digits(spark):
    assert apply(
        spark, codes.is_valid_code("v"), ["0000101", "0000101\n", "０000101", None]
    ) == [
        True,
        False,
        False,
        False,
    ]


def test_month_arithmetic_crosses_year_boundary_and_rejects_malformed_codes(spark):
    next_month = periods.month_code(periods.month_number(col("v")) + 1)
    assert apply(spark, next_month, ["201912", "202013", "2020Q1", "202001\n", ""]) == [
        "202001",
        None,
        None,
        None,
        None,
    ]


def test_utc_day_ignores_session_time_zone(spark):
    late_evening = datetime(2020, 6, 30, 23, 59, 59, 999999, tzinfo=UTC)
    assert apply(spark, periods.utc_day("v"), [late_evening], "timestamp") == [
        date(2020, 6, 30)
    ]


def test_round_half_even_tolerates_floating_point_error(spark):
    assert apply(
        spark,
        amounts.round_half_even("v"),
        [0.5, 1.5, 2.5, 2.5000000001, -1.5, None],
        "double",
    ) == [
        0,
        2,
        2,
        2,
        -2,
        None,
    ]


def test_nan_and_infinity_are_invalid_amounts(spark):
    assert apply(spark, amounts.nan_to_null("v"), [NAN, 1.0], "double") == [None, 1.0]
    assert apply(
        spark, amounts.is_finite_positive("v"), [NAN, float("inf"), 0.0, 1.0], "double"
    ) == [
        False,
        False,
        False,
        True,
    ]


def test_first_non_null_skips_nulls_and_all_null_total_is_zero(spark):
    df = make_dataframe(
        spark,
        "v string, n long, x double",
        [(None, 1, None), ("b", 3, None), ("a", 2, None)],
    )
    assert tuple(
        df.agg(ordering.first_non_null("v", col("n")), amounts.total("x")).first()
    ) == ("a", 0.0)


def test_sort_key_puts_nulls_last(spark):
    df = make_dataframe(
        spark, "v string, k string", [("from null", None), ("from text", "z")]
    )
    assert (
        df.agg(ordering.first_non_null("v", ordering.sort_key("k"))).first().v
        == "from text"
    )


def test_pack_name_collapses_whitespace_and_renders_nulls_as_na(spark):
    df = make_dataframe(
        spark,
        "prod_desc string, pck_desc string",
        [("\tPILL ", "TAB \r\n 10\v"), (None, "TAB")],
    )
    assert [row[0] for row in df.select(names.pack_name()).collect()] == [
        "PILL TAB 10",
        "NA TAB",
    ]


def test_last_word_is_removed_only_if_it_contains_no_whitespace(spark):
    assert apply(
        spark, names.remove_last_word("v"), ["A B C", "A B ", "A", "A B\n"]
    ) == ["A B", "A B", "A", "A B\n"]


def test_safe_folder_name_keeps_safe_names_and_hashes_unsafe_ones(spark):
    texts = ["甲省", None, "../up", "", "x" * 400]
    folder_names = apply(
        spark, names.safe_folder_name(col("v"), ascii_only=False), texts
    )
    assert folder_names[:2] == ["甲省", None]
    assert all(len(name) == 64 and name.isalnum() for name in folder_names[2:])


def test_fingerprints_depend_on_content_but_not_arrival_time(spark):
    lines = [
        make_feed_line(sales=0.0),
        make_feed_line(sales=-0.0, received_at=datetime(2020, 9, 1, tzinfo=UTC)),
        make_feed_line(sales=None),
        make_feed_line(city=None, district="C"),
        make_feed_line(city="C", district=None),
        make_feed_line(city="C", district=""),
    ]
    fingerprints = [
        bytes(row[0])
        for row in table(spark, "panel_feed", lines)
        .select(line_fingerprint())
        .collect()
    ]
    assert fingerprints[0] == fingerprints[1]
    assert len(set(fingerprints)) == 5


def test_settings_derive_reporting_periods():
    settings = Settings(baseline_year="2020", current_year="2021", quarters=("2021Q1",))
    assert (settings.previous_quarter, settings.latest_month) == ("2020Q4", "202103")
    assert Settings(quarters=("2020Q4",)).closing_time == datetime(
        2021, 1, 1, tzinfo=UTC
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"current_year": "20"},
        {"baseline_year": "2021"},
        {"quarters": ()},
        {"growth_bounds": (0, 10)},
        {"cap_quantile": 2},
        {"current_year": "2021"},
        {"retired_prefixes": (("4777", "58906"),)},
        {"retired_prefixes": (("47775", "58906"), ("47775", "64895"))},
    ],
)
def test_settings_reject_invalid_values(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
