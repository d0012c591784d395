"""Helpers for period codes stored as strings: years 'YYYY', months 'YYYYMM' and quarters 'YYYYQn'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    month,
    substring,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400


def period_suffix(col_name: str) -> Column:
    """Extract the part of a month or quarter code after the year, such as '03' or 'Q1'."""
    return substring(col_name, 5, 2)


def month_number(code: Column) -> Column:
    """Convert a month code to months since January of year 0, so consecutive months differ by 1; null if malformed."""
    is_valid = code.rlike(r"\A[0-9]{4}(0[1-9]|1[0-2])\z")
    return when(
        is_valid,
        code.substr(1, 4).try_cast("int") * 12 + code.substr(5, 2).try_cast("int") - 1,
    )


def quarter_number(code: Column) -> Column:
    """Convert a quarter code to quarters since Q1 of year 0; null if malformed."""
    is_valid = code.rlike(r"\A[0-9]{4}Q[1-4]\z")
    return when(
        is_valid,
        code.substr(1, 4).try_cast("int") * 4 + code.substr(6, 1).try_cast("int") - 1,
    )


def date_to_month_number(date: Column) -> Column:
    """Convert a date to months since January of year 0."""
    return F.year(date) * 12 + month(date) - 1


def month_code(month_num: Column) -> Column:
    """Format a month number as 'YYYYMM'."""
    return lpad(
        (floor(month_num / 12) * 100 + month_num % 12 + 1).cast("string"), 6, "0"
    )


def quarter_of_year(month_num: Column) -> Column:
    """Return the quarter label, 'Q1' to 'Q4', for a month number."""
    return concat(lit("Q"), (floor(month_num % 12 / 3) + 1).cast("string"))


def utc_day(col_name: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(col_name) / SECONDS_PER_DAY).cast("int")
    )


def shift_quarter(quarter: str, offset: int) -> str:
    """Return the quarter code ``offset`` quarters later, or earlier if negative."""
    year, index = divmod(int(quarter[:4]) * 4 + int(quarter[5]) - 1 + offset, 4)
    return f"{year:04d}Q{index + 1}"
