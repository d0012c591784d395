"""Column expressions for seven-digit pack codes: a five-digit product prefix and a two-digit pack suffix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    length,
    lit,
    lpad,
    substring,
    when,
)

PRODUCT_DIGITS = 5
CODE_DIGITS = 7


def pad_code(col_name: str) -> Column:
    """Restore the leading zeros that spreadsheets drop. Longer codes are not truncated."""
    return when(
        length(col_name) < CODE_DIGITS, lpad(col_name, CODE_DIGITS, "0")
    ).otherwise(col(col_name))


def remap_retired_code(
    col_name: str, retired_prefixes: Sequence[tuple[str, str]]
) -> Column:
    """Replace a retired product prefix with the current one, preserving the two-digit pack suffix."""
    prefix = substring(col_name, 1, PRODUCT_DIGITS)
    suffix = substring(col_name, PRODUCT_DIGITS + 1, CODE_DIGITS - PRODUCT_DIGITS)
    remapped_codes = [
        when(prefix == old, concat(lit(new), suffix)) for old, new in retired_prefixes
    ]
    return coalesce(*remapped_codes, col_name)


def is_valid_code(col_name: str) -> Column:
    """Check whether the value is exactly seven ASCII digits. Return false for null."""
    return isnotnull(col_name) & col(col_name).rlike(rf"\A[0-9]{{{CODE_DIGITS}}}\z")
