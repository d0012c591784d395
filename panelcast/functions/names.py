"""Normalize product and site names for matching across independently maintained sources."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    regexp_replace,
    sha2,
    translate,
    trim,
    when,
)

MISSING_TEXT = "NA"


def fill_missing_text(col_name: str) -> Column:
    """Replace null with the placeholder used in the analysts' spreadsheets."""
    return coalesce(col_name, lit(MISSING_TEXT))


def pack_name() -> Column:
    """Concatenate ``prod_desc`` and ``pck_desc``, normalizing whitespace to single spaces."""
    full_name = concat_ws(
        " ", fill_missing_text("prod_desc"), fill_missing_text("pck_desc")
    )
    return trim(regexp_replace(full_name, r"\s+", " "))


def remove_last_word(col_name: str) -> Column:
    """Remove the last space and the word after it, which is the manufacturer in the dose chart."""
    return regexp_replace(col_name, r" \S*\z", "")


def remove_spaces(col_name: str) -> Column:
    """Remove spaces, tabs and ideographic spaces."""
    return translate(col_name, " \t　", "")


def ascii_upper(col_name: str) -> Column:
    """Uppercase ASCII letters only, preserving string length and units such as 'µG'."""
    return translate(col_name, string.ascii_lowercase, string.ascii_uppercase)


def safe_folder_name(text: Column, ascii_only: bool = True) -> Column:
    """Return the text if it is short and filesystem-safe, otherwise its SHA-256 digest. Nulls are preserved."""
    allowed_chars = "[A-Za-z0-9-]" if ascii_only else r"[\p{L}\p{N}-]"
    return when(text.rlike(rf"\A{allowed_chars}{{1,40}}\z"), text).otherwise(
        sha2(text, 256)
    )
