"""Lookups from pack code to product name, pack description, size and corporation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    get,
    isnull,
    lit,
    nullif,
    size,
    split,
    trim,
    when,
    zeroifnull,
)

from panelcast.functions.codes import pad_code
from panelcast.operators.joins import null_safe_join

# Field names of the two pipe-delimited master files, and the first field of each header line.
MASTER_FIELDS = {
    "pack": ("packid", "product", "pck_desc", "corp_id", "pack_size", "launch"),
    "corp": ("corp_id", "corp_desc"),
}
HEADER_STARTS = ("Pack_Id", "Corp_ID")


def _get_field(index: int) -> Column:
    return nullif(trim(get("fields", index)), lit(""))


def _classify_lines(lines: DataFrame) -> DataFrame:
    """Split master file lines into ``fields`` and set ``verdict`` to 'record', 'header' or a rejection reason."""
    expected_field_count = coalesce(
        *[
            when(col("file_kind") == file_kind, len(names))
            for file_kind, names in MASTER_FIELDS.items()
        ]
    )
    classification = (
        when(isnull("line_text"), "no text")
        .when(_get_field(0).isin(*HEADER_STARTS), "header")
        .when(isnull(expected_field_count), "unknown file kind")
        .when(size("fields") != expected_field_count, "wrong number of fields")
        .otherwise("record")
    )
    return lines.withColumn("fields", split("line_text", r"\|")).withColumn(
        "verdict", classification
    )


def _parse_records(classified: DataFrame, file_kind: str) -> DataFrame:
    records = classified.filter(
        (col("file_kind") == file_kind) & (col("verdict") == "record")
    )
    return records.select(
        *[
            _get_field(index).alias(name)
            for index, name in enumerate(MASTER_FIELDS[file_kind])
        ]
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return master file lines that are neither headers nor valid records, with the rejection ``reason``."""
    rejected = _classify_lines(lines).filter(~col("verdict").isin("record", "header"))
    return rejected.select(*lines.columns, col("verdict").alias("reason"))


def build_pack_master(lines: DataFrame) -> DataFrame:
    """Parse each pack's description, corporation and size, dropping exact duplicates but keeping conflicting records."""
    classified = _classify_lines(lines)
    pack_size = when(
        col("pack_size").rlike(r"\A[0-9]+(\.[0-9]+)?\z"),
        col("pack_size").try_cast("double"),
    )
    packs = _parse_records(classified, "pack").withColumns(
        {"packid": pad_code("packid"), "pack_size": pack_size}
    )
    packs_with_corp = null_safe_join(
        packs.drop("launch").distinct(),
        _parse_records(classified, "corp").distinct(),
        ["corp_id"],
        "left",
    )
    return packs_with_corp.select("packid", "pck_desc", "corp_desc", "pack_size")


def build_pack_lookup(master: DataFrame) -> DataFrame:
    """Return each pack's distinct descriptions with their row count (``pack_listings``) and mean ``pack_size``."""
    return master.groupBy("packid", "pck_desc", "corp_desc").agg(
        count("*").alias("pack_listings"),
        avg(zeroifnull("pack_size")).alias("pack_size"),
    )


def build_product_lookup(product_names: DataFrame) -> DataFrame:
    """Return each pack's distinct product names with their row count (``name_listings``)."""
    grouped = product_names.groupBy(
        pad_code("pack_id").alias("packid"), col("prd_desc").alias("prod_desc")
    )
    return grouped.agg(count("*").alias("name_listings"))
