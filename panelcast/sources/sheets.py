"""Read analyst-provided files into input tables: CSV spreadsheet exports and the two pipe-delimited master files."""

from __future__ import annotations

import csv
import itertools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    nullif,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from panelcast.sources.delimited import CSV_OPTIONS
from panelcast.sources.inputs import InputError
from panelcast.sources.schemas import CHART_SHEET, SCHEMAS
from panelcast.sources.storage import escape_glob

# Maps the analysts' headers in the site register and product list to schema column names.
# All other headers are matched to column names case-insensitively.
LOCAL_HEADERS = {
    "PCHC_Code": "pchc",
    "省": "province",
    "地级市": "city",
    "区[县/县级市】": "district",
    "单位名称": "hospital",
    "人口": "pop",
    "其中：西药药品收入（千元）": "est",
    "商品名": "prd_desc",
}


def _row_position() -> Column:
    """Return a monotonically increasing position within one file, from the block offset and the row's index in it."""
    index_in_block = monotonically_increasing_id() % 2**33
    return col("_metadata.file_block_start") * 2 + index_in_block + 1


def _count_columns(spark: SparkSession, path: str, header_row: int) -> int:
    """Return the maximum column count among the rows up to and including the header row."""
    lines = (
        line
        for (line,) in spark.read.text(escape_glob(path)).toLocalIterator()
        if line.strip()
    )
    return max(map(len, itertools.islice(csv.reader(lines), header_row)), default=1)


def _read_columns(
    spark: SparkSession,
    path: str,
    fields: list[StructField],
    header_row: int,
    headers: Mapping[str, str],
) -> DataFrame:
    """Return ``row_no`` and the requested fields for the rows after the header, resolving columns by header name."""
    raw_schema = StructType(
        [
            StructField(f"cell_{index}", StringType())
            for index in range(_count_columns(spark, path, header_row))
        ]
    )
    reader = spark.read.options(**CSV_OPTIONS)
    raw_df = reader.csv(
        escape_glob(path), raw_schema, header=False, multiLine=True
    ).withColumn("row_no", _row_position())
    header_values = raw_df.filter(col("row_no") == header_row).first() or ()
    aliases = LOCAL_HEADERS | dict(headers)
    column_map = {
        aliases.get(header.strip(), header.strip().lower()): column
        for column, header in zip(raw_schema.names, header_values)
        if header
    }
    if missing := [field.name for field in fields if field.name not in column_map]:
        raise InputError(
            f"row {header_row} of {path} has no header for {', '.join(missing)}"
        )
    typed_columns = [
        nullif(column_map[field.name], lit("")).cast(field.dataType).alias(field.name)
        for field in fields
    ]
    return raw_df.filter(col("row_no") > header_row).select("row_no", *typed_columns)


def read_sheet(
    spark: SparkSession,
    table: str,
    path: str,
    header_row: int = 1,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a sheet as the named input table. Codes remain strings; invalid values in numeric columns fail the job.

    Args:
        spark: The Spark session.
        table: Input table name. Its ``row_no`` column, if any, is set to the row's position in the sheet.
        path: Path to the sheet, exported as a UTF-8 CSV file.
        header_row: 1-based header row number, for sheets that start with a title.
        headers: Additional mappings from header text to column name.
    """
    fields = [field for field in SCHEMAS[table] if field.name != "row_no"]
    return _read_columns(spark, path, fields, header_row, headers or {}).select(
        *SCHEMAS[table].names
    )


def read_dose_sheets(
    spark: SparkSession,
    chart_path: str,
    manual_sheets: Mapping[str, str],
    chart_header_row: int = 1,
) -> DataFrame:
    """Build ``daily_doses`` from the dose chart and the manual match sheets, given as a name-to-path mapping."""
    schema = SCHEMAS["daily_doses"]
    doses_df = _read_columns(
        spark,
        chart_path,
        [schema["prod_name"], schema["dly_dosage"]],
        chart_header_row,
        {},
    )
    doses_df = doses_df.withColumns(
        {"sheet": lit(CHART_SHEET), "pack_id": lit(None).cast("string")}
    )
    for name, path in manual_sheets.items():
        matches_df = _read_columns(
            spark, path, [schema["pack_id"], schema["dly_dosage"]], 1, {}
        )
        doses_df = doses_df.unionByName(
            matches_df.withColumn("sheet", lit(name)), allowMissingColumns=True
        )
    return doses_df.select(*schema.names)


def read_master_files(spark: SparkSession, pack_file: str, corp_file: str) -> DataFrame:
    """Build ``master_lines`` from the raw pack and corporation files, with line numbers increasing across both."""
    packs_df, corps_df = (
        spark.read.text(escape_glob(path))
        .select(_row_position(), lit(kind), "value")
        .toDF(*SCHEMAS["master_lines"].names)
        for kind, path in (("pack", pack_file), ("corp", corp_file))
    )
    offset = packs_df.agg(zeroifnull(F.max("line_no"))).scalar()
    return packs_df.union(corps_df.withColumn("line_no", col("line_no") + offset))
