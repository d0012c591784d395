"""Schema validation and column profiling for a quarter's input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    inline,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from panelcast.operators.joins import union_by_name
from panelcast.sources.inputs import Inputs
from panelcast.sources.outputs import write_table
from panelcast.sources.storage import join_path
from panelcast.sources.workspace import resolve_output_folder

COLUMN = ["table_name", "column_name", "kind"]
EMPTY_OR_UNTRIMMED_PATTERN = r"\A\z|\A[ \t\n\r\u3000]|[ \t\n\r\u3000]\z"


def _encode_cell(column_no: int, dtype: str, value: Column) -> Column:
    """Encode a cell as its column number and a string that is unique per value of its type. Adding 0 normalizes -0.0 to 0.0."""
    normalized = (
        value + 0.0
        if dtype == "double"
        else unix_micros(value) if dtype == "timestamp" else value
    )
    return struct(
        lit(column_no).alias("column_no"), normalized.cast("string").alias("value")
    )


def _unpivot_table(
    name: str, table: DataFrame, columns: list[tuple[str, str, str]]
) -> DataFrame:
    """Unpivot a table to one row per cell, plus a zero-``weight`` placeholder per column so empty tables are profiled too."""
    table_columns = [
        (index, column, dtype)
        for index, (table_name, column, dtype) in enumerate(columns)
        if table_name == name
    ]
    data_cells = [
        _encode_cell(index, dtype, col(column))
        for index, column, dtype in table_columns
    ]
    placeholders = [
        _encode_cell(index, dtype, lit(None)) for index, _, dtype in table_columns
    ]
    return union_by_name(
        df.select(inline(array(*cells)), lit(weight).alias("weight"))
        for df, cells, weight in (
            (table, data_cells, 1),
            (table.sparkSession.range(1, numPartitions=1), placeholders, 0),
        )
    )


def profile_columns(tables: Inputs) -> DataFrame:
    """Compute counts and min/max values for every column. Cells are first counted by value, so each table is scanned once.

    Each task holds an entry per distinct value, so columns are keyed by number until after that aggregation to save memory.
    """
    columns = [
        (name, column, dtype)
        for name, table in tables.items()
        for column, dtype in table.dtypes
    ]
    cells = union_by_name(
        _unpivot_table(name, table, columns) for name, table in tables.items()
    )
    metadata_cols = {
        name: get(lit(list(values)), "column_no")
        for name, values in zip(COLUMN, zip(*columns))
    }
    value_counts = (
        cells.groupBy("column_no", "value")
        .agg(F.sum("weight").alias("rows"))
        .withColumns(metadata_cols)
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    numeric_value = when(col("kind") == "double", col("value").try_cast("double"))
    finite_value = when(F.abs(numeric_value) < float("inf"), numeric_value)
    profile = value_counts.groupBy(COLUMN).agg(
        F.sum("rows").alias("row_count"),
        count_where(isnull("value")).alias("missing_values"),
        count("value").alias("distinct_values"),
        when(
            col("kind") == "string",
            count_where(col("value").rlike(EMPTY_OR_UNTRIMMED_PATTERN)),
        ).alias("untidy_values"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
    )
    return profile.drop("kind")


def check_run_inputs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fail on missing tables, missing columns or type mismatches; otherwise write a profile of every column.

    The profile is written to ``<output_dir>/input_profile``. ``untidy_values`` counts strings that are empty or have
    leading or trailing whitespace. Invalid values never fail the job.
    """
    tables = Inputs(spark, input_dir)
    tables.check()
    path = join_path(
        resolve_output_folder(spark, "check_run_inputs", input_dir, output_dir),
        "input_profile",
    )
    return write_table(profile_columns(tables), path)
