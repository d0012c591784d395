"""Read and write UTF-8 CSV files with headers in a spreadsheet-compatible dialect."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

MALFORMED_COLUMN = "malformed_record"

# Quotes inside quoted fields are escaped by doubling. Leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable across tasks, so cap their size.
# This also keeps each file within the spreadsheet row limit.
ROWS_PER_FILE = 1_000_000


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a lossless CSV writer that preserves strings exactly and numbers and timestamps at full precision."""
    return df.write.format("csv").options(
        **CSV_OPTIONS,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        maxRecordsPerFile=ROWS_PER_FILE,
    )


def read_csv(
    spark: SparkSession,
    paths: list[str],
    schema: StructType,
    keep_malformed: bool = False,
) -> DataFrame:
    """Recursively read all files under ``paths`` as CSV. A header that does not match ``schema`` fails the job.

    Malformed records also fail the job unless ``keep_malformed`` is set, which keeps their raw text in an extra column.
    """
    if keep_malformed:
        schema = StructType([*schema, StructField(MALFORMED_COLUMN, StringType())])
    return spark.read.options(
        **CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        recursiveFileLookup=True,
        timeZone="UTC",
        mode="PERMISSIVE" if keep_malformed else "FAILFAST",
        columnNameOfCorruptRecord=MALFORMED_COLUMN,
    ).csv(paths, schema)
