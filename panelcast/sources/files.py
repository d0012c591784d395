"""List a Parquet table's files and validate each one against a declared schema.

Spark infers a table's schema from a single file and fills columns missing from other files with nulls, so a feed could
silently lose an entire file's sales. To catch this, executors read only the footers and fingerprint each file's schema.
One file per fingerprint is then checked with Spark, so validation uses the same reader that will load the data.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce
from pyspark.sql.types import StructType

from panelcast.sources.storage import escape_glob
from panelcast.sources.versioned import empty_table
from panelcast.sources.workspace import materialize

FILE_SCHEMA = "file string, bytes long, modified timestamp"
SCHEMA_ISSUES_TYPE = "array<struct<column: string, problem: string>>"

# Stored types that the Parquet reader can losslessly convert to each declared type.
COMPATIBLE_TYPES = {
    "bigint": ("int",),
    "double": ("int", "float"),
    "timestamp": ("timestamp_ntz",),
}

MAX_CONCURRENT_SCHEMA_CHECKS = 16

SchemaIssue = tuple[str | None, str]


def list_files(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """List each data ``file`` in a table with its size in ``bytes`` and ``modified`` time, without opening it."""
    listing = spark.read.load(path, "binaryFile", recursiveFileLookup=recursive)
    return listing.selectExpr(
        "path AS file", "length AS bytes", "modificationTime AS modified"
    )


def read_files(files: DataFrame, schema: StructType, **options: str) -> DataFrame:
    """Read only the listed files. Their paths are collected to the driver, as with any file source."""
    spark = files.sparkSession
    paths = [escape_glob(path) for (path,) in files.select("file").collect()]
    return (
        spark.read.schema(schema).options(**options).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )


def find_schema_issues(
    df: DataFrame, schema: StructType, supplied: Collection[str] = ()
) -> list[SchemaIssue]:
    """Return a (column, message) pair for each missing column or incompatible type, skipping ``supplied`` columns."""
    actual = dict(df.dtypes)
    expected = {field.name: field.dataType.simpleString() for field in schema}
    return [
        (
            column,
            (
                f"{column} is {actual[column]}, not {dtype}"
                if column in actual
                else f"lacks column {column}"
            ),
        )
        for column, dtype in expected.items()
        if column not in supplied
        and actual.get(column) not in (dtype, *COMPATIBLE_TYPES.get(dtype, ()))
    ]


def _file_faults(
    spark: SparkSession, file: str, schema: StructType, supplied: Collection[str]
) -> list[SchemaIssue]:
    try:
        return find_schema_issues(
            spark.read.parquet(escape_glob(file)), schema, supplied
        )
    except (AnalysisException, Py4JJavaError) as error:
        if isinstance(error, Py4JJavaError) and "CANNOT_READ_FILE_FOOTER" not in str(
            error
        ):
            raise
        return [(None, "cannot be read as Parquet")]


def _with_schema_fingerprints(files: DataFrame) -> DataFrame:
    """Add a schema fingerprint, ``layout``, that two files share only if their footers declare the same columns.

    If Arrow cannot open a file (it is corrupt, or on storage only Spark can access), its path is the fingerprint.
    """

    def fingerprint_schema(file: str) -> str:
        try:
            footer = pq.read_metadata(
                re.sub("^s3[an]:", "s3:", file.removeprefix("file:"))
            )
        except (OSError, pa.ArrowException):
            return file
        spark_schema = (footer.metadata or {}).get(
            b"org.apache.spark.sql.parquet.row.metadata", b""
        )
        return hashlib.sha256(
            repr(list(footer.schema)).encode() + spark_schema
        ).hexdigest()

    def add_fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "layout",
                pa.array(
                    map(fingerprint_schema, batch["file"].to_pylist()), pa.string()
                ),
            )

    # Coalesce because Spark plans roughly one task per listed file, as if it were reading the contents.
    coalesced = files.coalesce(files.sparkSession.sparkContext.defaultParallelism)
    return coalesced.mapInArrow(
        add_fingerprints, f"{files.schema.toDDL()}, layout string"
    )


def with_schema_issues(
    files: DataFrame, schema: StructType, supplied: Collection[str] = ()
) -> DataFrame:
    """Add a ``faults`` array of (``column``, ``problem``) structs per file. ``column`` is null for invalid Parquet.

    ``supplied`` lists the partition columns derived from folder names. Only one row per distinct schema fingerprint is
    collected to the driver.
    """
    spark = files.sparkSession
    files = materialize(_with_schema_fingerprints(files))
    sample_files = dict(files.groupBy("layout").agg(F.min("file")).collect())
    with ThreadPoolExecutor(MAX_CONCURRENT_SCHEMA_CHECKS) as pool:
        validate_file = inheritable_thread_target(spark)(
            lambda file: _file_faults(spark, file, schema, supplied)
        )
        invalid_schemas = [
            (fingerprint, issues)
            for fingerprint, issues in zip(
                sample_files, pool.map(validate_file, sample_files.values())
            )
            if issues
        ]
    no_issues = array().cast(SCHEMA_ISSUES_TYPE)
    if not invalid_schemas:
        return files.drop("layout").withColumn("faults", no_issues)
    validated = files.join(
        spark.createDataFrame(
            invalid_schemas, f"layout string, faults {SCHEMA_ISSUES_TYPE}"
        ),
        "layout",
        "left",
    )
    return validated.drop("layout").withColumn("faults", coalesce("faults", no_issues))
