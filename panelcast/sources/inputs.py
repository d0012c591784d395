"""Read and validate input tables, each stored as a Parquet file or directory."""

from __future__ import annotations

import contextlib
import functools
import re
import threading
from collections.abc import Collection, Iterator, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit, size, xxhash64
from pyspark.sql.types import DoubleType

from panelcast.functions.amounts import nan_to_null
from panelcast.sources.files import (
    find_schema_issues,
    list_files,
    read_files,
    with_schema_issues,
)
from panelcast.sources.schemas import SCHEMAS
from panelcast.sources.storage import Folder, join_path
from panelcast.sources.workspace import working_tables

MAX_REPORTED_FILES = 50


class InputError(ValueError):
    """Raised when an input table is missing or does not match its declared schema."""


def replace_nan_with_null(table: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns, so downstream stages only have to handle nulls."""
    double_columns = [
        field.name for field in table.schema if field.dataType == DoubleType()
    ]
    return table.withColumns({name: nan_to_null(name) for name in double_columns})


def _format_error_message(table: str, column: str | None, message: str) -> str:
    return (
        f"{table}.{message}"
        if column and message.startswith(f"{column} is")
        else f"{table} {message}"
    )


def validate_file_schemas(
    table: str, files_df: DataFrame, supplied: Collection[str] = ()
) -> None:
    """Raise an ``InputError`` listing any files with missing columns or type mismatches against the table's schema."""
    with working_tables():
        invalid_df = with_schema_issues(files_df, SCHEMAS[table], supplied).filter(
            size("faults") > 0
        )
        reported = invalid_df.orderBy("file").take(MAX_REPORTED_FILES)
        errors = [
            f"{_format_error_message(table, *issue)} in {row.file}"
            for row in reported
            for issue in row.faults
        ]
        if len(reported) == MAX_REPORTED_FILES:
            errors.append(f"{invalid_df.count()} files of {table} are faulty in all")
    if errors:
        raise InputError("; ".join(errors))


@contextlib.contextmanager
def _wrap_read_errors(table: str) -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        raise InputError(f"{table} cannot be read ({error.getCondition()})") from error


class Inputs(Mapping[str, DataFrame]):
    """A lazy mapping from input table names to DataFrames, read with their declared schemas.

    Each table's file listing is cached, so all stages of a run see the same snapshot even as new files arrive.
    Loading a table raises ``InputError`` if it is missing, or if any file has a missing column or type mismatch.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}
        self._opening = {name: threading.Lock() for name in SCHEMAS}

    def __getitem__(self, name: str) -> DataFrame:
        with self._opening[name]:
            if name not in self._opened:
                self._opened[name] = replace_nan_with_null(self.as_received(name))
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return join_path(self.folder, f"{name}.parquet")

    def create(self, name: str, df: DataFrame) -> None:
        """Write a new input table. Existing tables are never overwritten, as past deliveries were built from them."""
        df.select(*SCHEMAS[name].names).write.parquet(self.path(name))

    def check(self) -> None:
        """Eagerly load and validate all tables, reporting any failures in a single ``InputError``."""
        errors = []
        for name in self:
            try:
                self[name]
            except InputError as error:
                errors.append(str(error))
        if errors:
            raise InputError("; ".join(errors))

    def versions(self) -> dict[str, int]:
        """Return a hash of each table's file paths, sizes and modification times, without opening any files."""
        digest = bit_xor(xxhash64("file", "bytes", "modified"))
        files_df = functools.reduce(
            DataFrame.union,
            (self.files(name).withColumn("table", lit(name)) for name in self),
        )
        return dict(files_df.groupBy("table").agg(digest).collect())

    def files(self, name: str) -> DataFrame:
        """Return the table's file listing from ``list_files``."""
        with _wrap_read_errors(name):
            return list_files(self.spark, self.path(name))

    def read_some(self, name: str, files_df: DataFrame) -> DataFrame:
        """Read only the files listed in ``files_df``, with the same schema validation as a full table load."""
        self._check_files(name, files_df)
        options = (
            {}
            if Folder(self.spark, self.path(name)).is_file()
            else {"basePath": self.path(name)}
        )
        return replace_nan_with_null(
            read_files(files_df, SCHEMAS[name], **options).select(*SCHEMAS[name].names)
        )

    def _check_files(self, name: str, files_df: DataFrame) -> bool:
        """Validate file schemas and return whether any files are listed. Partition columns count as present."""
        if first_row := files_df.first():
            relative_path = first_row.file.removeprefix(
                Folder(self.spark, self.path(name)).qualified_path()
            )
            validate_file_schemas(
                name, files_df, supplied=re.findall("([^/=]+)=[^/]*/", relative_path)
            )
        return bool(first_row)

    def as_received(self, name: str) -> DataFrame:
        """Read the raw table, bypassing the cache and preserving NaN values.

        File schemas are validated because Spark would otherwise silently read a missing column as nulls.
        """
        schema, path = SCHEMAS[name], self.path(name)
        with _wrap_read_errors(name):
            # Let Spark list the files first, so validation covers at least the files that will be read.
            table = self.spark.read.schema(schema).parquet(path)
            if not Folder(self.spark, path).is_file():
                if not self._check_files(name, self.files(name)):
                    raise InputError(f"{name} has no files")
            elif issues := find_schema_issues(self.spark.read.parquet(path), schema):
                raise InputError(
                    "; ".join(_format_error_message(name, *issue) for issue in issues)
                )
        return table.select(*schema.names)
