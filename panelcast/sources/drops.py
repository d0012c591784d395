"""Ingest the feed from file drops: one folder of CSV files per delivery, usually covering a month."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    count_if,
    element_at,
    isnull,
    length,
    lit,
    nullif,
    replace,
    split,
    url_decode,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from panelcast.sources.delimited import MALFORMED_COLUMN, read_csv
from panelcast.sources.inputs import replace_nan_with_null
from panelcast.sources.schemas import FEED_SCHEMA
from panelcast.sources.storage import Folder, join_path, escape_glob
from panelcast.sources.versioned import VersionedTable

MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_CONCURRENT_WRITERS = 64

_LOADED, _QUARANTINED = "loaded-", "quarantined-"
_SCHEMA = StructType(
    [
        *FEED_SCHEMA,
        StructField("drop", StringType()),
        StructField(MALFORMED_COLUMN, StringType()),
    ]
)


@contextlib.contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task write up to ``MAX_CONCURRENT_WRITERS`` partitions concurrently without sorting.

    Spark only exposes this as a session config. It does not affect results, and an existing value is left unchanged.
    """
    with contextlib.ExitStack() as stack:
        if spark.conf.get(MAX_WRITERS_SETTING, None) is None:
            spark.conf.set(MAX_WRITERS_SETTING, MAX_CONCURRENT_WRITERS)
            stack.callback(spark.conf.unset, MAX_WRITERS_SETTING)
        yield


def list_drops(spark: SparkSession, drops_dir: str) -> list[str]:
    """List the drop names in ``drops_dir``."""
    return [
        name
        for name in Folder(spark, drops_dir).names()
        if not name.startswith(("_", "."))
    ]


def _folder_name() -> Column:
    """Extract the parent folder name of each row's source file. Paths are URIs, so '+' must not decode to a space."""
    encoded = element_at(split("_metadata.file_path", "/"), -2)
    return url_decode(replace(encoded, lit("+"), lit("%2B")))


class LoadedFeed:
    """Typed feed table and its quarantined records, partitioned by drop so that each drop can be reloaded."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        partition_label = concat(
            when(isnull(MALFORMED_COLUMN), _LOADED).otherwise(_QUARANTINED), "drop"
        )
        self.table = VersionedTable(spark, path, _SCHEMA, partition_label)

    def load(self, drops_dir: str, drops: Sequence[str] | None = None) -> None:
        """Load the given subfolders of ``drops_dir`` (all by default) in a single pass.

        Each drop overwrites the loaded and quarantined partitions of any earlier drop with the same name, so
        retries and corrected deliveries do not create duplicates. Empty strings and NaN are converted to null.
        """
        drops = list_drops(self.spark, drops_dir) if drops is None else drops
        if not drops:
            return
        paths = [escape_glob(join_path(drops_dir, name)) for name in drops]
        records = read_csv(
            self.spark, paths, FEED_SCHEMA, keep_malformed=True
        ).withColumn("drop", _folder_name())
        string_cols = [
            field.name for field in FEED_SCHEMA if field.dataType == StringType()
        ]
        cleaned = replace_nan_with_null(
            records.withColumns({name: nullif(name, lit("")) for name in string_cols})
        )
        partitions_to_overwrite = [
            prefix + name for name in drops for prefix in (_LOADED, _QUARANTINED)
        ]
        with unsorted_writes(self.spark):
            self.table.commit(cleaned, replacing=partitions_to_overwrite)

    def rows(self) -> DataFrame:
        """Return the successfully loaded records with the feed schema."""
        return self._read(_LOADED).select(*FEED_SCHEMA.names)

    def quarantine(self) -> DataFrame:
        """Return the raw text and source drop of each malformed record."""
        return self._read(_QUARANTINED).select("drop", MALFORMED_COLUMN)

    def control_totals(self) -> DataFrame:
        """Compute monthly control totals so the sender can verify that no data was lost or corrupted in transit."""
        feed = self.rows()
        pack_totals = feed.groupBy("date", "packid").agg(
            count("*").alias("row_count"),
            F.sum(length("hospital")).alias("name_chars"),
            count_if(isnull("sales")).alias("missing_sales"),
            F.sum("units").alias("units"),
            F.sum("sales").alias("sales"),
            F.max("received_at").alias("last_received"),
        )
        return pack_totals.groupBy("date").agg(
            F.sum("row_count").alias("row_count"),
            count("packid").alias("packs"),
            *[
                zeroifnull(F.sum(name)).alias(name)
                for name in ("name_chars", "missing_sales", "units", "sales")
            ],
            F.max("last_received").alias("last_received"),
        )

    def _read(self, prefix: str) -> DataFrame:
        return self.table.read(
            [label for label in self.table.labels() if label.startswith(prefix)]
        )
