"""Exactly-once ingestion of Parquet feed files into a single table, with schema validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline_outer,
    lit,
    nullif,
    regexp_extract,
    size,
    sort_array,
    substr,
    when,
    zeroifnull,
)

from panelcast.functions.amounts import nan_to_null, total
from panelcast.functions.periods import month_code, date_to_month_number, utc_day
from panelcast.operators.joins import null_safe_join
from panelcast.sources.files import list_files, read_files, with_schema_issues
from panelcast.sources.ledger import BatchLedger
from panelcast.sources.schemas import FEED_SCHEMA
from panelcast.sources.storage import Folder, escape_glob
from panelcast.sources.versioned import VersionedTable, period_label
from panelcast.sources.workspace import materialize, tidy

INTAKE_SOURCE = "intake"
KEPT = "kept"
FAULTY = "faulty"
HELD = "held"
ADMITTED = "admitted"


def arrival_month() -> Column:
    """Return the UTC month in which a feed row was received, as 'YYYYMM'."""
    return month_code(date_to_month_number(utc_day("received_at")))


class FeedIntake:
    """Ingests feed files into a table partitioned by arrival month and tracks which files have been loaded.

    Files are identified by their path relative to the inbox, so the inbox can be moved. Each run commits its rows and
    file names atomically, so failed or repeated runs never lose or duplicate data.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.table = VersionedTable(
            spark, path, FEED_SCHEMA, period_label(arrival_month())
        )
        self._admitted = BatchLedger(
            self.table, INTAKE_SOURCE, "files", "name string, bytes long"
        )

    def rows(self) -> DataFrame:
        """Return all ingested rows, exactly as received."""
        return self.table.read()

    @tidy
    def admit(self, inbox: str) -> DataFrame:
        """Ingest all pending files under ``inbox``, or none if any has a missing column or type mismatch.

        Returns each file's ``name``, ``faults`` and ``status``: 'kept' (previously ingested), 'faulty' (invalid),
        'held' (blocked by an invalid file) or 'admitted' (ingested by this run). Ingested files are never reread.
        They are flagged as ``resized`` if their size has changed; corrections must arrive under a new file name.
        """
        root = Folder(self.spark, inbox).qualified_path()
        relative_path = substr("file", lit(len(root) + 2))
        files_df = list_files(self.spark, escape_glob(root), recursive=True).withColumn(
            "name", relative_path
        )
        files_df = materialize(
            files_df.join(
                self._admitted.absorbed().toDF("name", "admitted_bytes"), "name", "left"
            )
        )
        ingested_df = files_df.filter("admitted_bytes IS NOT NULL").withColumn(
            "status", lit(KEPT)
        )
        pending_df = with_schema_issues(
            files_df.filter("admitted_bytes IS NULL"), FEED_SCHEMA
        )

        is_invalid = size("faults") > 0
        all_valid = pending_df.filter(is_invalid).isEmpty()
        if all_valid and not pending_df.isEmpty():
            self._admitted.offer(pending_df)
            self.table.commit(
                self.table.clustered(read_files(pending_df, FEED_SCHEMA)),
                batch=self._admitted.next_batch(),
            )

        status_df = pending_df.withColumn(
            "status",
            when(is_invalid, FAULTY).otherwise(ADMITTED if all_valid else HELD),
        )
        resized = expr("coalesce(bytes != admitted_bytes, false) AS resized")
        report_df = status_df.unionByName(ingested_df, allowMissingColumns=True)
        return report_df.select(
            "name", "status", coalesce("faults", array()).alias("faults"), resized
        )

    def monthly_summary(self, report_df: DataFrame) -> DataFrame:
        """Aggregate an ingestion report by ``arrival_month``, adding the table's current ``row_count`` and ``sales``.

        A file's month is the 'YYYYMM' suffix of its top-level directory. A month is 'kept' only if all its files are,
        and ``faults`` lists the columns that failed validation in any of them.
        """
        month = nullif(regexp_extract("name", "^[^/]*([0-9]{6})/", 1), lit("")).alias(
            "arrival_month"
        )
        statuses = [
            when(bool_or(col("status") == status), status)
            for status in (FAULTY, HELD, ADMITTED, KEPT)
        ]
        invalid_columns = array_join(sort_array(collect_set("column")), ",")
        by_month = report_df.select(month, "status", inline_outer("faults")).groupBy(
            "arrival_month"
        )
        by_month = by_month.agg(
            coalesce(*statuses).alias("status"),
            nullif(invalid_columns, lit("")).alias("faults"),
        )

        totals = self.rows().groupBy(arrival_month().alias("arrival_month"))
        totals = totals.agg(
            count("*").alias("row_count"), total(nan_to_null("sales")).alias("sales")
        )
        return null_safe_join(by_month, totals, ["arrival_month"], "full").withColumns(
            {name: zeroifnull(name) for name in ("row_count", "sales")}
        )
