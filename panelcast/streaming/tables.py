"""Tables that are updated incrementally from the feed stream."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, try_divide
from pyspark.sql.streaming import DataStreamWriter

from panelcast.columns import LOCATION
from panelcast.functions.amounts import sum_columns
from panelcast.functions.fingerprints import line_fingerprint, line_hash
from panelcast.operators.joins import broadcast_if_compact, full_join_totals
from panelcast.operators.panel import get_priced_lines
from panelcast.operators.sieve import DuplicateHashes
from panelcast.plans.incremental import StoredPanel
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.accumulated import PartialAggregateTable
from panelcast.sources.versioned import VersionedTable, period_label
from panelcast.sources.workspace import materialize, working_tables
from panelcast.streaming.consumer import FeedConsumer

# Maximum number of month partitions a task writes concurrently before it falls back to sorting by month.
OPEN_MONTHS = 40


class LivePanel(FeedConsumer):
    """Incrementally maintains the monthly panel so that it matches a batch run over all lines received so far."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        molecules: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, folder, settings)
        self.panel = StoredPanel(spark, self.table_path, molecules, settings)

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        """Return a writer that adds each batch's totals to the panel."""
        market_df = feed.filter(col("market") == self.settings.market).drop("hospital")
        return market_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.panel.absorb(
                batch_df, self.batch(self.panel.table, batch_id)
            )
        )

    def result(self) -> DataFrame:
        """Return one row per site, month and pack."""
        return self.panel.rows()


class DistinctLines(FeedConsumer):
    """Deduplicates feed lines across batches, no matter how often or how late a site resends them."""

    @cached_property
    def table(self) -> VersionedTable:
        """Table of deduplicated lines, partitioned by month of sale."""
        return VersionedTable(
            self.spark, self.table_path, self.no_lines.schema, period_label(col("date"))
        )

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        """Return a writer that appends each batch's previously unseen lines."""
        return feed.writeStream.foreachBatch(self._append_new)

    def result(self) -> DataFrame:
        """Return the deduplicated feed rows with all columns."""
        return self.table.read()

    def control_totals(self) -> DataFrame:
        """Return deduplicated line counts and totals per month and site, so sites can reconcile their uploads."""
        return (
            self.result()
            .groupBy("date", "pchc")
            .agg(count("*").alias("line_count"), *sum_columns("units", "sales"))
        )

    def _append_new(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate a batch and append the lines that are not yet stored.

        Duplicates have the same month of sale, so only the batch's month partitions are read.
        Lines with a unique hash are appended directly. The rest are deduplicated by fingerprint.
        """
        batch = self.batch(self.table, batch_id)
        target_table = PartialAggregateTable(self.table, lambda df: df)
        # A streaming query runs in a cloned session, so this setting does not affect other jobs.
        batch_df.sparkSession.conf.set(
            "spark.sql.maxConcurrentOutputFileWriters", OPEN_MONTHS
        )
        with working_tables():
            incoming_df = materialize(
                batch_df.select("date", line_hash().alias("hash"))
            )
            stored_df = self.table.read(self.table.labels_touched_by(incoming_df))
            hashes = incoming_df.select("hash")
            matched_hashes = stored_df.select(line_hash().alias("hash")).join(
                broadcast_if_compact(hashes), "hash", "semi"
            )
            duplicate_hashes = DuplicateHashes(hashes.union(matched_hashes))
            candidates_df, unique_df = duplicate_hashes.split(batch_df, line_hash())
            seen_df = duplicate_hashes.split(stored_df, line_hash())[0].select(
                line_fingerprint().alias("fingerprint")
            )
            deduped_df = candidates_df.withColumn(
                "fingerprint", line_fingerprint()
            ).dropDuplicates(["fingerprint"])
            new_df = self.table.clustered(
                deduped_df.join(seen_df, "fingerprint", "anti").drop("fingerprint")
            )
            target_table.add(unique_df.unionByName(new_df), batch, cluster=False)


class CityPrices(FeedConsumer):
    """Maintains running average pack prices per city and quarter, for all markets."""

    KEY = ("packid", "quarter", *LOCATION)

    @cached_property
    def table(self) -> VersionedTable:
        """Table of per-batch partial sums, partitioned by quarter."""
        schema = self._summed(self._amounts(self.no_lines)).schema
        return VersionedTable(
            self.spark, self.table_path, schema, period_label(col("quarter"))
        )

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        """Return a writer that adds each batch's amounts to the stored totals."""
        totals_table = PartialAggregateTable(self.table, self._summed)
        return self._amounts(feed).writeStream.foreachBatch(
            lambda batch_df, batch_id: totals_table.add(
                batch_df, self.batch(self.table, batch_id)
            )
        )

    def result(self) -> DataFrame:
        """Return line count, sales, units and price per pack, quarter and city."""
        return self._summed(self.table.read()).withColumn(
            "price", try_divide("sales", "units")
        )

    def _amounts(self, feed: DataFrame) -> DataFrame:
        return get_priced_lines(feed, self.settings).select(
            *self.KEY, lit(1).alias("line_count"), "sales", "units"
        )

    def _summed(self, amounts: DataFrame) -> DataFrame:
        return full_join_totals([amounts], self.KEY)
