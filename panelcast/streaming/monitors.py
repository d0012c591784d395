"""Streaming monitors that report data readiness and quality to the panel team ahead of the next run."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    lit,
    size,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from panelcast.columns import PERIOD
from panelcast.functions.amounts import sum_columns
from panelcast.functions.periods import month_number, date_to_month_number, utc_day
from panelcast.operators.imputation import with_period_parts
from panelcast.operators.panel import get_priced_lines
from panelcast.quality.prices import outlier_direction
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.accumulated import PartialAggregateTable
from panelcast.sources.storage import join_path
from panelcast.sources.versioned import VersionedTable, period_label
from panelcast.sources.workspace import working_table
from panelcast.streaming.consumer import FeedConsumer

LATE_AFTER_MONTHS = 2


def _array_union_agg(arrays: Column) -> Column:
    return array_distinct(flatten(collect_list(arrays)))


def _count_months_in_year(months_col: str, year: str) -> Column:
    return size(F.filter(months_col, lambda month: month["year"] == year)).cast(
        "bigint"
    )


class SiteReadiness(FeedConsumer):
    """Tracks whether each site has reported enough months of a quarter to be used for imputation.

    The ``status`` is 'growth' with enough months in both years, 'impute' with enough in one, else 'thin'.
    After each batch, rows with a new or changed status are published to ``<folder>/changes/batch=<batch_id>``.
    """

    KEY = ("pchc", "market", "qtr")

    @functools.cached_property
    def table(self) -> VersionedTable:
        """State table of the months reported in each batch per site, market and quarter of the year."""
        schema = self._sightings(self.no_lines, 0).schema
        return VersionedTable(
            self.spark, self.table_path, schema, period_label(col("qtr"))
        )

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        """Return a writer that adds each batch's months to the state table and publishes status changes."""
        return feed.select(
            "pchc", "market", *PERIOD, "received_at"
        ).writeStream.foreachBatch(self._update)

    def result(self) -> DataFrame:
        """Return month counts, status and latest upload time per site, market and quarter of the year."""
        return self._report(self._united(self.table.read()))

    def changes(self) -> DataFrame:
        """Return all status changes published so far, with the batch ID in ``batch``."""
        schema = self.result().withColumn("batch", lit(0)).schema
        return self.spark.read.schema(schema).parquet(join_path(self.folder, "changes"))

    def _sightings(self, feed: DataFrame, batch_id: int) -> DataFrame:
        """Return a batch's distinct months per key, using the state table's schema."""
        lines = with_period_parts(
            feed.dropna(subset="pchc").filter(col("year").isin(*self.settings.years))
        )
        by_month = lines.groupBy(
            *self.KEY, array(struct("year", "month")).alias("months")
        )
        return by_month.agg(
            F.max("received_at").alias("last_received"),
            lit(batch_id).cast("bigint").alias("batch"),
        )

    def _united(self, months_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Aggregate to one row per key, merging the month arrays into one entry per calendar month."""
        max_aggs = [F.max(name).alias(name) for name in ("last_received", "batch")]
        return months_df.groupBy(*self.KEY).agg(
            _array_union_agg(col("months")).alias("months"), *max_aggs, *extra_aggs
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store the batch's months and publish status changes.

        Changes are derived from the state table, so replaying a batch after a crash is idempotent.
        """
        batch = self.batch(self.table, batch_id)
        state_table = PartialAggregateTable(self.table, self._united)
        with working_table(self._sightings(batch_df, batch_id)) as months_df:
            state_table.add(months_df, batch)
            previous_months = _array_union_agg(
                when(col("batch") < batch_id, col("months"))
            ).alias("before")
            affected_df = self._united(
                state_table.parts_matching(months_df, self.KEY), previous_months
            )
            changed_df = affected_df.filter(
                (size("before") == 0)
                | (self._status("before") != self._status("months"))
            )
            self._report(changed_df).write.parquet(
                join_path(self.folder, "changes", f"batch={batch_id}"), "overwrite"
            )

    def _status(self, months_col: str) -> Column:
        baseline, current = (
            _count_months_in_year(months_col, year) >= self.settings.min_months
            for year in self.settings.years
        )
        return (
            when(baseline & current, "growth")
            .when(baseline | current, "impute")
            .otherwise("thin")
        )

    def _report(self, merged_df: DataFrame) -> DataFrame:
        month_counts = [
            _count_months_in_year("months", year).alias(f"months_{year}")
            for year in self.settings.years
        ]
        return merged_df.select(
            *self.KEY,
            *month_counts,
            self._status("months").alias("status"),
            "last_received",
        )


class ArrivalMonitor(FeedConsumer):
    """Tracks daily feed volume and late-arriving rows per province.

    The (day, province) key has low cardinality, so this uses a standard streaming aggregation in Spark's state store.
    """

    KEY = ("arrival_day", "province")

    @functools.cached_property
    def table(self) -> VersionedTable:
        """Table of daily arrival metrics."""
        return VersionedTable(
            self.spark, self.table_path, self._daily(self.no_lines).schema, lit("all")
        )

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        """Return a writer that overwrites the stored metrics after each batch. Replays are idempotent."""
        metrics_writer = self._daily(feed).writeStream.outputMode("complete")
        return metrics_writer.foreachBatch(
            lambda daily_df, _: self.table.commit(
                daily_df, replacing=self.table.labels()
            )
        )

    def result(self) -> DataFrame:
        """Return row count, sales, late row count and maximum lag in months per UTC arrival day and province."""
        return self.table.read()

    def _daily(self, feed: DataFrame) -> DataFrame:
        lag = date_to_month_number(col("arrival_day")) - month_number(col("date"))
        arrivals = feed.withColumn("arrival_day", utc_day("received_at")).withColumn(
            "lag", lag
        )
        return arrivals.groupBy(*self.KEY).agg(
            count("*").alias("row_count"),
            *sum_columns("sales"),
            count_if(col("lag") >= LATE_AFTER_MONTHS).alias("late_rows"),
            F.max("lag").alias("max_lag"),
        )


class PriceAlerts(FeedConsumer):
    """Emits an alert for each current-year line whose price is an outlier against the pack's baseline-year price.

    Base prices are computed from the ``history`` feed table on the first start and stay fixed across restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, folder, settings)
        baseline_df = get_priced_lines(
            history.filter(col("year") == settings.baseline_year), settings
        )
        self._prices = baseline_df.groupBy("packid").agg(
            try_divide(F.sum("sales"), F.sum("units")).alias("base_price")
        )
        self.base_prices = VersionedTable(
            spark, join_path(folder, "base_prices"), self._prices.schema, lit("all")
        )

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        """Return a writer that appends alerts through Spark's file sink, which commits each batch exactly once."""
        if self.base_prices.version == 0:
            self.base_prices.commit(self._prices)
        return (
            self._alerts(feed)
            .writeStream.format("parquet")
            .option("path", self.table_path)
        )

    def result(self) -> DataFrame:
        """Return one row per alert, with the line's price, the base price and the ``direction`` ('high' or 'low')."""
        return self.spark.read.schema(self._alerts(self.no_lines).schema).parquet(
            self.table_path
        )

    def _alerts(self, feed: DataFrame) -> DataFrame:
        lines = get_priced_lines(
            feed.filter(col("year") == self.settings.current_year), self.settings
        )
        flagged_df = lines.join(self.base_prices.read(), "packid").withColumn(
            "direction", outlier_direction("base_price")
        )
        return flagged_df.dropna(subset="direction").select(
            "row_no", "pchc", "packid", "price", "base_price", "direction"
        )
