"""Persisted tables that are updated incrementally instead of rebuilt: the panel and the dashboard history."""

from __future__ import annotations

import functools
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from panelcast.columns import DASHBOARD_CELL_KEY, PANEL_COLUMNS
from panelcast.operators import panel
from panelcast.operators.joins import broadcast_if_compact, replace_matching
from panelcast.plans.delivery import DeliveryPlan
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.accumulated import PartialAggregateTable
from panelcast.sources.files import FILE_SCHEMA
from panelcast.sources.inputs import Inputs
from panelcast.sources.ledger import BatchLedger
from panelcast.sources.schemas import FEED_SCHEMA, SCHEMAS
from panelcast.sources.storage import join_path
from panelcast.sources.versioned import Batch, VersionedTable, empty_table, period_label
from panelcast.sources.workspace import (
    materialize,
    new_scratch_path,
    tidy,
    working_table,
)

LATE_FEED_SOURCE = "late feed"


class StoredPanel:
    """Monthly panel table that merges feed lines in any order, writing only the affected rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        molecules: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self.molecules = molecules
        self.settings = settings
        schema = self._entries(empty_table(spark, FEED_SCHEMA)).schema
        self.table = VersionedTable(spark, path, schema, period_label(col("date")))
        self._sums = PartialAggregateTable(self.table, self._combine)
        self._files = BatchLedger(self.table, LATE_FEED_SOURCE, "files", FILE_SCHEMA)
        self._rows = BatchLedger(self.table, LATE_FEED_SOURCE, "rows", "row_no long")

    def absorb(self, feed: DataFrame, batch: Batch) -> None:
        """Merge a batch of raw feed rows into the panel. Idempotent: an already merged batch is skipped.

        The aggregation tasks write their output directly. The files are clustered by month during compaction.
        """
        self._sums.add(self._entries(feed), batch, cluster=False)

    def next_batch(self, feed: DataFrame) -> tuple[DataFrame, Batch]:
        """Return the unprocessed rows of any subset of the feed, regardless of arrival time, and their batch."""
        self._files.offer(None)
        return self._unseen(feed), self._rows.next_batch()

    def next_files(self, tables: Inputs) -> tuple[DataFrame, Batch]:
        """Like ``next_batch`` for the whole feed, but skip files that an earlier batch fully processed.

        Files are identified by path, size and modification time. A rewritten, renamed or redelivered file is
        read again, and its rows are deduplicated against earlier batches by ``row_no``.
        """
        files = tables.files("panel_feed")
        new_files = self._files.offer(
            files.join(self._files.absorbed(), files.columns, "anti")
        )
        return (
            self._unseen(tables.read_some("panel_feed", new_files)),
            self._rows.next_batch(),
        )

    def rows(self) -> DataFrame:
        """Read the current panel."""
        return self._sums.read().select(*PANEL_COLUMNS)

    def rows_with_state(self, since: datetime) -> DataFrame:
        """Read the panel with ``merge_state``: 'inserted', 'updated' or 'kept' by lines received from ``since`` on."""
        state = when(col("first_received") >= since, "inserted").when(
            col("last_received") >= since, "updated"
        )
        return self._sums.read().select(
            *PANEL_COLUMNS, state.otherwise("kept").alias("merge_state")
        )

    def _unseen(self, feed: DataFrame) -> DataFrame:
        """Record the new rows in the ledger and return them. Entries are sorted, so reads skip out-of-range blocks.

        If no processed ``row_no`` is in the batch's range, as with an append-only feed, all rows are new and no join runs.
        """
        lines = panel.filter_market_lines(feed, self.molecules, self.settings)
        with working_table(lines.select("row_no")) as row_ids:
            in_range = col("row_no").between(
                *row_ids.agg(F.min("row_no"), F.max("row_no")).first()
            )
            processed_ids = self._rows.absorbed().filter(in_range)
            if processed_ids.isEmpty():
                self._rows.offer(row_ids.orderBy("row_no"))
                return lines.filter(in_range).select(*feed.columns)
            duplicate_ids = processed_ids.join(
                broadcast_if_compact(row_ids), "row_no", "semi"
            )
            new_ids = self._rows.offer(
                row_ids.join(duplicate_ids, "row_no", "anti").orderBy("row_no")
            )
        return feed.join(broadcast_if_compact(new_ids), "row_no", "semi")

    def _entries(self, feed: DataFrame) -> DataFrame:
        timestamps = [
            col("received_at").alias(name)
            for name in ("first_received", "last_received")
        ]
        return panel.to_panel_rows(
            panel.filter_market_lines(feed, self.molecules, self.settings),
            self.settings,
            *timestamps,
        )

    @staticmethod
    def _combine(partial_aggregates: DataFrame) -> DataFrame:
        timestamps = F.min("first_received").alias("first_received"), F.max(
            "last_received"
        ).alias("last_received")
        return panel.combine(partial_aggregates, *timestamps)


class StoredHistory:
    """Dashboard history table in which restated figures replace the previously delivered ones."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            empty_table(spark, SCHEMAS["dashboard_history"])
            .withColumn("origin", lit(""))
            .schema
        )
        self.table = VersionedTable(spark, path, schema, period_label(col("date")))

    def start_from(self, history: DataFrame) -> None:
        """Initialize a new table with the previous deliveries. Do nothing if the table already exists."""
        if self.table.version == 0:
            self.table.commit(history.withColumn("origin", lit("history")))

    def restate(self, updates: DataFrame) -> None:
        """Upsert ``updates``, replacing all stored rows with the same location, pack, period and measurement.

        The operation is idempotent.
        """
        changes = updates.withColumn("origin", lit("batch"))
        self.table.upsert(
            changes, functools.partial(replace_matching, keys=DASHBOARD_CELL_KEY)
        )


def open_panel(
    tables: Inputs, output_dir: str | None, settings: Settings = DEFAULT_SETTINGS
) -> StoredPanel:
    """Open ``<output_dir>/stored_panel``. If new, load the rows received before the latest delivered quarter closed."""
    path = join_path(output_dir or new_scratch_path(tables.spark), "stored_panel")
    stored_panel = StoredPanel(tables.spark, path, tables["market_molecules"], settings)
    if stored_panel.table.version == 0:
        stored_panel.absorb(
            *stored_panel.next_batch(
                tables["panel_feed"].filter(col("received_at") < settings.closing_time)
            )
        )
    return stored_panel


def merge_late_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Merge late-arriving feed rows into the stored panel, and return the panel with each row's ``merge_state``.

    If ``<output_dir>/stored_panel`` is new, it is initialized from the rows received before the latest
    delivered quarter closed. Later merges read only new or modified feed files.
    """
    tables = Inputs(spark, input_dir)
    stored_panel = open_panel(tables, output_dir, settings)
    stored_panel.absorb(*stored_panel.next_files(tables))
    return stored_panel.rows_with_state(since=settings.closing_time)


def open_history(plan: DeliveryPlan, output_dir: str | None) -> StoredHistory:
    """Open ``<output_dir>/stored_history``. If new, initialize it from the plan's previous deliveries."""
    stored_history = StoredHistory(
        plan.spark,
        join_path(output_dir or new_scratch_path(plan.spark), "stored_history"),
    )
    stored_history.start_from(plan.tables["dashboard_history"])
    return stored_history


@tidy
def restated_figures(plan: DeliveryPlan) -> DataFrame:
    """Materialize the unrounded dashboard measures for the delivered quarters. Expects a newly created plan."""
    return materialize(
        plan.only("measures").filter(col("date").isin(*plan.settings.quarters))
    )


@tidy
def upsert_dashboard_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert this run's figures into the stored dashboard history, replacing restated rows and inserting new ones.

    Returns the table ``<output_dir>/stored_history``, in which ``origin`` is 'history' or 'batch'.
    """
    plan = DeliveryPlan.over(spark, input_dir, settings)
    updates = restated_figures(plan)
    stored_history = open_history(plan, output_dir)
    stored_history.restate(updates)
    return stored_history.table.read()
