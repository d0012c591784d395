"""Shared streaming source, checkpointing and query lifecycle for feed consumers.

Sites can send records months late and late data must not be dropped, so no watermarks are used. Unbounded
state is therefore kept in a partitioned table instead of the executors' state stores. Micro-batches
only append to that table.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.files import list_files
from panelcast.sources.inputs import validate_file_schemas, replace_nan_with_null
from panelcast.sources.schemas import FEED_SCHEMA
from panelcast.sources.storage import Folder, join_path
from panelcast.sources.versioned import Batch, VersionedTable, empty_table


def read_feed_stream(
    spark: SparkSession, inbox: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the feed files under ``inbox`` as a streaming DataFrame with the declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return replace_nan_with_null(reader.parquet(inbox))


class FeedConsumer(ABC):
    """Base class for streaming jobs that write to ``<folder>/table`` and checkpoint to ``<folder>/progress``.

    A new consumer using the same directory resumes from the last checkpoint.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.spark = spark
        self.folder = str(folder)
        self.settings = settings
        self.table_path = join_path(folder, "table")
        self.progress_path = join_path(folder, "progress")
        self.no_lines = empty_table(spark, FEED_SCHEMA)

    @abstractmethod
    def writer(self, feed_df: DataFrame) -> DataStreamWriter:
        """Build the streaming query over the feed and configure its sink.

        Filters and projections inside ``foreachBatch`` are not pushed down to the file scan, so apply them here.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of all batches processed so far."""

    def batch(self, table: VersionedTable, batch_id: int) -> Batch:
        """Return the identifier the table uses to track a micro-batch, which makes Spark's replays idempotent.

        Raises ``ValueError`` if the table was not written under this checkpoint. In that case the batch IDs and the
        file source log have been reset, so continuing would lose or duplicate rows.
        """
        source = f"stream {Folder(self.spark, self.progress_path).read_json('metadata')['id']}"
        if set(table.sources()) - {source}:
            raise ValueError(
                f"{table.path} does not belong to {self.progress_path}; restore it or use a new folder"
            )
        return Batch(source, batch_id)

    def start(
        self,
        inbox: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. '5 minutes'). If unset, process available files and stop.

        Raises ``InputError`` if any file already in the inbox has a missing column or type mismatch.
        """
        validate_file_schemas(
            "panel_feed", list_files(self.spark, str(inbox), recursive=True)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(read_feed_stream(self.spark, str(inbox), files_per_batch))
        return (
            writer.option("checkpointLocation", self.progress_path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, inbox: str, files_per_batch: int | None = None) -> None:
        """Process the files that have arrived since the last run, blocking until the query finishes."""
        self.start(inbox, files_per_batch).awaitTermination()
