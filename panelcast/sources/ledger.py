"""Track the inputs of each batch committed to a table, such as source files or row numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from panelcast.sources.storage import join_path, escape_glob
from panelcast.sources.versioned import Batch, VersionedTable, empty_table


class BatchLedger:
    """Stores one Parquet manifest for each batch of a source, in ``<table>/<name>/<batch number>``.

    A manifest is written ahead of its batch and only takes effect once the batch is committed. A crash between the two
    steps leaves an orphaned manifest, which readers ignore and the next attempt overwrites.
    """

    def __init__(
        self, table: VersionedTable, source: str, name: str, schema: str
    ) -> None:
        self.table = table
        self.source = source
        self.folder = join_path(table.path, name)
        self.schema = StructType.fromDDL(schema)

    def next_batch(self) -> Batch:
        """Return the next batch identifier. Raises ``ValueError`` if the table has batches from another source."""
        if other_sources := set(self.table.sources()) - {self.source}:
            raise ValueError(
                f"{self.table.path} was filled by {', '.join(other_sources)}, so it is unknown which rows it has"
            )
        return Batch(self.source, (self.table.position(self.source) or 0) + 1)

    def absorbed(self) -> DataFrame:
        """Return the manifest entries of all committed batches."""
        paths = [
            escape_glob(join_path(self.folder, str(number)))
            for number in range(1, self.next_batch().number)
        ]
        spark = self.table.spark
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_table(spark, self.schema)
        )

    def offer(self, entries_df: DataFrame | None) -> DataFrame:
        """Write the next batch's manifest and read it back. The manifest is empty if ``entries_df`` is None."""
        spark = self.table.spark
        path = join_path(self.folder, str(self.next_batch().number))
        manifest_df = (
            empty_table(spark, self.schema)
            if entries_df is None
            else entries_df.select(*self.schema.names)
        )
        manifest_df.write.parquet(path, "overwrite")
        return spark.read.schema(self.schema).parquet(escape_glob(path))
