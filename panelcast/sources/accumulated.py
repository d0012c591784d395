"""Incremental aggregates whose update cost scales with the batch size rather than the table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from panelcast.operators.joins import broadcast_if_compact, null_safe_join
from panelcast.sources.storage import Folder, join_path
from panelcast.sources.versioned import Batch, VersionedTable

FOLDERS_PER_PARTITION = 16


class PartialAggregateTable:
    """Table of partial aggregates that are appended per batch and merged on read with ``combine``.

    ``combine`` must return the table's schema and give the same result however its input was pre-aggregated.
    """

    def __init__(
        self, table: VersionedTable, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        self.table = table
        self.combine = combine

    def add(self, df: DataFrame, batch: Batch, cluster: bool = True) -> None:
        """Append a batch unless it is already committed. Its rows are not compacted before the next batch arrives.

        If ``cluster`` is false, the write skips the shuffle and each task writes a file to every partition it touches.
        """
        if not self.table.has_absorbed(batch):
            self._compact()
            combined = self.combine(df)
            self.table.commit(
                self.table.clustered(combined) if cluster else combined, batch=batch
            )

    def read(self) -> DataFrame:
        """Return the combined aggregates of all batches."""
        return self.combine(self.table.read())

    def parts_matching(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the partial aggregates matching a materialized batch's keys. Shuffles only if the batch is large."""
        candidates = self.table.read(self.table.labels_touched_by(df))
        return null_safe_join(
            candidates, broadcast_if_compact(df.select(*keys)), keys, "semi"
        )

    def _compact(self) -> None:
        if folders := [
            folder
            for label in self.table.labels()
            for folder in self._worth_merging(label)
        ]:
            self.table.swap(
                folders,
                self.table.clustered(self.combine(self.table.read_folders(folders))),
            )

    def _worth_merging(self, label: str) -> list[str]:
        """Select the folders to compact once a partition has at least ``FOLDERS_PER_PARTITION`` of them.

        The oldest folders are skipped while each is larger than all newer ones combined, to limit write amplification.
        """
        folders = self.table.folders([label])
        if len(folders) < FOLDERS_PER_PARTITION:
            return []
        sizes = [
            Folder(self.table.spark, join_path(self.table.path, folder)).size()
            for folder in folders
        ]
        start_index = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            len(folders),
        )
        return folders[start_index:]
