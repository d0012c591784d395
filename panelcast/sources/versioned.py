"""Versioned Parquet tables with atomic commits.

Overwriting a partition with rows derived from it loses data if the job fails mid-write, and replaying a
batch would duplicate its rows. Instead, each update writes its rows to a new directory and then
publishes a small JSON manifest listing the table's active directories and committed batches::

    <table>/data/<write id>/part=<label>/*.parquet
    <table>/versions/<version>.json

Concurrent writers are not supported. Data files are never deleted; see ``superseded_folders``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from panelcast.sources.storage import Folder, join_path, escape_glob

_PARTITION_COLUMN = "part"


class Batch(NamedTuple):
    """A batch identifier: a ``source`` and a ``number`` that increases monotonically within that source."""

    source: str
    number: int = 0


@dataclass
class _Version:
    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)


def _version_file_name(number: int) -> str:
    return f"{number:012d}.json"


def period_label(code: Column) -> Column:
    """Map a year, month or quarter code to a partition label. Malformed codes map to 'other' to limit cardinality."""
    is_period = code.rlike(r"\A(?=.)((19|20)[0-9]{2})?(0[1-9]|1[0-2]|Q[1-4])?\z")
    return when(is_period, code).otherwise("other")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    return spark.createDataFrame([], schema).limit(0)


class VersionedTable:
    """A table with atomic commits that tracks committed batches to support idempotent writes.

    Args:
        spark: The Spark session.
        path: The table's root directory, which need not exist yet.
        schema: The table schema.
        partition: Expression for each row's partition label. Labels must be non-empty and of bounded cardinality.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition: Column
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.partition = partition
        self._versions = Folder(spark, join_path(path, "versions"))
        number = self._versions.count("[0-9]*.json")
        self._known = (
            _Version(**self._versions.read_json(_version_file_name(number)))
            if number
            else _Version()
        )

    @property
    def version(self) -> int:
        """The current version number, equal to the number of commits."""
        return self._latest().number

    def sources(self) -> list[str]:
        """Return the sources that have committed batches."""
        return sorted(self._latest().batches)

    def position(self, source: str) -> int | None:
        """Return the last committed batch number for a source, or None if it has no batches."""
        return self._latest().batches.get(source)

    def has_absorbed(self, batch: Batch) -> bool:
        """Return whether the batch has already been committed."""
        last_committed = self.position(batch.source)
        return last_committed is not None and batch.number <= last_committed

    def labels(self) -> list[str]:
        """Return the labels of all non-empty partitions."""
        return sorted(self._latest().folders)

    def labels_touched_by(self, df: DataFrame) -> list[str]:
        """Return the labels of the existing partitions that the rows of ``df`` belong to."""
        existing = self.labels()
        affected_df = (
            df.select(self.partition.alias(_PARTITION_COLUMN))
            .distinct()
            .filter(col(_PARTITION_COLUMN).isin(existing))
        )
        return [label for (label,) in affected_df.collect()] if existing else []

    def folders(self, labels: Collection[str] | None = None) -> list[str]:
        """Return the active directories of the given partitions (default: all), oldest first within each partition."""
        partitions = self._latest().folders
        return [
            folder
            for label in partitions
            if labels is None or label in labels
            for folder in partitions[label]
        ]

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        return self.read_folders(self.folders(labels))

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the given data directories, specified relative to the table root."""
        if not folders:
            return empty_table(self.spark, self.schema)
        paths = [escape_glob(join_path(self.path, folder)) for folder in folders]
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by partition label to avoid small files. Spark splits large partitions across tasks."""
        return (
            df.withColumn(_PARTITION_COLUMN, self.partition)
            .hint("rebalance", _PARTITION_COLUMN)
            .drop(_PARTITION_COLUMN)
        )

    def commit(
        self, df: DataFrame, replacing: Collection[str] = (), batch: Batch | None = None
    ) -> None:
        """Atomically clear the partitions in ``replacing``, append ``df`` and record the batch as committed."""
        self.swap(self.folders(replacing), df, batch)

    def swap(
        self, old_folders: Collection[str], df: DataFrame, batch: Batch | None = None
    ) -> None:
        """Like ``commit``, but replace individual directories instead of whole partitions."""
        latest = self._latest()
        write_dir = join_path("data", uuid.uuid4().hex)
        output_df = df.select(
            *self.schema.names, self.partition.alias(_PARTITION_COLUMN)
        )
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            join_path(self.path, write_dir)
        )

        retained = [
            folder
            for folders in latest.folders.values()
            for folder in folders
            if folder not in old_folders
        ]
        folders: dict[str, list[str]] = {}
        for folder in retained + self._partition_folders(write_dir):
            folders.setdefault(unquote(folder.partition("=")[2]), []).append(folder)
        batches = latest.batches | ({batch.source: batch.number} if batch else {})
        version = _Version(latest.number + 1, folders, batches)
        self._versions.create_json(_version_file_name(version.number), asdict(version))

    def upsert(
        self,
        changes_df: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Rewrite only the affected partitions with the result of ``merge(existing rows, changes_df)``.

        Batches that have already been committed are skipped.
        """
        if batch and self.has_absorbed(batch):
            return
        affected_labels = self.labels_touched_by(changes_df)
        self.commit(
            self.clustered(merge(self.read(affected_labels), changes_df)),
            affected_labels,
            batch,
        )

    def superseded_folders(self) -> list[str]:
        """List directories unreferenced by the current version, for a retention job to delete while the table is idle."""
        active = set(self.folders())
        write_ids = Folder(self.spark, join_path(self.path, "data")).names()
        all_folders = (
            folder
            for write_id in write_ids
            for folder in self._partition_folders(join_path("data", write_id))
        )
        return [
            join_path(self.path, folder)
            for folder in all_folders
            if folder not in active
        ]

    def _partition_folders(self, write_dir: str) -> list[str]:
        names = Folder(self.spark, join_path(self.path, write_dir)).names()
        return [
            join_path(write_dir, name)
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]

    def _latest(self) -> _Version:
        while manifest := self._versions.read_json(
            _version_file_name(self._known.number + 1)
        ):
            self._known = _Version(**manifest)
        return self._known
