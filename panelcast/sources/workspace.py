"""Working tables in the shared folder that ``spark.checkpoint.dir`` names.

A table belongs to the innermost ``Scratch`` that is collecting when it is made, and is removed once that no longer
needs it. A table without an owner lasts until the application ends. Nothing but these tables is ever removed.
"""

from __future__ import annotations

import contextlib
import functools
import hashlib
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.storage import Folder, join_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_own_folders: dict[str, str] = {}
_owner: ContextVar[Scratch | None] = ContextVar(
    "owner of new working tables", default=None
)


def _get_app_folder(spark: SparkSession, parent: str) -> str:
    """Return this application's directory under ``parent``. It is created on first use and deleted on exit."""
    if parent not in _own_folders:
        _own_folders.setdefault(
            parent, Folder(spark, parent).temporary_child("panelcast")
        )
    return _own_folders[parent]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may only be unset in local mode, which is a single process."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _get_app_folder(spark, spark._jvm.System.getProperty("java.io.tmpdir"))


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory that is cleaned up when the application exits."""
    return join_path(_get_app_folder(spark, get_shared_folder(spark)), uuid.uuid4().hex)


def resolve_output_folder(
    spark: SparkSession, job: str, input_dir: str, output_dir: str | None
) -> str:
    """Return ``output_dir``, defaulting to a path in the shared directory keyed by application, input and job."""
    if output_dir is not None:
        return str(output_dir)
    input_hash = hashlib.sha256(str(input_dir).encode()).hexdigest()[:12]
    return join_path(
        get_shared_folder(spark),
        "panelcast-outputs",
        spark.sparkContext.applicationId,
        input_hash,
        job,
    )


def _scala_seq_to_list(sequence: Any) -> list[Any]:
    return [sequence.apply(index) for index in range(sequence.size())]


def _get_scanned_folders(frame: DataFrame) -> set[str]:
    """Return the names of the directories scanned by a DataFrame's query plan, including its subqueries."""
    plan = frame._jdf.queryExecution().analyzed()
    leaves = [
        leaf
        for subplan in [plan, *_scala_seq_to_list(plan.subqueriesAll())]
        for leaf in _scala_seq_to_list(subplan.collectLeaves())
    ]
    relations = [
        leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"
    ]
    file_relations = [
        relation
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
    ]
    return {
        root.getName()
        for relation in file_relations
        for root in _scala_seq_to_list(relation.location().rootPaths().take(1))
    }


class Scratch:
    """A scope that owns the scratch tables of one job step."""

    def __init__(self) -> None:
        self._outer = _owner.get()
        self._tables: dict[str, Folder] = {}

    @contextlib.contextmanager
    def collecting(self) -> Iterator[Self]:
        """Activate this scope so that it owns the scratch tables created within the block."""
        token = _owner.set(self)
        try:
            yield self
        finally:
            _owner.reset(token)

    def new_path(self, spark: SparkSession) -> str:
        """Register and return a unique path for a new scratch table."""
        path = new_scratch_path(spark)
        self._tables[posixpath.basename(path)] = Folder(spark, path)
        return path

    def keep_only(self, *frames: DataFrame) -> None:
        """Delete this scope's tables, except those referenced by the given DataFrames."""
        for name in self._tables.keys() - set().union(
            *map(_get_scanned_folders, frames)
        ):
            self._tables.pop(name).remove()

    def hand_over(self, result_df: DataFrame) -> DataFrame:
        """Transfer ownership of the tables referenced by ``result_df`` to the parent scope and return ``result_df``."""
        for name in self._tables.keys() & _get_scanned_folders(result_df):
            table = self._tables.pop(name)
            if self._outer:
                self._outer._tables[name] = table
        return result_df

    def leave_to_caller(self) -> None:
        """Release all tables, transferring ownership to the active scope if there is one."""
        tables, self._tables = self._tables, {}
        if new_owner := _owner.get():
            new_owner._tables |= tables


@contextlib.contextmanager
def working_tables() -> Iterator[Scratch]:
    """Open a scope that deletes the scratch tables it still owns on exit, even if an exception is raised."""
    with Scratch().collecting() as scratch:
        try:
            yield scratch
        finally:
            scratch.keep_only()


def tidy[**P](step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to clean up the scratch tables it creates, except those referenced by its result."""

    @functools.wraps(step)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with working_tables() as scratch:
            return scratch.hand_over(step(*args, **kwargs))

    return wrapper


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss. It also truncates lineage, allows column
    pruning for each reader, and gives Spark accurate size statistics for choosing broadcast joins.
    """
    spark, owner = frame.sparkSession, _owner.get()
    path = owner.new_path(spark) if owner else new_scratch_path(spark)
    frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextlib.contextmanager
def working_table(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame and delete all the block's scratch tables on exit. Use in long-running applications."""
    with working_tables():
        yield materialize(frame)


@contextlib.contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query within the block, unless the session already sets this option."""
    with contextlib.ExitStack() as stack:
        if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
            stack.callback(spark.conf.unset, SHUFFLE_CLEANUP_SETTING)
        yield


def fits_broadcast_threshold(frame: DataFrame) -> bool:
    """Return whether the total size of a DataFrame's source tables is within the session's broadcast join threshold.

    Sizes come from the file listing, so this does not trigger a Spark job. Operators
    use it to skip the extra passes that guard against data skew.
    """
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    tables = _scala_seq_to_list(frame._jdf.queryExecution().analyzed().collectLeaves())
    return (
        sum(int(str(table.computeStats().sizeInBytes())) for table in tables)
        <= threshold
    )
