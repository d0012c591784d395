"""The quarterly run: a single resumable job that produces all ten outputs."""

from __future__ import annotations

import hashlib
import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import StructType

from panelcast.functions.amounts import total
from panelcast.operators.dashboard import SALES_MEASUREMENT
from panelcast.operators.imputation import sum_sales_by_quarter
from panelcast.operators.joins import union_by_name
from panelcast.plans.delivery import DeliveryPlan
from panelcast.plans.outputs import OUTPUTS, Output
from panelcast.plans.stages import shared_stage, stage
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.inputs import Inputs
from panelcast.sources.outputs import write_table
from panelcast.sources.storage import Folder, join_path
from panelcast.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

COMPLETION_MARKER = "_COMPLETE.json"
DATA_FILE_GLOB = "part-*"


class OutputStore:
    """A run's output folder, in which a table is valid only once it has a completion marker.

    The marker is written last, inside the table's folder, so overwriting the table invalidates it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def write(self, output: Output, df: DataFrame, signature: str) -> DataFrame:
        """Overwrite an output, record its signature in the completion marker, and return the table as read back."""
        folder = self._folder(output)
        stored_df = write_table(df, folder.path, output.order)
        marker = {
            "signature": signature,
            "files": folder.count(DATA_FILE_GLOB),
            "schema": stored_df.schema.jsonValue(),
        }
        folder.create_json(COMPLETION_MARKER, marker)
        return stored_df

    def read(self, output: Output, signature: str | None = None) -> DataFrame | None:
        """Read an output, or return None if it is incomplete or does not match the optional ``signature``."""
        folder = self._folder(output)
        marker = folder.read_json(COMPLETION_MARKER)
        if (
            not marker
            or marker["files"] != folder.count(DATA_FILE_GLOB)
            or signature not in (None, marker["signature"])
        ):
            return None
        return self.spark.read.schema(StructType.fromJson(marker["schema"])).parquet(
            folder.path
        )

    def _folder(self, output: Output) -> Folder:
        return Folder(self.spark, join_path(self.folder, output.name))


class QuarterlyRun(DeliveryPlan):
    """Delivery plan that writes its output stages to an ``OutputStore``, where downstream stages read them.

    With ``resume``, a complete output is reused if its input files and settings are unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Inputs,
        settings: Settings,
        *,
        store: OutputStore,
        resume: bool = False,
    ) -> None:
        output_stages = [output.stage for output in OUTPUTS]
        super().__init__(
            spark,
            tables,
            settings,
            shared=dict.fromkeys(output_stages, True),
            goals=output_stages,
        )
        tables.check()
        self.store = store
        self.resume = resume
        self.reused: set[str] = set()
        self._table_versions = tables.versions()

    @shared_stage
    def site_sales(self, imputed: DataFrame) -> DataFrame:
        """Aggregate site sales from the stored imputed panel, so that a resumed run does not repeat the imputation."""
        return sum_sales_by_quarter(imputed, self.settings)

    def signature(self, output: Output) -> str:
        """Return a hash of all input file versions and settings that the output depends on."""
        dependencies = [
            output.upstream and self.signature(output.upstream),
            [self._table_versions[name] for name in output.tables],
            [getattr(self.settings, name) for name in output.parameters],
        ]
        return hashlib.sha256(json.dumps(dependencies).encode()).hexdigest()

    def build(self, wanted: stage) -> DataFrame:
        """Reuse an output stage from the store, or compute and write it. Build any other stage as usual."""
        output = next(
            (output for output in OUTPUTS if output.stage == wanted.name), None
        )
        if output is None:
            return super().build(wanted)
        signature = self.signature(output)
        if (
            self.resume
            and (stored_df := self.store.read(output, signature)) is not None
        ):
            self.reused.add(output.name)
            log.info("%s is up to date", output.name)
            return stored_df
        stored_df = self.store.write(output, self.unstored(wanted.name), signature)
        log.info("%s written", output.name)
        return stored_df

    def run(self) -> DataFrame:
        """Produce all outputs, and return each one's stored row count, sales total and ``reused`` flag."""
        with self:
            stored_dfs = self.gather(*self.goals)
        return union_by_name(map(self._summary, OUTPUTS, stored_dfs))

    def _summary(self, output: Output, df: DataFrame) -> DataFrame:
        sales = (
            col("sales")
            if "sales" in df.columns
            else when(col("measurement") == SALES_MEASUREMENT, col("value"))
        )
        return df.agg(
            lit(output.name).alias("output_name"),
            count("*").alias("row_count"),
            total(sales).alias("total_sales"),
            lit(output.name in self.reused).alias("reused"),
        )


def _run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    settings: Settings,
    resume: bool,
) -> DataFrame:
    store = OutputStore(
        spark, resolve_output_folder(spark, "quarterly_run", input_dir, output_dir)
    )
    return QuarterlyRun.over(
        spark, input_dir, settings, store=store, resume=resume
    ).run()


def quarterly_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run every stage from the raw inputs to the dashboards, and report each output's row count and sales total.

    ``settings`` specifies the market, years and quarters. Each output overwrites its own subfolder of
    ``output_dir``. If an input is missing a column, ``InputError`` is raised before anything is written.
    """
    return _run(spark, input_dir, output_dir, settings, resume=False).drop("reused")


def resume_quarterly_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Resume or refresh a quarterly run, recomputing only the outputs that are incomplete or stale."""
    return _run(spark, input_dir, output_dir, settings, resume=True)
