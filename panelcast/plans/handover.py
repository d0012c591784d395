"""Export results as CSV files that regional teams and the client can open in a spreadsheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    length,
    lit,
    nullif,
    zeroifnull,
)

from panelcast.columns import DELIVERY_MEASURES
from panelcast.functions.amounts import total, sum_columns
from panelcast.functions.names import safe_folder_name
from panelcast.functions.ordering import asc_nulls_last
from panelcast.operators.dashboard import MEASUREMENTS
from panelcast.operators.joins import union_by_name
from panelcast.plans.delivery import DeliveryPlan
from panelcast.plans.outputs import ADJUSTED, FULL_DASHBOARD, LATEST_DASHBOARD
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.delimited import csv_writer, read_csv
from panelcast.sources.outputs import sort_for_writing
from panelcast.sources.storage import Folder, join_path
from panelcast.sources.workspace import resolve_output_folder

PROVINCE_FOLDER = "for_province"
ROW_ORDER = ("date", "city", "pack_id")
CLIENT_OUTPUTS = (ADJUSTED, FULL_DASHBOARD, LATEST_DASHBOARD)


def write_province_files(delivery: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with CSV files partitioned by province, and return the rows read back from them.

    A large province spans several files. Its rows are sorted across those files when read in filename order.
    """
    spark = delivery.sparkSession
    province = nullif("province", lit(""))
    folder_name = safe_folder_name(
        province, ascii_only=not Folder(spark, path).takes_any_name()
    )
    sorted_df = sort_for_writing(
        delivery.withColumn(PROVINCE_FOLDER, folder_name),
        [asc(PROVINCE_FOLDER), *asc_nulls_last(ROW_ORDER)],
    )
    csv_writer(sorted_df).partitionBy(PROVINCE_FOLDER).option(
        "partitionOverwriteMode", "static"
    ).save(path, mode="overwrite")
    return read_csv(spark, [path], delivery.schema).withColumn("province", province)


def control_totals(df: DataFrame) -> DataFrame:
    """Compute counts and sums per province, so that the recipient can reconcile the files."""
    return df.groupBy("province").agg(
        count("*").alias("row_count"),
        count_distinct(nullif("city", lit(""))).alias("cities"),
        count_distinct(nullif("pack_id", lit(""))).alias("packs"),
        *sum_columns(*DELIVERY_MEASURES),
    )


def export_province_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the all-city delivery to ``<output_dir>/province_files`` and return control totals from those files."""
    path = join_path(
        resolve_output_folder(spark, "export_province_files", input_dir, output_dir),
        "province_files",
    )
    with DeliveryPlan.over(
        spark,
        input_dir,
        settings,
        shared={"city_delivery": True},
        goals=["city_delivery"],
    ) as plan:
        return control_totals(write_province_files(plan.city_delivery, path))


def _compute_measurement_totals(output_name: str, df: DataFrame) -> DataFrame:
    """Compute counts and sums per period and measurement of a delivery or dashboard, treating empty strings as null."""
    string_columns = [column for column, dtype in df.dtypes if dtype == "string"]
    df = df.replace("", None).withColumn(
        "chars", sum(zeroifnull(length(column)) for column in string_columns)
    )
    if "measurement" not in df.columns:
        measures = [
            col(measure).alias(MEASUREMENTS[measure]) for measure in DELIVERY_MEASURES
        ]
        df = df.unpivot(["date", "pack_id", "chars"], measures, "measurement", "value")
    return df.groupBy(lit(output_name).alias("output_name"), "date", "measurement").agg(
        count("*").alias("row_count"),
        count_if(isnull("value")).alias("missing_values"),
        count_distinct("pack_id").alias("packs"),
        F.sum("chars").alias("text_chars"),
        total("value").alias("total"),
    )


def export_client_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the adjusted delivery and both dashboards as CSV files, and return control totals from those files.

    Each output overwrites its folder under ``<output_dir>/client_files``. Rows are sorted when read in filename order.
    """
    folder = join_path(
        resolve_output_folder(spark, "export_client_files", input_dir, output_dir),
        "client_files",
    )
    goals = [output.stage for output in CLIENT_OUTPUTS]
    reports = []
    with DeliveryPlan.over(
        spark, input_dir, settings, shared={"measures": True}, goals=goals
    ) as plan:
        for output, df in zip(CLIENT_OUTPUTS, plan.gather(*goals)):
            path = join_path(folder, output.name)
            csv_writer(sort_for_writing(df, asc_nulls_last(output.order))).save(
                path, mode="overwrite"
            )
            reports.append(
                _compute_measurement_totals(
                    output.name, read_csv(spark, [path], df.schema)
                )
            )
    return union_by_name(reports)
