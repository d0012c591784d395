"""Project and price every market in the feed in one job."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from panelcast.columns import LOCATION
from panelcast.functions.amounts import sum_columns
from panelcast.functions.names import safe_folder_name
from panelcast.plans.projection import MultiMarketPlan
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.inputs import Inputs
from panelcast.sources.storage import join_path
from panelcast.sources.workspace import materialize, resolve_output_folder

MARKET_FOLDER = "for_market"


def _write_markets(priced: DataFrame, path: str, markets: Sequence[str] | None) -> None:
    """Overwrite the whole table, or only the given markets' partitions, including those that now have no rows."""
    spark = priced.sparkSession
    if markets is None:
        writer = priced.withColumn(
            MARKET_FOLDER, safe_folder_name(col("market"))
        ).write.partitionBy(MARKET_FOLDER)
        writer.option("partitionOverwriteMode", "static").parquet(path, "overwrite")
        return
    if len(markets) > 1:
        priced = materialize(priced)
    for market in markets:
        folder = spark.range(1).select(safe_folder_name(lit(market))).first()[0]
        priced.filter(col("market") == market).write.parquet(
            join_path(path, f"{MARKET_FOLDER}={folder}"), "overwrite"
        )


def all_markets_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    markets: Sequence[str] | None = None,
) -> DataFrame:
    """Impute, project and price each market independently, and return totals by market, quarter and city.

    The priced rows are written to ``<output_dir>/priced_markets``, partitioned by market. If ``markets`` is given,
    only those markets are read, computed and overwritten. The totals always cover the whole stored table.
    """
    tables = Inputs(spark, input_dir)
    if markets is not None:
        tables = ChainMap(
            {"panel_feed": tables["panel_feed"].filter(col("market").isin(*markets))},
            tables,
        )
    path = join_path(
        resolve_output_folder(spark, "all_markets_run", input_dir, output_dir),
        "priced_markets",
    )
    with MultiMarketPlan(spark, tables, settings, goals=["priced"]) as plan:
        _write_markets(plan.priced, path, markets)
        stored_df = spark.read.schema(plan.priced.schema).parquet(
            path, recursiveFileLookup=True
        )
    return stored_df.groupBy("market", "quarter", *LOCATION).agg(
        count("*").alias("row_count"), *sum_columns("sales", "units")
    )
