"""Write output tables as Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id

from panelcast.functions.ordering import asc_nulls_last
from panelcast.sources.workspace import fits_broadcast_threshold, working_table


def sort_for_writing(df: DataFrame, sort_keys: Sequence[Column]) -> DataFrame:
    """Range-partition and sort the rows, so the output is globally sorted when read in file name order.

    The input partition ID is the tiebreaker, which lets a skewed sort key span multiple files.
    """
    return (
        df.withColumn("_task", spark_partition_id())
        .orderBy(*sort_keys, "_task")
        .drop("_task")
    )


def write_table(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the Parquet table at ``path``, sorted by ``order_by`` with nulls last, and read it back.

    Range partitioning scans its input twice, once for sampling, so the rows are materialized first. Results within
    the broadcast threshold skip range partitioning and are written as a single file.
    """
    if order_by:
        with working_table(df) as staged_df:
            sort_keys = asc_nulls_last(order_by)
            sorted_df = (
                staged_df.coalesce(1).orderBy(*sort_keys)
                if fits_broadcast_threshold(staged_df)
                else sort_for_writing(staged_df, sort_keys)
            )
            sorted_df.write.mode("overwrite").parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
