"""Spark session setup for command-line runs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# The jobs avoid broadcast hints on tables that can grow. They rely on adaptive query execution (AQE)
# to broadcast join sides that are small at runtime and to split skewed join partitions.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "panelcast", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from ``spark-submit`` or ``overrides``."""
    spark_conf = RECOMMENDED_SETTINGS | dict(overrides or {})
    return SparkSession.builder.appName(app_name).config(map=spark_conf).getOrCreate()
