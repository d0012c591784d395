"""Cluster sites into size segments for cities missing from the manually maintained segment table."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, avg, col, lit, log

from panelcast.functions.amounts import is_finite_positive
from panelcast.operators.sites import site_master
from panelcast.sources.inputs import Inputs
from panelcast.sources.workspace import materialize

SEED = 2020
CENTRE_TOLERANCE = 0.005
MAX_ITERATIONS = 50


def cluster_sites(master: DataFrame, segments: int) -> DataFrame:
    """Cluster sites with k-means on log income and log population, numbering ``segment`` by ascending income."""
    valid_sites = master.dropna(subset="pchc").filter(
        is_finite_positive("est") & is_finite_positive("pop")
    )
    sites = materialize(valid_sites.select("pchc", "est", "pop"))
    if sites.isEmpty():
        return sites.withColumn("segment", lit(1))
    features = sites.withColumn(
        "features", array_to_vector(array(log("est"), log("pop")))
    )
    model = KMeans(
        k=segments,
        seed=SEED,
        initSteps=segments,
        tol=CENTRE_TOLERANCE,
        maxIter=MAX_ITERATIONS,
    ).fit(features)
    clustered = model.transform(features)
    clusters_by_income = (
        clustered.groupBy("prediction")
        .agg(avg(log("est")).alias("income"))
        .orderBy("income", "prediction")
    )
    cluster_order = lit(
        [cluster.prediction for cluster in clusters_by_income.take(segments)]
    )
    return clustered.select(
        *sites.columns,
        array_position(cluster_order, col("prediction")).cast("int").alias("segment"),
    )


def learn_site_segments(
    spark: SparkSession, input_dir: str, segments: int = 4
) -> DataFrame:
    """Group all sites with a known income and population into segments of similar size."""
    return cluster_sites(
        site_master(Inputs(spark, input_dir)["site_register"]), segments
    )
