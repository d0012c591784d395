"""Alternatives to the single nearest donor and to the fixed slope cap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, log, struct

from panelcast.columns import LOCATION
from panelcast.functions.amounts import is_finite_positive
from panelcast.functions.ordering import sort_key
from panelcast.operators.joins import fan_out_join, null_safe_join
from panelcast.operators.neighbours import find_nearest_neighbours
from panelcast.operators.quantiles import approximate_percentiles
from panelcast.plans.projection import ProjectionPlan
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.workspace import materialize, tidy

CAP_RELATIVE_ERROR = 0.005


def project_from_neighbours(
    cities: DataFrame, donor_sales: DataFrame, k: int
) -> DataFrame:
    """Project each unsampled city's sales as its income times the mean sales-to-income ratio of its ``k`` nearest donors.

    Donors come from the city's own tier, and distance is measured on log income and log population.
    """
    has_valid_size = is_finite_positive("est") & is_finite_positive("pop")
    coordinates = log("est").alias("x"), log("pop").alias("y")
    sales = donor_sales.filter(has_valid_size).withColumn(
        "candidate", sort_key(*LOCATION)
    )
    donors = sales.select(*LOCATION, "tier", "candidate", *coordinates).distinct()
    unsampled_cities = null_safe_join(
        cities.filter(has_valid_size), donors, [*LOCATION, "tier"], "anti"
    )
    targets = unsampled_cities.select(
        "tier", struct(*LOCATION, "est").alias("target"), *coordinates
    )
    neighbour_pairs = find_nearest_neighbours(targets, donors, ["tier"], k)

    rates = sales.groupBy("tier", "candidate", "quarter", "molecule").agg(
        expr("sum(sales) / max(est)").alias("rate")
    )
    neighbour_rates = fan_out_join(
        materialize(neighbour_pairs), rates, ["tier", "candidate"]
    ).select("target.*", "*")
    grouped = neighbour_rates.groupBy(
        *LOCATION, "tier", "quarter", "molecule", "neighbours"
    )
    return grouped.agg(expr("max(est) * sum(rate) / neighbours").alias("sales"))


@tidy
def knn_donor_projection(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    k: int = 3,
) -> DataFrame:
    """Project cities without panel data from their ``k`` nearest donors, which is more stable than using one."""
    plan = ProjectionPlan.over(spark, input_dir, settings)
    return project_from_neighbours(*plan.finish("city_sizes", "donor_sales"), k)


@tidy
def approx_slope_cap(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    percents: Sequence[int] = (50, 75, 90, 95, 99),
) -> DataFrame:
    """Approximate the donor slope cap at several percentiles at once, each accurate to half a percentage point."""
    matches = ProjectionPlan.over(spark, input_dir, settings).only("donor_matches")
    caps = approximate_percentiles(
        matches, ["market"], "slope", col("donor_rows"), percents, CAP_RELATIVE_ERROR
    )
    return caps.select(
        "percent", col("percentile").alias("cap"), col("total").alias("slope_count")
    )
