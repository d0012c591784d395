"""Select sites to recruit so that the sample covers a target share of each city's drug income."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    lit,
    log10,
    rint,
    when,
    zeroifnull,
)

from panelcast.columns import GEOGRAPHY, LOCATION
from panelcast.functions.amounts import is_finite_positive
from panelcast.operators.joins import null_safe_join
from panelcast.operators.ordered import running_sum, with_scans
from panelcast.plans.projection import ProjectionPlan
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.workspace import materialize, tidy

INCOME_DIGITS = 14


def _with_weights(sites: DataFrame) -> DataFrame:
    """Add income as an integer ``weight``, scaled so that the largest per location has ``INCOME_DIGITS`` digits.

    Integer sums are exact in any order, so summation error cannot put a sample that just meets its target below it.
    """
    magnitude = greatest(floor(log10(F.max("est"))), lit(-323))
    scales = sites.groupBy(*LOCATION).agg(F.pow(lit(10.0), magnitude).alias("scale"))
    weight = (
        rint(col("est") / col("scale") * 10.0 ** (INCOME_DIGITS - 1))
        .cast("long")
        .cast("decimal(18)")
    )
    return (
        null_safe_join(sites, scales, LOCATION)
        .withColumn("weight", weight)
        .drop("scale")
    )


def select_sites_to_recruit(universe: DataFrame, target: float) -> DataFrame:
    """Select the fewest unsampled sites needed to raise each location's income coverage to ``target``.

    ``pick_no`` ranks sites by descending income, with ties broken by code. Only sites with a code, a city and a finite,
    positive ``est`` are considered. The sort is range-partitioned, so a location need not fit in a single task.
    """
    if not 0 <= target <= 1:
        raise ValueError(f"the target must lie between 0 and 1, got {target}")
    sites = materialize(
        _with_weights(
            universe.dropna(subset=["pchc", "city"]).filter(is_finite_positive("est"))
        )
    )
    sampled_weight = F.sum(when(col("in_panel"), col("weight")).otherwise(0))
    location_totals = sites.groupBy(*LOCATION).agg(
        F.sum("weight").cast("double").alias("total"), sampled_weight.alias("sampled")
    )
    below_target = location_totals.filter(col("sampled") / col("total") < target)

    candidates = null_safe_join(
        sites.filter("NOT in_panel"), below_target, LOCATION
    ).selectExpr("*", "-est AS smallness", "1L AS pick")
    scans = {"picks": running_sum("pick"), "recruited": running_sum("weight")}
    covered_weight = col("sampled") + zeroifnull("recruited")
    ranked = with_scans(candidates, LOCATION, ["smallness", "pchc"], scans).select(
        "pchc",
        *GEOGRAPHY,
        "est",
        (zeroifnull("picks") + 1).alias("pick_no"),
        (covered_weight / col("total")).alias("coverage_before"),
        ((covered_weight + col("weight")) / col("total")).alias("coverage_after"),
    )
    return ranked.filter(col("coverage_before") < target)


@tidy
def plan_panel_recruitment(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: float = 0.25,
) -> DataFrame:
    """List the fewest sites to recruit, largest first, for the sample to cover ``target`` of every city's income."""
    plan = ProjectionPlan.over(
        spark, input_dir, settings, shared={"panel": False, "site_universe": True}
    )
    return select_sites_to_recruit(plan.site_universe, target)
