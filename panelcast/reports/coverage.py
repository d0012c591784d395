"""Coverage reports showing how much of a delivery is based on observed data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from panelcast.columns import LOCATION
from panelcast.functions.amounts import (
    is_finite_positive,
    safe_divide,
    total,
    sum_columns,
)
from panelcast.functions.periods import month_code, month_number
from panelcast.operators import pricing
from panelcast.operators.donors import DONOR_INCOME_KEY
from panelcast.operators.joins import null_safe_join, union_by_name
from panelcast.plans.projection import ProjectionPlan
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.inputs import Inputs
from panelcast.sources.workspace import materialize, tidy

# HyperLogLog sketches with 2**13 registers estimate distinct counts with a standard error of about 1%.
HLL_LG_CONFIG_K = 13


@tidy
def panel_coverage(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the sample's coverage of sites and drug income at city, province and national level."""
    plan = ProjectionPlan.over(spark, input_dir, settings, shared={"panel": False})
    sites = plan.site_universe.dropna(subset="pchc")
    measures = {
        "sites": count("*"),
        "sample_sites": count_if("in_panel"),
        "est": total("est"),
        "sample_est": total(when(col("in_panel"), col("est"))),
    }
    city_totals = materialize(
        sites.groupBy(*LOCATION).agg(
            *[measure.alias(name) for name, measure in measures.items()]
        )
    )
    sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in measures]
    rollup = union_by_name(
        [
            city_totals.withColumn("level", lit("city")),
            city_totals.groupBy("province").agg(
                *sum_exprs, lit("province").alias("level")
            ),
            city_totals.agg(*sum_exprs, lit("national").alias("level")),
        ]
    )
    return rollup.select(
        "level",
        *LOCATION,
        *measures,
        safe_divide("sample_est", col("est")).alias("coverage"),
    )


def imputation_share(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the imputed share of sales per city, quarter and molecule."""
    is_imputed = col("flag1") == 1
    grouped = ProjectionPlan.over(spark, input_dir, settings).imputed.groupBy(
        "year", "quarter", *LOCATION, "molecule"
    )
    return grouped.agg(
        count("*").alias("row_count"),
        count_if(is_imputed).alias("imputed_rows"),
        count_distinct(when(is_imputed, col("pchc"))).alias("imputed_sites"),
        total("sales").alias("sales"),
        total(when(is_imputed, col("sales"))).alias("imputed_sales"),
    ).withColumn("imputed_share", safe_divide("imputed_sales", col("sales")))


def price_source_mix(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down projected sales by price fallback level. Level 0 is sales dropped because no price was found."""
    priced = pricing.with_price(
        *ProjectionPlan.over(spark, input_dir, settings).finish(
            "projection", "price_book"
        )
    )
    group_keys = ("quarter", "province", "flag")
    level_totals = priced.groupBy(*group_keys, "level").agg(
        count("*").alias("row_count"), *sum_columns("sales")
    )
    return level_totals.withColumn(
        "sales_share",
        try_divide("sales", F.sum("sales").over(Window.partitionBy(*group_keys))),
    )


def donor_reliance(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the number of unsampled cities and the projected sales that depend on each donor city.

    ``leverage`` is projected sales per unit of the donor's own panel sales. When it
    is high, a single site's reporting error is amplified in the national total.
    """
    targets, sales = ProjectionPlan.over(spark, input_dir, settings).finish(
        "donor_targets", "donor_sales"
    )

    def sum_by_sign(name: str) -> list[Column]:
        parts = {
            "positive": greatest(name, lit(0.0)),
            "negative": least(name, lit(0.0)),
        }
        return [F.sum(part).alias(f"{sign}_{name}") for sign, part in parts.items()]

    target_totals = targets.groupBy(*DONOR_INCOME_KEY).agg(
        count("*").alias("cities"), *sum_by_sign("slope")
    )
    by_donor = sales.withColumnRenamed("est", "donor_est").groupBy(
        *DONOR_INCOME_KEY, *LOCATION
    )
    donor_totals = by_donor.agg(
        F.sum("sales").alias("panel_sales"), *sum_by_sign("sales")
    )
    projected_sales = expr(
        "positive_slope * positive_sales + negative_slope * negative_sales"
    )
    return null_safe_join(donor_totals, target_totals, DONOR_INCOME_KEY).select(
        *LOCATION,
        "tier",
        "cities",
        "panel_sales",
        projected_sales.alias("projected_sales"),
        safe_divide(projected_sales, col("panel_sales")).alias("leverage"),
    )


def find_reporting_gaps(
    feed: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Find each site's ranges of consecutive missing months, from its first report through ``last_month``."""
    end_month = month_number(lit(last_month))
    reports = (
        feed.filter(col("date").between(first_month, last_month))
        .select("pchc", "date")
        .distinct()
    )
    reported_months = reports.select(
        "pchc", month_number(col("date")).alias("month")
    ).dropna()
    next_reported = coalesce(
        lead("month").over(Window.partitionBy("pchc").orderBy("month")), end_month + 1
    )
    gaps = reported_months.select(
        "pchc", (col("month") + 1).alias("first"), (next_reported - 1).alias("last")
    )
    return gaps.filter("first <= last").select(
        "pchc",
        month_code(col("first")).alias("gap_start"),
        month_code(col("last")).alias("gap_end"),
        expr("last - first + 1").alias("gap_months"),
        (col("last") == end_month).alias("still_open"),
    )


def reporting_gaps(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List each sample site's reporting gaps since the start of the baseline year. Open gaps indicate dropouts."""
    return find_reporting_gaps(
        Inputs(spark, input_dir)["panel_feed"],
        f"{settings.baseline_year}01",
        settings.latest_month,
    )


def approx_site_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct sites selling each molecule: per province and quarter, per quarter, and overall.

    HyperLogLog sketches are built once at the finest grain and merged for the coarser levels.
    """
    valid_sales = (
        Inputs(spark, input_dir)["panel_feed"]
        .dropna(subset=["pchc", "molecule"])
        .filter(is_finite_positive("sales"))
    )
    group_keys = ("molecule", "quarter", "province")
    sketches = valid_sales.groupBy(*group_keys).agg(
        count("*").alias("line_count"),
        hll_sketch_agg(xxhash64("pchc"), HLL_LG_CONFIG_K).alias("sketch"),
    )
    level = when(grouping("quarter") == 1, "all").when(
        grouping("province") == 1, "quarter"
    )
    rollup = sketches.groupingSets(
        [group_keys, group_keys[:2], group_keys[:1]], *group_keys
    ).agg(
        level.otherwise("province_quarter").alias("level"),
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("sites"),
    )
    return rollup.select(
        "level", "molecule", "province", "quarter", "line_count", "sites"
    )
