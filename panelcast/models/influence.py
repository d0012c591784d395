"""Leave-one-out influence of each site in the calibration city on the estimates for other cities.

Excluding a site changes its segment's mean income, and so the slope of every pack in the segment, even those it does not
sell. This module avoids both refitting per site and a site-by-pack cross join. A slope is a pack's mean sales divided
by a mean income that nearly all packs in a segment share. Packs that share it are therefore pre-aggregated, and their
total is divided by each site's leave-one-out mean income. Only the packs the site sold are then corrected individually.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    nanvl,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from panelcast.functions.amounts import total, sum_columns
from panelcast.operators.joins import null_safe_join, full_join_totals
from panelcast.operators.ordered import with_leave_one_out_sums
from panelcast.operators.ratio_model import (
    CALIBRATION_GROUP_KEY,
    SEGMENT_PACK_KEY,
    RatioModel,
)
from panelcast.plans.projection import ProjectionPlan
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.workspace import materialize, working_tables

POOL_KEY = ("city", "segment")
# A leave-one-out estimate at or below this fraction of the full estimate is treated as rounding error.
ZERO_TOLERANCE = 1e-13


def _mean_income(without_site: bool = False) -> Column:
    """Return the mean income over the frame rows of a ``mix``, optionally excluding the current row's site."""

    def sum_over_pools(name: str) -> Column:
        def add_pool(acc: Column, pool: Column) -> Column:
            leave_one_out_sum = when(
                pool["city"] == col("city"), col(f"other_{name}")
            ).otherwise(pool[name])
            return acc + pool["variants"] * (
                leave_one_out_sum if without_site else pool[name]
            )

        return aggregate("mix", lit(0.0), add_pool)

    return try_divide(sum_over_pools("income"), sum_over_pools("earners"))


def _estimate_numerators(mean_sales: Column) -> dict[str, Column]:
    """Multiply mean sales by the target incomes that give positive estimates, for a mean income ``above`` or ``below`` 0."""

    def multiply_by_income(col_if_positive: str, col_if_negative: str) -> Column:
        incomes = when(mean_sales > 0, col(col_if_positive)).when(
            mean_sales < 0, col(col_if_negative)
        )
        return zeroifnull(nanvl(mean_sales * incomes, lit(0.0)))

    return {
        "above": multiply_by_income("positive_est", "negative_est"),
        "below": multiply_by_income("negative_est", "positive_est"),
    }


def _estimate_total(
    mean_income: Column, above: Column | str = "above", below: Column | str = "below"
) -> Column:
    """Compute the total estimate from the numerators and the mean income, or 0 if the slope is undefined."""
    quotient = when(mean_income > 0, try_divide(above, mean_income)).otherwise(
        try_divide(below, mean_income)
    )
    return zeroifnull(nanvl(quotient, lit(0.0)))


def _aggregate_calibration_sites(model: RatioModel) -> DataFrame:
    """Per site and segment, return ``income``, the count of frame rows with income, and the pool's leave-one-out sums."""
    site_measures = {
        "earners": when(isnotnull("est"), col("copies")),
        "income": col("copies") * col("est"),
    }
    sites = (
        model.sites.filter("calibration")
        .withColumns(site_measures)
        .select("pchc", *POOL_KEY, *site_measures)
    )
    return materialize(
        with_leave_one_out_sums(sites, POOL_KEY, ["pchc"], list(site_measures))
    )


def _build_calibration_groups(model: RatioModel, sites: DataFrame) -> DataFrame:
    """Return the calibration groups that have observations, with their target incomes, numerators and ``mix``.

    The mix lists the pools whose sites make up the group's frame: one for each calibration city that sells the pack.
    """
    pools = materialize(sites.groupBy(*POOL_KEY).agg(*sum_columns("earners", "income")))
    variant_counts = model.city_packs.groupBy("city", "market", "packid").agg(
        count("*").alias("variants")
    )
    mix = sort_array(collect_list(struct("city", "variants", "earners", "income")))
    mixes = (
        variant_counts.join(pools, "city")
        .groupBy(*SEGMENT_PACK_KEY)
        .agg(mix.alias("mix"))
    )
    groups = null_safe_join(
        model.calibration_sales, model.target_incomes(), CALIBRATION_GROUP_KEY, "left"
    )
    return materialize(
        null_safe_join(groups, mixes, SEGMENT_PACK_KEY).withColumns(
            _estimate_numerators(col("mean_sales"))
        )
    )


def compute_site_influence(model: RatioModel) -> DataFrame:
    """Per quarter and observed calibration site, estimate sales for all other cities with and without that site.

    ``slopes`` counts the calibration groups in which the site is observed, and ``sole_slopes`` those where it is the
    only site, so excluding it leaves the slope undefined. ``ratio`` is ``sales_without`` divided by ``estimated_sales``.
    """
    sites = _aggregate_calibration_sites(model)
    groups = _build_calibration_groups(model, sites)
    mix_totals = groups.groupBy("quarter", "segment", "mix").agg(
        *sum_columns("above", "below")
    )
    mix_totals = materialize(
        mix_totals.withColumn("estimate", _estimate_total(_mean_income()))
    )
    leave_one_out_income = _mean_income(without_site=True)

    site_mix_totals = null_safe_join(
        sites, mix_totals.withColumn("city", explode("mix.city")), POOL_KEY
    )
    income_effects = site_mix_totals.select(
        "quarter",
        "pchc",
        (_estimate_total(leave_one_out_income) - col("estimate")).alias("change"),
    )

    observed = (
        model.observations()
        .filter("calibration")
        .groupBy(*CALIBRATION_GROUP_KEY, "pchc")
    )
    observed = observed.agg(
        F.sum("copies").alias("rows"), expr("sum(copies * sales) AS sales")
    )
    observed = with_leave_one_out_sums(
        observed, CALIBRATION_GROUP_KEY, ["pchc"], ["rows", "sales"]
    )
    refitted_estimate = _estimate_total(
        leave_one_out_income,
        **_estimate_numerators(try_divide("other_sales", "other_rows")),
    )
    sales_effects = null_safe_join(
        null_safe_join(observed, groups, CALIBRATION_GROUP_KEY),
        sites,
        ["pchc", "segment"],
    ).select(
        "quarter",
        "pchc",
        lit(1).alias("slopes"),
        (col("other_rows") == 0).cast("int").alias("sole_slopes"),
        (refitted_estimate - _estimate_total(leave_one_out_income)).alias("change"),
    )

    changes = full_join_totals(
        [sales_effects, income_effects], ["quarter", "pchc"]
    ).filter("slopes > 0")
    quarter_totals = mix_totals.groupBy("quarter").agg(
        total("estimate").alias("estimated_sales")
    )
    remaining_sales = col("estimated_sales") + col("change")
    sales_without_site = when(
        remaining_sales > ZERO_TOLERANCE * col("estimated_sales"), remaining_sales
    ).otherwise(0.0)
    comparison = (
        null_safe_join(changes, quarter_totals, ["quarter"])
        .withColumn("sales_without", sales_without_site)
        .drop("change")
    )
    return comparison.withColumn(
        "ratio", try_divide("sales_without", "estimated_sales")
    )


def calibration_site_influence(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure each reporting calibration site's influence on the estimated sales of the other sample cities."""
    with ProjectionPlan.over(
        spark, input_dir, settings, goals=["ratio_model"]
    ) as plan, working_tables() as scratch:
        return scratch.hand_over(materialize(compute_site_influence(plan.ratio_model)))
