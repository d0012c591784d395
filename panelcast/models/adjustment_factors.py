"""Estimate adjustment factors from historical deliveries instead of setting them manually.

Recomputing a previously delivered quarter shows how far each pack's accepted sales deviate from the
unadjusted result. The raw factor for a product and location is the ratio of the two totals. Individual packs
are noisy, so the log factor is shrunk towards the location mean, by an amount based on the variance
among packs of the same product (empirical Bayes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    greatest,
    lit,
    struct,
    try_divide,
    var_samp,
    when,
    zeroifnull,
)

from panelcast.columns import DELIVERY_KEY, LOCATION
from panelcast.functions.amounts import is_finite_positive
from panelcast.operators import dashboard, rules
from panelcast.operators.joins import null_safe_join
from panelcast.plans.delivery import DeliveryPlan
from panelcast.settings import DEFAULT_SETTINGS, Settings

PRODUCT_KEY = (*LOCATION, "prod_desc")

# Prior variance of a pack's log ratio, and the weight of that prior as a pseudo-count of packs.
PRIOR_NOISE = 0.25
PRIOR_PACKS = 1


def compare_with_history(
    delivery_df: DataFrame, history: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Add the ``ratio`` of previously delivered to recomputed sales for each row's pack; null if it has no history."""
    sales_key = ["channel", "mkt", "date", "pack_id"]
    english_location = struct(
        col("province_en").alias("province"), col("city_en").alias("city")
    )
    location_labels_df = dashboard.get_place_labels(labels_df).dropna(subset="city_en")
    english_names_df = location_labels_df.groupBy(*LOCATION).agg(
        F.min(english_location).alias("english")
    )

    # Duplicate and corrected history rows are versions of the same record, so average them.
    # A pack with several names or owners has separate records in both the history and the delivery, so sum those.
    sales_df = history.filter(
        (col("measurement") == dashboard.SALES_MEASUREMENT)
        & is_finite_positive("value")
    )
    deduplicated_df = sales_df.groupBy(*DELIVERY_KEY).agg(avg("value").alias("value"))
    delivered_df = deduplicated_df.groupBy(
        struct(*LOCATION).alias("english"), *sales_key
    ).agg(F.sum("value").alias("delivered"))

    joined_df = null_safe_join(delivery_df, english_names_df, LOCATION, "left").join(
        delivered_df, ["english", *sales_key], "left"
    )
    computed_sales = F.sum("sales").over(Window.partitionBy(*LOCATION, *sales_key))
    return joined_df.withColumn("ratio", try_divide("delivered", computed_sales))


def propose_factors(comparison_df: DataFrame) -> DataFrame:
    """Propose one factor per location and product from ``compare_with_history`` rows carrying the current ``factor``.

    ``observed_factor`` is ``delivered_sales / own_sales``, based on ``compared_rows`` rows. ``credibility``, from
    0 to 1, is its weight relative to ``place_factor`` in ``proposed_factor``.
    """
    matched_sales = when(is_finite_positive("ratio"), col("sales"))
    products_df = comparison_df.groupBy(*PRODUCT_KEY).agg(
        count("ratio").alias("compared_rows"),
        F.sum(matched_sales).alias("own_sales"),
        expr("sum(sales * ratio)").alias("delivered_sales"),
        expr("sum(sales * factor) / sum(sales)").alias("current_factor"),
        expr("var_pop(ln(ratio)) * count(ratio)").alias("scatter"),
        try_divide(
            F.sum(matched_sales * matched_sales), F.sum(matched_sales) ** 2
        ).alias("concentration"),
    )

    # A product's sampling variance is the pack variance divided by its effective number of packs (1 / concentration).
    # The signal variance is the variance between a location's products in excess of that sampling variance.
    location_window = Window.partitionBy(*LOCATION)
    log_factor = expr("ln(delivered_sales / own_sales)")
    degrees_of_freedom = F.sum(expr("greatest(compared_rows - 1, 0)")).over(
        location_window
    )
    pack_variance = (
        F.sum("scatter").over(location_window) + PRIOR_NOISE * PRIOR_PACKS
    ) / (degrees_of_freedom + PRIOR_PACKS)
    variance_df = products_df.withColumns(
        {
            "noise": pack_variance * col("concentration"),
            "usual": avg(log_factor).over(location_window),
        }
    )
    signal_variance = greatest(
        var_samp(log_factor).over(location_window) - avg("noise").over(location_window),
        lit(0.0),
    )
    credibility_df = variance_df.withColumn(
        "credibility", zeroifnull(signal_variance / (signal_variance + col("noise")))
    )
    mean_log_factor = zeroifnull("usual")
    return credibility_df.select(
        *PRODUCT_KEY,
        "compared_rows",
        "own_sales",
        "delivered_sales",
        expr("delivered_sales / own_sales").alias("observed_factor"),
        exp(mean_log_factor).alias("place_factor"),
        "credibility",
        exp(
            mean_log_factor
            + zeroifnull(col("credibility") * (log_factor - mean_log_factor))
        ).alias("proposed_factor"),
        "current_factor",
    )


def learn_adjustment_factors(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Propose a factor for each named product per target city and nationally, alongside the current manual factor."""
    plan = DeliveryPlan.over(spark, input_dir, settings)
    delivery_df = rules.with_adjustment_factor(
        plan.only("unadjusted"), plan.tables["analyst_rules"]
    )
    comparison_df = compare_with_history(
        delivery_df, plan.tables["dashboard_history"], plan.tables["delivery_labels"]
    )
    return propose_factors(comparison_df.dropna(subset="prod_desc"))
