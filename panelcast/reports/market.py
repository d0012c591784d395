"""Market reports for the client's sales and brand teams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    rank,
    substring,
    try_divide,
    when,
)

from panelcast.columns import LOCATION
from panelcast.functions.amounts import total, sum_columns, zero_within_tolerance
from panelcast.functions.periods import month_number
from panelcast.operators.pricing import has_positive_amounts
from panelcast.plans.delivery import DeliveryPlan
from panelcast.plans.projection import ProjectionPlan
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.workspace import tidy

RANKING_DECIMALS = 4
EFFECT_TOLERANCE = 1e-6


@tidy
def site_potential(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate quarterly market sales for every site in the sampled cities, for field-force targeting."""
    return (
        ProjectionPlan.over(spark, input_dir, settings).only("ratio_model").site_sales()
    )


def get_top_products(delivery: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` products per city and quarter with their market share. Ties share a rank and are all kept."""
    market_window = Window.partitionBy(*LOCATION, "date")
    product_sales = delivery.groupBy(*LOCATION, "date", "prod_desc").agg(
        *sum_columns("sales")
    )
    ranked = product_sales.withColumns(
        {
            "market_share": try_divide("sales", F.sum("sales").over(market_window)),
            "sales_rank": rank().over(
                market_window.orderBy(F.round("sales", RANKING_DECIMALS).desc())
            ),
        }
    )
    return ranked.filter(col("sales_rank") <= top)


def product_share_ranking(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    top: int = 10,
) -> DataFrame:
    """Rank the top products per city and quarter in the all-city result."""
    return get_top_products(
        DeliveryPlan.over(spark, input_dir, settings).only("city_delivery"), top
    )


def compute_running_totals(df: DataFrame) -> DataFrame:
    """Compute monthly sales per city and molecule, with year-to-date and rolling 12-calendar-month totals."""
    series_keys = (*LOCATION, "molecule")
    monthly = (
        df.groupBy(*series_keys, "date")
        .agg(*sum_columns("sales"))
        .withColumn("month", month_number(col("date")))
    )
    ytd_window = Window.partitionBy(*series_keys, substring("date", 1, 4)).orderBy(
        "month"
    )
    mat_window = Window.partitionBy(*series_keys).orderBy("month").rangeBetween(-11, 0)
    partitioned = monthly.dropna(subset="month").repartition(*series_keys)
    return partitioned.select(
        *series_keys,
        "date",
        "sales",
        F.sum("sales").over(ytd_window).alias("ytd_sales"),
        F.sum("sales").over(mat_window).alias("mat_sales"),
        count("*").over(mat_window).cast("int").alias("mat_months"),
    )


def moving_annual_total(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report monthly, year-to-date and moving annual sales per city and molecule from the imputed panel."""
    return compute_running_totals(
        ProjectionPlan.over(spark, input_dir, settings).imputed
    )


def build_sales_bridge(panel: DataFrame, settings: Settings) -> DataFrame:
    """Decompose each city's sales change versus the same quarters of the baseline year into four effects.

    For packs sold in both years, the volume effect is valued at baseline prices and the price effect is the residual.
    New and lost packs account for the other two effects.
    """
    periods = {
        "old": [settings.baseline_year + quarter[4:] for quarter in settings.quarters],
        "new": settings.quarters,
    }
    valid_sales = panel.filter(
        has_positive_amounts() & col("quarter").isin(*periods["old"], *periods["new"])
    )
    pack_totals = valid_sales.groupBy(*LOCATION, "packid").agg(
        *[
            F.sum(when(col("quarter").isin(*quarters), col(measure))).alias(
                f"{period}_{measure}"
            )
            for period, quarters in periods.items()
            for measure in ("sales", "units")
        ]
    )

    def sum_effect(formula: str) -> Column:
        return zero_within_tolerance(total(expr(formula)), EFFECT_TOLERANCE)

    return pack_totals.groupBy(*LOCATION).agg(
        total("old_sales").alias(f"sales_{settings.baseline_year}"),
        total("new_sales").alias(f"sales_{settings.current_year}"),
        sum_effect("(new_units - old_units) * old_sales / old_units").alias(
            "volume_effect"
        ),
        sum_effect("new_sales - new_units * old_sales / old_units").alias(
            "price_effect"
        ),
        total(when(isnull("old_sales"), col("new_sales"))).alias("new_sales"),
        total(when(isnull("new_sales"), col("old_sales"))).alias("lost_sales"),
    )


def price_volume_bridge(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down each city's year-on-year change in panel sales by volume, price, new packs and lost packs."""
    return build_sales_bridge(
        ProjectionPlan.over(spark, input_dir, settings).unstored("panel"), settings
    )
