"""Unit price checks that detect errors such as tablets counted as packs and misplaced decimal points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, percentile_approx, try_divide, when

from panelcast.columns import PANEL_KEY
from panelcast.operators.joins import null_safe_join
from panelcast.operators.panel import get_priced_lines
from panelcast.operators.pricing import has_positive_amounts
from panelcast.operators.quantiles import exact_quantile
from panelcast.plans.projection import ProjectionPlan
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.inputs import Inputs
from panelcast.sources.workspace import materialize, tidy

PACK_QUARTER_KEY = ("packid", "quarter")
OUTLIER_FACTOR = 3
MIN_GROUP_SIZE = 5
BAND_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
BAND_RELATIVE_ERROR = 0.001


def outlier_direction(reference_col: str) -> Column:
    """Return 'high' or 'low' if ``price`` deviates from the reference price by more than ``OUTLIER_FACTOR``, else null."""
    price = col("price")
    reference_price = col(reference_col)
    return when(price > reference_price * OUTLIER_FACTOR, "high").when(
        price < reference_price / OUTLIER_FACTOR, "low"
    )


def find_price_outliers(panel: DataFrame) -> DataFrame:
    """Return panel rows priced far from the exact median of their pack and quarter, skipping groups below ``MIN_GROUP_SIZE``."""
    prices = materialize(
        panel.filter(has_positive_amounts()).select(
            *PANEL_KEY, try_divide("sales", "units").alias("price")
        )
    )
    medians = exact_quantile(prices, PACK_QUARTER_KEY, "price", lit(1), 0.5).filter(
        col("total") >= MIN_GROUP_SIZE
    )
    reference_prices = medians.select(
        *PACK_QUARTER_KEY, col("quantile").alias("median_price")
    )
    return null_safe_join(prices, reference_prices, PACK_QUARTER_KEY).filter(
        outlier_direction("median_price").isNotNull()
    )


@tidy
def price_outliers(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag panel rows priced above three times, or below a third of, their pack's median in the quarter."""
    return find_price_outliers(
        ProjectionPlan.over(spark, input_dir, settings).unstored("panel")
    )


@tidy
def approx_price_bands(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute approximate 10th, 50th and 90th percentile line prices per pack and quarter over the whole feed."""
    lines = get_priced_lines(Inputs(spark, input_dir)["panel_feed"], settings)
    percentiles = percentile_approx(
        "price", list(BAND_PERCENTILES.values()), round(1 / BAND_RELATIVE_ERROR)
    )
    bands = [
        percentiles[index].alias(name) for index, name in enumerate(BAND_PERCENTILES)
    ]
    return lines.groupBy(*PACK_QUARTER_KEY).agg(count("*").alias("line_count"), *bands)
