"""Backtest the imputation, the ratio model slopes and the donor method against observed sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from panelcast.columns import LOCATION
from panelcast.functions.amounts import ratio_or_one, safe_divide, total, sum_columns
from panelcast.operators.donors import DONOR_POOL_KEY
from panelcast.operators.imputation import GROWTH_KEY, growth_ratio_or_default
from panelcast.operators.joins import null_safe_join
from panelcast.operators.ordered import nearest_candidates, with_adjacent_candidates
from panelcast.operators.ratio_model import CALIBRATION_GROUP_KEY, RatioModel
from panelcast.plans.projection import ProjectionPlan
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.workspace import materialize, tidy

SITE_GROWTH_KEY = ("pchc", *GROWTH_KEY)

# With decimals, subtracting one term from a total gives the exact sum of the others, however large that term is.
EXACT = "decimal(28, 10)"
EXACT_TOTAL = "decimal(37, 10)"


def leave_one_out_growth(cells_df: DataFrame, settings: Settings) -> DataFrame:
    """Compute leave-one-out city growth for each steady site by subtracting its totals from the city's.

    Amounts that overflow the decimal type are summed separately, so they are kept without costing the rest precision.
    """
    year_cols = ("baseline", "current")
    site_totals_df = materialize(
        cells_df.groupBy(*SITE_GROWTH_KEY).agg(*sum_columns(*year_cols))
    )
    decimal_amounts = {
        year: zeroifnull(col(year).try_cast(EXACT)) for year in year_cols
    }
    overflow_amounts = {
        year: when(col(year).try_cast(EXACT).isNull(), col(year)).otherwise(0.0)
        for year in year_cols
    }
    city_totals_df = site_totals_df.groupBy(*GROWTH_KEY).agg(
        *[
            F.sum(decimal_amounts[year]).cast(EXACT_TOTAL).alias(f"usual_{year}")
            for year in year_cols
        ],
        *[F.sum(overflow_amounts[year]).alias(f"huge_{year}") for year in year_cols],
    )
    baseline, current = (
        (col(f"usual_{year}") - decimal_amounts[year]).cast("double")
        + (col(f"huge_{year}") - overflow_amounts[year])
        for year in year_cols
    )
    growth = growth_ratio_or_default(baseline, current, settings)
    return null_safe_join(site_totals_df, city_totals_df, GROWTH_KEY).select(
        *SITE_GROWTH_KEY, growth.alias("growth")
    )


def imputation_errors(cells_df: DataFrame, settings: Settings) -> DataFrame:
    """Hold out and impute the current year of each steady cell that has both years, and aggregate errors by city."""
    steady_df = cells_df.filter("steady")
    complete_df = steady_df.dropna(subset=["baseline", "current"])
    holdout_df = null_safe_join(
        complete_df, leave_one_out_growth(steady_df, settings), SITE_GROWTH_KEY
    )
    abs_error = F.sum(expr("abs(baseline * growth - current)"))
    return holdout_df.groupBy("qtr", *LOCATION).agg(
        count("*").alias("cells"),
        F.sum("current").alias("actual_sales"),
        F.sum(expr("baseline * growth")).alias("predicted_sales"),
        abs_error.alias("abs_error"),
        try_divide(abs_error, F.sum(F.abs("current"))).alias("error_rate"),
    )


@tidy
def imputation_backtest(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure imputation error by predicting observed sales from the growth of the city's other sites."""
    return imputation_errors(
        ProjectionPlan.over(spark, input_dir, settings).only("cells"), settings
    )


def transfer_errors(model: RatioModel) -> DataFrame:
    """Predict observed sales outside the calibration cities from income, and aggregate errors by segment."""
    holdout_df = model.observations().filter("NOT calibration")
    joined_df = null_safe_join(
        holdout_df, model.slopes_alone(), ["year", *CALIBRATION_GROUP_KEY], "left"
    )
    prediction = expr("if(est * slope < 0, 0, est * slope)")
    weight = when(prediction.isNotNull(), col("copies"))
    abs_error = total(weight * F.abs(prediction - col("sales")))
    return joined_df.groupBy("quarter", *LOCATION, "segment").agg(
        F.sum("copies").alias("pairs"),
        zeroifnull(F.sum(weight)).alias("predicted_pairs"),
        total(weight * col("sales")).alias("actual_sales"),
        total(weight * prediction).alias("predicted_sales"),
        abs_error.alias("abs_error"),
        try_divide(abs_error, F.sum(weight * F.abs("sales"))).alias("error_rate"),
    )


@tidy
def slope_transfer_error(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate how well the calibration city's slopes generalise to the panel sales of other cities."""
    return transfer_errors(
        ProjectionPlan.over(spark, input_dir, settings).only("ratio_model")
    )


def donor_errors(donors_df: DataFrame) -> DataFrame:
    """Predict each donor's sales from its nearest other donors, without capping and including all ties."""
    candidate_struct = struct(
        "est", count("*").alias("donors"), F.sum("sales").alias("sales")
    )
    candidates_df = donors_df.groupBy(*DONOR_POOL_KEY, "est").agg(
        candidate_struct.alias("candidate")
    )
    exact_match = when(col("candidate.donors") > 1, col("candidate"))
    nearest_col = explode(
        nearest_candidates("est", exact_match, col("below"), col("above"))
    ).alias("nearest")
    nearest_df = with_adjacent_candidates(
        candidates_df, DONOR_POOL_KEY, ["est"]
    ).select(*DONOR_POOL_KEY, "est", nearest_col)
    includes_self = (col("nearest.est") == col("est")).cast("int")
    predicted_sales = F.sum(
        (col("nearest.sales") - includes_self * col("sales"))
        * ratio_or_one("est", "nearest.est")
    )
    matched_df = null_safe_join(donors_df, nearest_df, ["est", *DONOR_POOL_KEY], "left")
    return matched_df.groupBy(*LOCATION, "tier").agg(
        F.max("sales").alias("actual_sales"),
        zeroifnull(F.sum(col("nearest.donors") - includes_self)).alias("stand_ins"),
        predicted_sales.alias("predicted_sales"),
        safe_divide(predicted_sales, F.max("sales")).alias("ratio"),
    )


@tidy
def donor_backtest(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the donor method's error by projecting each donor city from its nearest other donor."""
    return donor_errors(
        ProjectionPlan.over(spark, input_dir, settings).only("donor_cities")
    )
