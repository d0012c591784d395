"""Estimate drug income for sites where it is missing, which the projection would otherwise exclude.

Log income is modelled additively, with each term fitted to the residuals of the previous terms: the overall
mean, a slope on log population, and facility type, province and city effects. Effects are shrunk
towards 0 when they are based on few sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    lit,
    log,
    regexp_extract,
    regr_sxx,
    regr_sxy,
    try_divide,
    when,
)

from panelcast.columns import LOCATION
from panelcast.functions.amounts import is_finite_positive, sum_columns
from panelcast.models.folds import assign_fold, replicate_to_other_folds
from panelcast.operators.joins import null_safe_join
from panelcast.operators.sites import site_master
from panelcast.sources.inputs import Inputs
from panelcast.sources.workspace import materialize, tidy

# Site name keywords that identify the facility type: community health centre, health station,
# township health centre, village clinic, outpatient department, clinic, hospital.
FACILITY_KINDS = ("服务中心", "服务站", "卫生院", "卫生室", "门诊部", "诊所", "医院")

EFFECT_KEYS = (("kind",), ("province",), LOCATION)
PRIOR_SITE_COUNT = 5
MIN_LABELLED_SITES = 10


def _build_site_features(master: DataFrame) -> DataFrame:
    return master.dropna(subset="pchc").select(
        "pchc",
        "est",
        *LOCATION,
        assign_fold("pchc"),
        regexp_extract("hospital", "|".join(FACILITY_KINDS), 0).alias("kind"),
        when(is_finite_positive("pop"), log("pop")).alias("x"),
        when(is_finite_positive("est"), log("est")).alias("y"),
    )


def _fit_trend(labelled: DataFrame) -> DataFrame:
    """For each fold, regress log income on log population and compute its range, using only the other folds."""
    slope = try_divide(regr_sxy("y", "x"), regr_sxx("y", "x") + 1)
    return (
        replicate_to_other_folds(labelled)
        .groupBy("fold")
        .agg(
            avg("x").alias("mean_x"),
            avg("y").alias("mean_y"),
            slope.alias("slope"),
            F.min("y").alias("min_y"),
            F.max("y").alias("max_y"),
        )
    )


def _apply_effects(
    df: DataFrame, effects: DataFrame, column: str, update_expr: str
) -> DataFrame:
    """Join each row to its ``effect`` and update ``column`` with the SQL expression ``update_expr``."""
    join_keys = effects.drop("effect").columns
    return (
        null_safe_join(df, effects, join_keys, "left")
        .withColumn(column, expr(update_expr))
        .drop("effect")
    )


@tidy
def cross_fitted_income(master: DataFrame) -> DataFrame:
    """Return each coded site's ``est`` and out-of-fold ``predicted_est`` (null if too few sites are labelled)."""
    sites = materialize(_build_site_features(master))
    labelled = sites.dropna(subset="y")
    if labelled.count() < MIN_LABELLED_SITES:
        return sites.select(
            "pchc", "est", lit(None).cast("double").alias("predicted_est")
        )

    trend = materialize(_fit_trend(labelled))
    trend_prediction = expr("mean_y + coalesce(slope * (x - mean_x), 0)")
    training = (
        replicate_to_other_folds(labelled)
        .join(trend, "fold")
        .withColumn("residual", col("y") - trend_prediction)
    )
    grouped = training.groupBy("fold", "kind", *LOCATION)
    residuals = materialize(
        grouped.agg(count("*").alias("sites"), *sum_columns("residual"))
    )

    predictions = sites.join(trend, "fold", "left").withColumn(
        "fitted", trend_prediction
    )
    shrunk_mean = F.sum("residual") / (F.sum("sites") + PRIOR_SITE_COUNT)
    for effect_keys in EFFECT_KEYS:
        effects = materialize(
            residuals.groupBy(*effect_keys, "fold").agg(shrunk_mean.alias("effect"))
        )
        residuals = _apply_effects(
            residuals, effects, "residual", "residual - sites * effect"
        )
        predictions = _apply_effects(
            predictions, effects, "fitted", "fitted + coalesce(effect, 0)"
        )
    clipped_log_income = expr("coalesce(least(greatest(fitted, min_y), max_y), 0)")
    return predictions.select(
        "pchc", "est", exp(clipped_log_income).alias("predicted_est")
    )


def predict_site_income(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict every registered site's drug income from its population, location and name."""
    return cross_fitted_income(site_master(Inputs(spark, input_dir)["site_register"]))
