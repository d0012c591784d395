"""Predict a city's tier from its sites, as an alternative to the fixed defaults for blank and missing tiers.

The model is Gaussian naive Bayes with variance pooled across tiers. It is fitted from sufficient statistics alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    log,
    log1p,
    max_by,
    struct,
    when,
)

from panelcast.functions.amounts import is_finite_positive, total
from panelcast.functions.ordering import first_non_null
from panelcast.models.folds import assign_fold, replicate_to_other_folds
from panelcast.operators.sites import site_master
from panelcast.sources.inputs import Inputs
from panelcast.sources.workspace import materialize

FEATURES = ("log_sites", "log_est", "log_pop")
MIN_KNOWN_CITIES = 10
VARIANCE_FLOOR = 1e-6


def _build_city_features(site_master_df: DataFrame, city_tiers: DataFrame) -> DataFrame:
    def compute_log_total(name: str) -> Column:
        return log1p(total(when(is_finite_positive(name), col(name)))).alias(
            f"log_{name}"
        )

    sites = site_master_df.dropna(subset="city")
    features = sites.groupBy("city").agg(
        log(count("*")).alias("log_sites"),
        compute_log_total("est"),
        compute_log_total("pop"),
    )
    known_tiers = city_tiers.groupBy("city").agg(
        first_non_null("city_tier", col("row_no")).alias("known_tier")
    )
    return features.join(known_tiers, "city", "left").withColumn(
        "fold", assign_fold("city")
    )


def _fit_tier_statistics(labelled_cities: DataFrame) -> DataFrame:
    """Per fold and tier, compute the out-of-fold count of ``cities`` and each feature's mean and pooled variance."""
    fold_sums = labelled_cities.groupBy("fold", col("known_tier").alias("tier")).agg(
        count("*").alias("cities"),
        *[F.sum(name).alias(name) for name in FEATURES],
        *[F.sum(col(name) ** 2).alias(f"{name}_squares") for name in FEATURES],
    )
    training_sums = (
        replicate_to_other_folds(fold_sums)
        .groupBy("fold", "tier")
        .agg(*[F.sum(name).alias(name) for name in fold_sums.columns[2:]])
    )
    fold_window = Window.partitionBy("fold")

    def compute_pooled_variance(name: str) -> Column:
        squared_deviations = expr(f"{name}_squares - {name} * {name} / cities")
        return greatest(
            F.sum(squared_deviations).over(fold_window)
            / F.sum("cities").over(fold_window),
            lit(VARIANCE_FLOOR),
        )

    return training_sums.select(
        "fold",
        "tier",
        "cities",
        *[expr(f"{name} / cities").alias(f"{name}_mean") for name in FEATURES],
        *[compute_pooled_variance(name).alias(f"{name}_variance") for name in FEATURES],
    )


def predict_tiers_out_of_fold(
    site_master_df: DataFrame, city_tiers: DataFrame
) -> DataFrame:
    """Return each city's ``known_tier`` and out-of-fold ``predicted_tier`` (null if too few cities are labelled)."""
    cities = materialize(_build_city_features(site_master_df, city_tiers))
    labelled_cities = cities.dropna(subset="known_tier")
    if labelled_cities.count() < MIN_KNOWN_CITIES:
        return cities.select(
            "city", "known_tier", lit(None).cast("double").alias("predicted_tier")
        )
    squared_distance = sum(
        expr(f"pow({name} - {name}_mean, 2) / {name}_variance") for name in FEATURES
    )
    candidates = cities.join(
        materialize(_fit_tier_statistics(labelled_cities)), "fold", "left"
    )
    best_tier = max_by("tier", struct(log("cities") - squared_distance / 2, "tier"))
    return candidates.groupBy("city", "known_tier").agg(
        best_tier.alias("predicted_tier")
    )


def predict_city_tier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict every registered city's tier from the number, income and population of its sites."""
    tables = Inputs(spark, input_dir)
    return predict_tiers_out_of_fold(
        site_master(tables["site_register"]), tables["city_tiers"]
    )
