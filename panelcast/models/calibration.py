"""Diagnostics for the ratio model's assumption that site income explains site sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from panelcast.functions.amounts import zero_within_tolerance
from panelcast.operators.joins import null_safe_join
from panelcast.operators.ordered import compute_centred_ranks
from panelcast.operators.ratio_model import CALIBRATION_GROUP_KEY
from panelcast.plans.projection import ProjectionPlan
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.workspace import materialize, tidy

TIE_DECIMALS = 6
CORRELATION_DECIMALS = 9
SLOPE_TOLERANCE = 1e-9
SALES_TOLERANCE = 1e-3


def _weighted_mean(sql_expr: str) -> Column:
    """Return an aggregate for the mean of a SQL expression, weighted by ``copies``."""
    return expr(f"sum(copies * ({sql_expr})) / sum(copies)")


def rank_correlation(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per group, count ``pairs`` and compute Spearman's ``correlation`` of ``x`` and ``y`` (null if either is constant)."""
    points = materialize(points.select(*group_cols, "copies", "x", "y"))
    unpivoted = points.unpivot([*group_cols, "copies"], ["x", "y"], "axis", "value")
    ranks = materialize(
        compute_centred_ranks(unpivoted, [*group_cols, "axis"], "value", "copies")
    )
    for axis in ("x", "y"):
        axis_ranks = ranks.filter(col("axis") == axis).drop("axis")
        points = null_safe_join(
            points,
            axis_ranks.withColumnsRenamed({"value": axis, "rank": f"rank_{axis}"}),
            [axis, *group_cols],
        )
    correlation = try_divide(
        _weighted_mean("rank_x * rank_y"),
        sqrt(_weighted_mean("rank_x * rank_x") * _weighted_mean("rank_y * rank_y")),
    )
    return points.groupBy(*group_cols).agg(
        F.sum("copies").alias("pairs"), correlation.alias("correlation")
    )


def fit_least_squares(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Regress ``y`` on ``x`` per group, returning ``points``, ``slope``, ``intercept`` and ``rmse``.

    Groups with fewer than three distinct ``x`` values are dropped. Raw sums of squares suffer catastrophic cancellation
    when the fit is close, so the first pass only finds an initial line and the second fits a correction to its residuals.
    """
    points = materialize(points.select(*group_cols, "copies", "x", "y"))
    trial_slope = try_divide(
        _weighted_mean("x * y") - _weighted_mean("x") * _weighted_mean("y"),
        _weighted_mean("x * x") - _weighted_mean("x") * _weighted_mean("x"),
    )
    initial_fits = points.groupBy(*group_cols).agg(
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        _weighted_mean("x").alias("mean_x"),
        _weighted_mean("y").alias("mean_y"),
        zeroifnull(trial_slope).alias("trial_slope"),
    )
    centred = null_safe_join(points, materialize(initial_fits), group_cols).withColumn(
        "dx", expr("x - mean_x")
    )
    residuals = centred.withColumn("residual", expr("y - mean_y - trial_slope * dx"))
    correction = try_divide(_weighted_mean("residual * dx"), _weighted_mean("dx * dx"))
    slope = col("trial_slope") + correction
    mean_squared_error = _weighted_mean(
        "residual * residual"
    ) - correction * _weighted_mean("residual * dx")
    fits = residuals.groupBy(*group_cols, "mean_x", "mean_y", "trial_slope").agg(
        F.sum("copies").alias("points"),
        slope.alias("slope"),
        (col("mean_y") - slope * col("mean_x")).alias("intercept"),
        sqrt(greatest(mean_squared_error, lit(0.0))).alias("rmse"),
        expr("any(x > min_x AND x < max_x)").alias("has_inner_x"),
    )
    return fits.filter("has_inner_x").select(
        *group_cols, "points", "slope", "intercept", "rmse"
    )


@tidy
def calibration_rank_correlation(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the rank correlation of predicted and observed sales within each calibration group.

    ``spearman_observed`` uses the sites that have both values; ``spearman_cor`` is null unless all sites do.
    """
    model = ProjectionPlan.over(spark, input_dir, settings).only("ratio_model")
    groups = materialize(
        model.parameters().select(*CALIBRATION_GROUP_KEY, "frame_rows", "slope")
    )
    observed = null_safe_join(
        model.observations().filter("calibration"), groups, CALIBRATION_GROUP_KEY
    )
    points = observed.withColumns(
        {"x": expr("est * slope"), "y": F.round("sales", TIE_DECIMALS)}
    ).dropna(subset="x")
    correlation = F.round("correlation", CORRELATION_DECIMALS)
    return null_safe_join(
        groups,
        rank_correlation(points, CALIBRATION_GROUP_KEY),
        CALIBRATION_GROUP_KEY,
        "left",
    ).select(
        *CALIBRATION_GROUP_KEY,
        zeroifnull("pairs").alias("pairs"),
        correlation.alias("spearman_observed"),
        when(col("pairs") == col("frame_rows"), correlation).alias("spearman_cor"),
    )


@tidy
def segment_regression(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Regress site sales on income with an intercept, to test the ratio model's zero-intercept assumption."""
    observed = (
        ProjectionPlan.over(spark, input_dir, settings)
        .only("ratio_model")
        .observations()
        .dropna(subset="est")
    )
    fits = fit_least_squares(
        observed.withColumnsRenamed({"est": "x", "sales": "y"}), CALIBRATION_GROUP_KEY
    )
    tolerances = {
        "slope": SLOPE_TOLERANCE,
        "intercept": SALES_TOLERANCE,
        "rmse": SALES_TOLERANCE,
    }
    return fits.withColumns(
        {
            name: zero_within_tolerance(col(name), tolerance)
            for name, tolerance in tolerances.items()
        }
    )
