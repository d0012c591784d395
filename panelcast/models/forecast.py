"""Forecast the latest quarter from earlier ones, as an alternative to manually set extrapolation factors.

Each series is too short to fit on its own, so all share one pooled model. The forecast is a weighted sum of the last
quarter and the mean of the two before it, with that mean adjusted for the molecule's national trend since then.
The two weights are fitted on all historical quarters. Quarters with low panel coverage, such as the one before the
panel was fully under way, are down-weighted.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_entries,
    map_keys,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from panelcast.columns import LOCATION
from panelcast.functions.amounts import is_finite_positive, sum_columns
from panelcast.functions.periods import quarter_number
from panelcast.operators.joins import null_safe_join
from panelcast.plans.projection import ProjectionPlan
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.workspace import materialize, tidy

SERIES_KEY = (*LOCATION, "molecule")
NUM_LAGS = 3

# The weights that the fit shrinks towards, and the prior's strength as a number of average training examples.
PRIOR_WEIGHTS = {"last": 0.8, "earlier": 0.2}
PRIOR_STRENGTH = 1.0


def _build_series(panel: DataFrame, quarter: str) -> DataFrame:
    """Build a map per series from the quarter offset (``back``) to that quarter's ``sales`` and panel ``coverage``."""
    quarter_offset = (
        quarter_number(lit(quarter)) - quarter_number(col("quarter"))
    ).alias("back")
    totals = (
        panel.groupBy(*SERIES_KEY, quarter_offset)
        .agg(*sum_columns("sales"), count("*").alias("rows"))
        .filter("back >= 0")
    )
    totals = materialize(totals)
    row_counts = (
        totals.filter("back > 0").groupBy("back").agg(F.sum("rows").alias("rows"))
    )
    coverage = row_counts.select(
        "back", (col("rows") / row_counts.agg(F.max("rows")).scalar()).alias("coverage")
    )
    quarter_map = map_from_entries(
        collect_list(struct("back", struct("sales", "coverage")))
    )
    return materialize(
        totals.join(coverage, "back", "left")
        .groupBy(*SERIES_KEY)
        .agg(quarter_map.alias("quarters"))
    )


def _build_lag_features(series: DataFrame) -> DataFrame:
    """Build lag features and the ``outcome`` for each quarter after one with sales. ``back`` 0 is the forecast quarter."""
    lagged = {
        f"lag_{lag}": try_element_at("quarters", col("back") + lag)
        for lag in range(NUM_LAGS + 1)
    }
    features = series.withColumn(
        "back", explode(transform(map_keys("quarters"), lambda offset: offset - 1))
    )
    features = features.filter("back >= 0").withColumns(
        {name: entry["sales"] for name, entry in lagged.items()}
    )

    # Non-positive totals carry no information about demand.
    outcome, lag_1, lag_2, lag_3 = (
        when(is_finite_positive(name), col(name)) for name in lagged
    )
    features = features.withColumns(
        {
            "last": lag_1,
            "earlier": when(
                lag_1.isNotNull(), coalesce((lag_2 + lag_3) / 2, lag_2, lag_1)
            ),
            "outcome": zeroifnull(outcome),
            "weight": least(*[entry["coverage"] for entry in lagged.values()]) ** 2,
        }
    )
    trends = features.groupBy("molecule", "back").agg(
        try_divide(F.sum("last"), F.sum("earlier")).alias("trend")
    )
    return null_safe_join(features, trends, ["molecule", "back"]).withColumn(
        "earlier", expr("earlier * trend")
    )


def _fit_weights(features: DataFrame) -> list[float]:
    """Fit the weights by ridge regression on historical quarters, assuming variance proportional to series size."""
    columns = [*PRIOR_WEIGHTS, "outcome"]
    training_df = features.filter("back > 0").dropna(subset=columns)
    products = [
        f"weight * {row} * {column} / (last + earlier)"
        for row in PRIOR_WEIGHTS
        for column in columns
    ]
    total_weight, *product_sums = training_df.agg(
        F.sum("weight"), *[F.sum(expr(product)) for product in products]
    ).first()
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    if not total_weight or not np.isfinite(product_sums).all():
        return prior.tolist()
    moments = np.reshape(product_sums, (len(prior), -1))
    gram, target = moments[:, :-1], moments[:, -1]
    penalty = PRIOR_STRENGTH * gram[0, 0] / total_weight
    return np.linalg.solve(
        gram + penalty * np.eye(len(prior)), target + penalty * prior
    ).tolist()


def forecast_sales(panel: DataFrame, quarter: str) -> DataFrame:
    """Return forecast and actual sales in ``quarter`` for each city and molecule with sales in the previous quarter."""
    features = _build_lag_features(_build_series(panel, quarter))
    prediction = sum(
        weight * col(name)
        for name, weight in zip(PRIOR_WEIGHTS, _fit_weights(features))
    )
    return features.filter("back = 0 AND lag_1 > 0").select(
        *SERIES_KEY,
        col("lag_1").alias("last_sales"),
        zeroifnull("lag_0").alias("actual_sales"),
        greatest(prediction, lit(0.0)).alias("forecast_sales"),
    )


@tidy
def forecast_next_quarter(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each city's panel sales per molecule for the latest delivered quarter, using only earlier quarters."""
    return forecast_sales(
        ProjectionPlan.over(spark, input_dir, settings).unstored("panel"),
        settings.latest_quarter,
    )
