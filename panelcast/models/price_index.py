"""City price indices, controlling for each city's pack mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count, exp, log

from panelcast.columns import LOCATION
from panelcast.operators import pricing
from panelcast.plans.projection import ProjectionPlan
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.workspace import materialize, tidy

MAX_BROADCAST_PACKS = 200_000
ITERATIONS_PER_CHECKPOINT = 5


def fit_place_effects(
    prices: DataFrame, sweeps: int, max_broadcast_packs: int = MAX_BROADCAST_PACKS
) -> DataFrame:
    """Fit pack and location fixed effects to log price by alternating means, and return each location's ``price_index``.

    Rows are partitioned by location, each of which has at most one row per pack and quarter. With the pack effects
    broadcast, an iteration therefore shuffles only one partial mean per pack and task. If there are more
    than ``max_broadcast_packs`` packs, a shuffle hash join is used instead.
    """
    log_prices = materialize(
        prices.dropna(subset=["packid", "city"]).select(
            "packid", *LOCATION, log("price").alias("y")
        )
    )
    pack_effects = materialize(
        log_prices.groupBy("packid").agg(avg("y").alias("pack_effect"))
    )
    join_strategy = (
        "broadcast" if pack_effects.count() <= max_broadcast_packs else "shuffle_hash"
    )
    partitioned_prices = log_prices.repartition(*LOCATION)
    location_effect = avg(col("y") - col("pack_effect"))
    for iteration in range(1, sweeps):
        joined = partitioned_prices.join(pack_effects.hint(join_strategy), "packid")
        residuals = joined.select(
            "packid",
            (col("y") - location_effect.over(Window.partitionBy(*LOCATION))).alias(
                "rest"
            ),
        )
        pack_effects = residuals.groupBy("packid").agg(avg("rest").alias("pack_effect"))
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            pack_effects = materialize(pack_effects)
    location_groups = partitioned_prices.join(
        pack_effects.hint(join_strategy), "packid"
    ).groupBy(*LOCATION)
    return location_groups.agg(
        count("*").alias("cells"), exp(location_effect).alias("price_index")
    )


@tidy
def city_price_index(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    sweeps: int = 15,
) -> DataFrame:
    """Estimate each city's price index from its quarterly pack prices; 1.05 means 5% above the typical price."""
    level_prices = pricing.compute_level_prices(
        ProjectionPlan.over(spark, input_dir, settings).unstored("panel"), settings
    )
    return fit_place_effects(
        level_prices.filter(col("level") == pricing.LEVELS[LOCATION, "quarter"]), sweeps
    )
