"""Client-facing market table: the dashboard pivoted by period, with subtotals, shares and growth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from panelcast.columns import LOCATION
from panelcast.functions.amounts import safe_divide
from panelcast.plans.delivery import DeliveryPlan
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.outputs import write_table
from panelcast.sources.storage import join_path
from panelcast.sources.workspace import resolve_output_folder

MARKET_GROUP_KEY = ("channel", "mkt", *LOCATION, "measurement")
HIERARCHY = ("category", "molecule_desc", "prod_desc")
LEVELS = ("market", "category", "molecule", "product")


def _group_key_at_depth(depth: int) -> Column:
    """Build a rollup key that keeps the first ``depth`` hierarchy columns and sets the rest to null."""
    null_cols = [lit(None).cast("string").alias(name) for name in HIERARCHY[depth:]]
    return struct(lit(LEVELS[depth]).alias("level"), *HIERARCHY[:depth], *null_cols)


def build_market_table(
    dashboard: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up the dashboard to market, category, molecule and product level for each location and measurement.

    The baseline year and each delivered quarter get a ``value_`` column, which is null if there is no data. Each
    quarter also gets a market ``share_`` column, and ``growth`` is the latest quarter divided by the previous one.
    Ratios are null unless the denominator is positive. A null label forms its own group; ``level`` distinguishes it
    from a subtotal.

    Rows are pre-aggregated by product, so each market group is bounded by the catalogue size, not the input row count.
    """
    quarter_labels = {
        quarter: quarter[4:].lower() for quarter in sorted(settings.quarters)
    }
    period_labels = {settings.baseline_year: settings.baseline_year} | quarter_labels
    value_cols = {date: f"value_{label}" for date, label in period_labels.items()}
    pivot_exprs = [
        F.sum(when(col("date") == date, col("value"))).alias(name)
        for date, name in value_cols.items()
    ]
    product_totals = (
        dashboard.filter(col("date").isin(*value_cols))
        .groupBy(*MARKET_GROUP_KEY, *HIERARCHY)
        .agg(*pivot_exprs)
    )

    rollup_keys = inline(array(*map(_group_key_at_depth, range(len(LEVELS)))))
    rollup = (
        product_totals.repartition(*MARKET_GROUP_KEY)
        .select(*MARKET_GROUP_KEY, rollup_keys, *value_cols.values())
        .groupBy(*MARKET_GROUP_KEY, "level", *HIERARCHY)
        .agg(*[F.sum(name).alias(name) for name in value_cols.values()])
    )

    def market_share(name: str) -> Column:
        return safe_divide(
            name,
            F.max(when(col("level") == LEVELS[0], col(name))).over(
                Window.partitionBy(*MARKET_GROUP_KEY)
            ),
        )

    share_exprs = {
        f"share_{label}": market_share(value_cols[quarter])
        for quarter, label in quarter_labels.items()
    }
    previous_value = (
        col(value_cols[settings.previous_quarter])
        if settings.previous_quarter in value_cols
        else lit(0.0)
    )
    return rollup.withColumns(
        share_exprs
        | {"growth": safe_divide(value_cols[settings.latest_quarter], previous_value)}
    )


def dashboard_market_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the client's market table from the dashboard and overwrite ``<output_dir>/dashboard_market_table``."""
    path = join_path(
        resolve_output_folder(spark, "dashboard_market_table", input_dir, output_dir),
        "dashboard_market_table",
    )
    with DeliveryPlan.over(
        spark, input_dir, settings, goals=["full_dashboard"]
    ) as plan:
        return write_table(build_market_table(plan.full_dashboard, settings), path)
