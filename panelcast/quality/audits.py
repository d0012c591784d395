"""Run audits that trace where sales were added or lost, and which stage or rule caused the change."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from panelcast.columns import DELIVERY_KEY, LOCATION
from panelcast.functions.amounts import safe_divide
from panelcast.operators import delivery, rules
from panelcast.operators.joins import full_join_totals
from panelcast.operators.panel import build_early_and_final_panels
from panelcast.plans.delivery import DeliveryPlan
from panelcast.plans.projection import MultiMarketPlan, ProjectionPlan
from panelcast.plans.stages import shared_stage
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.inputs import Inputs
from panelcast.sources.workspace import tidy

EARLY_DELIVERY_DELAY = timedelta(days=14)


@tidy
def stage_reconciliation(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile each city's quarterly sales across the panel, imputation, projection, pricing and delivery stages."""
    plan = DeliveryPlan.over(spark, input_dir, settings, shared={"projection": True})
    stage_by_column = {
        "panel_sales": "panel",
        "imputed_sales": "imputed",
        "projected_sales": "projection",
        "priced_sales": "priced",
        "delivered_sales": "city_delivery",
    }
    *upstream_dfs, delivery_df = plan.finish(*stage_by_column.values())
    stage_dfs = [*upstream_dfs, delivery_df.withColumnRenamed("date", "quarter")]
    join_keys = ("quarter", *LOCATION)
    sales_dfs = [
        df.select(*join_keys, col("sales").alias(name))
        for name, df in zip(stage_by_column, stage_dfs)
    ]
    return full_join_totals(sales_dfs, join_keys).filter(
        col("quarter").startswith(settings.current_year)
    )


def dropped_delivery_rows(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the rows dropped from the city-level delivery, each with its first missing or non-positive measure.

    'dosage_units' usually means that the pack master has no size for the pack, so all of its sales are dropped.
    """
    corrected = DeliveryPlan.over(spark, input_dir, settings).only("corrected")
    return corrected.withColumn("missing_measure", delivery.missing_measure()).dropna(
        subset="missing_measure"
    )


def compute_rule_effects(unadjusted: DataFrame, analyst_rules: DataFrame) -> DataFrame:
    """Count the rows each adjustment rule matches and is applied to, and sum the affected sales before and after its factor."""
    applied_rule_no = F.min("rule_no").over(Window.partitionBy(*DELIVERY_KEY))
    matches = rules.match_adjustments(unadjusted, analyst_rules, "inner").withColumn(
        "won", col("rule_no") == applied_rule_no
    )
    pattern_stats = matches.groupBy("pattern", col("rule_no").alias("first_rule")).agg(
        count("*").alias("rows_matched"),
        count_if("won").alias("rows_won"),
        F.sum(when(col("won"), col("sales"))).alias("sales_won"),
    )

    def zero_unless_first_rule(value: Column) -> Column:
        return zeroifnull(when(col("rule_no") == col("first_rule"), value))

    rule_stats = rules.get_adjustment_rules(analyst_rules).join(
        pattern_stats, "pattern", "left"
    )
    return rule_stats.select(
        "rule_no",
        "factor",
        zeroifnull("rows_matched").alias("rows_matched"),
        zero_unless_first_rule(col("rows_won")).alias("rows_won"),
        zero_unless_first_rule(col("sales_won")).alias("sales_before"),
        zero_unless_first_rule(col("sales_won") * col("factor")).alias("sales_after"),
    )


@tidy
def adjustment_audit(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each manual adjustment's effect on the delivery, including rules that are unused or shadowed by earlier ones."""
    plan = DeliveryPlan.over(spark, input_dir, settings)
    return compute_rule_effects(plan.only("unadjusted"), plan.tables["analyst_rules"])


@tidy
def partner_comparison(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the internal projection with the partner's results in the cities where those results replace it."""
    plan = DeliveryPlan.over(spark, input_dir, settings)
    keys = ("city", "quarter", "molecule")
    priced, partner_rows = plan.finish("priced", "partner_rows")
    internal_sales = priced.filter(col("quarter").isin(*settings.quarters)).select(
        *keys, col("sales").alias("own_sales")
    )
    renamed = partner_rows.withColumnsRenamed(
        {"date": "quarter", "molecule_desc": "molecule"}
    )
    partner_sales = renamed.select(*keys, zeroifnull("sales").alias("partner_sales"))
    partner_cities = rules.get_listed_cities(
        plan.tables["analyst_rules"], "partner_city"
    )
    comparison = full_join_totals(
        [
            df.join(partner_cities, "city", "semi")
            for df in (internal_sales, partner_sales)
        ],
        keys,
    )
    return comparison.withColumn(
        "ratio", safe_divide("own_sales", col("partner_sales"))
    )


class EarlyAndFinalPlan(MultiMarketPlan):
    """Projects the delivered market twice: 'early' uses the lines received before ``cut_off``, 'final' uses all lines."""

    lines = ProjectionPlan.lines

    def __init__(
        self,
        spark: SparkSession,
        tables: Inputs,
        settings: Settings,
        *,
        cut_off: datetime,
    ) -> None:
        super().__init__(spark, tables, settings)
        self.cut_off = cut_off

    @shared_stage
    def panel(self, lines: DataFrame) -> DataFrame:
        """Build the early and final versions of the panel."""
        return build_early_and_final_panels(
            lines, col("received_at") < lit(self.cut_off), self.settings
        )


@tidy
def restatement_report(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    delay: timedelta = EARLY_DELIVERY_DELAY,
) -> DataFrame:
    """Report how late-arriving feed rows changed each city's projection since an early run at quarter end plus ``delay``.

    The early and final feeds are projected together as two independent markets.
    """
    totals = EarlyAndFinalPlan.over(
        spark, input_dir, settings, cut_off=settings.closing_time + delay
    ).only("city_totals")

    def pivot_column(version: str, name: str) -> Column:
        return F.max(when(col("market") == version, col(name))).alias(
            f"{version}_{name}"
        )

    return totals.groupBy("quarter", *LOCATION).agg(
        pivot_column("early", "sales"),
        pivot_column("final", "sales"),
        try_divide(
            pivot_column("final", "sales"), pivot_column("early", "sales")
        ).alias("ratio"),
        pivot_column("early", "flag"),
        pivot_column("final", "flag"),
    )
