"""Provenance report that breaks down delivered sales by source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from panelcast.columns import LOCATION, PROJECTION_KEY
from panelcast.functions.amounts import total, sum_columns
from panelcast.operators import donors, rules
from panelcast.operators.imputation import SITE_SALES_KEY
from panelcast.operators.joins import null_safe_join, union_by_name
from panelcast.operators.ratio_model import RatioModel
from panelcast.plans.delivery import DeliveryPlan
from panelcast.plans.stages import shared_stage, stage
from panelcast.settings import DEFAULT_SETTINGS, Settings

PANEL_SALES_COMPONENTS = ("observed_sales", "imputed_sales")
SALES_COMPONENTS = (
    *PANEL_SALES_COMPONENTS,
    "estimated_sales",
    "donor_sales",
    "partner_sales",
)


class TracedDelivery(DeliveryPlan):
    """Delivery plan that tracks each row's sales components in extra columns. Filters and lookups are unchanged."""

    @shared_stage
    def site_sales(self, imputed: DataFrame) -> DataFrame:
        """Aggregate sales per site, quarter and pack, with their observed and imputed components."""
        component_exprs = [
            total(expr(f"if(flag1 = {flag}, sales, 0)")).alias(name)
            for flag, name in enumerate(PANEL_SALES_COMPONENTS)
        ]
        current_year_sales = imputed.filter(col("year") == self.settings.current_year)
        return current_year_sales.groupBy(*SITE_SALES_KEY).agg(
            *sum_columns("sales"), *component_exprs
        )

    @shared_stage
    def sampled_cities(self, ratio_model: RatioModel) -> DataFrame:
        """Join the sampled cities' projection with the observed and imputed components of positive site sales."""
        grouped = (
            ratio_model.observations().filter("sales > 0").groupBy(*PROJECTION_KEY)
        )
        components = grouped.agg(
            *[
                F.sum(col("copies") * col(name)).alias(name)
                for name in PANEL_SALES_COMPONENTS
            ]
        )
        return null_safe_join(
            ratio_model.city_estimates(), components, PROJECTION_KEY, "left"
        )

    @stage
    def projection(
        self,
        donor_targets: DataFrame,
        donor_sales: DataFrame,
        sampled_cities: DataFrame,
    ) -> DataFrame:
        """Union the sampled and unsampled cities, attributing all unsampled sales to donors."""
        unsampled_cities = donors.project_unsampled(donor_targets, donor_sales)
        return union_by_name(
            [sampled_cities, unsampled_cities.withColumn("donor_sales", col("sales"))]
        )

    @stage
    def partner_rows(self) -> DataFrame:
        """Return the partner rows with their sales copied to ``partner_sales``."""
        return DeliveryPlan.partner_rows.define(self).withColumn(
            "partner_sales", col("sales")
        )


def delivery_provenance(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split each delivered product's sales into observed, imputed, estimated, donor, partner and adjustment amounts."""
    plan = TracedDelivery.over(spark, input_dir, settings)
    delivery = rules.with_adjustment_factor(
        plan.only("unadjusted"), plan.tables["analyst_rules"]
    )
    return delivery.groupBy(*LOCATION, "date", "prod_desc").agg(
        *sum_columns(*SALES_COMPONENTS),
        expr("sum(sales * (factor - 1)) AS adjustment_sales"),
        expr("sum(sales * factor) AS sales"),
    )
