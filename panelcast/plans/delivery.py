"""Stages that build the client deliveries and dashboards from priced sales."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelcast.operators import catalogue, dashboard, delivery, panel, rules
from panelcast.plans.projection import ProjectionPlan
from panelcast.plans.stages import shared_stage, stage


class DeliveryPlan(ProjectionPlan):
    """Plan that produces all deliverables of a quarterly run."""

    @stage
    def products(self) -> DataFrame:
        """Build the lookup of product names by pack."""
        return catalogue.build_product_lookup(self.tables["product_names"])

    @shared_stage
    def packs(self) -> DataFrame:
        """Build the lookup of descriptions, corporations and sizes by pack."""
        return catalogue.build_pack_lookup(
            catalogue.build_pack_master(self.tables["master_lines"])
        )

    @stage
    def baseline_summary(self, lines: DataFrame, products: DataFrame) -> DataFrame:
        """Compute the baseline year's feed totals for analyst review."""
        return panel.baseline_summary(lines, products, self.settings)

    @stage
    def partner_rows(self) -> DataFrame:
        """Select the partner's results for this delivery."""
        return delivery.partner_rows(
            self.tables["partner_results"],
            self.tables["market_molecules"],
            self.settings,
        )

    @stage
    def own_rows(
        self, priced: DataFrame, packs: DataFrame, products: DataFrame
    ) -> DataFrame:
        """Map the priced projection to the delivery schema, excluding the partner's cities."""
        return delivery.build_internal_rows(
            priced, packs, products, self.tables["analyst_rules"], self.settings
        )

    @stage
    def corrected(self, own_rows: DataFrame, partner_rows: DataFrame) -> DataFrame:
        """Combine internal and partner rows for all cities and apply the analyst corrections."""
        return delivery.compute_corrected_totals(
            own_rows, partner_rows, self.tables["analyst_rules"], self.settings
        )

    @stage
    def city_delivery(self, corrected: DataFrame) -> DataFrame:
        """Return the deliverable rows for all cities."""
        return delivery.filter_deliverable_rows(corrected)

    @stage
    def unadjusted(self, city_delivery: DataFrame) -> DataFrame:
        """Aggregate target-city and national totals, before the analyst adjustment factors."""
        return delivery.aggregate_targets_and_national(
            city_delivery, self.tables["analyst_rules"]
        )

    @shared_stage
    def adjusted(self, unadjusted: DataFrame) -> DataFrame:
        """Apply the adjustment factors to produce the delivered target-city and national totals."""
        return rules.apply_adjustments(unadjusted, self.tables["analyst_rules"])

    @stage
    def daily_doses(self, adjusted: DataFrame) -> DataFrame:
        """Look up daily doses by pack."""
        return dashboard.daily_doses(adjusted, self.tables["daily_doses"])

    @stage
    def measures(self, adjusted: DataFrame, daily_doses: DataFrame) -> DataFrame:
        """Unpivot the delivery to the dashboard's long format."""
        return dashboard.unpivot_measures(
            adjusted, daily_doses, self.tables["delivery_labels"]
        )

    @stage
    def extrapolated(self) -> DataFrame:
        """Extrapolate the products that are carried forward from the previous dashboard."""
        return dashboard.extrapolate(
            self.tables["dashboard_history"],
            self.tables["analyst_rules"],
            self.settings,
        )

    @stage
    def full_dashboard(self, measures: DataFrame, extrapolated: DataFrame) -> DataFrame:
        """Build the dashboard that restates all current quarters."""
        return dashboard.build_full_dashboard(
            measures, self.tables["dashboard_history"], extrapolated, self.settings
        )

    @stage
    def latest_dashboard(
        self, measures: DataFrame, extrapolated: DataFrame
    ) -> DataFrame:
        """Build the dashboard that appends only the latest quarter."""
        return dashboard.build_latest_dashboard(
            measures, self.tables["dashboard_history"], extrapolated, self.settings
        )
