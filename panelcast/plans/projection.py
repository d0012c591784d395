"""Stages that transform the raw feed into priced sales for every city."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelcast.operators import donors, imputation, pricing, sites
from panelcast.operators.panel import filter_market_lines, build_monthly_panel
from panelcast.operators.ratio_model import RatioModel
from panelcast.plans.stages import Plan, shared_stage, stage


class ProjectionPlan(Plan):
    """Plan that projects the market configured in the settings."""

    @stage
    def lines(self) -> DataFrame:
        """Filter the feed to the lines to project."""
        return filter_market_lines(
            self.tables["panel_feed"], self.tables["market_molecules"], self.settings
        )

    @shared_stage
    def panel(self, lines: DataFrame) -> DataFrame:
        """Aggregate observed sales by site, month and pack."""
        return build_monthly_panel(lines, self.settings)

    @shared_stage
    def cells(self, panel: DataFrame) -> DataFrame:
        """Pivot the panel into baseline-year and current-year columns."""
        return imputation.pivot_sales_by_year(panel, self.settings)

    @stage
    def imputed(self, panel: DataFrame, cells: DataFrame) -> DataFrame:
        """Impute the panel's missing months."""
        return imputation.impute(panel, cells, self.settings)

    @shared_stage
    def quarter_parts(self, panel: DataFrame) -> DataFrame:
        """Compute observed sales and the sales carried over by imputation, per site, quarter and pack."""
        return imputation.quarter_parts(panel, self.settings)

    @shared_stage
    def site_sales(self, quarter_parts: DataFrame) -> DataFrame:
        """Compute current-year sales per site, quarter and pack, including imputed sales."""
        return imputation.compute_imputed_quarter_totals(quarter_parts, self.settings)

    @shared_stage
    def site_master(self) -> DataFrame:
        """Deduplicate the register to one record per site."""
        return sites.site_master(self.tables["site_register"])

    @stage
    def site_universe(self, panel: DataFrame, site_master: DataFrame) -> DataFrame:
        """Build the universe of sampled and unsampled sites."""
        return sites.universe(sites.get_reported_geography(panel), site_master)

    @stage
    def segment_table(self) -> DataFrame:
        """Build the segment lookup by city, or by district for calibration cities."""
        return sites.segment_table(
            self.tables["city_segments"], self.tables["analyst_rules"]
        )

    @shared_stage
    def segmented_sites(
        self, site_universe: DataFrame, segment_table: DataFrame
    ) -> DataFrame:
        """Join sites to their segments, dropping unmatched sites."""
        return sites.segmented_sites(
            site_universe, segment_table, self.tables["analyst_rules"]
        )

    @stage
    def ratio_model(
        self, site_sales: DataFrame, segmented_sites: DataFrame
    ) -> RatioModel:
        """Build the ratio estimator for sampled cities."""
        return RatioModel(site_sales, segmented_sites)

    @shared_stage
    def sampled_cities(self, ratio_model: RatioModel) -> DataFrame:
        """Project sales for the cities that have sample sites."""
        return ratio_model.city_sales()

    @shared_stage
    def city_sizes(self, site_master: DataFrame) -> DataFrame:
        """Compute the population, income and tier of each city."""
        tiers = donors.build_tier_lookup(self.tables["city_tiers"], self.settings)
        return donors.city_sizes(site_master, tiers, self.settings)

    @shared_stage
    def donor_sales(self, site_sales: DataFrame, city_sizes: DataFrame) -> DataFrame:
        """Compute the panel sales of the donor cities."""
        return donors.donor_sales(site_sales, city_sizes)

    @stage
    def donor_cities(self, donor_sales: DataFrame) -> DataFrame:
        """Return the donor cities, whose sales can be used to estimate other cities."""
        return donors.donor_cities(donor_sales)

    @shared_stage
    def donor_matches(self, city_sizes: DataFrame, donor_sales: DataFrame) -> DataFrame:
        """Match each city to the nearest donor income and compute its slope."""
        return donors.match_nearest_incomes(city_sizes, donor_sales)

    @stage
    def slope_caps(self, donor_matches: DataFrame) -> DataFrame:
        """Compute the upper bound on the slope applied to a donor's sales."""
        return donors.compute_slope_caps(donor_matches, self.settings)

    @shared_stage
    def donor_targets(
        self, donor_matches: DataFrame, slope_caps: DataFrame, sampled_cities: DataFrame
    ) -> DataFrame:
        """Select the cities to project from donors and cap their slopes."""
        return donors.cap_target_slopes(donor_matches, slope_caps, sampled_cities)

    @stage
    def projection(
        self,
        donor_targets: DataFrame,
        donor_sales: DataFrame,
        sampled_cities: DataFrame,
    ) -> DataFrame:
        """Project sales for all cities by quarter and pack."""
        return donors.project_all_cities(donor_targets, donor_sales, sampled_cities)

    @stage
    def city_totals(
        self,
        donor_targets: DataFrame,
        donor_sales: DataFrame,
        sampled_cities: DataFrame,
    ) -> DataFrame:
        """Project total sales for all cities by quarter."""
        return donors.project_city_totals(donor_targets, donor_sales, sampled_cities)

    @stage
    def price_levels(self, panel: DataFrame) -> DataFrame:
        """Compute observed pack prices at the six fallback levels."""
        return pricing.compute_level_prices(panel, self.settings)

    @shared_stage
    def price_book(self, price_levels: DataFrame) -> DataFrame:
        """Build the price lookup from the price levels."""
        return pricing.price_book(price_levels)

    @stage
    def priced(self, projection: DataFrame, price_book: DataFrame) -> DataFrame:
        """Add prices and derived units to the projection."""
        return pricing.derive_units(projection, price_book)


class MultiMarketPlan(ProjectionPlan):
    """Plan that projects every market in the feed, without filtering by molecule.

    ``market`` is part of every key, so all markets share the same few shuffles but are computed independently.
    """

    @stage
    def lines(self) -> DataFrame:
        """Filter the feed to lines with a non-null market."""
        return self.tables["panel_feed"].dropna(subset="market")

    @shared_stage
    def reported_geography(self, panel: DataFrame) -> DataFrame:
        """Return the reported geography per sample site and market."""
        return sites.get_reported_geography(panel)

    @stage
    def site_universe(
        self,
        reported_geography: DataFrame,
        site_master: DataFrame,
        site_sales: DataFrame,
    ) -> DataFrame:
        """Build the site universe for each market's sampled cities."""
        return sites.build_universe_by_market(
            reported_geography, site_master, site_sales
        )
