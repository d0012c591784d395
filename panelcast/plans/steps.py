"""Jobs that return the intermediate results of a run, so that an analyst can trace a figure step by step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from panelcast.columns import LOCATION
from panelcast.operators import catalogue, delivery, donors, imputation, pricing, sites
from panelcast.plans.delivery import DeliveryPlan
from panelcast.plans.projection import ProjectionPlan
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.inputs import Inputs
from panelcast.sources.outputs import write_table
from panelcast.sources.storage import join_path
from panelcast.sources.workspace import resolve_output_folder, tidy


def load_site_register(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the site register to one master record per code and write it to the ``site_master`` table."""
    folder = resolve_output_folder(spark, "load_site_register", input_dir, output_dir)
    return write_table(
        sites.site_master(Inputs(spark, input_dir)["site_register"]),
        join_path(folder, "site_master"),
    )


def site_name_mapping(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map every official site name or alias, within its district, to a site code."""
    return sites.build_name_mapping(Inputs(spark, input_dir)["site_register"])


def site_geography(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve one province, city and district for each site code in the name mapping."""
    return sites.get_mapped_geography(site_name_mapping(spark, input_dir))


def panel_continuity(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the months each site reported per quarter in both years, which determines what can be imputed."""
    return imputation.count_reported_months(
        ProjectionPlan.over(spark, input_dir, settings).unstored("panel"), settings
    )


def city_growth(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute same-site year-on-year growth per city, quarter and molecule, with implausible values reset to 1."""
    panel = ProjectionPlan.over(spark, input_dir, settings).unstored("panel")
    return imputation.compute_same_site_growth(
        imputation.pivot_sales_by_year(panel, settings), settings
    )


def site_universe(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List all sites with their income, preferring the panel's geography to the register's, and flag sampled sites."""
    return ProjectionPlan.over(
        spark, input_dir, settings, shared={"panel": False}
    ).site_universe


def site_segments(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each site its projection segment: by district in a calibration city, by city elsewhere."""
    plan = ProjectionPlan.over(spark, input_dir, settings, shared={"panel": False})
    segmented_sites = sites.assign_segments(
        plan.site_universe, plan.segment_table, plan.tables["analyst_rules"]
    )
    return segmented_sites.select(*sites.SITE_COLUMNS, "segment", "calibration")


@tidy
def site_quarter_sales(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate the current year's imputed panel by quarter, site and pack."""
    return ProjectionPlan.over(spark, input_dir, settings).unstored("site_sales")


@tidy
def ratio_parameters(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate sales per unit of site income for each quarter, segment and pack in the calibration city."""
    return (
        ProjectionPlan.over(spark, input_dir, settings).only("ratio_model").parameters()
    )


def city_universe(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum each city's registered population and drug income, and add its tier."""
    return ProjectionPlan.over(spark, input_dir, settings).unstored("city_sizes")


@tidy
def donor_market(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the quarterly pack sales of every panel city that can serve as a donor, with its tier and size."""
    return ProjectionPlan.over(spark, input_dir, settings).unstored("donor_sales")


@tidy
def nearest_donors(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find each city's nearest donors by drug income within its tier, keeping all ties."""
    plan = ProjectionPlan.over(spark, input_dir, settings)
    pairs = donors.build_donor_pairs(*plan.finish("donor_matches", "donor_cities"))
    return pairs.select(
        *LOCATION,
        "tier",
        "est",
        "donor_province",
        "donor_city",
        "donor_est",
        "est_gap",
        "slope",
    )


@tidy
def donor_slope_cap(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row with the donor slope cap (an exact quantile) and the count, minimum and maximum of the slopes."""
    plan = ProjectionPlan.over(spark, input_dir, settings)
    return plan.donor_matches.unionByName(
        plan.unstored("slope_caps"), allowMissingColumns=True
    ).agg(
        zeroifnull(F.sum("donor_rows")).alias("slope_count"),
        F.max("cap").alias("cap"),
        F.min("slope").alias("min_slope"),
        F.max("slope").alias("max_slope"),
    )


def price_levels(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute average pack prices at six aggregation levels, from city and quarter (1) to national and annual (6)."""
    panel = ProjectionPlan.over(spark, input_dir, settings).unstored("panel")
    return pricing.compute_level_prices(panel, settings).drop("market")


def load_pack_master(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the pipe-delimited master files into ``pack_master`` and write rejected lines to ``pack_master_quarantine``."""
    lines = Inputs(spark, input_dir)["master_lines"]
    folder = resolve_output_folder(spark, "load_pack_master", input_dir, output_dir)
    write_table(
        catalogue.get_rejected_lines(lines), join_path(folder, "pack_master_quarantine")
    )
    return write_table(
        catalogue.build_pack_master(lines), join_path(folder, "pack_master")
    )


def load_partner_results(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract the partner's final results for the delivered channel, market, quarters and molecules."""
    return DeliveryPlan.over(spark, input_dir, settings).partner_rows


def delivery_base(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate the priced projection outside partner cities with product, pack and corporation details, before corrections."""
    return delivery.sum_by_delivery_key(
        DeliveryPlan.over(spark, input_dir, settings).only("own_rows")
    )


def national_rollup(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up the city-level delivery to national totals, without adjustment factors."""
    return delivery.aggregate_national(
        DeliveryPlan.over(spark, input_dir, settings).only("city_delivery")
    )


def history_extrapolation(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extrapolate selected products from the previous quarter's dashboard to the latest quarter using analyst growth factors."""
    return DeliveryPlan.over(spark, input_dir, settings).extrapolated


def pack_daily_dose(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Look up the daily dose of each delivered pack by normalized name, and add the manual matches."""
    return DeliveryPlan.over(spark, input_dir, settings).only("daily_doses")


def dashboard_measures(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Enrich the delivery with category, English place names and patient days, and unpivot its four measures."""
    return DeliveryPlan.over(spark, input_dir, settings).only("measures")
