"""Data quality checks for site identity, geography and projection eligibility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from panelcast.columns import GEOGRAPHY
from panelcast.functions.amounts import sum_columns
from panelcast.operators.components import connected_components
from panelcast.operators.joins import null_safe_join
from panelcast.operators.sites import with_segment_key
from panelcast.plans.projection import ProjectionPlan
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.inputs import Inputs
from panelcast.sources.workspace import tidy


@tidy
def site_geography_conflicts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find sales excluded from the sample projection because their reported geography differs from the site's."""
    imputed, universe = ProjectionPlan.over(spark, input_dir, settings).finish(
        "imputed", "site_universe"
    )
    reported = (
        imputed.filter(col("year") == settings.current_year)
        .groupBy("pchc", *GEOGRAPHY)
        .agg(count_distinct("quarter").alias("quarters"), *sum_columns("sales"))
    )
    resolved = universe.select("pchc", struct(*GEOGRAPHY).alias("site"))
    conflicts = null_safe_join(reported, resolved, ["pchc"]).filter(
        struct(*GEOGRAPHY) != col("site")
    )
    site_cols = [col("site")[name].alias(f"site_{name}") for name in GEOGRAPHY]
    return conflicts.select("pchc", *GEOGRAPHY, *site_cols, "quarters", "sales")


@tidy
def unprojected_sites(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List sites in panel cities that get no estimate because they lack a calibrated segment or positive income.

    The projection silently skips these sites, which understates their city's sales. ``reason`` is the first of
    'no segment', 'blank segment', 'uncalibrated segment' and 'no income' that applies.
    """
    plan = ProjectionPlan.over(spark, input_dir, settings)
    sales, universe, model = plan.gather("site_sales", "site_universe", "ratio_model")
    calibrated = model.slopes.select(
        "segment", lit(True).alias("calibrated")
    ).distinct()
    by_segment_key = null_safe_join(
        plan.segment_table, calibrated, ["segment"], "left"
    ).groupBy("segment_key")
    segments = by_segment_key.agg(
        count("segment").alias("named"), F.max("calibrated").alias("calibrated")
    )

    sites = null_safe_join(universe, sales.select("city").distinct(), ["city"], "semi")
    joined = null_safe_join(
        with_segment_key(sites, plan.tables["analyst_rules"]),
        segments,
        ["segment_key"],
        "left",
    )
    has_segment = isnotnull("calibrated")
    has_income = zeroifnull("est") > 0
    reason = (
        when(isnull("named"), "no segment")
        .when(~has_segment & (col("named") == 0), "blank segment")
        .when(~has_segment, "uncalibrated segment")
        .when(~has_income, "no income")
    )
    flags = has_segment.alias("has_segment"), has_income.alias("has_income")
    return joined.select(*universe.columns, *flags, reason.alias("reason")).dropna(
        subset="reason"
    )


def build_shared_name_edges(site_register: DataFrame) -> DataFrame:
    """Build edges between site codes that share a name or alias within a district.

    Each code is linked only to the minimum code for that name, so the edge count is linear in the number of codes.
    """
    join_keys = ("name", "city", "district")
    names = site_register.select(
        "pchc",
        "city",
        "district",
        explode(array("hospital", "hospital_alias")).alias("name"),
    )
    named_sites = names.dropna(subset=["pchc", "city", "name"])
    shared_names = (
        named_sites.groupBy(*join_keys)
        .agg(F.min("pchc").alias("a"), F.max("pchc").alias("last"))
        .filter("a != last")
    )
    return null_safe_join(named_sites, shared_names, join_keys).select(
        "a", col("pchc").alias("b")
    )


def cluster_site_codes(site_register: DataFrame) -> DataFrame:
    """Label each site code with the minimum code and size of its connected component in the shared-name graph."""
    nodes = site_register.select(col("pchc").alias("node")).dropna().distinct()
    return connected_components(nodes, build_shared_name_edges(site_register)).toDF(
        "pchc", "cluster_code", "cluster_size"
    )


@tidy
def site_identity_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster codes that refer to the same site, which the projection would otherwise count multiple times."""
    return cluster_site_codes(Inputs(spark, input_dir)["site_register"])
