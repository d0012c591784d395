"""Checks on the manually maintained lookup tables, where missing keys drop sales and duplicate keys inflate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnotnull,
    least,
    lit,
    when,
)

from panelcast.functions.codes import pad_code
from panelcast.functions.names import pack_name
from panelcast.operators import catalogue, dashboard, pricing
from panelcast.operators.joins import null_safe_join, union_by_name
from panelcast.operators.similar_names import find_closest_names
from panelcast.plans.delivery import DeliveryPlan
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.inputs import Inputs
from panelcast.sources.workspace import materialize, tidy


def lookup_key_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """List duplicate keys in the lookup tables, which inflate sales through join fan-out."""
    plan = DeliveryPlan.over(spark, input_dir)
    tables = plan.tables
    labels = plan.tables["delivery_labels"]
    keys_by_lookup = {
        "product": tables["product_names"].select(pad_code("pack_id")),
        "pack": catalogue.build_pack_master(tables["master_lines"]).select("packid"),
        "tier": tables["city_tiers"]
        .dropna(subset="city_tier")
        .select("city", "city_tier")
        .distinct()
        .select("city"),
        "segment": plan.segment_table.select("segment_key"),
        "category": dashboard.get_category_labels(labels).select("atc3"),
    }
    key_dfs = [
        df.toDF("lookup_key").withColumn("lookup", lit(lookup))
        for lookup, df in keys_by_lookup.items()
    ]
    places = dashboard.get_place_labels(labels).selectExpr(
        "'place' AS lookup", "city AS lookup_key", "province"
    )
    return (
        union_by_name([places, *key_dfs])
        .groupBy(*places.columns)
        .agg(count("*").alias("entries"))
        .filter("entries > 1")
    )


def unmatched_pack_report(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List sold packs that have no product name, size, corporation or price, with their total sales."""
    plan = DeliveryPlan.over(spark, input_dir, settings)
    panel = plan.unstored("panel")
    site_sales = panel.groupBy("packid", "pchc").agg(
        F.sum(when(col("year").isin(*settings.years), col("sales"))).alias("sales"),
        F.max(pricing.is_price_eligible(settings)).alias("has_price"),
    )
    totals = site_sales.groupBy("packid").agg(
        count_if(isnotnull("pchc") & isnotnull("sales")).alias("sites"),
        F.sum("sales").alias("sales"),
        F.max("has_price").alias("has_price"),
    )
    products = plan.products.groupBy("packid").agg(
        F.max(isnotnull("prod_desc")).alias("has_product")
    )
    packs = plan.packs.groupBy("packid").agg(
        F.max(col("pack_size") > 0).alias("has_size"),
        F.max(isnotnull("corp_desc")).alias("has_corp"),
    )
    flag_cols = ["has_product", "has_size", "has_corp", "has_price"]
    df = null_safe_join(
        null_safe_join(totals.dropna(subset="sales"), products, ["packid"], "left"),
        packs,
        ["packid"],
        "left",
    )
    return (
        df.fillna(False, flag_cols)
        .filter(~least(*flag_cols))
        .select("packid", "sites", "sales", *flag_cols)
    )


@tidy
def dose_match_suggestions(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    max_distance: int = 3,
) -> DataFrame:
    """Suggest the closest dose chart entries for each delivered pack name that has no exact match.

    A name with no entry within an edit distance of ``max_distance`` is listed without a suggestion.
    """
    tables = Inputs(spark, input_dir)
    columns = ("mkt", "prod_desc", "pck_desc")
    packs = (
        tables["partner_results"]
        .select(*columns)
        .union(tables["dashboard_history"].select(*columns))
    )
    pack_names = (
        packs.filter(col("mkt") == settings.market)
        .dropna()
        .distinct()
        .select(pack_name().alias("name"))
    )
    chart_names = dashboard.get_chart_doses(tables["daily_doses"]).select(
        col("chart_name").alias("name")
    )
    suggestions = find_closest_names(
        pack_names.subtract(chart_names), chart_names.distinct(), max_distance
    )
    return suggestions.toDF("pack_name", "chart_name", "distance")


def likely_remaps(feed: DataFrame, pack_master: DataFrame) -> DataFrame:
    """For each pack code missing from the master, find known codes of the same molecule that most of its sites also sell.

    The feed is first deduplicated by site, molecule and code, which limits join fan-out to a site's codes for one molecule.
    """
    site_packs = materialize(
        feed.dropna(subset="packid").select("pchc", "molecule", "packid").distinct()
    )
    unmatched = materialize(site_packs.join(pack_master, "packid", "anti"))
    candidates = site_packs.join(pack_master, "packid", "semi").withColumnRenamed(
        "packid", "suggested_packid"
    )
    pairs = unmatched.join(candidates, ["pchc", "molecule"]).groupBy(
        "packid", "suggested_packid"
    )
    shared_site_counts = pairs.agg(count_distinct("pchc").alias("shared_sites"))
    rank = F.rank().over(Window.partitionBy("packid").orderBy(desc("shared_sites")))
    top_candidates = (
        shared_site_counts.withColumn("rank", rank)
        .filter("rank = 1")
        .withColumnRenamed("packid", "code")
    )
    site_counts = unmatched.groupBy("packid").agg(count_distinct("pchc").alias("sites"))
    suggestions = site_counts.join(
        top_candidates, expr("packid = code AND 2 * shared_sites > sites"), "left"
    )
    return suggestions.select("packid", "suggested_packid", "sites", "shared_sites")


@tidy
def suggest_pack_remaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest a known pack for each retired or mistyped feed code, if over half of the code's sites also sell that pack."""
    tables = Inputs(spark, input_dir)
    return likely_remaps(
        tables["panel_feed"], catalogue.build_pack_master(tables["master_lines"])
    )
