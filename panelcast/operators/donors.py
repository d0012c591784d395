"""Estimate sales for unsampled cities from the panel city (donor) in the same tier with the nearest drug income.

Markets are processed independently. Donors with the same tier and income are equidistant from any city,
so cities are matched to donor *incomes*; individual donors are only joined in when their sales are copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    isnull,
    least,
    lit,
    signum,
    struct,
    substring,
)

from panelcast.columns import PACK, LOCATION, PROJECTION_KEY
from panelcast.functions.amounts import ratio_or_one, sum_columns
from panelcast.operators.joins import fan_out_join, null_safe_join
from panelcast.operators.ordered import nearest_candidates, with_adjacent_candidates
from panelcast.operators.quantiles import exact_quantile
from panelcast.settings import Settings

DONOR_POOL_KEY = ("market", "tier")
DONOR_INCOME_KEY = (*DONOR_POOL_KEY, "donor_est")


def build_tier_lookup(city_tiers: DataFrame, settings: Settings) -> DataFrame:
    """Return the distinct tiers of each listed city, using ``blank_tier`` only if all of its tiers are null."""
    tiers_by_city = city_tiers.groupBy("city").agg(
        collect_set("city_tier").alias("tiers")
    )
    return tiers_by_city.select("city", explode_outer("tiers").alias("tier")).fillna(
        {"tier": settings.blank_tier}
    )


def city_sizes(master: DataFrame, tiers: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate site count, population and income per city, using only sites with both values.

    A city with multiple tiers has its full totals repeated for each tier.
    """
    sizes = (
        master.dropna(subset=["pop", "est"])
        .groupBy(*LOCATION)
        .agg(count("*").alias("sites"), *sum_columns("pop", "est"))
    )
    with_tiers = null_safe_join(sizes, tiers, ["city"], "left").fillna(
        {"tier": settings.absent_tier}
    )
    return with_tiers.select(*LOCATION, "tier", "sites", "pop", "est")


def donor_sales(site_sales: DataFrame, cities: DataFrame) -> DataFrame:
    """Sum unscaled panel sales by quarter and pack for each city with a known size."""
    sales = site_sales.groupBy(*PROJECTION_KEY).agg(*sum_columns("sales"))
    return null_safe_join(sales, cities, LOCATION).select(
        "year", "quarter", *LOCATION, "tier", *PACK, "sales", "pop", "est"
    )


def donor_cities(sales: DataFrame) -> DataFrame:
    """Aggregate ``donor_sales`` to one row per donor, with its income and total ``sales``."""
    return sales.groupBy(*DONOR_POOL_KEY, *LOCATION, "est").agg(*sum_columns("sales"))


def match_nearest_incomes(cities: DataFrame, sales: DataFrame) -> DataFrame:
    """Match each city to the nearest donor income in its tier, keeping both if two are equidistant.

    Cities and donor incomes are sorted together so that the nearest candidates are adjacent. The result
    contains ``donor_est``, the ``slope`` that scales the donors' ``sales`` to the city, and the number of
    ``donor_rows`` to be scaled. Cities in a tier with no donors are excluded.
    """
    candidate = struct("est", count("*").alias("donor_rows"))
    donor_incomes = sales.groupBy(*DONOR_POOL_KEY, "est").agg(
        candidate.alias("candidate")
    )
    targets = cities.join(sales.select(*DONOR_POOL_KEY).distinct(), "tier").select(
        *DONOR_POOL_KEY, *LOCATION, "est"
    )
    combined = targets.unionByName(donor_incomes, allowMissingColumns=True).withColumn(
        "is_city", isnull("candidate")
    )
    with_candidates = with_adjacent_candidates(
        combined, DONOR_POOL_KEY, ["est", "is_city", *LOCATION]
    ).filter("is_city")
    return with_candidates.withColumn(
        "nearest", explode(nearest_candidates("est", col("below"), col("above")))
    ).select(
        *targets.columns,
        col("nearest.est").alias("donor_est"),
        "nearest.donor_rows",
        ratio_or_one("est", "nearest.est").alias("slope"),
    )


def build_donor_pairs(matches: DataFrame, donors: DataFrame) -> DataFrame:
    """Join matches to their donor cities, returning one row per city and nearest donor, including ties."""
    prefixed_donors = donors.select(
        *DONOR_POOL_KEY,
        *[col(name).alias(f"donor_{name}") for name in (*LOCATION, "est")],
    )
    return fan_out_join(matches, prefixed_donors, DONOR_INCOME_KEY).withColumn(
        "est_gap", expr("abs(est - donor_est)")
    )


def compute_slope_caps(matches: DataFrame, settings: Settings) -> DataFrame:
    """Compute each market's ``cap`` as a quantile of its slopes, weighted by the number of donor rows each scales."""
    quantiles = exact_quantile(
        matches, ["market"], "slope", col("donor_rows"), settings.cap_quantile
    )
    return quantiles.select("market", col("quantile").alias("cap"))


def cap_target_slopes(
    matches: DataFrame, caps: DataFrame, sampled: DataFrame
) -> DataFrame:
    """Return the matches for cities not in ``sampled`` (ignoring province), with their slopes capped."""
    unsampled = null_safe_join(
        matches, sampled.select("market", "city").distinct(), ["city", "market"], "anti"
    )
    return unsampled.join(caps, "market").select(
        *DONOR_INCOME_KEY, *LOCATION, least("slope", "cap").alias("slope")
    )


def project_unsampled(targets: DataFrame, sales: DataFrame) -> DataFrame:
    """Scale donor sales by each target's slope and keep the positive results (``flag`` 1).

    ``targets`` must be the materialized output of ``cap_target_slopes``.
    """
    source_sales = sales.drop(*LOCATION, "pop").withColumnRenamed("est", "donor_est")
    scaled = fan_out_join(targets, source_sales, DONOR_INCOME_KEY).withColumns(
        {
            "year": substring("quarter", 1, 4),
            "sales": expr("sales * slope"),
            "flag": lit(1),
        }
    )
    return scaled.filter("sales > 0").drop("tier", "donor_est", "slope")


def project_all_cities(
    targets: DataFrame, sales: DataFrame, sampled: DataFrame
) -> DataFrame:
    """Union the projections for sampled and unsampled cities. Tied donors produce separate rows."""
    columns = (*PROJECTION_KEY, "sales", "flag")
    return (
        project_unsampled(targets, sales)
        .select(*columns)
        .union(sampled.select(*columns))
    )


def project_city_totals(
    targets: DataFrame, sales: DataFrame, sampled: DataFrame
) -> DataFrame:
    """Compute ``project_all_cities`` totals by market, quarter, city and flag, avoiding the pack-level fan-out.

    A slope keeps either all of a donor's positive rows or all of its negative rows, so sales are pre-aggregated by sign.
    """
    sales_by_sign = sales.groupBy(
        *DONOR_POOL_KEY, "est", "quarter", signum("sales").alias("sign")
    ).agg(*sum_columns("sales"))
    projected = project_unsampled(targets, sales_by_sign).unionByName(
        sampled, allowMissingColumns=True
    )
    return projected.groupBy("market", "quarter", *LOCATION, "flag").agg(
        *sum_columns("sales")
    )
