"""Raking weights that calibrate sample income to the universe totals by province and by site size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from panelcast.functions.amounts import total
from panelcast.plans.projection import ProjectionPlan
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.workspace import materialize, tidy

# Minimum annual drug income, in thousands, for each size band.
BAND_LOWER_BOUNDS = {"large": 3000, "medium": 1000, "small": 0}


def _compute_province_margins(sites: DataFrame) -> DataFrame:
    """Compute ``universe`` and ``sample`` income by band for each province that has sample sites."""

    def sum_by_band(income: Column) -> Column:
        return struct(
            *[
                total(when(col("band") == band, income)).alias(band)
                for band in BAND_LOWER_BOUNDS
            ]
        )

    margins = sites.groupBy("province").agg(
        sum_by_band(col("est")).alias("universe"),
        sum_by_band(when(col("in_panel"), col("est"))).alias("sample"),
        F.max("in_panel").alias("sampled"),
    )
    return margins.filter("sampled")


def _sum_income_by_band(
    province_margins: DataFrame, margin_col: str, province_factor: Column
) -> dict[str, float]:
    """Sum 'universe' or 'sample' income per band, scaling each province by its factor."""
    incomes = [
        total(col(margin_col)[band] * province_factor).alias(band)
        for band in BAND_LOWER_BOUNDS
    ]
    return province_margins.agg(*incomes).first().asDict()


def compute_raking_weights(universe: DataFrame, sweeps: int) -> DataFrame:
    """Weight the sample sites by iterative proportional fitting: provinces, then bands, for ``sweeps`` iterations.

    A weight is always a province factor times a band factor, and the province factors are derived from
    the band factors. Each iteration is therefore one aggregation over the provinces that returns three band totals.
    """
    size_band = coalesce(
        *[
            when(col("est") >= lower_bound, band)
            for band, lower_bound in BAND_LOWER_BOUNDS.items()
        ]
    )
    valid_sites = universe.dropna(subset=["pchc", "province"]).filter("est > 0")
    sites = materialize(
        valid_sites.select(
            "pchc", "province", size_band.alias("band"), "est", "in_panel"
        )
    )
    sample = sites.filter("in_panel").drop("in_panel")
    province_margins = materialize(_compute_province_margins(sites))

    province_factor = lit(1.0)
    band_targets = _sum_income_by_band(province_margins, "universe", province_factor)
    sampled_bands = [
        band
        for band, income in _sum_income_by_band(
            province_margins, "sample", province_factor
        ).items()
        if income > 0
    ]
    if not sampled_bands:
        return sample.withColumn("weight", lit(1.0))

    province_target = sum(col("universe")[band] for band in sampled_bands)
    band_factors = dict.fromkeys(sampled_bands, 1.0)
    for _ in range(sweeps):
        province_factor = province_target / sum(
            col("sample")[band] * band_factors[band] for band in sampled_bands
        )
        band_totals = _sum_income_by_band(province_margins, "sample", province_factor)
        band_factors = {
            band: band_targets[band] / band_totals[band] for band in sampled_bands
        }

    band_factor = coalesce(
        *[when(col("band") == band, factor) for band, factor in band_factors.items()]
    )
    weighted = sample.join(
        province_margins.select("province", province_factor.alias("factor")), "province"
    )
    return weighted.select(
        *sample.columns, (col("factor") * band_factor).alias("weight")
    )


@tidy
def rake_site_weights(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    sweeps: int = 20,
) -> DataFrame:
    """Weight each sample site so that the sample represents all sites in the sampled provinces and size bands."""
    return compute_raking_weights(
        ProjectionPlan.over(
            spark, input_dir, settings, shared={"panel": False}
        ).site_universe,
        sweeps,
    )
