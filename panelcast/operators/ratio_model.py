"""Extrapolate sales from a city's sampled sites to all of its sites.

The method is defined on a frame of every site, every pack sold in its city and every quarter. A frame
row uses its observed sales if available, otherwise the site's income times the calibration city's
slope (sales per unit of income) for that quarter, segment and pack.

The frame's size is sites x packs x quarters, so it is never materialized. The estimate is linear in income,
so sites are aggregated into strata, and a stratum's unobserved income is its total income minus that of its
observed sites. Strata are also split by income ``band``: by sign, because only positive values count, and by
magnitude for extreme incomes, which would otherwise cause catastrophic cancellation in that subtraction.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    nanvl,
    signum,
    try_divide,
    when,
    zeroifnull,
)

from panelcast.columns import GEOGRAPHY, PACK, LOCATION, PROJECTION_KEY
from panelcast.functions.amounts import sum_columns
from panelcast.operators.joins import null_safe_join
from panelcast.sources.workspace import materialize

STRATUM_KEY = (*LOCATION, "calibration", "segment", "band")
SEGMENT_PACK_KEY = ("segment", "market", "packid")
CALIBRATION_GROUP_KEY = ("quarter", *SEGMENT_PACK_KEY)


def _income_band() -> Column:
    """Bucket income into signed bands: 1 up to 2**32, plus 1 per further factor of 16. Infinity has its own band."""
    excess_bits = least(log2(greatest(F.abs("est"), lit(2.0**32))), lit(2048)) - 32
    return (signum("est") * (1 + ceil(excess_bits / 4))).cast("int")


def _positive_or_null(value: Column) -> Column:
    return when(value > 0, value)


def _weighted_sum(value: Column) -> Column:
    """Sum ``value`` weighted by ``copies``, the number of frame rows that each row represents."""
    return F.sum(col("copies") * value)


class RatioModel:
    """Ratio estimation for cities that have sample sites.

    Args:
        sales: Sales per site, quarter and pack.
        sites: One row per site and segment, with ``est``, ``calibration`` and ``copies``.
            If a ``market`` column is present, sites are scoped to their market.

    Both inputs are read several times and should be materialized.
    """

    def __init__(self, sales: DataFrame, sites: DataFrame) -> None:
        self.sales = sales
        self.sites = sites.withColumn("band", _income_band())
        self._scope = ["market"] if "market" in sites.columns else []

    def observations(self, how: str = "inner") -> DataFrame:
        """Return the observed frame rows by joining sales to sites on both site and geography."""
        return null_safe_join(
            self.sales, self.sites, ["pchc", *GEOGRAPHY, *self._scope], how
        )

    @cached_property
    def _observed(self) -> DataFrame:
        """Observed totals per stratum, quarter and pack. Unmatched sales have null ``sites`` but feed ``city_packs``."""
        grouped = self.observations("left").groupBy(
            "year", "quarter", *STRATUM_KEY, *PACK
        )
        return materialize(
            grouped.agg(
                F.sum("copies").alias("sites"),
                _weighted_sum(col("est")).alias("est"),
                _weighted_sum(col("sales")).alias("sales"),
                _weighted_sum(_positive_or_null(col("sales"))).alias("kept_sales"),
            )
        )

    @cached_property
    def _strata(self) -> DataFrame:
        """Site count and total income per stratum."""
        aggs = F.sum("copies").alias("sites"), _weighted_sum(col("est")).alias("est")
        return self.sites.groupBy(*self._scope, *STRATUM_KEY).agg(*aggs)

    @cached_property
    def city_packs(self) -> DataFrame:
        """The distinct packs sold in each city."""
        return self._observed.select("city", *PACK).distinct()

    def _with_city_packs(self, strata: DataFrame) -> DataFrame:
        return null_safe_join(self.city_packs, strata, ["city", *self._scope])

    @cached_property
    def calibration_income(self) -> DataFrame:
        """Row count and mean income of the calibration frame, which are the same in every quarter."""
        frame = self._with_city_packs(self._strata.filter("calibration"))
        sites_with_income = F.sum(when(isnotnull("band"), col("sites")))
        return frame.groupBy(*SEGMENT_PACK_KEY).agg(
            F.sum("sites").alias("frame_rows"),
            try_divide(F.sum("est"), sites_with_income).alias("mean_est"),
        )

    @cached_property
    def calibration_sales(self) -> DataFrame:
        """Mean sales of the observed calibration rows. Unobserved rows are excluded rather than treated as zero."""
        grouped = self._observed.filter("calibration").groupBy(
            "year", *CALIBRATION_GROUP_KEY
        )
        return grouped.agg(
            F.sum("sites").alias("observed_rows"),
            try_divide(F.sum("sales"), F.sum("sites")).alias("mean_sales"),
        )

    @cached_property
    def slopes(self) -> DataFrame:
        """Non-null slopes per calibration group: mean observed sales divided by the mean income of all sites."""
        means = null_safe_join(
            self.calibration_sales, self.calibration_income, SEGMENT_PACK_KEY
        )
        slopes = means.select(
            "year",
            *CALIBRATION_GROUP_KEY,
            try_divide("mean_sales", "mean_est").alias("slope"),
        )
        return slopes.dropna(subset="slope")

    def slopes_alone(self) -> DataFrame:
        """Compute ``slopes`` by aggregating only calibration cities' sales, for callers that need no city projection."""
        join_keys = ["city", *self._scope]
        calibration_cities = (
            self.sites.filter("calibration").select(*join_keys).distinct()
        )
        return RatioModel(
            null_safe_join(
                self.sales, materialize(calibration_cities), join_keys, "semi"
            ),
            self.sites,
        ).slopes

    def parameters(self) -> DataFrame:
        """Return the row counts, means and slope of every calibration group, including those without observations."""
        quarters = self._observed.select("market", "quarter").distinct()
        groups = null_safe_join(self.calibration_income, quarters, ["market"])
        return null_safe_join(
            groups, self.calibration_sales, CALIBRATION_GROUP_KEY, "left"
        ).select(
            *CALIBRATION_GROUP_KEY,
            "frame_rows",
            zeroifnull("observed_rows").alias("observed_rows"),
            "mean_est",
            "mean_sales",
            try_divide("mean_sales", "mean_est").alias("slope"),
            lit(0.0).alias("intercept"),
        )

    def frame_incomes(self) -> DataFrame:
        """Return ``sites`` and income ``est`` for each stratum with non-zero income, once per pack sold in its city."""
        return self._with_city_packs(self._strata.filter("band != 0"))

    def target_incomes(self) -> DataFrame:
        """Return the income outside the calibration city that each observed calibration group's slope applies to.

        The incomes of those unobserved frame rows are summed by sign, as ``positive_est`` and ``negative_est``.
        """
        aggs = F.sum("sites").alias("sites"), F.sum("est").alias("est")
        totals = (
            self.frame_incomes()
            .filter("NOT calibration")
            .groupBy(*SEGMENT_PACK_KEY, "band")
            .agg(*aggs)
        )
        totals = null_safe_join(
            totals,
            self.calibration_sales.select(*CALIBRATION_GROUP_KEY),
            SEGMENT_PACK_KEY,
        )
        deductions = (
            self._negated_observations()
            .filter("NOT calibration")
            .select(*totals.columns)
        )
        unobserved = (
            totals.unionByName(deductions)
            .groupBy(*CALIBRATION_GROUP_KEY, "band")
            .agg(*aggs)
            .filter("sites > 0")
        )
        income = nanvl("est", col("band") * math.inf)
        return unobserved.groupBy(*CALIBRATION_GROUP_KEY).agg(
            F.sum(when(col("band") > 0, income)).alias("positive_est"),
            F.sum(when(col("band") < 0, income)).alias("negative_est"),
        )

    def _negated_observations(self) -> DataFrame:
        return self._observed.withColumns({"sites": -col("sites"), "est": -col("est")})

    def city_sales(self) -> DataFrame:
        """Return projected sales per sampled city, quarter and pack, with ``flag`` set to 0."""
        return self.city_estimates().drop("estimated_sales")

    def city_estimates(self) -> DataFrame:
        """Return ``city_sales`` with ``estimated_sales``, the portion attributed to unobserved sites.

        Sums stratum totals with their negated observations. The remaining ``sites`` count
        is exact, so it determines whether the remaining ``est`` is income or rounding error.
        """
        stratum_totals = null_safe_join(
            self.frame_incomes(), self.slopes, SEGMENT_PACK_KEY
        ).filter("band * slope > 0")
        income = nanvl(F.sum("est"), col("band") * math.inf)
        estimated_sales = when(
            F.sum("sites") > 0, _positive_or_null(income * F.max("slope"))
        )
        stratum_sales = (
            stratum_totals.unionByName(
                self._negated_observations(), allowMissingColumns=True
            )
            .repartition(*PROJECTION_KEY)
            .groupBy(*PROJECTION_KEY, "segment", "band")
            .agg(
                *sum_columns("kept_sales"),
                zeroifnull(estimated_sales).alias("estimated_sales"),
            )
        )
        city_totals = stratum_sales.groupBy(*PROJECTION_KEY).agg(
            lit(0).alias("flag"),
            expr("sum(kept_sales + estimated_sales) AS sales"),
            *sum_columns("estimated_sales"),
        )
        return city_totals.filter("sales > 0")

    def site_sales(self) -> DataFrame:
        """Return observed and estimated sales per site and quarter, summed over the packs sold in its city.

        Each site is first estimated for all packs at once, using the summed slopes of
        its city and segment. The estimates for its observed packs are then subtracted.
        """
        segment_keys = ["city", "segment", "band", *self._scope]
        slopes = materialize(self.slopes)
        pack_slopes = null_safe_join(
            self._with_city_packs(self.sites.select(*segment_keys).distinct()),
            slopes,
            SEGMENT_PACK_KEY,
        )
        slope_totals = (
            pack_slopes.filter("band * slope > 0")
            .groupBy(*segment_keys, "quarter")
            .agg(count("*").alias("packs"), F.sum("slope").alias("slope"))
        )
        site_quarter_keys = ("pchc", "quarter", *GEOGRAPHY)
        estimate = _positive_or_null(col("est") * col("slope"))
        all_pack_estimates = null_safe_join(
            self.sites, slope_totals, segment_keys
        ).select(*site_quarter_keys, "copies", "packs", estimate.alias("estimate"))
        observed_packs = null_safe_join(
            self.observations(), slopes, ["year", *CALIBRATION_GROUP_KEY], "left"
        ).select(
            *site_quarter_keys,
            "copies",
            when(estimate > 0, -1).alias("packs"),
            (-estimate).alias("estimate"),
            "sales",
        )
        unobserved_estimate = nanvl(_weighted_sum(col("estimate")), lit(math.inf))
        site_totals = (
            all_pack_estimates.unionByName(observed_packs, allowMissingColumns=True)
            .groupBy(*site_quarter_keys)
            .agg(
                zeroifnull(_weighted_sum(_positive_or_null(col("sales")))).alias(
                    "observed_sales"
                ),
                when(F.sum("packs") > 0, unobserved_estimate)
                .otherwise(0.0)
                .alias("estimated_sales"),
            )
        )
        return site_totals.withColumn(
            "sales", expr("observed_sales + estimated_sales")
        ).filter("sales > 0")
