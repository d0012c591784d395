"""Projection uncertainty, estimated by reweighting the panel's sites (Rubin, "The Bayesian bootstrap", 1981).

Each replicate assigns every site a random positive weight, normalised to a mean of 1 per city, and recomputes
everything that depends on sample sales: growth, imputation, slopes and donor totals. Resampling would drop sites, and
with them their packs and cities from the frame, so the replicates would measure a smaller estimator than the real one.

Growth and slopes are arrays with one element per replicate, many times the size of a sales row. They are therefore
joined only after the rows' last shuffle, which is by city and quarter, and site weights are computed on the fly. Rows
are exploded only immediately before an aggregation, so partial aggregation combines them within the task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    lit,
    ln,
    map_from_entries,
    percentile,
    pmod,
    sequence,
    sort_array,
    stddev,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from panelcast.columns import GEOGRAPHY, LOCATION, PROJECTION_KEY
from panelcast.functions.amounts import sum_columns
from panelcast.operators.donors import DONOR_INCOME_KEY
from panelcast.operators.imputation import (
    GROWTH_KEY,
    growth_ratio_or_default,
    imputed_quarter_sales,
)
from panelcast.operators.joins import (
    BROADCAST_BYTES,
    fan_out_join,
    null_safe_join,
    repartition_for_fan_out,
    full_join_totals,
    union_by_name,
)
from panelcast.operators.ratio_model import CALIBRATION_GROUP_KEY, SEGMENT_PACK_KEY
from panelcast.operators.rules import is_listed_city
from panelcast.plans.projection import ProjectionPlan
from panelcast.plans.stages import shared_stage, stage
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.workspace import tidy

SITE_KEY = ("pchc", "city")
CITY_QUARTER_KEY = ("quarter", *LOCATION)
CITY_SEASON_KEY = ("qtr", *LOCATION)
MOLECULE_KEY = [name for name in GROWTH_KEY if name not in CITY_SEASON_KEY]


def _get_replicate_value(array_col: str) -> Column:
    """Return the array element at the row's ``replicate`` index."""
    return get(array_col, "replicate")


def _clip_at_zero(value: Column) -> Column:
    return greatest(value, lit(0.0))


def _with_city_arrays(df: DataFrame, city_arrays: DataFrame) -> DataFrame:
    """Shuffle site rows by city and quarter, then add their city's ``means`` and their ``growth``."""
    joined = null_safe_join(df, city_arrays.hint("merge"), CITY_SEASON_KEY)
    return joined.withColumn(
        "growth", try_element_at("growths", struct(*MOLECULE_KEY))
    ).drop("growths")


class BootstrapPlan(ProjectionPlan):
    """Projection plan that also computes city totals under each replicate's site weights."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        settings: Settings,
        *,
        replicates: int,
        seed: int,
    ) -> None:
        super().__init__(spark, tables, settings)
        self.replicates = replicates
        self.seed = seed

    def _replicated(
        self, df: DataFrame, keys: Sequence[str], agg_expr: Column
    ) -> DataFrame:
        """Aggregate per key and ``replicate`` into a ``value`` column."""
        exploded = df.withColumn(
            "replicate", explode(sequence(lit(0), lit(self.replicates - 1)))
        )
        return exploded.groupBy(*keys, "replicate").agg(agg_expr.alias("value"))

    def _as_array(
        self, df: DataFrame, keys: Sequence[str], agg_expr: Column, output_col: str
    ) -> DataFrame:
        """Aggregate per key into an array with one element per replicate."""
        values = sort_array(collect_list(struct("replicate", "value")))["value"]
        return (
            self._replicated(df, keys, agg_expr)
            .groupBy(*keys)
            .agg(values.alias(output_col))
        )

    def _per_replicate(self, value_fn: Callable[[Column], Column]) -> Column:
        return transform(sequence(lit(0), lit(self.replicates - 1)), value_fn)

    def _draw(self, site: Column | str, replicate: Column | str) -> Column:
        """Return a site's unnormalised weight. It is derived from a hash, so it is deterministic across tasks."""
        return -ln(
            (pmod(xxhash64(lit(self.seed), replicate, site), lit(2**32)) + 0.5) / 2**32
        )

    def _weight(
        self, site: Column | str = "pchc", replicate: Column | str = "replicate"
    ) -> Column:
        """Return a site's normalised weight. The row must have its city's ``means`` column."""
        return self._draw(site, replicate) / get("means", replicate)

    @shared_stage
    def mean_draws(self) -> DataFrame:
        """Compute each city's ``means``. Single-site cities are not normalised, which would hide their uncertainty."""
        sites = repartition_for_fan_out(
            self.quarter_parts.select(*SITE_KEY).distinct(), ["city"]
        )
        mean = when(count("*") > 1, avg(self._draw("pchc", "replicate"))).otherwise(1.0)
        return self._as_array(sites, ["city"], mean, "means")

    @stage
    def weights(self) -> DataFrame:
        """Return each site's ``weights``, matching those that the other stages compute on the fly."""
        sites = null_safe_join(
            self.quarter_parts.select(*SITE_KEY).distinct(), self.mean_draws, ["city"]
        )
        return sites.select(
            *SITE_KEY,
            self._per_replicate(
                lambda replicate: self._weight("pchc", replicate)
            ).alias("weights"),
        )

    @stage
    def growth(self) -> DataFrame:
        """Compute ``growth`` per replicate from the weighted steady sites, for groups with months to impute."""
        year_cols = ("baseline", "current")
        keys_to_impute = (
            self.quarter_parts.filter("carried IS NOT NULL")
            .select(*GROWTH_KEY)
            .distinct()
        )
        steady_rows = null_safe_join(
            self.quarter_parts.filter("steady"), keys_to_impute, GROWTH_KEY, "semi"
        )
        site_totals = steady_rows.groupBy("pchc", *GROWTH_KEY).agg(
            *sum_columns(*year_cols)
        )
        groups = site_totals.groupBy(*GROWTH_KEY).agg(
            collect_list(struct("pchc", *year_cols)).alias("sites")
        )

        def compute_growth(replicate: Column) -> Column:
            def add_weighted_sales(acc: Column, site: Column) -> Column:
                weight = self._weight(site["pchc"], replicate)
                return struct(
                    *[
                        (acc[year] + weight * site[year]).alias(year)
                        for year in year_cols
                    ]
                )

            def compute_ratio(totals: Column) -> Column:
                return growth_ratio_or_default(
                    totals["baseline"], totals["current"], self.settings
                )

            return aggregate(
                "sites",
                struct(*[lit(0.0).alias(year) for year in year_cols]),
                add_weighted_sales,
                compute_ratio,
            )

        groups_with_means = null_safe_join(groups, self.mean_draws, ["city"], "left")
        return groups_with_means.select(
            *GROWTH_KEY, self._per_replicate(compute_growth).alias("growth")
        )

    @shared_stage
    def city_arrays(self) -> DataFrame:
        """Return ``means`` and a ``growths`` map keyed by molecule, per city and quarter of the year."""
        entries = collect_list(struct(struct(*MOLECULE_KEY), "growth"))
        growths = self.growth.groupBy(*CITY_SEASON_KEY).agg(
            map_from_entries(entries).alias("growths")
        )
        cities = null_safe_join(
            self.quarter_parts.select(*CITY_SEASON_KEY).distinct(),
            self.mean_draws,
            ["city"],
        )
        return null_safe_join(cities, growths.hint("merge"), CITY_SEASON_KEY, "left")

    @stage
    def site_rows(self) -> DataFrame:
        """Return the rows of ``site_sales`` with sales still split into their components."""
        return self.quarter_parts.filter("current IS NOT NULL OR carried IS NOT NULL")

    @stage
    def observations(self) -> DataFrame:
        """Return the ``site_rows`` that the ratio model observes, joined to their site's segment and income."""
        return null_safe_join(
            *self.gather("site_rows", "segmented_sites"), ["pchc", *GEOGRAPHY]
        )

    @shared_stage
    def slopes(self) -> DataFrame:
        """Compute ``slopes`` per replicate from the weighted mean sales in the calibration city."""
        calibration_rows = null_safe_join(
            self.observations.filter("calibration"),
            self.ratio_model.calibration_income,
            SEGMENT_PACK_KEY,
        )
        calibration_arrays = self.city_arrays.filter(
            is_listed_city(self.tables["analyst_rules"], "calibration_city")
        )
        weight = col("copies") * self._weight()
        slope = try_divide(
            F.sum(weight * imputed_quarter_sales(_get_replicate_value("growth"))),
            F.sum(weight) * F.max("mean_est"),
        )
        return self._as_array(
            _with_city_arrays(calibration_rows, calibration_arrays),
            CALIBRATION_GROUP_KEY,
            slope,
            "slopes",
        )

    @shared_stage
    def sampled_replicates(self) -> DataFrame:
        """Per sampled city, sum the estimates for all sites and the weighted residuals of the observed sites."""
        estimate = _clip_at_zero(col("est") * _get_replicate_value("slopes"))
        weighted_residual = (
            col("copies")
            * self._weight()
            * (
                _clip_at_zero(imputed_quarter_sales(_get_replicate_value("growth")))
                - estimate
            )
        )
        incomes = self.ratio_model.frame_incomes()
        slopes = self.slopes
        if slopes.count() * self.replicates * 8 <= BROADCAST_BYTES:
            frame = null_safe_join(
                repartition_for_fan_out(incomes, LOCATION),
                broadcast(slopes),
                SEGMENT_PACK_KEY,
            )
            observed = _with_city_arrays(self.observations, self.city_arrays)
            observed = null_safe_join(
                observed, broadcast(slopes), CALIBRATION_GROUP_KEY, "left"
            )
        else:
            frame = repartition_for_fan_out(
                null_safe_join(incomes, slopes, SEGMENT_PACK_KEY), CITY_QUARTER_KEY
            )
            observed = null_safe_join(
                self.observations, slopes, CALIBRATION_GROUP_KEY, "left"
            )
            observed = _with_city_arrays(observed, self.city_arrays)
        terms = (frame, estimate), (observed, weighted_residual)
        term_totals = [
            self._replicated(df, CITY_QUARTER_KEY, F.sum(term)) for df, term in terms
        ]
        return full_join_totals(term_totals, [*CITY_QUARTER_KEY, "replicate"])

    @shared_stage
    def unsampled_replicates(self) -> DataFrame:
        """Per unsampled city, sum the weighted site sales underlying its donor rows, scaled by its slope."""
        donor_rows = self.donor_sales.selectExpr(
            *PROJECTION_KEY, "tier", "est AS donor_est", "signum(sales) AS sign"
        )
        weighted_sales = F.sum(
            self._weight() * imputed_quarter_sales(_get_replicate_value("growth"))
        )
        donor_site_rows = _with_city_arrays(
            null_safe_join(self.site_rows, donor_rows, PROJECTION_KEY), self.city_arrays
        )
        donor_totals = self._as_array(
            donor_site_rows,
            [*DONOR_INCOME_KEY, "quarter", "sign"],
            weighted_sales,
            "offered",
        )
        matched_targets = fan_out_join(
            self.donor_targets, donor_totals, DONOR_INCOME_KEY
        ).filter("sign * slope > 0")
        return self._replicated(
            matched_targets,
            CITY_QUARTER_KEY,
            F.sum(col("slope") * _get_replicate_value("offered")),
        )

    @stage
    def replicate_totals(self) -> DataFrame:
        """Return projected ``sales`` per quarter, city and ``replicate``."""
        sampled, unsampled = self.gather("sampled_replicates", "unsampled_replicates")
        return sampled.unionByName(unsampled).withColumnRenamed("value", "sales")


def intervals(
    city_totals: DataFrame, replicate_totals: DataFrame, confidence: float
) -> DataFrame:
    """Compute quarterly intervals at city and national level from city totals and their replicates.

    ``lower`` and ``upper`` are unadjusted percentiles of the replicates, clipped at 0. ``bias`` is the mean of the
    replicates minus the projected ``sales``.
    """
    keys = ["level", *CITY_QUARTER_KEY]
    tail_probability = (1 - confidence) / 2

    def sum_by_level(city_df: DataFrame, *extra_keys: str) -> list[DataFrame]:
        """Return city and national totals. City totals and their percentiles share a single shuffle."""
        national_df = city_df.withColumns(
            {name: lit(None).cast("string") for name in LOCATION}
        )
        levels = {
            "city": city_df.repartition(*CITY_QUARTER_KEY),
            "national": national_df,
        }
        return [
            df.groupBy(*CITY_QUARTER_KEY, *extra_keys).agg(
                lit(level).alias("level"), *sum_columns("sales")
            )
            for level, df in levels.items()
        ]

    def summarise_replicates(df: DataFrame) -> DataFrame:
        return df.groupBy(keys).agg(
            _clip_at_zero(percentile("sales", tail_probability)).alias("lower"),
            _clip_at_zero(percentile("sales", 1 - tail_probability)).alias("upper"),
            stddev("sales").alias("std_error"),
            avg("sales").alias("mean"),
            count("*").cast("int").alias("replicates"),
        )

    joined = null_safe_join(
        union_by_name(sum_by_level(city_totals)),
        union_by_name(
            map(summarise_replicates, sum_by_level(replicate_totals, "replicate"))
        ),
        keys,
    )
    return joined.selectExpr(
        *keys,
        "sales",
        "lower",
        "upper",
        "std_error",
        "mean - sales AS bias",
        "replicates",
    )


@tidy
def bootstrap_projection_intervals(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    replicates: int = 100,
    confidence: float = 0.9,
    seed: int = 0,
) -> DataFrame:
    """Estimate intervals and standard errors for projected quarterly sales at city and national level.

    They measure sampling variability from the choice of panel sites, not whether donors and slopes suit other cities.
    """
    if replicates < 2 or not 0 < confidence < 1:
        raise ValueError(
            "intervals need at least two replicates and a confidence between 0 and 1"
        )
    plan = BootstrapPlan.over(
        spark, input_dir, settings, replicates=replicates, seed=seed
    )
    return intervals(*plan.gather("city_totals", "replicate_totals"), confidence)
