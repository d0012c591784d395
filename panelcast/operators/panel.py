"""Aggregate raw feed lines into the monthly panel, with one row per site, month and pack."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    try_divide,
    upper,
    when,
)

from panelcast.columns import GEOGRAPHY, PACK, PANEL_COLUMNS, PERIOD, LOCATION
from panelcast.functions.amounts import is_finite_positive, total, sum_columns
from panelcast.functions.codes import remap_retired_code
from panelcast.operators.joins import null_safe_join
from panelcast.settings import Settings

# Aggregating string columns requires a sort, which is fastest with the highest-cardinality column first.
_PANEL_GROUP_KEY = ("pchc", *PERIOD, *PACK)


def get_market_molecules(molecules: DataFrame) -> DataFrame:
    """Return the market's molecules, upper-cased to match the feed. Entries without a local name are excluded."""
    return molecules.dropna(subset=["molecule", "molecule_cn"]).select(
        upper("molecule").alias("molecule")
    )


def filter_market_lines(
    feed: DataFrame, molecules: DataFrame, settings: Settings
) -> DataFrame:
    """Filter the feed to the configured market and its molecules."""
    return feed.filter(col("market") == settings.market).join(
        get_market_molecules(molecules), "molecule", "semi"
    )


def get_priced_lines(feed: DataFrame, settings: Settings) -> DataFrame:
    """Return the feed lines usable for pricing, with retired pack codes remapped and a unit ``price`` added."""
    valid_lines = feed.filter(
        isnotnull("packid") & is_finite_positive("sales") & is_finite_positive("units")
    )
    return valid_lines.withColumns(
        {
            "packid": remap_retired_code("packid", settings.retired_prefixes),
            "price": try_divide("sales", "units"),
        }
    )


def to_panel_rows(
    lines: DataFrame, settings: Settings, *extra_cols: Column
) -> DataFrame:
    """Convert feed lines to panel rows for ``combine``, recording the source row number of each geography value."""
    source_row_cols = [
        when(isnotnull(name), col("row_no")).alias(f"{name}_row") for name in GEOGRAPHY
    ]
    remapped = lines.withColumn(
        "packid", remap_retired_code("packid", settings.retired_prefixes)
    )
    return remapped.select(*PANEL_COLUMNS, *source_row_cols, *extra_cols)


def combine(panel_rows: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate to one row per panel key, summing amounts and taking each geography column's earliest non-null value.

    The result can be combined with more rows in any order, so late-arriving lines can be merged into
    a stored panel without rereading the feed. ``extra_aggs`` are added to the output.
    """
    return panel_rows.groupBy(*_PANEL_GROUP_KEY).agg(
        *[min_by(name, f"{name}_row").alias(name) for name in GEOGRAPHY],
        *sum_columns("units", "sales"),
        *[F.min(f"{name}_row").alias(f"{name}_row") for name in GEOGRAPHY],
        *extra_aggs,
    )


def build_monthly_panel(lines: DataFrame, settings: Settings) -> DataFrame:
    """Build the monthly panel from feed lines. Resent, zero and negative lines are all included."""
    return combine(to_panel_rows(lines, settings)).select(*PANEL_COLUMNS)


def build_early_and_final_panels(
    lines: DataFrame, is_early: Column, settings: Settings
) -> DataFrame:
    """Build the monthly panels for the early lines and for all lines in one pass, as markets 'early' and 'final'."""

    def null_unless_early(name: str) -> Column:
        return when(col("is_early"), col(name))

    amount_cols = ("units", "sales")
    early_struct = struct(
        lit("early").alias("market"),
        *[
            min_by(name, null_unless_early(f"{name}_row")).alias(name)
            for name in GEOGRAPHY
        ],
        *[total(null_unless_early(name)).alias(name) for name in amount_cols],
    )
    panel_rows = to_panel_rows(lines, settings, is_early.alias("is_early"))
    combined = combine(
        panel_rows, when(F.max("is_early"), early_struct).alias("first")
    ).drop("market")
    final_struct = struct(lit("final").alias("market"), *GEOGRAPHY, *amount_cols)
    versions = when(isnull("first"), array(final_struct)).otherwise(
        array("first", final_struct)
    )
    keys = [name for name in _PANEL_GROUP_KEY if name != "market"]
    return combined.select(*keys, inline(versions)).select(*PANEL_COLUMNS)


def baseline_summary(
    lines: DataFrame, products: DataFrame, settings: Settings
) -> DataFrame:
    """Sum baseline-year amounts by month, city and product, with the city's site count as ``pchc_n``.

    Names are looked up by the raw pack code, so a retired code shows its old name, and a pack duplicated
    in ``products`` counts once per listing. This is intentional: the report exists to expose such data issues.
    """
    baseline = lines.filter(col("year") == settings.baseline_year)
    site_counts = (
        baseline.select("city", "pchc")
        .distinct()
        .groupBy("city")
        .agg(count("*").alias("pchc_n"))
    )
    enriched = null_safe_join(
        baseline,
        products.withColumnRenamed("prod_desc", "prd_desc"),
        ["packid"],
        "left",
    )
    listing_count = coalesce("name_listings", lit(1))
    product_cols = ("market", "atc3", "molecule", "prd_desc")
    totals = enriched.groupBy(*PERIOD, *LOCATION, *product_cols).agg(
        *[total(col(name) * listing_count).alias(name) for name in ("units", "sales")]
    )
    return null_safe_join(totals, site_counts, ["city"], "left").select(
        *PERIOD, *LOCATION, "pchc_n", *product_cols, "units", "sales"
    )
