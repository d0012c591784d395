"""Build the delivery tables: all cities, national totals and the client's target cities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from panelcast.columns import DELIVERY_KEY, DELIVERY_MEASURES, LOCATION
from panelcast.functions.amounts import get_sales_component_columns, sum_columns
from panelcast.functions.codes import remap_retired_code, pad_code
from panelcast.operators.joins import null_safe_join, union_by_name
from panelcast.operators.panel import get_market_molecules
from panelcast.operators.rules import (
    correct_corporations,
    is_listed_city,
    get_listed_cities,
    reprice,
)
from panelcast.settings import Settings

NATIONAL = "National"
DELIVERY_COLUMN_MAPPING = {
    "packid": "pack_id",
    "quarter": "date",
    "market": "mkt",
    "molecule": "molecule_desc",
}


def sum_by_delivery_key(df: DataFrame) -> DataFrame:
    """Sum the three measures and any sales components by delivery key."""
    return df.groupBy(*DELIVERY_KEY).agg(*sum_columns(*df.drop(*DELIVERY_KEY).columns))


def partner_rows(
    results: DataFrame, molecules: DataFrame, settings: Settings
) -> DataFrame:
    """Filter the partner's final results to the delivery's channel, market, quarters and molecules."""
    in_scope = results.filter(
        (col("channel") == settings.channel)
        & (col("mkt") == settings.market)
        & col("date").isin(*settings.quarters)
    )
    in_market = in_scope.join(
        get_market_molecules(molecules), col("molecule_desc") == col("molecule"), "semi"
    )
    return in_market.withColumn("pack_id", pad_code("pack_id"))


def build_internal_rows(
    priced: DataFrame,
    packs: DataFrame,
    products: DataFrame,
    rules: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Enrich the priced projection for non-partner cities with descriptions and dosage units, without aggregating.

    A pack counts once per listing in each lookup. Amounts are scaled by the listing counts instead of duplicating rows.
    """
    component_columns = get_sales_component_columns(priced)
    internal = priced.join(get_listed_cities(rules, "partner_city"), "city", "anti")
    enriched = null_safe_join(
        null_safe_join(internal, packs, ["packid"], "left"),
        products,
        ["packid"],
        "left",
    )
    listing_count = coalesce("pack_listings", lit(1)) * coalesce(
        "name_listings", lit(1)
    )
    with_measures = enriched.withColumns(
        {
            "channel": lit(settings.channel),
            **{
                name: col(name) * listing_count
                for name in ("sales", "units", *component_columns)
            },
            "dosage_units": col("units") * listing_count * col("pack_size"),
        }
    )
    return with_measures.withColumnsRenamed(DELIVERY_COLUMN_MAPPING).select(
        *DELIVERY_KEY, *DELIVERY_MEASURES, *component_columns
    )


def compute_corrected_totals(
    internal: DataFrame, partner: DataFrame, rules: DataFrame, settings: Settings
) -> DataFrame:
    """Union internal and partner rows, apply corrections and sum by delivery key.

    Every correction is linear in the amounts, so a single aggregation at the end is sufficient.
    """
    combined = union_by_name([internal, partner]).withColumn(
        "pack_id", remap_retired_code("pack_id", settings.retired_prefixes)
    )
    return sum_by_delivery_key(reprice(correct_corporations(combined, rules), rules))


def missing_measure() -> Column:
    """Return the name of a row's first non-positive measure, or null if the row is deliverable."""
    return coalesce(*[when(col(name) <= 0, name) for name in DELIVERY_MEASURES])


def filter_deliverable_rows(corrected: DataFrame) -> DataFrame:
    """Keep the rows from ``compute_corrected_totals`` whose measures are all positive."""
    return corrected.filter(missing_measure().isNull())


def aggregate_national(cities: DataFrame) -> DataFrame:
    """Sum across all cities, setting the location to 'National'."""
    return sum_by_delivery_key(
        cities.withColumns({name: lit(NATIONAL) for name in LOCATION})
    )


def aggregate_targets_and_national(cities: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the target city totals and the ``aggregate_national`` totals in a single pass over all cities."""
    national_location = struct(*[lit(NATIONAL).alias(name) for name in LOCATION])
    locations = when(
        col("target"), array(national_location, struct(*LOCATION))
    ).otherwise(array(national_location))
    other_columns = [name for name in cities.columns if name not in LOCATION]
    return sum_by_delivery_key(
        cities.withColumn("target", is_listed_city(rules, "target_city")).select(
            *other_columns, inline(locations)
        )
    )
