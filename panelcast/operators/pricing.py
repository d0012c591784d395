"""Convert projected sales to units using the most local price available in the panel."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    when,
)

from panelcast.columns import LOCATION, PROJECTION_KEY
from panelcast.functions.amounts import (
    is_finite_positive,
    get_sales_component_columns,
    sum_columns,
)
from panelcast.operators.joins import null_safe_join
from panelcast.settings import Settings

AREAS = (LOCATION, ("province",), ())
PERIODS = ("quarter", "year")

# Levels 1 to 6 in fallback order: city, province, then national, each by quarter and then by year.
LEVELS = {
    area_and_period: level
    for level, area_and_period in enumerate(itertools.product(AREAS, PERIODS), start=1)
}


def has_positive_amounts() -> Column:
    """Check whether a panel row has positive sales and units, so that a price can be derived from it."""
    return expr("sales > 0 AND units > 0")


def is_price_eligible(settings: Settings) -> Column:
    """Check whether a panel row is included in this delivery's price calculation."""
    return has_positive_amounts() & col("quarter").isin(*settings.quarters)


def compute_level_prices(panel: DataFrame, settings: Settings) -> DataFrame:
    """Compute each pack's price (total sales / total units) at every ``level``. Dimensions a level ignores are null."""
    dimensions = ("year", "quarter", *LOCATION)
    eligible_rows = panel.filter(is_price_eligible(settings))
    base_totals = eligible_rows.groupBy("market", "packid", *dimensions).agg(
        *sum_columns("sales", "units")
    )

    def null_if_unused(name: str) -> Column:
        levels = [
            level for (area, period), level in LEVELS.items() if name in (*area, period)
        ]
        return when(col("level").isin(levels), col(name)).alias(name)

    exploded = base_totals.withColumn("level", explode(lit(list(LEVELS.values()))))
    price = try_divide(F.sum("sales"), F.sum("units"))
    return exploded.groupBy(
        "market", "level", "packid", *map(null_if_unused, dimensions)
    ).agg(price.alias("price"))


def price_book(level_prices: DataFrame) -> DataFrame:
    """Build one row per pack and area with quarter-to-price and year-to-price maps, so one join covers two levels."""
    map_aggs = [
        map_from_entries(
            collect_list(when(isnotnull(period), struct(period, "price")))
        ).alias(f"by_{period}")
        for period in PERIODS
    ]
    area_index = floor((col("level") - 1) / len(PERIODS)).alias("area")
    return level_prices.groupBy("packid", "market", area_index, *LOCATION).agg(
        *map_aggs
    )


def with_price(projection: DataFrame, price_lookup: DataFrame) -> DataFrame:
    """Add the first available ``price`` in fallback order and its ``level``, or null and 0 if there is none."""
    df = projection.withColumns({"price": lit(None).cast("double"), "level": lit(0)})
    map_cols = [f"by_{period}" for period in PERIODS]
    for index, area in enumerate(AREAS):
        join_keys = ["packid", "market", *area]
        df = null_safe_join(
            df,
            price_lookup.filter(col("area") == index).select(*join_keys, *map_cols),
            join_keys,
            "left",
        )
        prices = {
            LEVELS[area, period]: try_element_at(f"by_{period}", period)
            for period in PERIODS
        }
        matched_levels = [
            when(isnull("price") & isnotnull(price), level)
            for level, price in prices.items()
        ]
        df = df.withColumns(
            {
                "price": coalesce("price", *prices.values()),
                "level": coalesce(*matched_levels, "level"),
            }
        )
        df = df.drop(*map_cols)
    return df


def derive_units(projection: DataFrame, price_lookup: DataFrame) -> DataFrame:
    """Add ``price`` and ``units`` to the projection, dropping rows without a finite, positive price."""
    priced = with_price(projection, price_lookup).filter(is_finite_positive("price"))
    units = try_divide("sales", "price").alias("units")
    return priced.select(
        *PROJECTION_KEY,
        "price",
        units,
        "sales",
        *get_sales_component_columns(projection),
    )
