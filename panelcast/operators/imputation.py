"""Impute a site's missing months from the same month of the other year, scaled by local growth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    shiftright,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from panelcast.columns import GEOGRAPHY, PACK, PERIOD, LOCATION
from panelcast.functions.amounts import total, sum_columns
from panelcast.functions.periods import period_suffix
from panelcast.operators.joins import null_safe_join
from panelcast.settings import Settings

SITE_QUARTER_KEY = ("pchc", *GEOGRAPHY, "market", "qtr")
SITE_PACK_KEY = (*SITE_QUARTER_KEY, "atc3", "molecule", "packid")
GROWTH_KEY = ("qtr", *LOCATION, "market", "atc3", "molecule")
SITE_SALES_KEY = ("year", "quarter", *GEOGRAPHY, "pchc", *PACK)
_PACK_QUARTER_KEY = ("atc3", "molecule", "packid", "quarter")
MONTH_COUNT_COLUMNS = ("fewest", "most")


def with_period_parts(df: DataFrame) -> DataFrame:
    """Add ``qtr`` and ``month``, the period suffixes used to align rows across years."""
    return df.withColumns(
        {"qtr": period_suffix("quarter"), "month": period_suffix("date")}
    )


def count_reported_months(panel: DataFrame, settings: Settings) -> DataFrame:
    """Count reported months per site and quarter for each year, with the minimum and maximum of the two counts."""
    count_columns = {year: f"months_{year}" for year in settings.years}
    months = (
        with_period_parts(panel).select(*SITE_QUARTER_KEY, "year", "month").distinct()
    )
    month_counts = months.groupBy(*GEOGRAPHY, "pchc", "market", "qtr").agg(
        *[
            count_if(col("year") == year).alias(name)
            for year, name in count_columns.items()
        ]
    )
    return month_counts.withColumns(
        {
            "cnt_min": least(*count_columns.values()),
            "cnt_max": greatest(*count_columns.values()),
        }
    )


def pivot_sales_by_year(panel: DataFrame, settings: Settings) -> DataFrame:
    """Pivot sales to one row per site, pack and calendar month, with a column for each year.

    ``baseline`` and ``current`` are null where that year has no data. A row is ``steady`` if its site
    reported enough months of the quarter in both years, and ``fillable`` if it did in either.

    A single shuffle by site and quarter serves both the aggregation and the month counts. Each window has at
    most one row per pack and month, regardless of the site's input row count, so it cannot become skewed.
    """
    monthly_sales = (
        with_period_parts(panel)
        .repartition(*SITE_QUARTER_KEY)
        .groupBy(*SITE_QUARTER_KEY, "atc3", "molecule", "packid", "month")
        .agg(
            F.sum(when(col("year") == settings.baseline_year, col("sales"))).alias(
                "baseline"
            ),
            F.sum(when(col("year") == settings.current_year, col("sales"))).alias(
                "current"
            ),
        )
    )

    def has_enough_months(sales_column: str) -> Column:
        months = collect_set(when(isnotnull(sales_column), col("month"))).over(
            Window.partitionBy(*SITE_QUARTER_KEY)
        )
        return size(months) >= settings.min_months

    return (
        monthly_sales.withColumns(
            {
                "_baseline": has_enough_months("baseline"),
                "_current": has_enough_months("current"),
            }
        )
        .withColumns(
            {
                "steady": expr("_baseline AND _current"),
                "fillable": expr("_baseline OR _current"),
            }
        )
        .drop("_baseline", "_current")
    )


def _aggregate_month_blocks(df: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate sales per site and pack into blocks of up to three months. Each malformed month gets its own row.

    ``baseline_months`` and ``current_months`` are bitmasks: bit n is set if that year has month n, and bit 0
    represents ``odd_month``. A current-year row labelled with another year's quarter adds a placeholder to the
    expected quarter, so that its month is not imputed.
    """
    is_baseline, is_current = (col("year") == year for year in settings.years)
    expected_quarter = concat(lit(settings.current_year), "_site.qtr")
    has_quarter_mismatch = is_current & ~col("quarter").eqNullSafe(expected_quarter)
    df = df.withColumn(
        "real",
        explode(when(has_quarter_mismatch, lit([True, False])).otherwise(lit([True]))),
    )
    is_calendar_month = col("month").isin(
        [f"{month_number:02d}" for month_number in range(1, 13)]
    )
    df = df.withColumns(
        {
            "number": when(is_calendar_month, col("month").cast("int")).otherwise(0),
            "quarter": when(is_current & col("real"), col("quarter")).otherwise(
                expected_quarter
            ),
            "sales": when(col("real"), col("sales")),
        }
    )
    month_number = col("number")
    sales = col("sales")
    month_bit = expr("shiftleft(1, number)")
    block_keys = expr("(number + 2) DIV 3 AS block"), when(
        month_number == 0, col("month")
    ).alias("odd_month")
    current_month_mask = zeroifnull(bit_or(when(is_current, month_bit)))

    def sum_block_sales(year_filter: Column, only_unreported: bool = False) -> Column:
        """Sum months in calendar order, regardless of input row order. Return null if there is nothing to sum."""
        month_totals = []
        for slot in (1, 2, 0):
            month_total = F.sum(when(year_filter & (month_number % 3 == slot), sales))
            is_missing = (
                current_month_mask.bitwiseAND(
                    sum(1 << month for month in range(slot, 13, 3))
                )
                == 0
            )
            month_totals.append(
                when(is_missing, month_total) if only_unreported else month_total
            )
        return when(
            isnotnull(coalesce(*month_totals)), sum(map(zeroifnull, month_totals))
        )

    blocks = df.groupBy(
        "_number",
        "pchc",
        "_site",
        struct(*_PACK_QUARTER_KEY).alias("_pack"),
        *block_keys,
    ).agg(
        F.max("real").alias("real"),
        zeroifnull(bit_or(when(is_baseline, month_bit))).alias("baseline_months"),
        current_month_mask.alias("current_months"),
        sum_block_sales(is_baseline).alias("baseline"),
        sum_block_sales(is_current).alias("current"),
        sum_block_sales(is_baseline, only_unreported=True).alias("unreported"),
    )
    return blocks.filter("real")


def quarter_parts(panel: DataFrame, settings: Settings) -> DataFrame:
    """Compute ``pivot_sales_by_year`` totals per current-year quarter in one shuffle, for jobs needing no monthly detail.

    ``carried`` is the portion of ``baseline`` used to impute current-year months, or null if there are none.
    Months are pre-aggregated before the window that counts them, which leaves far fewer rows to sort. A site's string
    columns are packed into a struct that is copied as a unit, preceded by a hash that drives the shuffle and most of the sort.
    """
    site_window = Window.partitionBy("_number", "pchc", "_site")
    df = with_period_parts(panel.filter(col("year").isin(*settings.years)))
    df = df.withColumns(
        {"_number": xxhash64(*SITE_QUARTER_KEY), "_site": struct(*SITE_QUARTER_KEY)}
    )
    df = df.select(
        "_number", "pchc", "_site", *_PACK_QUARTER_KEY, "year", "month", "sales"
    )
    df = df.repartition("_number", "pchc")

    def count_months(month_mask: Column) -> Column:
        malformed_months = collect_set(
            when(month_mask.bitwiseAND(1) == 1, col("odd_month"))
        ).over(site_window)
        return bit_count(shiftright(bit_or(month_mask).over(site_window), 1)) + size(
            malformed_months
        )

    month_counts = {
        name: count_months(col(name)) for name in ("baseline_months", "current_months")
    }
    blocks = _aggregate_month_blocks(df, settings).withColumns(month_counts)
    totals = blocks.groupBy("_number", "pchc", "_site", "_pack").agg(
        lit(settings.current_year).alias("year"),
        F.max(least(*month_counts)).alias("fewest"),
        F.max(greatest(*month_counts)).alias("most"),
        *[F.sum(name).alias(name) for name in ("baseline", "current", "unreported")],
    )
    return apply_min_months(
        totals.select("_site.*", "_pack.*", *totals.columns[4:]), settings
    )


def apply_min_months(quarterly_sales: DataFrame, settings: Settings) -> DataFrame:
    """Derive ``steady`` and ``carried``, the only columns of ``quarter_parts`` that depend on ``min_months``."""
    is_steady, is_fillable = (
        col(name) >= settings.min_months for name in MONTH_COUNT_COLUMNS
    )
    return quarterly_sales.withColumns(
        {"steady": is_steady, "carried": when(is_fillable, col("unreported"))}
    )


def growth_ratio_or_default(
    baseline: Column | str, current: Column | str, settings: Settings
) -> Column:
    """Return ``current / baseline``, defaulting to 1 (not clipping) if it is undefined or out of bounds."""
    growth = try_divide(current, baseline)
    return when(growth.between(*settings.growth_bounds), growth).otherwise(1.0)


def compute_same_site_growth(pivoted_sales: DataFrame, settings: Settings) -> DataFrame:
    """Compute year-on-year growth of ``steady`` sites by city, quarter and molecule."""
    baseline_column, current_column = (f"sales_{year}" for year in settings.years)
    grouped = pivoted_sales.filter("steady").groupBy(*GROWTH_KEY)
    totals = grouped.agg(
        total("baseline").alias(baseline_column), total("current").alias(current_column)
    )
    return totals.withColumn(
        "growth", growth_ratio_or_default(baseline_column, current_column, settings)
    )


def impute(panel: DataFrame, monthly_sales: DataFrame, settings: Settings) -> DataFrame:
    """Union the panel (``flag1`` 0) with imputed rows (``flag1`` 1) for fillable months with sales in only one year."""
    growth = compute_same_site_growth(monthly_sales, settings).select(
        *GROWTH_KEY, "growth"
    )
    is_current_missing = isnull("current")
    gaps = null_safe_join(
        monthly_sales.filter(
            col("fillable") & (is_current_missing != isnull("baseline"))
        ),
        growth,
        GROWTH_KEY,
        "left",
    )
    missing_year = when(is_current_missing, settings.current_year).otherwise(
        settings.baseline_year
    )
    growth_factor = coalesce("growth", lit(1.0))
    imputed = gaps.withColumns(
        {
            "year": missing_year,
            "date": concat(missing_year, "month"),
            "quarter": concat(missing_year, "qtr"),
            "sales": when(
                is_current_missing, col("baseline") * growth_factor
            ).otherwise(col("current") / growth_factor),
        }
    )
    columns = (*PERIOD, *GEOGRAPHY, "pchc", *PACK, "sales")
    return panel.select(*columns, lit(0).alias("flag1")).union(
        imputed.select(*columns, lit(1).alias("flag1"))
    )


def sum_sales_by_quarter(imputed: DataFrame, settings: Settings) -> DataFrame:
    """Sum current-year sales by site, quarter and pack, keeping the geography as reported."""
    current = imputed.filter(col("year") == settings.current_year)
    return current.groupBy(*SITE_SALES_KEY).agg(*sum_columns("sales"))


def compute_imputed_quarter_totals(
    quarterly_sales: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the imputed panel's ``sum_sales_by_quarter`` result directly from its ``quarter_parts``."""
    growth = compute_same_site_growth(quarterly_sales, settings).select(
        *GROWTH_KEY, "growth"
    )
    with_growth = null_safe_join(
        quarterly_sales.filter("current IS NOT NULL OR carried IS NOT NULL"),
        growth,
        GROWTH_KEY,
        "left",
    )
    return with_growth.select(
        *SITE_SALES_KEY, imputed_quarter_sales(col("growth")).alias("sales")
    )


def imputed_quarter_sales(growth: Column) -> Column:
    """Return the imputed sales for a ``quarter_parts`` row, treating null ``growth`` as 1."""
    return zeroifnull("current") + zeroifnull("carried") * coalesce(growth, lit(1.0))
