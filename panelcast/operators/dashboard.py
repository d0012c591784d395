"""Build the client dashboard: the delivery in long format with English labels, combined with earlier deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, try_divide

from panelcast.columns import DASHBOARD_LABELS, LOCATION
from panelcast.functions.amounts import round_half_even
from panelcast.functions.names import pack_name, remove_last_word
from panelcast.operators.joins import null_safe_join
from panelcast.operators.rules import resolve_rules
from panelcast.settings import Settings
from panelcast.sources.schemas import CHART_SHEET

SALES_MEASUREMENT = "Sales"

# The dashboard's name for each measure; PDot is patient days of therapy.
MEASUREMENTS = {
    "sales": SALES_MEASUREMENT,
    "units": "Units",
    "dosage_units": "DosageUnits",
    "patient_days": "PDot",
}


def get_category_labels(labels: DataFrame) -> DataFrame:
    """Return the drug class categories, the first of the two lookups on the label sheet."""
    return labels.select("atc3", "category").dropna(how="all")


def get_place_labels(labels: DataFrame) -> DataFrame:
    """Return the English location names, the second of the two lookups on the label sheet."""
    return labels.select(*LOCATION, "province_en", "city_en").dropna(how="all")


def get_chart_doses(doses: DataFrame) -> DataFrame:
    """Return the chart's daily doses keyed by ``chart_name`` (product and pack description, without the manufacturer)."""
    entries = doses.filter(col("sheet") == CHART_SHEET).dropna(
        subset=["prod_name", "dly_dosage"]
    )
    return entries.select(
        remove_last_word("prod_name").alias("chart_name"), "dly_dosage"
    ).distinct()


def daily_doses(delivery: DataFrame, doses: DataFrame) -> DataFrame:
    """Return each pack's distinct daily doses, combining chart matches by name with manual mappings."""
    pack_names = delivery.select("pack_id", pack_name().alias("chart_name")).distinct()
    chart_doses = pack_names.join(get_chart_doses(doses), "chart_name").select(
        "pack_id", "dly_dosage"
    )
    manual_doses = (
        doses.filter(col("sheet") != CHART_SHEET)
        .dropna(subset="dly_dosage")
        .select("pack_id", "dly_dosage")
    )
    return chart_doses.union(manual_doses).distinct()


def unpivot_measures(
    delivery: DataFrame, pack_doses: DataFrame, labels: DataFrame
) -> DataFrame:
    """Unpivot into four measurement rows per combination of delivery row, dose, category and English location name."""
    enriched = null_safe_join(delivery, pack_doses, ["pack_id"], "left")
    enriched = null_safe_join(enriched, get_category_labels(labels), ["atc3"], "left")
    enriched = null_safe_join(enriched, get_place_labels(labels), LOCATION, "left")
    wide = enriched.withColumns(
        {
            "province": col("province_en"),
            "city": col("city_en"),
            "patient_days": try_divide("dosage_units", "dly_dosage"),
        }
    ).withColumnsRenamed(MEASUREMENTS)
    return wide.unpivot(
        list(DASHBOARD_LABELS), list(MEASUREMENTS.values()), "measurement", "value"
    )


def extrapolate(history: DataFrame, rules: DataFrame, settings: Settings) -> DataFrame:
    """Extrapolate the previous quarter's values to the latest quarter for products and cities with a growth factor."""
    join_keys = ["city", "prod_desc"]
    previous_quarter = history.filter(col("date") == settings.previous_quarter)
    extrapolated = previous_quarter.join(
        resolve_rules(rules, "extrapolate", join_keys, ["factor"]), join_keys
    ).withColumns(
        {
            "date": lit(settings.latest_quarter),
            "value": col("value") * col("rule.factor"),
        }
    )
    return extrapolated.dropna(subset="value").select(*history.columns)


def _union_dashboard_sources(
    current: DataFrame, history: DataFrame, extrapolated: DataFrame
) -> DataFrame:
    return (
        current.unionByName(history)
        .unionByName(extrapolated)
        .withColumn("value", round_half_even("value"))
    )


def build_full_dashboard(
    current: DataFrame, history: DataFrame, extrapolated: DataFrame, settings: Settings
) -> DataFrame:
    """Combine all recomputed current quarters with the previously delivered baseline year, rounded to whole numbers."""
    return _union_dashboard_sources(
        current, history.filter(col("date") == settings.baseline_year), extrapolated
    )


def build_latest_dashboard(
    current: DataFrame, history: DataFrame, extrapolated: DataFrame, settings: Settings
) -> DataFrame:
    """Append only the latest quarter to the previously delivered history, rounded to whole numbers."""
    return _union_dashboard_sources(
        current.filter(col("date") == settings.latest_quarter), history, extrapolated
    )
