"""Final validation of the dashboard before it is released to the client."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    when,
)

from panelcast.columns import DASHBOARD_CELL_KEY
from panelcast.functions.amounts import total, round_half_even
from panelcast.operators.joins import union_by_name
from panelcast.plans.delivery import DeliveryPlan
from panelcast.settings import DEFAULT_SETTINGS, Settings


def find_failed_cells(
    measures: DataFrame, history: DataFrame, extrapolated: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per dashboard cell and failed check, using a single aggregation over all three sources.

    - 'label': a row has a null province, city or category
    - 'value': a value is null or negative
    - 'repeated': a single source has multiple rows for the cell
    - 'overlap': the cell is both computed and extrapolated
    - 'restated': the cell is computed, and its total differs from the previously delivered total
    """
    sources = {"measures": measures, "history": history, "extrapolated": extrapolated}
    combined = union_by_name(
        df.withColumn("source", lit(name)) for name, df in sources.items()
    )
    is_history = col("source") == "history"
    value = round_half_even("value")
    is_displayed = ~is_history | (col("date") == settings.baseline_year)
    row_counts = {
        name: count_if(is_displayed & (col("source") == name)) for name in sources
    }
    current_total = total(when(is_displayed, value))
    previous_total = total(when(is_history, value))
    failure_conditions = {
        "label": bool_or(
            is_displayed & (isnull("province") | isnull("city") | isnull("category"))
        ),
        "value": bool_or(is_displayed & (value.isNull() | (value < 0))),
        "repeated": greatest(*row_counts.values()) > 1,
        "overlap": (row_counts["measures"] > 0) & (row_counts["extrapolated"] > 0),
        "restated": (row_counts["measures"] > 0)
        & bool_or(is_history)
        & (current_total != previous_total),
    }
    failed_checks = array_compact(
        array(
            *[when(condition, name) for name, condition in failure_conditions.items()]
        )
    )
    cells = combined.groupBy(*DASHBOARD_CELL_KEY).agg(
        failed_checks.alias("failed_check"),
        count_if(is_displayed).alias("row_count"),
        current_total.alias("total"),
    )
    return cells.withColumn("failed_check", explode("failed_check"))


def dashboard_release_check(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List dashboard figures that are unlabelled, missing, double-counted or restated since they were delivered."""
    plan = DeliveryPlan.over(spark, input_dir, settings)
    measures, extrapolated = plan.finish("measures", "extrapolated")
    return find_failed_cells(
        measures, plan.tables["dashboard_history"], extrapolated, settings
    )
