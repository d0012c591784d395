"""The ten outputs of a quarterly run, and a standalone job for each.

Every job overwrites the Parquet table ``<output_dir>/<job name>``, then reads it back and returns it.
If ``output_dir`` is omitted, the table is written to the cluster's shared folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import DASHBOARD_ORDER, DELIVERY_ORDER
from panelcast.plans.delivery import DeliveryPlan
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.outputs import write_table
from panelcast.sources.storage import join_path
from panelcast.sources.workspace import resolve_output_folder


@dataclass(frozen=True)
class Output:
    """A published stage and its dependencies.

    Attributes:
        name: Name of the job and of the table's folder.
        stage: The ``DeliveryPlan`` stage to write.
        upstream: The output that this one is derived from.
        tables: Input tables that it depends on, in addition to those of ``upstream``.
        parameters: ``Settings`` fields that it depends on, in addition to those of ``upstream``.
        order: Columns that the table is sorted by, nulls last.
    """

    name: str
    stage: str
    upstream: Output | None = None
    tables: tuple[str, ...] = ()
    parameters: tuple[str, ...] = ()
    order: tuple[str, ...] = ()


PANEL = Output(
    "normalize_panel",
    stage="panel",
    tables=("panel_feed", "market_molecules"),
    parameters=("market", "retired_prefixes"),
)
FEED_REPORT = Output(
    "feed_qc_report",
    stage="baseline_summary",
    tables=("panel_feed", "market_molecules", "product_names"),
    parameters=("market", "baseline_year"),
)
IMPUTED = Output(
    "impute_panel",
    stage="imputed",
    upstream=PANEL,
    parameters=("baseline_year", "current_year", "min_months", "growth_bounds"),
)
SAMPLED_CITIES = Output(
    "project_sample_cities",
    stage="sampled_cities",
    upstream=IMPUTED,
    tables=("site_register", "city_segments", "analyst_rules"),
)
PROJECTION = Output(
    "project_universe",
    stage="projection",
    upstream=SAMPLED_CITIES,
    tables=("city_tiers",),
    parameters=("blank_tier", "absent_tier", "cap_quantile"),
)
PRICED = Output(
    "price_projection", stage="priced", upstream=PROJECTION, parameters=("quarters",)
)
CITY_DELIVERY = Output(
    "city_delivery",
    stage="city_delivery",
    upstream=PRICED,
    tables=("partner_results", "product_names", "master_lines"),
    parameters=("channel",),
    order=DELIVERY_ORDER,
)
ADJUSTED = Output(
    "adjusted_delivery", stage="adjusted", upstream=CITY_DELIVERY, order=DELIVERY_ORDER
)
FULL_DASHBOARD = Output(
    "dashboard_full",
    stage="full_dashboard",
    upstream=ADJUSTED,
    tables=("daily_doses", "delivery_labels", "dashboard_history"),
    order=DASHBOARD_ORDER,
)
LATEST_DASHBOARD = Output(
    "dashboard_latest_quarter",
    stage="latest_dashboard",
    upstream=ADJUSTED,
    tables=FULL_DASHBOARD.tables,
    order=DASHBOARD_ORDER,
)

OUTPUTS = (
    PANEL,
    FEED_REPORT,
    IMPUTED,
    SAMPLED_CITIES,
    PROJECTION,
    PRICED,
    CITY_DELIVERY,
    ADJUSTED,
    FULL_DASHBOARD,
    LATEST_DASHBOARD,
)


def _publish(
    output: Output,
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    settings: Settings,
) -> DataFrame:
    path = join_path(
        resolve_output_folder(spark, output.name, input_dir, output_dir), output.name
    )
    with DeliveryPlan.over(
        spark, input_dir, settings, shared={output.stage: False}, goals=[output.stage]
    ) as plan:
        return write_table(getattr(plan, output.stage), path, output.order)


def normalize_panel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Aggregate the market's feed lines to one row per site, month and pack, replacing retired pack codes."""
    return _publish(PANEL, spark, input_dir, output_dir, settings)


def feed_qc_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Report baseline-year totals by month, city and product, with each city's site count, for manual review."""
    return _publish(FEED_REPORT, spark, input_dir, output_dir, settings)


def impute_panel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Impute missing site months from the other year and local growth, so that gaps do not look like lost sales."""
    return _publish(IMPUTED, spark, input_dir, output_dir, settings)


def project_sample_cities(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Project sampled cities to all their sites, using observed sales if available, else income times segment slope."""
    return _publish(SAMPLED_CITIES, spark, input_dir, output_dir, settings)


def project_universe(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add each unsampled city (``flag`` 1), estimated as its nearest donor's sales times their capped income ratio."""
    return _publish(PROJECTION, spark, input_dir, output_dir, settings)


def price_projection(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Join projected sales to the most local panel price available, and derive units from it."""
    return _publish(PRICED, spark, input_dir, output_dir, settings)


def city_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Combine the projection and the partner's results for all cities, applying corporation and price corrections."""
    return _publish(CITY_DELIVERY, spark, input_dir, output_dir, settings)


def adjusted_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the target-city and national totals, scaling each row by its first matching adjustment."""
    return _publish(ADJUSTED, spark, input_dir, output_dir, settings)


def dashboard_full(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the dashboard with all current quarters, the baseline year's history and the extrapolated products."""
    return _publish(FULL_DASHBOARD, spark, input_dir, output_dir, settings)


def dashboard_latest_quarter(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the dashboard with the latest quarter appended and previously delivered data unchanged."""
    return _publish(LATEST_DASHBOARD, spark, input_dir, output_dir, settings)
