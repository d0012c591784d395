"""Sensitivity of the projection to manually configured thresholds and code remaps."""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, lit, struct, substring, try_divide

from panelcast.columns import LOCATION
from panelcast.functions.amounts import sum_columns
from panelcast.functions.codes import PRODUCT_DIGITS
from panelcast.operators import imputation
from panelcast.operators.joins import null_safe_join, union_by_name
from panelcast.operators.panel import build_monthly_panel
from panelcast.plans.projection import ProjectionPlan
from panelcast.plans.stages import shared_stage, stage
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.outputs import write_table
from panelcast.sources.storage import Folder, join_path
from panelcast.sources.workspace import materialize, resolve_output_folder, tidy

BASE_SCENARIO = "base"
CITY_QUARTER_KEY = ("quarter", *LOCATION)
SETTINGS_FILE = "_SETTINGS.json"

OVERRIDABLE_SETTINGS = {
    "retired_prefixes",
    "min_months",
    "growth_bounds",
    "cap_quantile",
}
SCENARIOS = {
    "three_months": {"min_months": 3},
    "narrow_growth": {"growth_bounds": (0.2, 5.0)},
    "low_cap": {"cap_quantile": 0.75},
    "no_remap": {"retired_prefixes": ()},
}

# A scenario reuses each of these stages from the base run, unless it changes a setting that the stage depends on.
STAGE_SETTING_DEPENDENCIES = {
    "site_master": set(),
    "city_sizes": set(),
    **dict.fromkeys(["panel", "segmented_sites", "price_book"], {"retired_prefixes"}),
    **dict.fromkeys(
        ["sampled_cities", "donor_sales", "donor_matches"],
        OVERRIDABLE_SETTINGS - {"cap_quantile"},
    ),
}


class ScenarioPlan(ProjectionPlan):
    """Projection plan that reuses a completed run and recomputes only the site rows that its overrides can affect."""

    def __init__(self, base_plan: ProjectionPlan, settings: Settings) -> None:
        super().__init__(base_plan.spark, base_plan.tables, settings)
        self.base = base_plan
        self.changed = {
            name
            for name in OVERRIDABLE_SETTINGS
            if getattr(settings, name) != getattr(base_plan.settings, name)
        }
        self.results |= {
            name: base_plan.results[name]
            for name, dependencies in STAGE_SETTING_DEPENDENCIES.items()
            if dependencies.isdisjoint(self.changed)
        }

    def _is_recoded(self) -> Column:
        """Check whether the row's product appears in either run's remaps. No remap maps into or out of this set."""
        remaps = (*self.base.settings.retired_prefixes, *self.settings.retired_prefixes)
        product = substring("packid", 1, PRODUCT_DIGITS)
        return isnotnull("packid") & product.isin(
            [prefix for remap in remaps for prefix in remap]
        )

    @shared_stage
    def recoded_panel(self, lines: DataFrame) -> DataFrame:
        """Rebuild the panel rows for products that appear in a remap."""
        return build_monthly_panel(lines.filter(self._is_recoded()), self.settings)

    @stage
    def panel(self, recoded_panel: DataFrame) -> DataFrame:
        """Return the base panel with the rows for remapped products replaced."""
        return self.base.panel.filter(~self._is_recoded()).unionByName(recoded_panel)

    @stage
    def quarter_parts(self, panel: DataFrame) -> DataFrame:
        """Apply this scenario's ``min_months`` to the base run's quarter parts, or recompute them if the remaps differ.

        Rows merged by a remap are assigned one geography, which can change their site's months in another geography.
        """
        if "retired_prefixes" in self.changed:
            return materialize(imputation.quarter_parts(panel, self.settings))
        return imputation.apply_min_months(self.base.quarter_parts, self.settings)


def _override_settings(
    settings: Settings, name: str, overrides: Mapping[str, Any]
) -> Settings:
    if name == BASE_SCENARIO or not OVERRIDABLE_SETTINGS.issuperset(overrides):
        raise ValueError(
            f"a scenario cannot be named {BASE_SCENARIO!r} and can change only {', '.join(sorted(OVERRIDABLE_SETTINGS))}"
        )
    return dataclasses.replace(settings, **overrides)


def _compute_city_totals(name: str, plan: ProjectionPlan) -> DataFrame:
    city_groups = plan.priced.groupBy(lit(name).alias("scenario"), *CITY_QUARTER_KEY)
    return materialize(
        city_groups.agg(count("*").alias("row_count"), *sum_columns("sales", "units"))
    )


@tidy
def settings_sensitivity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    scenarios: Mapping[str, Mapping[str, Any]] = SCENARIOS,
) -> DataFrame:
    """Compare each city's priced sales and units under each scenario with those under the base ``settings``.

    ``scenarios`` maps a name to its setting overrides; invalid scenarios raise ``ValueError`` before any write.
    The result is written to ``<output_dir>/settings_sensitivity``, with each scenario's settings in ``_SETTINGS.json``.
    """
    scenario_settings = {
        name: _override_settings(settings, name, overrides)
        for name, overrides in scenarios.items()
    }
    base_plan = ProjectionPlan.over(spark, input_dir, settings)
    results = [_compute_city_totals(BASE_SCENARIO, base_plan)]
    results += [
        tidy(_compute_city_totals)(name, ScenarioPlan(base_plan, run_settings))
        for name, run_settings in scenario_settings.items()
    ]

    baseline = results[0].select(
        *CITY_QUARTER_KEY, struct("sales", "units").alias("usual")
    )
    ratios = {
        f"{name}_ratio": try_divide(name, f"usual.{name}")
        for name in ("sales", "units")
    }
    comparison = (
        null_safe_join(union_by_name(results), baseline, CITY_QUARTER_KEY, "left")
        .withColumns(ratios)
        .drop("usual")
    )
    path = join_path(
        resolve_output_folder(spark, "settings_sensitivity", input_dir, output_dir),
        "settings_sensitivity",
    )
    written_df = write_table(comparison, path)
    settings_metadata = {
        name: dataclasses.asdict(run_settings)
        for name, run_settings in (
            {BASE_SCENARIO: settings} | scenario_settings
        ).items()
    }
    Folder(spark, path).create_json(SETTINGS_FILE, settings_metadata)
    return written_df
