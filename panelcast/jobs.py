"""Registry of batch jobs. Each takes a SparkSession and an input directory, and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from panelcast.models import (
    adjustment_factors,
    backtests,
    bootstrap,
    calibration,
    city_tiers,
    donor_options,
    forecast,
    influence,
    price_index,
    raking,
    sensitivity,
    site_income,
    site_segments,
)
from panelcast.plans import handover, incremental, markets, outputs, quarterly, steps
from panelcast.quality import (
    audits,
    feed,
    lookups,
    prices,
    profile,
    release,
    repair,
    sites,
)
from panelcast.reports import coverage, market, market_table, provenance, recruitment

JOBS: tuple[Callable[..., DataFrame], ...] = (
    profile.check_run_inputs,
    quarterly.quarterly_run,
    quarterly.resume_quarterly_run,
    markets.all_markets_run,
    incremental.merge_late_feed,
    incremental.upsert_dashboard_history,
    handover.export_province_files,
    handover.export_client_files,
    outputs.normalize_panel,
    outputs.feed_qc_report,
    outputs.impute_panel,
    outputs.project_sample_cities,
    outputs.project_universe,
    outputs.price_projection,
    outputs.city_delivery,
    outputs.adjusted_delivery,
    outputs.dashboard_full,
    outputs.dashboard_latest_quarter,
    steps.load_site_register,
    steps.site_name_mapping,
    steps.site_geography,
    steps.panel_continuity,
    steps.city_growth,
    steps.site_universe,
    steps.site_segments,
    steps.site_quarter_sales,
    steps.ratio_parameters,
    steps.city_universe,
    steps.donor_market,
    steps.nearest_donors,
    steps.donor_slope_cap,
    steps.price_levels,
    steps.load_pack_master,
    steps.load_partner_results,
    steps.delivery_base,
    steps.national_rollup,
    steps.history_extrapolation,
    steps.pack_daily_dose,
    steps.dashboard_measures,
    feed.validate_panel_feed,
    feed.resent_sales,
    feed.resolve_uncoded_rows,
    repair.repair_panel_feed,
    lookups.lookup_key_conflicts,
    lookups.unmatched_pack_report,
    lookups.dose_match_suggestions,
    lookups.suggest_pack_remaps,
    sites.site_geography_conflicts,
    sites.unprojected_sites,
    sites.site_identity_clusters,
    prices.price_outliers,
    prices.approx_price_bands,
    audits.stage_reconciliation,
    audits.dropped_delivery_rows,
    audits.adjustment_audit,
    audits.partner_comparison,
    audits.restatement_report,
    release.dashboard_release_check,
    provenance.delivery_provenance,
    coverage.panel_coverage,
    coverage.imputation_share,
    coverage.price_source_mix,
    coverage.donor_reliance,
    coverage.reporting_gaps,
    coverage.approx_site_reach,
    recruitment.plan_panel_recruitment,
    market.site_potential,
    market.product_share_ranking,
    market.moving_annual_total,
    market.price_volume_bridge,
    market_table.dashboard_market_table,
    calibration.calibration_rank_correlation,
    calibration.segment_regression,
    influence.calibration_site_influence,
    backtests.imputation_backtest,
    backtests.slope_transfer_error,
    backtests.donor_backtest,
    sensitivity.settings_sensitivity,
    bootstrap.bootstrap_projection_intervals,
    donor_options.approx_slope_cap,
    donor_options.knn_donor_projection,
    raking.rake_site_weights,
    price_index.city_price_index,
    site_segments.learn_site_segments,
    city_tiers.predict_city_tier,
    site_income.predict_site_income,
    forecast.forecast_next_quarter,
    adjustment_factors.learn_adjustment_factors,
)
