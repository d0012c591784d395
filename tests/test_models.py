"""Tests for estimates with no SQL specification, using exact results, held-out data and synthetic ground truth."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, when

from panelcast.models import (
    adjustment_factors,
    bootstrap,
    calibration,
    city_tiers,
    forecast,
    site_income,
    site_segments,
)
from panelcast.models.donor_options import approx_slope_cap
from panelcast.models.price_index import fit_place_effects
from panelcast.models.raking import compute_raking_weights
from panelcast.operators.imputation import GROWTH_KEY
from panelcast.operators.sites import site_master
from panelcast.quality.prices import BAND_PERCENTILES, approx_price_bands
from panelcast.reports.coverage import approx_site_reach
from panelcast.sources.inputs import Inputs
from panelcast.specs import build_spec_sql
from tests.builders import (
    make_delivery_row,
    make_dataframe,
    make_feed_line,
    make_site,
    table,
    values,
    write_inputs,
)
from tests.compare import assert_same_rows, run_sql

POINT_SCHEMA = "g string, copies long, x double, y double"


def test_rank_correlation_handles_ties_and_constant_columns(spark, either_size):
    points = [("ties", 1, x, y) for x, y in [(1, 2), (2, 1), (2, 5), (4, 5), (9, 5)]]
    points += [("constant", 2, 1, 3), ("constant", 1, 2, 3), (None, 1, 1, 1)]
    result_df = calibration.rank_correlation(
        make_dataframe(spark, POINT_SCHEMA, points), ["g"]
    )
    assert values(result_df, "g", "pairs", "correlation") == [
        (None, 1, None),
        ("constant", 3, None),
        ("ties", 5, pytest.approx(0.630893)),
    ]


def test_least_squares_is_numerically_stable_far_from_origin(spark):
    points = [("line", n, 1e7 + n, 3.7 * (1e7 + n) + 5) for n in range(1, 6)] + [
        ("two x", 9, x, x) for x in (1, 2)
    ]
    (fit,) = calibration.fit_least_squares(
        make_dataframe(spark, POINT_SCHEMA, points), ["g"]
    ).collect()
    assert (fit.g, fit.points, fit.slope, fit.rmse) == (
        "line",
        15,
        pytest.approx(3.7),
        pytest.approx(0, abs=1e-6),
    )


def test_raking_weights_match_both_marginal_totals(spark):
    rng = random.Random(5)
    sites = [
        (str(n), rng.choice("ABC"), rng.uniform(1, 2999), n % 3 == 0)
        for n in range(150)
    ]
    excluded_sites = [
        ("unsampled band", "A", 9000, False),
        ("unsampled province", "Z", 5, False),
        (None, "A", 5, True),
        ("debt", "A", -5, True),
    ]
    universe_df = make_dataframe(
        spark,
        "pchc string, province string, est double, in_panel boolean",
        sites + excluded_sites,
    )
    weights_pdf = compute_raking_weights(universe_df, 20).toPandas()
    weighted_pdf = weights_pdf.assign(income=weights_pdf.est * weights_pdf.weight)
    assert weighted_pdf[weighted_pdf.band == "small"].income.sum() == pytest.approx(
        sum(est for _, _, est, _ in sites if est < 1000)
    )
    assert weighted_pdf[weighted_pdf.province == "A"].income.sum() == pytest.approx(
        sum(est for _, province, est, _ in sites if province == "A")
    )


@pytest.mark.parametrize("broadcast_packs", [0, 100])
def test_price_index_controls_for_pack_mix(spark, broadcast_packs):
    rows = [
        ("cheap", "A", 1),
        ("shared", "A", 10),
        ("shared", "B", 10 * 0.8),
        ("dear", "B", 1000 * 0.8),
    ]
    prices_df = make_dataframe(
        spark, "packid string, city string, price double", rows
    ).withColumn("province", lit(None).cast("string"))
    index_by_city = dict(
        values(fit_place_effects(prices_df, 12, broadcast_packs), "city", "price_index")
    )
    assert index_by_city["B"] / index_by_city["A"] == pytest.approx(0.8, rel=1e-3)


def test_approx_slope_caps_are_within_rank_tolerance(spark, medium_dir):
    slopes = run_sql(build_spec_sql("donor_rows"), medium_dir)["slope"].to_numpy()
    caps = values(approx_slope_cap(spark, medium_dir), "percent", "cap", "slope_count")
    assert [percent for percent, _, _ in caps] == [50, 75, 90, 95, 99]
    for percent, cap, count in caps:
        assert cap in slopes and count == len(slopes)
        assert (slopes < cap).mean() <= (percent + 1) / 100 and (
            slopes <= cap
        ).mean() >= (percent - 1) / 100


def test_approx_price_bands_are_within_rank_tolerance(spark, tmp_path):
    rng = random.Random(6)
    prices = sorted(rng.lognormvariate(3, 1) for _ in range(20_000))
    lines = [
        make_feed_line(sales=price, packid=rng.choice(["4777501", "5890601"]))
        for price in prices
    ]
    lines += [
        make_feed_line(units=0.0),
        make_feed_line(packid=None),
        make_feed_line(sales=float("inf")),
    ]
    (bands,) = approx_price_bands(
        spark, write_inputs(tmp_path, panel_feed=rng.sample(lines, len(lines)))
    ).collect()
    assert (bands.packid, bands.line_count) == ("5890601", len(prices))
    assert {
        name: prices.index(bands[name]) / len(prices) for name in BAND_PERCENTILES
    } == pytest.approx(BAND_PERCENTILES, abs=0.002)


def test_approx_site_reach_is_within_tolerance_and_ignores_duplicates(spark, tmp_path):
    lines = [make_feed_line(pchc=str(n)) for n in range(30_000)] + [
        make_feed_line("202004", pchc=str(n % 50), province=None) for n in range(500)
    ]
    reach_df = approx_site_reach(
        spark,
        write_inputs(
            tmp_path,
            panel_feed=[*lines, make_feed_line(pchc=None), make_feed_line(sales=0.0)],
        ),
    )
    assert values(reach_df, "level", "province", "quarter", "line_count", "sites") == [
        ("all", None, None, 30_500, pytest.approx(30_000, rel=0.03)),
        ("province_quarter", None, "2020Q2", 500, 50),
        ("province_quarter", "P", "2020Q1", 30_000, pytest.approx(30_000, rel=0.03)),
        ("quarter", None, "2020Q1", 30_000, pytest.approx(30_000, rel=0.03)),
        ("quarter", None, "2020Q2", 500, 50),
    ]


def test_learned_segments_are_compact_and_ordered_by_income(spark, medium_dir):
    sites_pdf = site_segments.learn_site_segments(spark, medium_dir).toPandas()
    features = np.log(sites_pdf[["est", "pop"]])
    centroids = features.groupby(sites_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        list(centroids.index) == [1, 2, 3, 4] and centroids.est.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) + 1 == sites_pdf.segment).mean() >= 0.95
    within_cluster_errors = squared_distances[
        np.arange(len(sites_pdf)), sites_pdf.segment - 1
    ]
    assert within_cluster_errors.mean() <= 0.3 * features.var(ddof=0).sum()


@pytest.mark.parametrize(
    ("incomes", "segments"),
    [([1.0] * 50 + [1.001, 1.002, 1e9], [1] * 50 + [2, 3, 4]), ([5.0, 5.0], [1, 1])],
)
def test_low_cardinality_input_gets_one_segment_per_distinct_point(
    spark, incomes, segments
):
    register = [
        make_site(str(n), est) for n, est in enumerate([*incomes, None, 0.0, math.inf])
    ]
    actual = values(
        site_segments.cluster_sites(table(spark, "site_register", register), 4),
        "est",
        "segment",
    )
    assert actual == list(zip(incomes, segments))


def test_predicted_tiers_beat_majority_baseline_without_target_leakage(
    spark, medium_dir
):
    predictions_pdf = (
        city_tiers.predict_city_tier(spark, medium_dir)
        .toPandas()
        .set_index("city")
        .sort_index()
    )
    labeled_pdf = predictions_pdf.dropna()
    assert predictions_pdf.predicted_tier.isin(labeled_pdf.known_tier).all()
    baseline_accuracy = labeled_pdf.known_tier.value_counts(normalize=True).max()
    assert (
        labeled_pdf.known_tier == labeled_pdf.predicted_tier
    ).mean() >= baseline_accuracy + 0.1

    tables = Inputs(spark, medium_dir)
    city = labeled_pdf.index[0]
    perturbed_df = tables["city_tiers"].withColumn(
        "city_tier", when(col("city") == city, 99.0).otherwise(col("city_tier"))
    )
    refit_df = city_tiers.predict_tiers_out_of_fold(
        site_master(tables["site_register"]), perturbed_df
    ).filter(col("city") == city)
    assert values(refit_df, "known_tier", "predicted_tier") == [
        (99, labeled_pdf.predicted_tier[city])
    ]


def test_predicted_income_beats_median_baseline_without_target_leakage(
    spark, damaged_dir
):
    predictions_pdf = (
        site_income.predict_site_income(spark, damaged_dir)
        .toPandas()
        .set_index("pchc")
        .sort_index()
    )
    log_incomes = np.log(predictions_pdf[predictions_pdf.est > 0])
    assert np.isfinite(np.log(predictions_pdf.predicted_est)).all()
    assert (log_incomes.predicted_est - log_incomes.est).abs().mean() <= 0.75 * (
        log_incomes.est - log_incomes.est.median()
    ).abs().mean()

    site_code = log_incomes.index[-1]
    master_df = site_master(Inputs(spark, damaged_dir)["site_register"])
    perturbed_df = master_df.withColumn(
        "est", when(col("pchc") == site_code, 1e12).otherwise(col("est"))
    )
    refit_df = site_income.cross_fitted_income(perturbed_df).filter(
        col("pchc") == site_code
    )
    assert values(refit_df, "predicted_est") == [
        pytest.approx(predictions_pdf.predicted_est[site_code], rel=1e-9)
    ]


def test_predictions_are_null_with_fewer_than_ten_training_examples(spark, tmp_path):
    register = [make_site(str(n), city=str(n)) for n in range(9)]
    input_dir = write_inputs(
        tmp_path,
        site_register=register,
        city_tiers=[{"city": str(n), "city_tier": 2.0} for n in range(9)],
    )
    assert (
        values(city_tiers.predict_city_tier(spark, input_dir), "predicted_tier")
        == [None] * 9
    )
    assert (
        values(site_income.predict_site_income(spark, input_dir), "predicted_est")
        == [None] * 9
    )


def test_forecast_error_is_comparable_to_last_quarter_baseline(spark, medium_dir):
    forecast_pdf = forecast.forecast_next_quarter(spark, medium_dir).toPandas()
    assert (
        len(forecast_pdf) >= 500
        and (forecast_pdf.forecast_sales >= 0).all()
        and (forecast_pdf.forecast_sales != forecast_pdf.last_sales).any()
    )
    errors = (
        forecast_pdf[["forecast_sales", "last_sales"]]
        .sub(forecast_pdf.actual_sales, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_sales <= 1.1 * errors.last_sales


def test_forecast_learns_trend_without_target_leakage(spark):
    months = ["201901", "201904", "201907", "201910", "202001"]
    training_lines = [
        make_feed_line(month, base_sales * 1.2**step, city=str(base_sales))
        for base_sales in range(100, 200)
        for step, month in enumerate(months)
    ]
    without_actuals, with_actuals = (
        forecast.forecast_sales(
            table(spark, "panel_feed", training_lines + target_lines), "2020Q2"
        )
        .filter("city = '100'")
        .first()
        for target_lines in ([], [make_feed_line("202004", 1e9, city="100")])
    )
    assert without_actuals.forecast_sales == pytest.approx(100 * 1.2**5, rel=0.01)
    assert (with_actuals.actual_sales, with_actuals.forecast_sales) == (
        1e9,
        pytest.approx(without_actuals.forecast_sales, rel=1e-9),
    )


def test_forecast_uses_full_history_and_downweights_sparse_quarters(spark):
    def forecast_from_history(sales_by_month: dict, site_count_by_month: dict) -> float:
        lines = [
            make_feed_line(month, sales, city=str(city), pchc=str(n))
            for month, sales in sales_by_month.items()
            for city in range(20)
            for n in range(site_count_by_month.get(month, 30))
        ]
        return (
            forecast.forecast_sales(table(spark, "panel_feed", lines), "2020Q2")
            .first()
            .forecast_sales
        )

    constant_sales = {
        f"{2018 + quarter // 4}{1 + quarter % 4 * 3:02}": 10.0 for quarter in range(9)
    }
    assert forecast_from_history(
        constant_sales | {"201710": 10.0}, {"201710": 1}
    ) == pytest.approx(300, rel=0.01)
    assert forecast_from_history(constant_sales | {"201710": 1.0}, {}) > 315


def test_no_adjustment_is_proposed_when_history_matches_delivery(spark):
    variants = [
        {},
        {"prod_desc": "OTHER NAME"},
        {"corp_desc": "OTHER OWNER"},
        {"pack_id": "0000102"},
    ]
    rows = [
        make_delivery_row(sales=10.0 + n, **variant)
        for n, variant in enumerate(variants)
    ]
    history = [
        row
        | {
            "province": "Pe",
            "city": "Ce",
            "measurement": "Sales",
            "value": row["sales"],
        }
        for row in rows
    ]
    comparison_df = adjustment_factors.compare_with_history(
        table(spark, "partner_results", rows).withColumn("factor", lit(1.0)),
        table(
            spark,
            "dashboard_history",
            [*history, history[0], history[1] | {"category": "OLDER"}],
        ),
        table(
            spark,
            "delivery_labels",
            [{"province": "P", "city": "C", "province_en": "Pe", "city_en": "Ce"}],
        ),
    )
    proposals_df = adjustment_factors.propose_factors(comparison_df)
    assert values(proposals_df, "observed_factor", "proposed_factor") == [(1, 1)] * 2


def test_ground_truth_adjustment_factors_are_recovered(spark):
    rng = random.Random(8)
    true_factors = {f"P{n}": math.exp(rng.gauss(0.3, 0.5)) for n in range(30)}
    packs = [
        make_delivery_row(prod_desc=product, pack_id=f"{product}-{n}")
        for product in true_factors
        for n in range(8)
    ]
    packs += [pack | {"corp_desc": "SECOND OWNER"} for pack in packs[::3]]
    history_fields = {"province": "Pe", "city": "Ce", "measurement": "Sales"}
    history = [
        pack
        | history_fields
        | {"value": true_factors[pack["prod_desc"]] * rng.uniform(90, 110)}
        for pack in packs
    ]
    history += [
        history[0],
        history[1] | {"value": None},
        history[2] | {"measurement": "Units", "value": 1e9},
    ]
    comparison_df = adjustment_factors.compare_with_history(
        table(
            spark, "partner_results", [*packs, make_delivery_row(prod_desc="NEW")]
        ).withColumn("factor", lit(1.0)),
        table(spark, "dashboard_history", history),
        table(
            spark,
            "delivery_labels",
            [{"province": "P", "city": "C", "province_en": "Pe", "city_en": "Ce"}] * 2,
        ),
    )
    proposals = {
        row.prod_desc: row
        for row in adjustment_factors.propose_factors(comparison_df).collect()
    }
    new_product = proposals.pop("NEW")
    assert {
        product: row.proposed_factor for product, row in proposals.items()
    } == pytest.approx(true_factors, rel=0.06)
    assert (
        new_product.compared_rows,
        new_product.credibility,
        new_product.proposed_factor,
    ) == (0, 0, pytest.approx(new_product.place_factor))


def test_every_delivered_product_gets_finite_positive_factor(spark, damaged_dir):
    proposals = adjustment_factors.learn_adjustment_factors(
        spark, damaged_dir
    ).toArrow()
    delivery_sql = build_spec_sql("adjusted_delivery")
    products_sql = f"SELECT DISTINCT province, city, prod_desc FROM ({delivery_sql}) WHERE prod_desc IS NOT NULL"
    assert_same_rows(
        proposals.select(["province", "city", "prod_desc"]),
        run_sql(products_sql, damaged_dir),
    )
    assert np.isfinite(np.log(proposals["proposed_factor"].to_numpy())).all()


@pytest.fixture(scope="module")
def reweighted(spark, damaged_dir):
    return bootstrap.BootstrapPlan.over(spark, damaged_dir, replicates=60, seed=0)


def test_site_weights_are_positive_and_average_one_in_each_city(reweighted):
    weights_pdf = reweighted.weights.toPandas()
    for _, city_pdf in weights_pdf.groupby("city", dropna=False):
        weight_matrix = np.stack(city_pdf.weights)
        assert (weight_matrix > 0).all()
        assert len(city_pdf) == 1 or weight_matrix.mean(axis=0) == pytest.approx(1)


def test_growth_is_recomputed_with_replicate_weights(reweighted, damaged_dir, tmp_path):
    pq.write_table(reweighted.weights.toArrow(), tmp_path / "weights.parquet")
    weighted_panel_sql = f"""
        SELECT p.* REPLACE (sales * weights[3] AS sales)
        FROM ({build_spec_sql("normalize_panel")}) p
        JOIN '{tmp_path}/weights.parquet' w ON [p.pchc, p.city] IS NOT DISTINCT FROM [w.pchc, w.city]
    """
    spec_rows = run_sql(
        build_spec_sql("city_growth", normalize_panel=weighted_panel_sql), damaged_dir
    ).to_pylist()
    expected = {
        tuple(row[name] for name in GROWTH_KEY): row["growth"] for row in spec_rows
    }
    actual = {row[:-1]: row.growth[2] for row in reweighted.growth.collect()}
    assert len(set(actual.values())) > 20 and actual == pytest.approx(
        {key: expected[key] for key in actual}
    )


def test_replicates_centre_on_point_estimate_without_bias_correction(
    reweighted, damaged_dir
):
    intervals = bootstrap.intervals(
        reweighted.city_totals, reweighted.replicate_totals, 0.9
    ).toArrow()
    totals_sql = f"""
        SELECT if(grouping(city) = 1, 'national', 'city') AS level, quarter, province, city, sum(sales) AS sales
        FROM ({build_spec_sql("project_universe")})
        GROUP BY GROUPING SETS ((quarter, province, city), (quarter))
    """
    assert_same_rows(
        intervals.select(["level", "quarter", "province", "city", "sales"]),
        run_sql(totals_sql, damaged_dir),
    )
    intervals_pdf = intervals.to_pandas().query("quarter in ('2020Q1', '2020Q2')")
    assert (
        (intervals_pdf.lower < intervals_pdf.sales)
        & (intervals_pdf.sales < intervals_pdf.upper)
    ).all()
    # Allow more bias at city level: an estimate can jump when growth near a bound crosses it and is reset.
    max_standardized_bias = (
        (intervals_pdf.bias.abs() / intervals_pdf.std_error)
        .groupby(intervals_pdf.level)
        .max()
    )
    assert max_standardized_bias["national"] < 0.5 and max_standardized_bias["city"] < 1


def test_bootstrap_intervals_achieve_nominal_coverage(spark, tmp_path):
    """Each of 150 panel cities is the donor for one unsampled city with true sales of 800 (40 sites averaging 20)."""
    rng, city_ids = random.Random(9), range(150)
    panel_sites = [(f"panel {n}", f"{n}-{k}") for n in city_ids for k in range(40)]
    lines = [
        make_feed_line(sales=rng.gammavariate(4, 5), city=city, pchc=pchc)
        for city, pchc in panel_sites
    ]
    register = [
        make_site(f"{kind} {n}", 100.0 + n, city=f"{kind} {n}")
        for n in city_ids
        for kind in ("panel", "twin")
    ]
    input_dir = write_inputs(tmp_path, panel_feed=lines, site_register=register)
    unsampled_pdf = (
        bootstrap.bootstrap_projection_intervals(spark, input_dir)
        .filter("city LIKE 'twin%'")
        .toPandas()
    )
    assert (
        len(unsampled_pdf) == 150
        and 0.82
        <= ((unsampled_pdf.lower <= 800) & (800 <= unsampled_pdf.upper)).mean()
        <= 0.96
    )


def test_intervals_are_percentiles_of_replicates(spark):
    key_exprs = "'Q' AS quarter", "'P' AS province", "'C' AS city"
    replicates_df = make_dataframe(
        spark, "replicate int, sales double", enumerate([0, 10, 20, 30, 40])
    ).selectExpr("*", *key_exprs)
    intervals_df = bootstrap.intervals(
        spark.range(1).selectExpr("35D AS sales", *key_exprs), replicates_df, 0.5
    )
    expected = (35, 10, 30, -15, pytest.approx(250**0.5))
    assert (
        values(intervals_df, "sales", "lower", "upper", "bias", "std_error")
        == [expected] * 2
    )


def test_site_level_shuffles_exclude_replicate_arrays(
    spark, as_if_large, configure, tmp_path, monkeypatch
):
    configure("spark.sql.adaptive.enabled", "false")
    shuffle_schemas = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args):
        nodes = [writer._df._jdf.queryExecution().executedPlan()]
        for node in nodes:
            nodes += [node.children().apply(n) for n in range(node.children().size())]
            if node.nodeName() == "Exchange":
                shuffle_schemas.append(node.schema().catalogString())
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    input_dir = write_inputs(
        tmp_path,
        panel_feed=[make_feed_line(), make_feed_line(pchc="S2")],
        site_register=[make_site("S1"), make_site("S2")],
    )
    bootstrap.bootstrap_projection_intervals(spark, input_dir)
    site_schemas = [schema for schema in shuffle_schemas if "pchc" in schema]
    assert site_schemas and not [
        schema for schema in site_schemas if "array<double>" in schema
    ]
