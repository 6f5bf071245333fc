"""Tests for models and approximate algorithms, covering accuracy on held-out years and reproducibility."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, translate, when

from tests.rows import FLOWS_SCHEMA, make_iso_df
from tests.support import (
    assert_same_rows,
    collect_as_pandas,
    run_reference_sql_as_pandas,
)
from tradegrain.analyses import sketches
from tradegrain.models import forecasts, misreporting, segments, weights
from tradegrain.plans import markets, predictions, records
from tradegrain.plans.study import Study
from tradegrain.sources.literals import literal_table

LINK_KEY = ["importer_iso", "exporter_iso", "cmd_code"]
SERIES_KEY = ["importer_iso", "exporter_iso", "heading"]


def test_weight_model_halves_error_of_median_price_baseline(spark, medium_dir):
    latest_pdf = run_reference_sql_as_pandas(medium_dir, "latest_reports")
    train_pdf = latest_pdf[latest_pdf["year"] < 2020]
    holdout_pdf = latest_pdf[latest_pdf["year"] >= 2020]
    result_pdf = collect_as_pandas(predictions.weight_model(spark, medium_dir)).merge(
        holdout_pdf, how="outer", validate="1:1"
    )
    assert (
        len(result_pdf) == len(holdout_pdf)
        and np.isfinite(np.log(result_pdf["predicted_wgt"])).all()
    )
    baseline_weights = (
        result_pdf["primary_value"]
        / (train_pdf["primary_value"] / train_pdf["net_wgt"]).median()
    )
    model_error, baseline_error = (
        np.log(estimate / result_pdf["net_wgt"]).abs().median()
        for estimate in (result_pdf["predicted_wgt"], baseline_weights)
    )
    assert model_error <= baseline_error / 2


def test_weight_model_has_no_target_leakage_and_handles_unseen_products(
    spark, awkward_dir
):
    is_holdout = col("year") >= 2020
    unseen_code = when(
        col("year") == 2023, translate("cmd_code", "0123456789", "9876543210")
    )
    latest_df = (
        Study(spark, awkward_dir)
        .latest()
        .withColumn("cmd_code", coalesce(unseen_code, "cmd_code"))
    )
    masked_df = latest_df.withColumn(
        "net_wgt", when(is_holdout, 1.0).otherwise(col("net_wgt"))
    ).repartition(3)
    predicted_rows = weights.predict_weights(latest_df, 2020).drop("net_wgt").collect()
    assert all(0 < row.predicted_wgt < math.inf for row in predicted_rows)
    assert_same_rows(
        weights.predict_weights(masked_df, 2020).drop("net_wgt"), predicted_rows
    )


def test_link_exit_model_meets_minimum_auc(spark, medium_dir):
    imports_pdf = run_reference_sql_as_pandas(medium_dir, "latest_imports")
    next_year_pdf = imports_pdf[imports_pdf["year"] == 2023]
    links_pdf = imports_pdf[imports_pdf["year"] == 2022]
    links_pdf = links_pdf[
        links_pdf["importer_iso"].isin(next_year_pdf["importer_iso"])
    ].merge(next_year_pdf, "left", LINK_KEY)
    result_pdf = collect_as_pandas(
        predictions.link_exit_model(spark, medium_dir)
    ).merge(links_pdf, "outer", LINK_KEY, validate="1:1")
    exited = result_pdf["exited"] == 1
    assert len(result_pdf) == len(links_pdf) and exited.equals(
        result_pdf["year_y"].isna()
    )
    assert result_pdf["exit_probability"].between(0, 1).all()
    auc = (
        result_pdf["exit_probability"].rank()[exited].mean() - (exited.sum() + 1) / 2
    ) / (~exited).sum()
    assert auc >= 0.63


def test_link_exit_model_has_no_target_leakage(spark, awkward_dir):
    imports_df = Study(spark, awkward_dir).imports()
    masked_df = imports_df.withColumn(
        "cmd_code", when(col("year") < 2023, col("cmd_code")).otherwise("999999")
    )
    expected_df, actual_df = (
        forecasts.predict_exit_probabilities(df, 2022).drop("exited")
        for df in (imports_df, masked_df)
    )
    assert_same_rows(actual_df, expected_df)


def test_forecasts_outperform_naive_baseline(spark, medium_dir):
    imports_pdf = run_reference_sql_as_pandas(medium_dir, "latest_imports")
    series_pdf = imports_pdf.assign(
        heading=imports_pdf["cmd_code"].str[:4]
    ).pivot_table("primary_value", SERIES_KEY, "year", "sum")
    series_pdf = series_pdf.dropna(subset=[2020])
    result_pdf = (
        collect_as_pandas(predictions.import_forecast(spark, medium_dir))
        .set_index([*SERIES_KEY, "year"])
        .unstack()
    )
    observed = series_pdf[[2021, 2022, 2023]].to_numpy()
    assert result_pdf.index.equals(series_pdf.index) and np.allclose(
        result_pdf["actual_value"], observed, equal_nan=True
    )
    assert np.isfinite(np.log(result_pdf["forecast_value"])).all(axis=None)
    estimates = result_pdf["forecast_value"].to_numpy(), series_pdf[[2020]].to_numpy()
    model_error, baseline_error = (
        np.nanmean(np.abs(np.log(estimate / observed))) for estimate in estimates
    )
    assert model_error <= 0.97 * baseline_error


def test_forecasts_have_no_target_leakage(spark, awkward_dir):
    imports_df = Study(spark, awkward_dir).imports()
    train_df = imports_df.where("year <= 2020").repartition(3)
    expected_df, actual_df = (
        forecasts.forecast_imports(df, 2020).drop("actual_value")
        for df in (imports_df, train_df)
    )
    assert_same_rows(actual_df, expected_df)


def test_exporter_profiles_are_assigned_to_nearest_centroid(spark, awkward_dir):
    sales_pdf = run_reference_sql_as_pandas(awkward_dir, "heading_flows").pivot_table(
        "value", ["exporter_iso", "year"], "heading", "sum"
    )
    profiles_pdf = sales_pdf.div(sales_pdf.sum(axis=1), axis=0).fillna(0)
    result_df = markets.exporter_segments(spark, awkward_dir)
    result_pdf = (
        collect_as_pandas(result_df).set_index(["exporter_iso", "year"]).sort_index()
    )
    centroids = profiles_pdf.groupby(result_pdf["segment"]).mean()
    distances = np.linalg.norm(
        profiles_pdf.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert np.allclose(result_pdf["total_value"], sales_pdf.sum(axis=1))
    assert np.allclose(result_pdf["distance"], distances.min(axis=1))
    assert_same_rows(
        segments.segment_exporters(Study(spark, awkward_dir).flows().repartition(3)),
        result_df,
    )


@pytest.mark.parametrize("kinds", [1, 3])
def test_segment_count_is_capped_by_distinct_profiles(spark, kinds):
    rows = [(2000 + i, "AAA", "BBB", f"440{i % kinds}10", 1.0 + i) for i in range(12)]
    actual_df = segments.segment_exporters(
        literal_table(spark, rows, FLOWS_SCHEMA)
    ).select("segment", "distance")
    assert_same_rows(
        actual_df, [(segment, 0.0) for segment in range(1, kinds + 1)] * (12 // kinds)
    )


def test_injected_anomalies_are_flagged_with_correct_signal(spark):
    rng, rows = random.Random(6), []
    anomalies = {
        (3, 2005): "mirror_gap",
        (7, 2006): "unit_value",
        (11, 2009): "sudden_change",
    }
    for link in range(30):
        for year in range(2000, 2010):
            signal = anomalies.get((link, year))
            value = (
                (link + 1)
                * rng.lognormvariate(8, 0.2)
                * (50 if signal == "sudden_change" else 1)
            )
            export_value = (
                value
                * rng.lognormvariate(-0.1, 0.1)
                / (8 if signal == "mirror_gap" else 1)
            )
            weight = (
                value
                * rng.lognormvariate(1, 0.2)
                * (1000 if signal == "unit_value" else 1)
            )
            rows.append(
                (year, f"E{link}", "IMP", "440310", value, export_value, value, weight)
            )
    rows.append((2000, "E3", "IMP", "999999", 1.0, None, 1.0, None))
    flows_df = literal_table(
        spark,
        rows,
        f"{FLOWS_SCHEMA}, value_exp double, value_imp double, net_wgt double",
    )
    scored_df = misreporting.score_misreporting(flows_df, make_iso_df(spark, "E3"))
    assert (
        scored_df.where(
            "score >= 0 AND value_at_stake BETWEEN 0 AND trade_value"
        ).count()
        == len(rows) - 1
    )
    assert_same_rows(
        scored_df.where("NOT is_scored").select("cmd_code", "score", "needs_audit"),
        [("999999", None, None)],
    )
    flagged_df = scored_df.where("needs_audit").select(
        "exporter_iso", "year", "main_signal", "risky_origin"
    )
    assert_same_rows(
        flagged_df,
        [
            (f"E{link}", year, signal, link == 3)
            for (link, year), signal in anomalies.items()
        ],
    )


def test_sparse_products_fall_back_to_broader_peer_group(spark):
    rng, rows = random.Random(7), []
    for code, num_links in (
        ("440310", 40),
        ("440399", 9),
        ("449999", 3),
        ("990000", 1),
    ):
        for link in range(num_links):
            gap = 1e6 if link == 0 and num_links < 10 else rng.lognormvariate(0, 0.1)
            rows.append((2000, f"E{link}", "IMP", code, 100.0, 100 / gap, 100.0, None))
    flows_df = literal_table(
        spark,
        rows,
        f"{FLOWS_SCHEMA}, value_exp double, value_imp double, net_wgt double",
    )
    flagged_df = misreporting.score_misreporting(flows_df, make_iso_df(spark)).where(
        "needs_audit"
    )
    assert_same_rows(
        flagged_df.select("exporter_iso", "cmd_code"),
        [("E0", c) for c in ("440399", "449999", "990000")],
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_percentiles_are_input_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    imports_pdf = run_reference_sql_as_pandas(data_dir, "clean_trade").query(
        "flow_code == 'M'"
    )
    groups = dict(list(imports_pdf.groupby(imports_pdf["cmd_code"].str[:4]))) | {
        "(all)": imports_pdf
    }
    actual = markets.approx_outlier_cutoffs(spark, data_dir).collect()
    assert len(actual) == 4 * sum(
        group[["net_wgt", "primary_value"]].notna().any().sum()
        for group in groups.values()
    )
    for row in actual:
        # pandas cannot distinguish NaN from null, so use the exact count to determine how many NaN values to keep.
        sorted_values = np.sort(groups[row.heading][row.measure])[: row.value_count]
        start, end = (
            np.searchsorted(sorted_values, row.estimate, side)
            for side in ("left", "right")
        )
        target_rank = (row.value_count - 1) * row.percentile / 100
        tolerance = 0.005 * row.value_count + 1
        assert start < end and start - tolerance <= target_rank <= end - 1 + tolerance


def test_approx_percentiles_order_nan_above_infinity(spark):
    values = [1.0] * 20 + [math.inf] * 40 + [math.nan] * 40 + [None]
    schema = "cmd_code string, net_wgt double, primary_value double"
    df = literal_table(spark, [(None, value, None) for value in values], schema)
    actual_df = sketches.approximate_percentiles(df).select(
        "percentile", "value_count", "estimate"
    )
    assert_same_rows(
        actual_df,
        [(5, 100, 1.0), (25, 100, math.inf), (50, 100, math.inf), (75, 100, math.nan)],
    )


def test_approx_distinct_link_counts_are_within_tolerance(spark, medium_dir):
    links_pdf = run_reference_sql_as_pandas(medium_dir, "conditional_literal").dropna(
        subset=["cmd_code"]
    )
    expected = {}
    for period in (links_pdf["period"], "(all)"):
        for chapter in (links_pdf["cmd_code"].str[:2], "(all)"):
            distinct_pdf = (
                links_pdf[LINK_KEY]
                .assign(period=period, chapter=chapter)
                .drop_duplicates()
            )
            expected |= distinct_pdf.groupby(["period", "chapter"]).size().to_dict()
    actual = {
        (row.period, row.chapter): row.links
        for row in markets.approx_distinct_links(spark, medium_dir).collect()
    }
    assert actual == pytest.approx(expected, rel=0.05)


def test_heavy_hitter_export_lines_are_complete_and_exact(spark, awkward_dir):
    imports_pdf = run_reference_sql_as_pandas(awkward_dir, "latest_imports")
    line_totals = imports_pdf.groupby(
        ["exporter_iso", imports_pdf["cmd_code"].str[:4]]
    )["primary_value"].sum()
    expected = [
        (*key, value)
        for key, value in line_totals.items()
        if value >= 0.0015 * line_totals.sum()
    ]
    assert_same_rows(markets.heavy_export_lines(spark, awkward_dir), expected)


def test_sample_keeps_all_rows_for_ten_percent_of_corridors(spark, medium_dir):
    def get_corridor_key(row):
        return frozenset((row.reporter_iso, row.partner_iso))

    latest_df = records.latest_reports(spark, medium_dir)
    all_rows = latest_df.collect()
    sampled_rows = records.corridor_sample(spark, medium_dir).collect()
    num_corridors = len(set(map(get_corridor_key, all_rows)))
    sampled_corridors = set(map(get_corridor_key, sampled_rows))
    assert (
        abs(len(sampled_corridors) - num_corridors / 10)
        <= 1.2 * math.sqrt(num_corridors) + 1
    )
    assert_same_rows(
        sampled_rows,
        [row for row in all_rows if get_corridor_key(row) in sampled_corridors],
    )
    assert_same_rows(
        sketches.sample_corridors(latest_df.where("year = 2010")),
        [r for r in sampled_rows if r.year == 2010],
    )
