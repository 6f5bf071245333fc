"""Test the estimators against reference fits that encode fixed effects as explicit dummy variables."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import (
    array_union,
    col,
    expr,
    lit,
    map_keys,
    sort_array,
    when,
)

from tests.rows import make_iso_df
from tests.support import (
    assert_same_rows,
    collect_as_pandas,
    run_reference_sql_as_pandas,
)
from tradegrain.analyses import links
from tradegrain.models import bias, poisson, regression
from tradegrain.plans import discrepancies, policy
from tradegrain.plans.study import Study
from tradegrain.scratch import materialize
from tradegrain.sources.literals import literal_table

YEARS = range(2000, 2008)
PANEL_SCHEMA = """
    data_set string, year int, importer_iso string, exporter_iso string, cmd_code string,
    primary_value double, start_year int
"""
LINK_KEY = ["importer_iso", "exporter_iso", "cmd_code"]


def build_dummy_matrix(pdf: pd.DataFrame, *fixed_effects: list[str]) -> np.ndarray:
    return np.hstack(
        [
            pd.get_dummies(pdf.groupby(keys).ngroup()).to_numpy(float)
            for keys in fixed_effects
        ]
    )


def clustered_standard_errors(design, weights, scores, clusters):
    bread = np.linalg.pinv(design * np.sqrt(weights)[:, None], rcond=1e-10)
    bread = bread @ bread.T
    cluster_scores = (
        pd.DataFrame(design * scores[:, None])
        .groupby(clusters.to_numpy())
        .sum()
        .to_numpy()
    )
    return np.sqrt(((cluster_scores @ bread) ** 2).sum(axis=0))


def fit_reference_poisson(design, y):
    eta = np.log((y + y.mean()) / 2)
    for _ in range(40):
        mu = np.exp(eta)
        sqrt_weights = np.sqrt(mu)
        coefficients = np.linalg.lstsq(
            design * sqrt_weights[:, None],
            (eta + y / mu - 1) * sqrt_weights,
            rcond=1e-13,
        )[0]
        eta = np.maximum(design @ coefficients, -25)
    return coefficients, np.exp(eta)


def make_random_panel(
    seed, data_set, density, exporters="RST", starts=(2003, 2005, None, None)
):
    rng = np.random.default_rng(seed)
    return [
        (
            data_set,
            year,
            f"I{importer}",
            exporter,
            code,
            float(rng.lognormal(3 + importer, 1.5)),
            start_year,
        )
        for (importer, start_year), exporter, code, year in product(
            enumerate(starts), exporters, ["1", "2"], YEARS
        )
        if rng.random() < density
    ]


def test_regression_matches_least_squares_with_dummies(spark):
    panel_df = literal_table(
        spark,
        make_random_panel(1, "dense", 0.8) + make_random_panel(2, "sparse", 0.35),
        PANEL_SCHEMA,
    )
    expected = []
    for data_set, pdf in collect_as_pandas(panel_df).groupby("data_set"):
        is_treated = pdf["year"] >= pdf["start_year"]
        terms = np.column_stack([is_treated, is_treated & (pdf["exporter_iso"] == "R")])
        design = np.hstack(
            [terms, build_dummy_matrix(pdf, LINK_KEY, ["cmd_code", "year"])]
        )
        outcome = np.log(pdf["primary_value"])
        coefficients = np.linalg.lstsq(design, outcome, rcond=None)[0]
        residuals = outcome.to_numpy() - design @ coefficients
        std_errors = clustered_standard_errors(
            design, np.ones(len(pdf)), residuals, pdf["importer_iso"]
        )
        expected += [
            (data_set, term, len(pdf), coef, se)
            for term, coef, se in zip(regression.TERMS, coefficients, std_errors)
        ]
    assert_same_rows(
        regression.estimate_policy_effects(
            links.link_series(panel_df), make_iso_df(spark, "R"), YEARS
        ),
        expected,
        1e-7,
    )


def test_regression_returns_null_for_unidentified_terms(spark):
    rows = make_random_panel(3, "none risky", 1.0, exporters="ST") + make_random_panel(
        4, "all risky", 1.0, exporters="R"
    )
    rows += make_random_panel(
        5, "one start", 1.0, starts=(2003, 2003)
    ) + make_random_panel(6, "no law", 1.0, starts=(None,))
    result_df = regression.estimate_policy_effects(
        links.link_series(literal_table(spark, rows, PANEL_SCHEMA)),
        make_iso_df(spark, "R"),
        YEARS,
    )
    identified_df = result_df.where(
        "coefficient IS NOT NULL OR std_error IS NOT NULL"
    ).select("data_set", "term")
    assert_same_rows(
        identified_df, [("none risky", "policy"), ("one start", "policy_risky")]
    )


def test_poisson_matches_fit_with_dummies_and_is_scale_invariant(spark):
    data = make_random_panel(7, "dense", 0.7) + make_random_panel(8, "sparse", 0.2)
    data += [
        ("cents", *row[1:5], row[5] * 100, row[6]) for row in data if row[0] == "dense"
    ]
    panel_df = literal_table(spark, data, PANEL_SCHEMA)
    series_df = links.with_observable_years(
        links.link_series(panel_df), panel_df.where("data_set = 'sparse'")
    )
    series_df = series_df.withColumn(
        "years", sort_array(array_union("years", map_keys("values")))
    )
    expected = []
    for data_set, data in collect_as_pandas(links.balanced_panel(series_df)).groupby(
        "data_set"
    ):
        design = np.column_stack(
            [
                data["policy"],
                build_dummy_matrix(data, LINK_KEY, ["exporter_iso", "year"]),
            ]
        )
        coefficient = fit_reference_poisson(design, data["primary_value"].to_numpy())[
            0
        ][0]
        expected.append(
            (
                data_set,
                len(data),
                int(data["is_filled"].sum()),
                coefficient,
                100 * np.expm1(coefficient),
            )
        )
    assert_same_rows(
        poisson.estimate_poisson_policy_effect(series_df, YEARS), expected, 1e-5
    )


def test_poisson_returns_null_without_unique_finite_mle(spark):
    def is_treated(row):
        return row[6] is not None and row[1] >= row[6]

    rows = [
        row for row in make_random_panel(9, "trade stops", 1.0) if not is_treated(row)
    ]
    rows += [
        row
        for row in make_random_panel(10, "trade begins", 1.0)
        if is_treated(row) or row[6] is None
    ]
    rows += make_random_panel(
        11, "one start", 0.8, starts=(2003, 2003)
    ) + make_random_panel(12, "no law", 0.8, starts=(None,))
    series_df = links.link_series(literal_table(spark, rows, PANEL_SCHEMA)).withColumn(
        "years", lit(list(YEARS))
    )
    result_df = poisson.estimate_poisson_policy_effect(series_df, YEARS)
    assert_same_rows(
        result_df.select("coefficient", "percent_effect"), [(None, None)] * 4
    )


def with_missing_weights(shipments_df):
    """Add a product code and trade value, then null out ``kg`` for C's exports to regulated markets A and B from 2005."""
    is_weight_missing = expr(
        "importer_iso IN ('A', 'B') AND exporter_iso = 'C' AND year >= 2005"
    )
    flows_df = shipments_df.withColumns(
        {"cmd_code": lit("440310"), "trade_value": 3 * col("kg")}
    )
    return flows_df.withColumn("kg", when(~is_weight_missing, col("kg")))


@pytest.fixture(scope="module")
def without_the_laws(spark, medium_dir):
    return collect_as_pandas(policy.counterfactual_trade(spark, medium_dir))


def test_counterfactual_preserves_exporter_and_importer_totals(without_the_laws):
    result_pdf = without_the_laws
    assert (result_pdf["no_law_kg"] > 0).all() and not np.allclose(
        result_pdf["no_law_kg"], result_pdf["actual_kg"]
    )
    for iso_column in ("exporter_iso", "importer_iso"):
        totals_pdf = result_pdf.groupby(["item_code", "year", iso_column])[
            ["no_law_kg", "actual_kg"]
        ].sum()
        assert np.allclose(
            totals_pdf["no_law_kg"], totals_pdf["actual_kg"], rtol=1e-7, atol=0
        )


def test_counterfactual_removes_exactly_the_estimated_policy_effects(
    spark, medium_dir, without_the_laws
):
    """Net of policy effects, the counterfactual-to-actual ratio must be an exporter factor times an importer factor."""
    coefficients = dict(
        policy.structural_gravity(spark, medium_dir)
        .select("term", "coefficient")
        .collect()
    )
    cells_pdf = collect_as_pandas(
        policy._build_gravity_cells(Study(spark, medium_dir))
    ).query("kg > 0")
    assert any(coefficients.values()) and cells_pdf[list(coefficients)].isin(
        [0, 1]
    ).all(axis=None)
    cells_pdf["s"] = sum(
        (cells_pdf[term] == 1) * (value or 0) for term, value in coefficients.items()
    )
    joined_pdf = without_the_laws.merge(cells_pdf, how="outer")
    assert np.allclose(joined_pdf["actual_kg"], joined_pdf["kg"])
    for _, market_pdf in joined_pdf.groupby(["item_code", "year"]):
        dummies = build_dummy_matrix(market_pdf, ["exporter_iso"], ["importer_iso"])
        log_factors = (
            np.log(market_pdf["no_law_kg"] / market_pdf["kg"]) + market_pdf["s"]
        )
        assert np.allclose(
            dummies @ np.linalg.lstsq(dummies, log_factors, rcond=None)[0],
            log_factors,
            rtol=0,
            atol=1e-8,
        )
        assert np.allclose(
            market_pdf["no_law_kg"] @ dummies,
            market_pdf["kg"] @ dummies,
            rtol=1e-7,
            atol=0,
        )


def fit_ridge_biases(flows_pdf: pd.DataFrame) -> list[tuple]:
    exporter_dummies, importer_dummies = (
        pd.get_dummies(flows_pdf[column]) for column in ("exporter_iso", "importer_iso")
    )
    design = np.column_stack(
        [np.ones(len(flows_pdf)), -exporter_dummies.to_numpy(float), importer_dummies]
    )
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    log_gaps = np.log(flows_pdf["value_imp"] / flows_pdf["value_exp"])
    margin, *effects = np.linalg.solve(
        design.T @ design + penalty, design.T @ log_gaps
    ).tolist()
    export_bias = dict(zip(exporter_dummies, effects))
    import_bias = dict(zip(importer_dummies, effects[exporter_dummies.shape[1] :]))
    export_counts = exporter_dummies.sum().to_dict()
    import_counts = importer_dummies.sum().to_dict()
    return [
        (
            iso,
            export_counts.get(iso, 0),
            import_counts.get(iso, 0),
            export_bias.get(iso),
            import_bias.get(iso),
            margin,
        )
        for iso in {*export_bias, *import_bias}
    ]


def test_reporter_bias_matches_ridge_solution(spark, awkward_dir):
    flows_pdf = run_reference_sql_as_pandas(awkward_dir, "reconciled_flows").query(
        "reported_by == 'both'"
    )
    assert_same_rows(
        discrepancies.reporter_bias(spark, awkward_dir),
        fit_ridge_biases(flows_pdf),
        1e-8,
    )


def test_sharded_reporter_bias_matches_ridge_solution(spark):
    rows = [
        ("A", "B", 1.0, 2.0),
        ("A", "B", 1.0, 1.5),
        ("A", "C", 2.0, 1.0),
        ("B", "C", 3.0, 4.0),
    ]
    flows_df = literal_table(
        spark,
        rows,
        "exporter_iso string, importer_iso string, value_exp double, value_imp double",
    )
    result_df = bias.estimate_reporter_bias(
        flows_df.withColumn("reported_by", lit("both")), task_rows=1
    )
    assert_same_rows(result_df, fit_ridge_biases(collect_as_pandas(flows_df)), 1e-8)
