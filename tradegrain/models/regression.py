"""OLS regression of log imports on policy, with link and product-year fixed effects."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import try_element_at

from tradegrain.models import estimation, link_year
from tradegrain.operators.joins import broadcast_if_small, with_membership_flag
from tradegrain.sources.literals import literal_table

TERMS = ("policy", "policy_risky")
_BLOCK_KEY = ("data_set", "cmd_code")
_VARIABLE_COUNT = len(TERMS) + 1
_SCHEMA = "data_set string, term string, observations bigint, coefficient double, std_error double"


def estimate_policy_effects(
    links: DataFrame, risky_exporters: DataFrame, years: range
) -> DataFrame:
    """Estimate the coefficient and importer-clustered standard error for each data set and term.

    ``links`` comes from ``analyses.links.link_series``. The first pass estimates the product-year
    fixed effects; the second sums the residual cross-products per importer.
    """
    links = with_membership_flag(links, "exporter_iso", risky_exporters, "risky")
    links = link_year.partition_by_block(
        links, _BLOCK_KEY, ["importer_iso", "exporter_iso"]
    ).select(
        *_BLOCK_KEY,
        "importer_iso",
        "start_year",
        "risky",
        link_year.array_per_year(
            years, lambda year: try_element_at("values", year)
        ).alias("values"),
    )
    effects = link_year.reduce_blocks(
        links,
        _BLOCK_KEY,
        lambda batch: link_year.cross_products(*_build_design_matrix(batch, years)),
        lambda products: {
            "effects": link_year.absorb_year_effects(products, _VARIABLE_COUNT)[
                0
            ].ravel()
        },
        "effects array<double>",
    )
    total = estimation.sum_each(
        estimation.elements("sums", _VARIABLE_COUNT**2)
    ).alias("sums")
    by_importer = (
        links.join(broadcast_if_small(effects), list(_BLOCK_KEY))
        .mapInPandas(
            partial(_importer_sums, years=years),
            "data_set string, importer_iso string, sums array<double>",
        )
        .groupBy("data_set", "importer_iso")
        .agg(total)
    )
    # An importer's score is linear in its sums, so their cross-products give the score cross-products for any coefficients.
    moments = estimation.elements("sums", len(TERMS) * _VARIABLE_COUNT)
    fit_stats = by_importer.groupBy("data_set").agg(
        total, estimation.sum_products(moments).alias("moment_products")
    )
    return literal_table(
        links.sparkSession,
        [row for stats in fit_stats.collect() for row in _compute_estimates(*stats)],
        _SCHEMA,
    )


def _build_design_matrix(
    links: pd.DataFrame, years: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return 0/1 weights marking each link's trading years, and the stacked regressors and outcome."""
    outcome = np.log(link_year.column_to_matrix(links, "values"))
    policy = np.asarray(years) >= links["start_year"].to_numpy(float)[:, None]
    variables = np.stack(
        [policy, policy & links["risky"].to_numpy()[:, None], np.nan_to_num(outcome)],
        axis=2,
    )
    return np.isfinite(outcome).astype(float), variables


def _importer_sums(
    batches: Iterator[pd.DataFrame], years: range
) -> Iterator[pd.DataFrame]:
    """Yield partial sums per importer: term-by-variable residual cross-products, then term counts and the row count."""
    for links in batches:
        weights, variables = _build_design_matrix(links, years)
        effects = (
            link_year.column_to_matrix(links, "effects")
            .reshape(len(links), _VARIABLE_COUNT, -1)
            .swapaxes(1, 2)
        )
        residuals = link_year.demean_by_link(weights, variables - effects)
        products = np.einsum(
            "lt,ltk,ltj->lkj", weights, residuals[:, :, :-1], residuals
        ).reshape(len(links), -1)
        counts = np.einsum("lt,ltk->lk", weights, variables[:, :, :-1])
        sums = pd.DataFrame(np.column_stack([products, counts, weights.sum(axis=1)]))
        sums = sums.groupby([links["data_set"], links["importer_iso"]]).sum()
        yield sums.index.to_frame(index=False).assign(sums=list(sums.to_numpy()))


def _compute_estimates(
    data_set: str, sums: list[float], moment_products: list[list[float]]
) -> list[tuple]:
    sums = np.reshape(sums, (_VARIABLE_COUNT, _VARIABLE_COUNT))
    inverse, identified = estimation.invert(sums[:-1, :-1], raw_squares=sums[-1, :-1])
    coefficients = inverse @ sums[:-1, -1]
    score_transform = np.kron(np.eye(len(TERMS)), np.append(-coefficients, 1.0))
    std_errors = estimation.sandwich_errors(
        inverse, score_transform @ np.array(moment_products) @ score_transform.T
    )
    estimates = estimation.estimates(coefficients, std_errors, identified)
    return [
        (data_set, term, int(sums[-1, -1]), *estimate)
        for term, estimate in zip(TERMS, estimates)
    ]
