"""Poisson pseudo-maximum likelihood (PPML) regression of imports on policy, with link and exporter-year fixed effects.

Given the other parameters, a link's fixed effect only allocates its total across its years. Links with the
same exporter, observable years and start year can therefore be aggregated without changing the estimate.
Newton's method runs on those aggregates, with one distributed pass per iteration.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_remove,
    arrays_zip,
    bool_or,
    col,
    collect_list,
    lit,
    log,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    zip_with,
)

from tradegrain.analyses.links import in_force
from tradegrain.concurrency import map_concurrently
from tradegrain.functions.measures import null_to_zero, sum_where
from tradegrain.models import link_year
from tradegrain.models.estimation import ConvergenceError, sum_each
from tradegrain.operators.joins import broadcast_if_small
from tradegrain.scratch import LoopState, checkpoint, materialize
from tradegrain.sources.literals import literal_table

_BLOCK_KEY = ("data_set", "exporter_iso")
_SEPARATION_SCHEMA = "year_group array<int>, caps boolean, floors boolean"
_DIRECTION_SCHEMA = "follow array<double>, move array<double>, information double, score double, misfit double"
_SCHEMA = "data_set string, observations bigint, zero_rows bigint, coefficient double, percent_effect double"


def estimate_poisson_policy_effect(
    observable_links: DataFrame,
    years: range,
    tolerance: float = 1e-6,
    max_steps: int = 100,
) -> DataFrame:
    """Estimate the policy coefficient per data set. It is null if the likelihood has no unique finite maximum.

    ``observable_links`` comes from ``analyses.links.with_observable_years``.
    """
    spark = observable_links.sparkSession
    patterns = link_year.partition_by_block(
        _aggregate_link_patterns(observable_links, years),
        _BLOCK_KEY,
        ["observed", "policy"],
    )
    separation = link_year.reduce_blocks(
        patterns,
        _BLOCK_KEY,
        _year_effect_bounds,
        _check_separation,
        _SEPARATION_SCHEMA,
        np.minimum,
    )
    patterns = checkpoint(
        patterns.join(broadcast_if_small(separation), list(_BLOCK_KEY))
    )
    effects = materialize(_initial_effects(patterns))
    data_sets = patterns.groupBy("data_set").agg(
        F.sum("rows").alias("rows"),
        F.sum("zero_rows").alias("zero_rows"),
        (bool_or("caps") & bool_or("floors")).alias("has_maximum"),
    )

    def fit(stats: Row) -> tuple:
        base_fields = stats.data_set, stats.rows, stats.zero_rows
        if not stats.has_maximum:
            return *base_fields, None, None
        in_data_set = col("data_set") == stats.data_set
        coefficient = _fit_newton(
            patterns.where(in_data_set),
            effects.where(in_data_set),
            tolerance,
            max_steps,
        )
        return *base_fields, coefficient, 100 * math.expm1(coefficient)

    return literal_table(
        spark, map_concurrently(spark, fit, data_sets.collect()), _SCHEMA
    )


def _aggregate_link_patterns(links: DataFrame, years: range) -> DataFrame:
    values = sum_each(
        f"coalesce(try_element_at(`values`, {year}), 0)" for year in years
    )
    return (
        links.groupBy(*_BLOCK_KEY, "years", "start_year")
        .agg(
            values.alias("values"),
            F.sum(size("years")).alias("rows"),
            F.sum(size("years") - size("values")).alias("zero_rows"),
        )
        .withColumn(
            "observed",
            link_year.array_per_year(years, lambda year: array_contains("years", year)),
        )
        .withColumn("policy", link_year.array_per_year(years, in_force))
        .drop("years", "start_year")
    )


def _year_effect_bounds(patterns: pd.DataFrame) -> np.ndarray:
    """Compute upper bounds on the change in year t's effect relative to year s's as the coefficient moves by +1 or -1.

    The likelihood is non-decreasing along a direction that preserves the fit of positive flows and lowers only zeros.
    Every link that trades in s and is observed in t constrains such a direction. The result has axes (sign, s, t).
    """
    has_trade = link_year.column_to_matrix(patterns, "values") > 0
    observed = link_year.column_to_matrix(patterns, "observed")
    policy = link_year.column_to_matrix(patterns, "policy")
    bounds = np.full((2, has_trade.shape[1], has_trade.shape[1]), np.inf)
    for policy_s, policy_t in ((0, 0), (0, 1), (1, 0), (1, 1)):
        has_link = (has_trade & (policy == policy_s)).T.astype(float) @ (
            observed & (policy == policy_t)
        ).astype(float) > 0
        bounds = np.minimum(
            bounds,
            [
                np.where(has_link, sign * (policy_s - policy_t), np.inf)
                for sign in (1, -1)
            ],
        )
    return bounds


def _check_separation(bounds: np.ndarray) -> dict:
    """Check whether this exporter bounds the coefficient, and group its years into strongly connected components.

    A negative cycle in the constraint graph rules out divergence in that direction. A zero outside the component of
    the link's trading years is fitted perfectly in the limit and carries no information (Correia et al., 2019).
    """
    num_years = bounds.shape[1]
    for via in range(num_years):
        bounds = np.minimum(bounds, bounds[:, :, via, None] + bounds[:, None, via, :])
    bounded_above, bounded_below = (np.diagonal(bounds, axis1=1, axis2=2) < 0).any(
        axis=1
    )
    reachable = np.isfinite(bounds[0]) | np.eye(num_years, dtype=bool)
    return {
        "year_group": (reachable & reachable.T).argmax(axis=1).tolist(),
        "caps": bounded_above,
        "floors": bounded_below,
    }


def _initial_effects(patterns: DataFrame) -> DataFrame:
    """Initialize each exporter-year effect to the log ratio of its total to the sum of its observed links' means."""
    total = aggregate("values", lit(0.0), lambda acc, value: acc + value)
    yearly = (
        patterns.withColumn("mean", total / size(array_remove("observed", False)))
        .select(*_BLOCK_KEY, "mean", posexplode(arrays_zip("values", "observed")))
        .groupBy(*_BLOCK_KEY, "pos")
        .agg(
            null_to_zero(
                log(
                    try_divide(
                        F.sum("col.values"), sum_where(col("col.observed"), "mean")
                    )
                )
            ).alias("log")
        )
    )
    return yearly.groupBy(*_BLOCK_KEY).agg(
        sort_array(collect_list(struct("pos", "log")))["log"].alias("effects")
    )


def _fit_newton(
    patterns: DataFrame, effects: DataFrame, tolerance: float, max_steps: int
) -> float:
    """Fit one data set's coefficient by Newton's method, keeping the exporter-year effects in a DataFrame."""
    coefficient, loop = 0.0, LoopState()
    stepped_effects = zip_with("effects", "move", lambda effect, delta: effect + delta)
    totals = {name: F.sum(name) for name in ("score", "information", "misfit")}
    for _ in range(max_steps):
        compute_products = partial(_working_products, coefficient=coefficient)
        directions = link_year.reduce_blocks(
            patterns.join(effects, list(_BLOCK_KEY)),
            _BLOCK_KEY,
            compute_products,
            _newton_direction,
            _DIRECTION_SCHEMA,
        )
        directions, metrics = loop.advance(
            directions.join(effects, list(_BLOCK_KEY)), **totals
        )
        step = metrics["score"] / metrics["information"]
        step *= _damping_factor(abs(step))
        coefficient += step
        # Near the maximum, the error left after a Newton step is about the squared length of that step.
        if step**2 + metrics["misfit"] / metrics["information"] <= tolerance:
            return coefficient
        adjusted = zip_with(
            stepped_effects,
            "follow",
            lambda effect, sensitivity: effect - step * sensitivity,
        )
        effects = directions.select(*_BLOCK_KEY, adjusted.alias("effects"))
    raise ConvergenceError(f"the Poisson fit did not settle in {max_steps} steps")


def _working_products(patterns: pd.DataFrame, coefficient: float) -> np.ndarray:
    """Compute the cross-products of the weighted least-squares problem for one Newton step."""
    values = link_year.column_to_matrix(patterns, "values")
    policy = link_year.column_to_matrix(patterns, "policy")
    groups = patterns["year_group"].iloc[0]
    informative = link_year.column_to_matrix(patterns, "observed") & (
        groups == groups[values.argmax(axis=1)][:, None]
    )
    rates = np.exp(
        np.where(
            informative, coefficient * policy + patterns["effects"].iloc[0], -np.inf
        )
    )
    expected = (
        values.sum(axis=1, keepdims=True) * rates / rates.sum(axis=1, keepdims=True)
    )
    working_residuals = (values - expected) / np.where(expected > 0, expected, 1.0)
    return link_year.cross_products(
        expected, np.stack([policy, working_residuals], axis=2)
    )


def _newton_direction(products: np.ndarray) -> dict:
    """Compute the step in one exporter's effects at a fixed coefficient (``move``) and their sensitivity to it (``follow``)."""
    (sensitivity, step), residual_products = link_year.absorb_year_effects(products, 2)
    sums = {
        "information": residual_products[0, 0],
        "score": residual_products[0, 1],
        "misfit": step @ products[:-2, -1],
    }
    return {"follow": sensitivity, "move": step * _damping_factor(np.ptp(step)), **sums}


def _damping_factor(max_change: float) -> float:
    """Return the safe fraction of a Newton step that changes log expectations by up to ``max_change``."""
    return math.log1p(max_change) / max_change if max_change > 1 else 1.0
