"""Synthetic controls: compare each regulating importer with a weighted combination of importers without a law.

The optimal combination never needs more donors than there are years. Each importer therefore keeps a small
active set, Spark scans the donor pool for the candidates that would improve it most, and the weights are
refitted. The scan also bounds the optimality gap, which serves as the stopping criterion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    log,
    row_number,
    size,
    sort_array,
    struct,
)

from tradegrain.models.estimation import ConvergenceError
from tradegrain.scratch import materialize
from tradegrain.sources.literals import literal_table

_SCHEMA = """
    importer_iso string, start_year int, donor_isos array<string>, donor_weights array<double>,
    fit_error double, effect double
"""


@dataclass
class _SyntheticControl:
    """A regulating importer, its number of pre-treatment years (``before``), and its current donors and weights."""

    iso: str
    start_year: int
    before: int
    series: np.ndarray
    donors: dict[str, np.ndarray] = field(default_factory=dict)
    weights: np.ndarray | None = None

    def gaps_to(self, donors: np.ndarray) -> np.ndarray:
        gaps = self.series - donors
        return gaps - gaps[:, : self.before].mean(axis=1, keepdims=True)

    def gap(self) -> np.ndarray:
        return self.weights @ self.gaps_to(np.array(list(self.donors.values())))

    def promise(self, donors: np.ndarray) -> np.ndarray:
        """Score candidate donors (higher is better). Once fitted, the top score bounds the achievable error reduction."""
        gaps = self.gaps_to(donors)[:, : self.before]
        if not self.donors:
            return 1 + 1 / (1 + _rms(gaps))
        gap = self.gap()[: self.before]
        return np.minimum(
            (gap - gaps) @ gap / self.before / (_rms(gap) or 1.0), _rms(gap)
        )

    def refit(self, candidates: dict[str, np.ndarray]) -> None:
        donors = dict(sorted((self.donors | candidates).items()))
        weights = min_norm_weights(
            self.gaps_to(np.array(list(donors.values())))[:, : self.before]
        )
        self.donors = {
            iso: series
            for (iso, series), weight in zip(donors.items(), weights)
            if weight > 0
        }
        self.weights = weights[weights > 0]

    def summary(self) -> tuple:
        pre_gap, post_gap = np.split(self.gap(), [self.before])
        return (
            self.iso,
            self.start_year,
            list(self.donors),
            self.weights.tolist(),
            _rms(pre_gap),
            post_gap.mean(),
        )


def fit_synthetic_controls(
    regulated_panel: DataFrame,
    years: range,
    tolerance: float = 1e-6,
    batch_size: int = 128,
    max_searches: int = 200,
) -> DataFrame:
    """Return the donors, pre-treatment RMSE and mean post-treatment gap per regulating importer with a complete series."""
    series = materialize(_complete_series(regulated_panel, years))
    # Safe to collect: only the configured regulating countries have a start year.
    treated = series.where(col("start_year").between(years[0] + 2, years[-1])).collect()
    matches = [
        _SyntheticControl(iso, start, start - years[0], np.array(values))
        for iso, start, values in treated
    ]
    donors = series.where(col("start_year").isNull()).drop("start_year")
    rank_window = Window.partitionBy("match").orderBy(desc("promise"), "importer_iso")
    for _ in range(max_searches):
        search = partial(_find_candidate_donors, matches=matches, tolerance=tolerance)
        candidates = donors.mapInPandas(
            search,
            "importer_iso string, series array<double>, match int, promise double",
        )
        best = (
            candidates.withColumn("place", row_number().over(rank_window))
            .where(col("place") <= batch_size)
            .collect()
        )
        if not best:
            return literal_table(
                series.sparkSession,
                [match.summary() for match in matches if match.donors],
                _SCHEMA,
            )
        for index in {row.match for row in best}:
            matches[index].refit(
                {
                    row.importer_iso: np.array(row.series)
                    for row in best
                    if row.match == index
                }
            )
    raise ConvergenceError(f"the donor search did not settle in {max_searches} passes")


def _complete_series(panel: DataFrame, years: range) -> DataFrame:
    yearly = panel.groupBy("importer_iso", "year").agg(
        F.min("start_year").alias("start_year"),
        log(F.sum("primary_value")).alias("level"),
    )
    series = sort_array(collect_list(struct("year", "level")))["level"]
    importers = yearly.groupBy("importer_iso").agg(
        F.min("start_year").alias("start_year"), series.alias("series")
    )
    return importers.where(size("series") == len(years))


def _find_candidate_donors(
    batches: Iterator[pd.DataFrame], matches: list[_SyntheticControl], tolerance: float
) -> Iterator[pd.DataFrame]:
    for donors in batches:
        series = np.stack(donors["series"].to_numpy())
        for index, match in enumerate(matches):
            scored = donors.assign(match=index, promise=match.promise(series))
            yield scored[
                (scored["promise"] > tolerance)
                & ~scored["importer_iso"].isin(match.donors)
            ]


def _rms(values: np.ndarray) -> np.ndarray:
    return np.sqrt((values**2).mean(axis=-1))


def min_norm_weights(points: np.ndarray) -> np.ndarray:
    """Return non-negative weights summing to 1 that minimize the norm of the combined ``points`` (Wolfe, 1976)."""
    weights = np.zeros(len(points))
    weights[_rms(points).argmin()] = 1.0
    while True:
        current_point = weights @ points
        trial = weights.copy()
        active = np.union1d(np.flatnonzero(weights), (points @ current_point).argmin())
        while True:
            other_weights = np.linalg.lstsq(
                (points[active[1:]] - points[active[0]]).T,
                -points[active[0]],
                rcond=None,
            )[0]
            unconstrained = np.append(1 - other_weights.sum(), other_weights)
            negative = unconstrained < 0
            if not negative.any():
                trial[active] = unconstrained
                break
            # Step towards the unconstrained optimum until a weight reaches zero, then drop that point from the active set.
            step_limits = (
                trial[active][negative] / (trial[active] - unconstrained)[negative]
            )
            trial[active] += step_limits.min() * (unconstrained - trial[active])
            dropped = active[negative][step_limits.argmin()]
            trial[dropped], active = 0.0, active[active != dropped]
        if not _rms(trial @ points) < _rms(current_point) - 1e-15:
            return weights
        weights = trial
