"""Permutation test for the triple difference: how often randomly chosen importers show an effect at least as large.

Each permutation reassigns every regulator's start years to a random importer. The effect depends on the panel only
through counts and sums of log values, so these are pre-aggregated once per importer and distinct schedule of start
years (members of a bloc share a schedule). Each permutation then needs a few dozen rows, regardless of panel size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
)

from tradegrain.analyses import effects
from tradegrain.analyses.links import PLACEBO, REGULATED
from tradegrain.functions.measures import null_to_zero, sum_where
from tradegrain.operators.joins import (
    broadcast_if_small,
    broadcast_if_small_with_metrics,
)
from tradegrain.operators.ordering import with_row_number
from tradegrain.scratch import materialize, materialize_with_metrics

# A permuted effect within this tolerance of the observed effect counts as a tie.
_TIE_TOLERANCE = 1e-9

# The aggregates needed to compute an effect, per data set and period (before or after the start year).
_CELLS = list(product((REGULATED, PLACEBO), ("before", "after"), ("rows", "log_sum")))


def permutation_test(
    panel: DataFrame, starts: DataFrame, draws: int = 10_000, seed: int = 0
) -> DataFrame:
    """Return the ``net_effect`` and its two-sided permutation ``p_value`` for each ``start_year``.

    ``starts`` holds the first year of a law per data set, importer and product. Each draw permutes all importers in
    the panel, identically in both data sets. Draws with an undefined effect are excluded and the observed assignment
    is included, so ``p_value`` is never zero; it is null only when the effect is null. With ``n`` valid draws, its
    standard error is at most ``0.5 / sqrt(n)``.
    """
    sums = materialize(effects.aggregate_log_sums(panel, "importer_iso", "cmd_code"))
    observed, observed_metrics = materialize_with_metrics(
        effects.triple_difference_from_sums(sums).select("start_year", "net_effect"),
        years=collect_list("start_year"),
    )
    importers = with_row_number(
        sums.select("importer_iso").distinct(), ["importer_iso"], "importer"
    )
    importers, importer_metrics = materialize_with_metrics(importers, count=count("*"))
    starts = starts.filter(isnotnull("start_year")).join(
        importers, "importer_iso", "left_semi"
    )
    regulators, regulator_metrics = broadcast_if_small_with_metrics(
        _index_regulators(starts), count=count("*")
    )

    schedules = starts.join(regulators, "importer_iso").select(
        "schedule", "data_set", "cmd_code", "start_year"
    )
    covered_sums = sums.drop("start_year").join(
        broadcast_if_small(schedules.distinct()), ["data_set", "cmd_code"]
    )
    covered_sums = covered_sums.withColumnRenamed("start_year", "law_year").join(
        importers, "importer_iso"
    )
    roles = {"treated": col("law_year") == col("start_year"), "bound": lit(True)}
    schedule_sums = _cell_sums(
        covered_sums,
        ["importer", "schedule"],
        ["law_year"],
        observed_metrics["years"],
        roles,
    )
    totals = _cell_sums(
        sums.drop("start_year"), [], [], observed_metrics["years"], {"all": lit(True)}
    )

    permute = partial(
        _permute_regulators, seed, regulator_metrics["count"], importer_metrics["count"]
    )
    assignments = panel.sparkSession.range(draws).mapInArrow(
        permute, "draw long, regulator long, importer long"
    )
    draw_sums = assignments.join(regulators, "regulator").join(
        schedule_sums, ["importer", "schedule"]
    )
    draw_sums = draw_sums.groupBy("draw", "start_year").agg(
        *[F.sum(name).alias(name) for name in schedule_sums.columns[3:]]
    )
    effect = _difference_in_differences(REGULATED) - _difference_in_differences(PLACEBO)
    permuted = (
        draw_sums.join(totals, "start_year")
        .select("start_year", effect.alias("effect"))
        .join(observed, "start_year")
    )

    extreme_count = count_if(F.abs("effect") >= F.abs("net_effect") - _TIE_TOLERANCE)
    counts = permuted.groupBy("start_year").agg(
        extreme_count.alias("as_large"), count("effect").alias("defined")
    )
    p_value = when(
        isnotnull("net_effect"),
        (null_to_zero("as_large") + 1) / (null_to_zero("defined") + 1),
    )
    return observed.join(counts, "start_year", "left").select(
        "start_year", "net_effect", p_value.alias("p_value")
    )


def _index_regulators(starts: DataFrame) -> DataFrame:
    """Assign each regulating importer an index and a hash of its schedule of start years."""
    sorted_starts = sort_array(
        collect_list(struct("data_set", "cmd_code", "start_year"))
    )
    schedules = starts.groupBy("importer_iso").agg(
        sha2(to_json(sorted_starts), 256).alias("schedule")
    )
    return with_row_number(schedules, ["importer_iso"], "regulator")


def _cell_sums(
    sums: DataFrame,
    keys: list[str],
    condition_cols: list[str],
    start_years: list[int],
    roles: dict[str, Column],
) -> DataFrame:
    """Aggregate by ``keys`` and ``start_year`` into columns named ``<role>_<data set>_<before or after>_<measure>``."""
    yearly = sums.groupBy(*keys, *condition_cols, "data_set", "year").agg(
        *[F.sum(n).alias(n) for n in ("rows", "log_sum")]
    )
    period_col = when(col("year") >= col("start_year"), "after").otherwise("before")
    cells = [
        sum_where(
            condition & (col("data_set") == data_set) & (period_col == period), name
        ).alias(f"{role}_{data_set}_{period}_{name}")
        for role, condition in roles.items()
        for data_set, period, name in _CELLS
    ]
    exploded = yearly.withColumn(
        "start_year", explode(lit(start_years).cast("array<int>"))
    )
    return exploded.groupBy(*keys, "start_year").agg(*cells)


def _difference_in_differences(data_set: str) -> Column:
    """Build the difference-in-differences expression. Controls exclude rows covered by a law with any start year."""

    def mean_difference(period: str) -> Column:
        treated, covered, total = (
            [col(f"{role}_{data_set}_{period}_{name}") for name in ("log_sum", "rows")]
            for role in ("treated", "bound", "all")
        )
        return try_divide(*treated) - try_divide(
            total[0] - covered[0], total[1] - covered[1]
        )

    return mean_difference("after") - mean_difference("before")


def _permute_regulators(
    seed: int, regulators: int, importers: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sample a distinct importer for each regulator. Seeding per draw keeps task retries deterministic."""
    for batch in batches:
        draws = batch["id"].to_numpy()
        samples = [
            np.random.default_rng([seed, draw]).choice(
                importers, regulators, replace=False
            )
            for draw in draws
        ]
        regulator_indices = np.tile(np.arange(regulators), len(draws))
        arrays = [
            np.repeat(draws, regulators),
            regulator_indices + 1,
            np.concatenate(samples) + 1,
        ]
        yield pa.record_batch(arrays, ["draw", "regulator", "importer"])
