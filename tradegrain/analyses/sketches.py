"""Low-cost approximations with known error: sketches, heavy hitters and deterministic sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnan,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    nanvl,
    percentile_approx,
    when,
    xxhash64,
)

from tradegrain.functions.codes import (
    ALL_LABEL,
    chapter_of,
    heading_of,
    trader_role_columns,
)
from tradegrain.functions.hashing import unit_hash
from tradegrain.operators.panels import MEASURES
from tradegrain.operators.quantiles import unpivot_measures
from tradegrain.scratch import materialize_with_metrics


def approximate_percentiles(
    records: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate percentiles of both measures per heading and overall, with a rank error of at most ``n / accuracy``."""
    with_headings = records.withColumn(
        "heading", explode(array(heading_of(), lit(ALL_LABEL)))
    )
    values = unpivot_measures(with_headings, ["heading"], MEASURES).filter(
        isnotnull("heading") & isnotnull("value")
    )
    # The sketch cannot order NaN, so substitute infinity and use exact counts to distinguish the two afterwards.
    estimates = percentile_approx(
        nanvl("value", lit(math.inf)), [p / 100 for p in percentiles], accuracy
    )
    summary = values.groupBy("heading", "measure").agg(
        count("*").alias("value_count"),
        count_if(~isnan("value")).alias("ordered"),
        bool_or(col("value") == math.inf).alias("has_infinity"),
        map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
    )
    rank = (col("value_count") - 1) * col("percentile") / 100
    is_nan = (col("estimate") == math.inf) & (
        ~col("has_infinity") | (rank >= col("ordered"))
    )
    return summary.select(
        "*", explode("estimates").alias("percentile", "estimate")
    ).select(
        "heading",
        "measure",
        "percentile",
        "value_count",
        when(is_nan, math.nan).otherwise(col("estimate")).alias("estimate"),
    )


def approximate_link_counts(records: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct (exporter, importer, product) link counts per period and chapter, with all subtotals.

    Each record is added to one HyperLogLog sketch (0.8% standard error by default); subtotals merge sketches.
    Sketches ignore duplicates, so ``records`` need not be deduplicated.
    """
    link_hash = xxhash64(*trader_role_columns().values(), "cmd_code")
    return (
        records.filter(col("cmd_code").isNotNull())
        .groupBy("period", chapter_of().alias("chapter"))
        .agg(hll_sketch_agg(link_hash, precision).alias("sketch"))
        .cube("period", "chapter")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("links"))
        .fillna(ALL_LABEL, ["period", "chapter"])
    )


def heavy_export_lines(imports: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return exporter and heading combinations worth at least ``min_share`` of total import value.

    There are far fewer groups than records, and partial aggregation runs before the shuffle, so exact values
    cost no more than a sketch.
    """
    export_lines = imports.groupBy("exporter_iso", heading_of().alias("heading"))
    export_lines, metrics = materialize_with_metrics(
        export_lines.agg(F.sum("primary_value").alias("estimated_value")),
        total=F.sum("estimated_value"),
    )
    return export_lines.filter(
        col("estimated_value") >= min_share * (metrics["total"] or 0.0)
    )


def sample_corridors(
    records: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample unordered country pairs and return all their records. Selection depends only on the pair and seed."""
    pair = least("reporter_iso", "partner_iso"), greatest("reporter_iso", "partner_iso")
    return records.filter(unit_hash(lit(seed), *pair) < fraction)
