"""Build import panels: clean records, trim low outliers, and add the parent code and policy flag.

``by`` lists the grouping columns that identify each panel, so several panels can be built in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_set,
    lit,
    posexplode_outer,
    struct,
)

from tradegrain.config import POLICY_FLAG_RULES, StudyConfig
from tradegrain.functions.codes import parse_year
from tradegrain.functions.measures import as_flag, null_to_zero, max_where
from tradegrain.operators.cleaning import clean_reports
from tradegrain.operators.columns import move_column_after
from tradegrain.operators.coverage import start_years
from tradegrain.operators.joins import broadcast_if_small
from tradegrain.operators.quantiles import (
    column_quantiles,
    exact_quantiles,
    unpivot_measures,
    quantile_hint,
)
from tradegrain.scratch import materialize, materialize_with_metrics
from tradegrain.sources.literals import literal_table

MEASURES = ("net_wgt", "primary_value")
PANEL_ORDER = ("period", "reporter_iso", "partner_iso", "cmd_code", "primary_value")

# Optional boolean input column. When a labelling step explodes a record, it stays true only on the first output row.
IS_FIRST = "_is_first"


def clean_panel_flows(
    extract: DataFrame, config: StudyConfig, by: Sequence[str] = ()
) -> DataFrame:
    """Return the cleaned records for the flows in ``config.panel_flows``."""
    return clean_reports(extract, replace(config, flows=config.panel_flows), by)


def materialize_panel_records(
    extract: DataFrame, config: StudyConfig, by: Sequence[str] = ()
) -> DataFrame:
    """Materialise the result of ``clean_panel_flows`` for steps that read it several times."""
    return materialize(clean_panel_flows(extract, config, by))


def trim_low_outliers(
    records: DataFrame, quantile: float, by: Sequence[str] = ()
) -> DataFrame:
    """Keep records whose weight and value are each null or strictly above that measure's quantile.

    Both cut-offs are computed over all of ``records``, so no filter may be moved ahead of this step. ``records`` is
    evaluated only once.
    """
    if by:
        records = materialize(records)
        quantiles = exact_quantiles(
            unpivot_measures(records, by, MEASURES), [*by, "measure"], [quantile]
        )
        cutoff_exprs = [
            max_where(col("measure") == name, "value").alias(f"_{name}")
            for name in MEASURES
        ]
        result = records.join(
            broadcast_if_small(quantiles.groupBy(*by).agg(*cutoff_exprs)),
            list(by),
            "left",
        )
    else:
        records, hints = materialize_with_metrics(
            records, **{name: quantile_hint(name, quantile) for name in MEASURES}
        )
        cutoffs = column_quantiles(records, hints, quantile)
        result = records.withColumns(
            {f"_{name}": lit(cutoff) for name, cutoff in cutoffs.items()}
        )
    for name in MEASURES:
        result = result.filter(col(name).isNull() | (col(name) > col(f"_{name}")))
    return result.select(*records.columns)


def cutoff_table(
    records: DataFrame, data_sets: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute the cut-off and removed value count per ``data_set``, measure and percentile, including empty groups."""
    keys = ["data_set", "measure"]
    combinations = literal_table(
        records.sparkSession,
        [
            (name, measure, p, p / 100)
            for name, measure, p in product(data_sets, MEASURES, percentiles)
        ],
        "data_set string, measure string, percentile int, quantile double",
    )
    cutoffs = exact_quantiles(
        unpivot_measures(records, ["data_set"], MEASURES),
        keys,
        [p / 100 for p in percentiles],
    )
    return combinations.join(cutoffs, [*keys, "quantile"], "left").select(
        *keys,
        "percentile",
        null_to_zero("value_count").alias("value_count"),
        col("value").alias("cutoff"),
        null_to_zero("at_or_below").alias("removed_count"),
    )


def attach_parent_code(
    records: DataFrame, coverage: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``parent_code`` after ``cmd_code``, with one row per distinct parent in the coverage or null if unmatched."""
    parents = collect_set(struct("parent_code"))["parent_code"].alias("parents")
    parents = coverage.groupBy(*by, col("code").alias("cmd_code")).agg(parents)
    joined = records.join(broadcast_if_small(parents), [*by, "cmd_code"], "left")
    joined = _repeat_per_value(joined, records.columns, col("parents"), "parent_code")
    return move_column_after(joined, "parent_code", "cmd_code")


def attach_policy_flag(
    records: DataFrame,
    coverage: DataFrame,
    rule: str = "listed",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a ``policy`` flag that is 1 if the reporter regulates the product according to ``rule``, and 0 otherwise.

    ``listed`` flags the years listed in the coverage and duplicates a record for each matching coverage row.
    ``listed_once`` flags the same years without duplicating records. ``in_force`` flags every year from the
    first listed year onwards, also without duplicating records.
    """
    if rule not in POLICY_FLAG_RULES:
        raise ValueError(f"rule must be one of {POLICY_FLAG_RULES}")
    keys = [*by, "reporter_iso", "cmd_code"]
    if rule == "in_force":
        starts = start_years(coverage, by).withColumnRenamed(
            "importer_iso", "reporter_iso"
        )
        policy = as_flag(parse_year("period") >= col("start_year"))
        return records.join(broadcast_if_small(starts), keys, "left").select(
            *records.columns, policy.alias("policy")
        )
    counts = (
        coverage.groupBy(*by, "reporter_iso", "code", "year_implementation")
        .count()
        .toDF(*keys, "period", "rows")
    )
    num_copies = coalesce("rows", lit(1)).cast("int") if rule == "listed" else 1
    joined = records.join(broadcast_if_small(counts), [*keys, "period"], "left")
    return _repeat_per_value(
        joined,
        records.columns,
        array_repeat(as_flag(col("rows") > 0), num_copies),
        "policy",
    )


def _repeat_per_value(
    df: DataFrame, columns: Sequence[str], array_col: Column, output_col: str
) -> DataFrame:
    exploded = df.select(
        *columns, posexplode_outer(array_col).alias("_place", output_col)
    )
    if IS_FIRST in columns:
        exploded = exploded.withColumn(
            IS_FIRST, col(IS_FIRST) & (null_to_zero("_place") == 0)
        )
    return exploded.drop("_place")


def label_records(
    trimmed: DataFrame, coverage: DataFrame, config: StudyConfig, by: Sequence[str] = ()
) -> DataFrame:
    """Add the parent code and the policy flag."""
    return attach_policy_flag(
        attach_parent_code(trimmed, coverage, by), coverage, config.policy_flag, by
    )


def build_panel(
    extract: DataFrame, coverage: DataFrame, config: StudyConfig, by: Sequence[str] = ()
) -> DataFrame:
    """Clean, trim and label an extract."""
    trimmed = trim_low_outliers(
        clean_panel_flows(extract, config, by), config.trim_quantile, by
    )
    return label_records(trimmed, coverage, config, by)
