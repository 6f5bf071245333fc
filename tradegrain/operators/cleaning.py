"""Standard cleaning of trade reports, with an audit trail of rejected rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tradegrain.config import DEFAULT_CONFIG, StudyConfig
from tradegrain.functions.codes import is_country
from tradegrain.functions.names import snake_case
from tradegrain.operators.columns import keep_columns
from tradegrain.operators.grouping import distinct_rows, find_duplicate_key_rows
from tradegrain.scratch import materialize
from tradegrain.sources.literals import literal_table

OUTCOMES = ("period", "flow", "non_country", "self_trade", "duplicate", "kept")


def cleaning_rules(config: StudyConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """Return the ordered predicates a report must pass, keyed by rejection reason. A null input fails its rule.

    Periods are compared as strings and have no lower bound. Self-trade is detected by name, not by ISO code.
    """
    return {
        "period": col("period") <= str(config.last_year),
        "flow": col("flow_code").isin(*config.flows),
        "non_country": is_country("reporter_iso", config.excluded_iso)
        & is_country("partner_iso", config.excluded_iso),
        "self_trade": col("reporter_desc") != col("partner_desc"),
    }


def filter_reports(
    reports: DataFrame, config: StudyConfig = DEFAULT_CONFIG, extra: Sequence[str] = ()
) -> DataFrame:
    """Select the ``extra`` and configured columns of reports that pass every rule. Supports streaming DataFrames."""
    return keep_columns(reports, [*extra, *config.kept_columns]).filter(
        reduce(and_, cleaning_rules(config).values())
    )


def clean_reports(
    reports: DataFrame, config: StudyConfig = DEFAULT_CONFIG, extra: Sequence[str] = ()
) -> DataFrame:
    """Apply ``filter_reports`` and deduplicate. Rows that differ only in a measure are both kept."""
    return distinct_rows(filter_reports(reports, config, extra))


def rejected_reports(
    reports: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return rejected reports with all their columns and an ``outcome``: the first failed rule, or ``duplicate``.

    Among duplicates, the report with the earliest ``landed_at`` is treated as the one kept.
    """
    failures = [
        when(predicate, None).otherwise(name)
        for name, predicate in cleaning_rules(config).items()
    ]
    flagged = reports.withColumn("outcome", coalesce(*failures))
    columns = [snake_case(column) for column in config.kept_columns]
    duplicate_key_rows = find_duplicate_key_rows(
        flagged.filter(col("outcome").isNull()), columns
    )
    candidates = materialize(
        duplicate_key_rows.withColumn("_row", monotonically_increasing_id())
    )
    originals = candidates.groupBy(*columns).agg(
        F.min(struct("landed_at", "_row"))["_row"].alias("_row")
    )
    duplicates = candidates.join(originals, "_row", "left_anti").withColumn(
        "outcome", lit("duplicate")
    )
    return flagged.filter(col("outcome").isNotNull()).unionByName(
        duplicates.select(*flagged.columns)
    )


def count_outcomes(reports: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count reports per outcome, including zero counts. Reports that were not rejected count as ``kept``."""
    zero_counts = literal_table(
        reports.sparkSession,
        [(name, 0) for name in OUTCOMES],
        "outcome string, rows int",
    )
    count_deltas = (
        zero_counts.union(rejected.select("outcome", lit(1)))
        .union(reports.select(lit("kept"), lit(1)))
        .union(rejected.select(lit("kept"), lit(-1)))
    )
    return count_deltas.groupBy("outcome").agg(F.sum("rows").alias("row_count"))
