"""Mirror flows: match the exporter's and importer's reports of a flow and measure the gap between them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, isnan, when

from tradegrain.config import DEFAULT_CONFIG, StudyConfig
from tradegrain.functions.measures import gap_index, is_finite
from tradegrain.operators.cleaning import filter_reports
from tradegrain.operators.joins import salted_full_join
from tradegrain.operators.ordering import with_row_number

# Reporter role, partner role and measure column suffix for each flow code.
SIDES = {
    "X": {"reporter": "exporter", "partner": "importer", "suffix": "_exp"},
    "M": {"reporter": "importer", "partner": "exporter", "suffix": "_imp"},
}

# By default, columns whose names contain one of these substrings are treated as measures.
MEASURE_WORDS = ("wgt", "value")


def one_side_flows(
    records: DataFrame, flow_code: str, measures: Sequence[str] | None = None
) -> DataFrame:
    """Filter to one flow code, rename reporter and partner columns by trade role, and suffix the measures."""
    if flow_code not in SIDES:
        raise ValueError(
            f"cannot orient flow {flow_code!r}; expected one of {sorted(SIDES)}"
        )
    side = SIDES[flow_code]
    if measures is None:
        measures = [
            column
            for column in records.columns
            if any(word in column for word in MEASURE_WORDS)
        ]

    def rename_column(column: str) -> str:
        role, separator, rest = column.partition("_")
        if column in measures:
            return column + side["suffix"]
        return (
            side[role] + separator + rest if role in ("reporter", "partner") else column
        )

    flow_records = records.filter(col("flow_code") == flow_code).drop("flow_code")
    return flow_records.toDF(*map(rename_column, flow_records.columns))


def mirror_flows(
    cleaned: DataFrame, measures: Sequence[str] | None = None, distinct: bool = False
) -> DataFrame:
    """Full outer join export and import records on all shared non-measure columns.

    Country names are part of the join key, so different spellings do not match. Duplicate keys cause fan-out.
    """
    exports = one_side_flows(cleaned, "X", measures)
    imports = one_side_flows(cleaned, "M", measures)
    join_keys = [column for column in exports.columns if column in imports.columns]
    return salted_full_join(exports, imports, join_keys, distinct=distinct)


def mirror_reports(
    reports: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Clean the reports and apply ``mirror_flows``, sharing one shuffle between deduplication and the join."""
    return mirror_flows(filter_reports(reports, config), distinct=True)


def filter_product_family(records: DataFrame, prefix: str) -> DataFrame:
    """Filter to product codes starting with ``prefix``. Spark cannot push this predicate below the mirror join."""
    return records.filter(col("cmd_code").startswith(prefix))


def value_gap() -> Column:
    """Return the gap index between a mirror row's export and import values."""
    return gap_index("primary_value_exp", "primary_value_imp")


def mean_gap_by_exporter(mirror: DataFrame, skip_undefined: bool = False) -> DataFrame:
    """Compute the unweighted mean gap per exporter. Any 0/0 row makes it NaN unless ``skip_undefined`` is set."""
    flows = mirror.filter(is_finite(value_gap())) if skip_undefined else mirror
    return flows.groupBy("exporter_iso").agg(
        avg(value_gap()).alias("discrepancies_index")
    )


def rank_order() -> list[Column]:
    """Return the exporter sort order: undefined indexes first, then index descending, with ties broken by ISO code.

    Indexes are rounded to twelve decimal places so that floating-point summation order cannot break a tie.
    """
    return [F.round("discrepancies_index", 12).desc(), asc("exporter_iso")]


def rank_exporters(mean_gaps: DataFrame) -> DataFrame:
    """Add each exporter's rank as ``place``. NaN indexes become null and are flagged by ``is_undefined``."""
    index = col("discrepancies_index")
    return with_row_number(mean_gaps, rank_order()).select(
        "exporter_iso",
        when(~isnan(index), index).alias("discrepancies_index"),
        isnan(index).alias("is_undefined"),
        "place",
    )
