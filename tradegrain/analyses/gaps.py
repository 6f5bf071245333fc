"""Mirror trade gaps: discrepancies between exporter and importer declarations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    row_number,
    try_divide,
    when,
)

from tradegrain.functions.codes import heading_of
from tradegrain.functions.measures import gap_index, is_finite, null_to_zero, sum_where


def _has_gap(measure: str) -> Column:
    total = null_to_zero(f"{measure}_exp") + null_to_zero(f"{measure}_imp")
    return is_finite(total) & (total != 0)


def _mean_gap(measure: str) -> Column:
    return avg(when(_has_gap(measure), gap_index(f"{measure}_exp", f"{measure}_imp")))


def gaps_by_heading(mirror_flows: DataFrame, decimals: int = 9) -> DataFrame:
    """Compute mean value and weight gaps and the pooled value gap per exporter, heading and period.

    Rows whose export and import sides sum to zero or a non-finite number are excluded from the gaps.
    """
    export_total = sum_where(_has_gap("primary_value"), "primary_value_exp")
    import_total = sum_where(_has_gap("primary_value"), "primary_value_imp")
    return mirror_flows.groupBy(
        "exporter_iso", heading_of().alias("heading"), "period"
    ).agg(
        count("*").alias("flow_rows"),
        count_if(isnotnull("primary_value_exp") & isnotnull("primary_value_imp")).alias(
            "two_sided_rows"
        ),
        F.round(_mean_gap("primary_value"), decimals).alias("value_index"),
        F.round(_mean_gap("net_wgt"), decimals).alias("weight_index"),
        F.round(
            try_divide(export_total - import_total, export_total + import_total),
            decimals,
        ).alias("pooled_index"),
    )


def largest_corridor_gaps(flows: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each year's ``top_n`` country pairs by value declared by the importer but not the exporter.

    Only products with a positive excess contribute, so gaps of opposite sign do not cancel.
    """
    import_excess = greatest(col("value_imp") - col("value_exp"), lit(0.0))
    corridors = (
        flows.filter(col("reported_by") == "both")
        .groupBy("year", "exporter_iso", "importer_iso")
        .agg(
            count("*").alias("products"),
            F.sum("value_exp").alias("value_exp"),
            F.sum("value_imp").alias("value_imp"),
            F.sum(import_excess).alias("undeclared_value"),
        )
        .filter(col("undeclared_value") > 0)
    )
    # Spark applies the limit within each task before the shuffle, so no partition receives a full year of rows.
    rank_window = Window.partitionBy("year").orderBy(
        F.round("undeclared_value", 3).desc(), "exporter_iso", "importer_iso"
    )
    ranked = corridors.select(
        "year", row_number().over(rank_window).alias("place"), *corridors.columns[1:]
    )
    return ranked.filter(col("place") <= top_n)
