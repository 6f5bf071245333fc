"""Market structure: trade totals, supplier rankings and concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
)

from tradegrain.functions.codes import ALL_LABEL, chapter_of, heading_of
from tradegrain.functions.measures import clamp, sum_where
from tradegrain.functions.series import value_at_year_offset
from tradegrain.operators.joins import with_membership_flag


def supplier_concentration(flows: DataFrame, risky_origins: DataFrame) -> DataFrame:
    """Compute the supplier Herfindahl-Hirschman index (HHI) and risky-origin share per year, importer and heading."""
    market_key = ["year", "importer_iso", "heading"]
    by_supplier = flows.withColumn("heading", heading_of()).groupBy(
        *market_key, "exporter_iso"
    )
    by_supplier = by_supplier.agg(F.sum("trade_value").alias("value"))
    total = F.sum("value")
    hhi = try_divide(F.sum(col("value") * col("value")), total * total)
    return (
        with_membership_flag(by_supplier, "exporter_iso", risky_origins, "risky")
        .groupBy(*market_key)
        .agg(
            count("*").alias("suppliers"),
            total.alias("total_value"),
            clamp(hhi, 1 / count("*"), 1.0).alias("concentration"),
            (sum_where(col("risky"), "value") / total).alias("risky_share"),
        )
    )


def top_suppliers(flows: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each importer's ``top_n`` suppliers per year, with their share and previous-year rank.

    Flows are aggregated first, so each window partition holds one row per supplying country.
    """
    market_window = Window.partitionBy("year", "importer_iso")
    rank_window = market_window.orderBy(
        F.round("trade_value", 3).desc(), "exporter_iso"
    )
    return (
        flows.groupBy("year", "importer_iso", "exporter_iso")
        .agg(F.sum("trade_value").alias("trade_value"))
        .select(
            "year",
            "importer_iso",
            row_number().over(rank_window).alias("place"),
            "exporter_iso",
            "trade_value",
            (col("trade_value") / F.sum("trade_value").over(market_window)).alias(
                "value_share"
            ),
        )
        .withColumn(
            "previous_place",
            value_at_year_offset(-1, "place", "importer_iso", "exporter_iso"),
        )
        .filter(col("place") <= top_n)
    )


def product_rollup(latest_reports: DataFrame) -> DataFrame:
    """Roll up yearly totals by subheading, heading, chapter and ``TOTAL``, per reporter and across all reporters."""
    aggregations = {
        "records": count("*"),
        "import_value": sum_where(col("flow_code") == "M", "primary_value"),
        "export_value": sum_where(col("flow_code") == "X", "primary_value"),
    }
    levels = {6: col("cmd_code"), 4: heading_of(), 2: chapter_of(), 0: lit("TOTAL")}
    products = [
        struct(code.alias("product_code"), lit(digits).alias("digits"))
        for digits, code in levels.items()
    ]
    return (
        latest_reports.groupBy("year", "reporter_iso", "cmd_code")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .withColumn("reporter_iso", explode(array("reporter_iso", lit(ALL_LABEL))))
        .select("*", inline(array(*products)))
        .groupBy("year", "reporter_iso", "product_code", "digits")
        .agg(*[F.sum(name).alias(name) for name in aggregations])
    )


def family_imports(flows: DataFrame, families: DataFrame) -> DataFrame:
    """Sum each importer's yearly imports per product family. An unmapped code is treated as its own family."""
    by_code = flows.groupBy("year", "importer_iso", "cmd_code").agg(
        F.sum("trade_value").alias("trade_value")
    )
    return (
        by_code.join(families, "cmd_code", "left")
        .groupBy(
            "year",
            "importer_iso",
            coalesce("family_code", "cmd_code").alias("family_code"),
            coalesce("family_size", lit(1)).alias("family_size"),
        )
        .agg(
            count("*").alias("traded_codes"), F.sum("trade_value").alias("trade_value")
        )
    )
