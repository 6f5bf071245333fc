"""Bilateral trade costs, expressed as tariff equivalents (Novy 2013).

The lower two countries' bilateral trade is relative to their domestic sales, the higher the implied trade cost.
Country sizes and price levels cancel out of that ratio, so no estimation is required.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expm1, greatest, least, log, when

from tradegrain.functions.measures import max_where


def bilateral_trade_costs(trade_matrix: DataFrame, elasticity: float) -> DataFrame:
    """Compute ``tariff_equivalent`` and ``cost_change`` per item, year and country pair with two-way trade.

    ``trade_matrix`` includes domestic sales and a ``policy`` flag. The tariff is null unless both countries have
    domestic sales. For years in which either direction is regulated, the change is measured against the pair's mean
    tariff over its unregulated years.
    """
    market_key = ["item_code", "year"]
    pair_key = ["iso_a", "iso_b"]
    trade_matrix = trade_matrix.filter(col("kg") > 0)
    is_domestic = col("exporter_iso") == col("importer_iso")
    pair_cols = {
        "iso_a": least("exporter_iso", "importer_iso"),
        "iso_b": greatest("exporter_iso", "importer_iso"),
    }
    two_way_flows = (
        trade_matrix.filter(~is_domestic)
        .withColumns(pair_cols)
        .groupBy(*market_key, *pair_key)
        .agg(
            max_where(col("exporter_iso") == col("iso_a"), "kg").alias("kg_a_to_b"),
            max_where(col("exporter_iso") == col("iso_b"), "kg").alias("kg_b_to_a"),
            F.sum("policy").cast("int").alias("regulated_directions"),
        )
        .dropna(subset=["kg_a_to_b", "kg_b_to_a"])
    )
    domestic_sales = trade_matrix.filter(is_domestic).select(
        *market_key, "exporter_iso", "kg"
    )
    costs = two_way_flows
    for side in pair_key:
        costs = costs.join(
            domestic_sales.toDF(*market_key, side, f"home_{side}"),
            [*market_key, side],
            "left",
        )
    # Compute in log space, because the product of two weights may overflow or underflow a double.
    log_home_bias = (
        log("home_iso_a") + log("home_iso_b") - log("kg_a_to_b") - log("kg_b_to_a")
    )
    costs = costs.select(
        *two_way_flows.columns,
        expm1(log_home_bias / (2 * elasticity)).alias("tariff_equivalent"),
    )

    is_unregulated = col("regulated_directions") == 0
    tariff = col("tariff_equivalent")
    baseline_tariff = avg(when(is_unregulated, tariff)).over(
        Window.partitionBy("item_code", *pair_key)
    )
    return costs.withColumn(
        "cost_change", when(~is_unregulated, tariff - baseline_tariff)
    )
