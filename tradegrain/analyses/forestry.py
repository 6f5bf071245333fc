"""Combine forestry production statistics with customs data: code mappings, balances and domestic sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    left,
    lit,
    sequence,
    transform,
    try_divide,
    when,
)

from tradegrain.config import StudyConfig
from tradegrain.functions.codes import is_country, parse_year
from tradegrain.functions.measures import (
    is_finite,
    null_to_zero,
    positive_or_null,
    max_where,
)
from tradegrain.operators.hierarchy import SUBHEADING, at_level

BALANCE_KEY = ("iso", "item_code", "year")

# Maps each balance column to its element name in the source statistics.
ELEMENTS = {
    "production": "Production",
    "import_quantity": "Import Quantity",
    "export_quantity": "Export Quantity",
    "import_value": "Import Value",
    "export_value": "Export Value",
}

# The statistics give values in thousands of dollars.
USD_PER_VALUE_UNIT = 1000


def item_correspondence(bridge: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Map each subheading to its forestry items by longest prefix match, with equal shares per item.

    Each code is exploded into its prefixes, which keeps this an equi-join.
    """
    products = at_level(hierarchy, SUBHEADING).select(col("code").alias("cmd_code"))
    prefixes = transform(
        sequence(lit(0), F.length("cmd_code")), lambda length: left("cmd_code", length)
    )
    product_window = Window.partitionBy("cmd_code")
    return (
        products.withColumn("hs_prefix", explode(prefixes))
        .join(bridge, "hs_prefix")
        .withColumn("longest", F.max(F.length("hs_prefix")).over(product_window))
        .filter(F.length("hs_prefix") == col("longest"))
        .select("cmd_code", "item_code", "hs_prefix")
        .distinct()
        .withColumn("item_share", 1 / count("*").over(product_window))
    )


def production_balance(stats: DataFrame, config: StudyConfig) -> DataFrame:
    """Pivot elements into columns per country, item and year, and add apparent ``consumption``."""
    valid_stats = (
        stats.filter(
            is_finite("value") & is_country("area_code_iso3", config.excluded_iso)
        )
        .withColumns({"iso": col("area_code_iso3"), "year": parse_year("year")})
        .filter(col("year").isNotNull())
    )
    element_cols = [
        max_where(col("element") == name, "value").alias(column)
        for column, name in ELEMENTS.items()
    ]
    consumption = (
        col("production")
        + null_to_zero("import_quantity")
        - null_to_zero("export_quantity")
    )
    return (
        valid_stats.groupBy(*BALANCE_KEY)
        .agg(*element_cols)
        .withColumn("consumption", consumption)
    )


def production_weights(
    balance: DataFrame, bridge: DataFrame, config: StudyConfig
) -> DataFrame:
    """Compute ``production_kg`` for the study years using each item's largest valid conversion factor."""
    factors = bridge.groupBy("item_code").agg(
        F.max(positive_or_null(col("kg_per_unit"))).alias("factor")
    )
    return (
        balance.filter(
            col("year").between(config.year_start, config.last_year)
            & (col("production") >= 0)
        )
        .join(factors.filter(col("factor").isNotNull()), "item_code")
        .select(
            *BALANCE_KEY, (col("production") * col("factor")).alias("production_kg")
        )
    )


def item_shipments(flows: DataFrame, correspondence: DataFrame) -> DataFrame:
    """Allocate reconciled flows to their forestry items, with ``kg`` null where the flow has no weight."""
    return flows.join(correspondence, "cmd_code").select(
        "year",
        "item_code",
        "exporter_iso",
        "importer_iso",
        (col("net_wgt") * col("item_share")).alias("kg"),
    )


def domestic_flows(production: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compute each producer's domestic sales as production minus exports, floored at zero."""
    exports = shipments.groupBy(
        col("exporter_iso").alias("iso"), "item_code", "year"
    ).agg(
        F.sum("kg").alias("export_kg"),
        count_if(col("kg").isNull()).alias("unweighed_flows"),
    )
    return production.join(exports, list(BALANCE_KEY), "left").select(
        *production.columns,
        null_to_zero("export_kg").alias("export_kg"),
        greatest(col("production_kg") - null_to_zero("export_kg"), lit(0.0)).alias(
            "domestic_kg"
        ),
        null_to_zero("unweighed_flows").alias("unweighed_flows"),
    )


def crosscheck_exports(
    balance: DataFrame,
    latest_reports: DataFrame,
    correspondence: DataFrame,
    config: StudyConfig,
) -> DataFrame:
    """Compare each country's export values in the forestry statistics with its own customs reports."""
    forestry_exports = balance.filter(
        col("year").between(config.year_start, config.last_year)
        & isnotnull("export_value")
    )
    forestry_exports = forestry_exports.select(
        *BALANCE_KEY, (col("export_value") * USD_PER_VALUE_UNIT).alias("forestry_usd")
    )
    customs_exports = (
        latest_reports.filter(col("flow_code") == "X")
        .withColumnRenamed("reporter_iso", "iso")
        .join(correspondence, "cmd_code")
        .select(
            *BALANCE_KEY,
            (col("primary_value") * col("item_share")).alias("customs_usd"),
        )
    )
    forestry_usd = F.sum("forestry_usd")
    customs_usd = F.sum("customs_usd")
    found_in = (
        when(customs_usd.isNull(), "forestry")
        .when(forestry_usd.isNull(), "customs")
        .otherwise("both")
    )
    gap = try_divide(
        null_to_zero(customs_usd) - null_to_zero(forestry_usd),
        null_to_zero(customs_usd) + null_to_zero(forestry_usd),
    )
    return (
        forestry_exports.unionByName(customs_exports, allowMissingColumns=True)
        .groupBy(*BALANCE_KEY)
        .agg(
            forestry_usd.alias("forestry_usd"),
            customs_usd.alias("customs_usd"),
            found_in.alias("found_in"),
            F.round(gap, 9).alias("gap_index"),
        )
    )
