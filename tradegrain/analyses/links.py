"""The estimation panel and its trade links. A link is an (importer, exporter, product) combination."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    row_number,
    sort_array,
    try_element_at,
)

from tradegrain.functions.measures import as_flag, null_to_zero, sum_where, max_where
from tradegrain.functions.series import (
    collect_year_map,
    consecutive_run_id,
    year_window,
)
from tradegrain.operators.joins import broadcast_if_small

REGULATED, PLACEBO = "regulated", "placebo"
LINK_KEY = ("data_set", "importer_iso", "exporter_iso", "cmd_code")
PANEL_KEY = ("data_set", "year", "importer_iso", "exporter_iso", "cmd_code")


def in_force(year: Column) -> Column:
    """Return 1 from the link's ``start_year`` on, and 0 for earlier years or a null ``start_year``."""
    return as_flag(year >= col("start_year"))


def select_imports(latest_reports: DataFrame) -> DataFrame:
    """Select imports from the latest reports, with the reporter as importer and the partner as exporter."""
    return latest_reports.filter(col("flow_code") == "M").select(
        "year",
        col("reporter_iso").alias("importer_iso"),
        col("partner_iso").alias("exporter_iso"),
        "cmd_code",
        "primary_value",
    )


def build_policy_panel(imports: DataFrame, start_years: DataFrame) -> DataFrame:
    """Return one row per import and data set covering its product, flagged from the importer's ``start_year`` on.

    ``start_years`` is unique per data set, importer and product, so joining it does not duplicate imports.
    """
    products = start_years.select("data_set", "cmd_code").distinct()
    return (
        imports.join(products, "cmd_code")
        .join(start_years, ["data_set", "importer_iso", "cmd_code"], "left")
        .select(
            *PANEL_KEY,
            "primary_value",
            "start_year",
            in_force(col("year")).alias("policy"),
        )
    )


def link_series(panel: DataFrame) -> DataFrame:
    """Return one row per link with its ``start_year`` and ``values``, a map from year to value."""
    return panel.groupBy(*LINK_KEY, "start_year").agg(
        collect_year_map("primary_value").alias("values")
    )


def with_observable_years(links: DataFrame, imports: DataFrame) -> DataFrame:
    """Add ``years``: those in which the link's importer reports any import and any country imports its product.

    A missing record implies zero trade only in those years.
    """
    for key in ("importer_iso", "cmd_code"):
        active_years = (
            imports.select(key, "year")
            .distinct()
            .groupBy(key)
            .agg(collect_list("year").alias(f"_{key}_years"))
        )
        links = links.join(broadcast_if_small(active_years), key)
    years = sort_array(array_intersect("_importer_iso_years", "_cmd_code_years"))
    return links.withColumn("years", years).drop(
        "_importer_iso_years", "_cmd_code_years"
    )


def balanced_panel(observable_links: DataFrame) -> DataFrame:
    """Return one row per link and observable year, zero-filled where no import is reported."""
    value = try_element_at("values", "year")
    return observable_links.withColumn("year", explode("years")).select(
        *PANEL_KEY,
        null_to_zero(value).alias("primary_value"),
        value.isNull().alias("is_filled"),
        in_force(col("year")).alias("policy"),
    )


def trade_spells(panel: DataFrame, imports: DataFrame) -> DataFrame:
    """Find each link's spells of consecutive years, censored if the importer reports no imports the next year."""
    spells = (
        panel.withColumn("run", consecutive_run_id(*LINK_KEY))
        .groupBy(*LINK_KEY, "start_year", "run")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("year"),
            F.sum("primary_value").alias("total"),
        )
        .withColumn("spell_number", row_number().over(year_window(*LINK_KEY)))
    )
    next_year_reporters = imports.select(
        "importer_iso", (col("year") - 1).alias("year"), lit(True).alias("followed")
    )
    return spells.join(
        broadcast_if_small(next_year_reporters.distinct()),
        ["importer_iso", "year"],
        "left",
    ).select(
        *LINK_KEY,
        "first_year",
        col("year").alias("last_year"),
        "spell_number",
        col("total").alias("total_value"),
        col("followed").isNull().alias("is_censored"),
        in_force(col("year")).alias("policy_at_end"),
    )


def trade_margins(panel: DataFrame) -> DataFrame:
    """Decompose each importer's year-over-year change into new, dropped and continuing supply lines."""
    year_offset = col("shift")
    supply_lines = (
        panel.withColumn("shift", explode(lit([0, 1])))
        .groupBy(*LINK_KEY, (col("year") + year_offset).alias("year"))
        .agg(
            max_where(year_offset == 0, "primary_value").alias("now"),
            max_where(year_offset == 1, "primary_value").alias("before"),
        )
    )
    is_new = col("before").isNull()
    is_dropped = col("now").isNull()
    is_continuing = ~is_new & ~is_dropped
    return (
        supply_lines.groupBy("data_set", "importer_iso", "year")
        .agg(
            count_if(is_new).alias("new_lines"),
            sum_where(is_new, "now").alias("new_value"),
            count_if(is_dropped).alias("dropped_lines"),
            sum_where(is_dropped, "before").alias("dropped_value"),
            count_if(is_continuing).alias("kept_lines"),
            sum_where(is_continuing, "before").alias("kept_value_before"),
            sum_where(is_continuing, "now").alias("kept_value"),
            ((count("now") > 0) & (count("before") > 0)).alias("trades_in_both"),
        )
        .filter("trades_in_both")
        .drop("trades_in_both")
    )
