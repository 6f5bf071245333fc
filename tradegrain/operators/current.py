"""Latest figures per report key and per trade flow, used as the input to every analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from tradegrain.config import DEFAULT_CONFIG, StudyConfig
from tradegrain.functions.codes import is_digit_string, trader_role_columns
from tradegrain.functions.measures import positive_or_null
from tradegrain.operators.cleaning import cleaning_rules
from tradegrain.operators.grouping import aggregate_by_composite_key

REPORT_KEY = ("year", "reporter_iso", "flow_code", "partner_iso", "cmd_code")
FLOW_KEY = ("year", "exporter_iso", "importer_iso", "cmd_code")


def with_analysable_key(records: DataFrame, config: StudyConfig) -> DataFrame:
    """Filter to imports and exports of six-digit products between two countries in the study years; add ``year``."""
    return records.filter(
        col("period").isin([str(year) for year in config.years])
        & col("flow_code").isin("M", "X")
        & (col("reporter_iso") != col("partner_iso"))
        & is_digit_string("cmd_code", 6)
        & cleaning_rules(config)["non_country"]
    ).withColumn("year", col("period").try_cast("int"))


def latest_figures(condition: Column | None = None) -> Column:
    """Aggregate to the most recently released figures, breaking ties by highest value, then highest weight."""
    figures = struct("released_at", "primary_value", "net_wgt")
    return F.max(figures if condition is None else when(condition, figures))


def valid_value(figures: Column) -> Column:
    """Return the value from ``latest_figures``, or null if invalid. There is no fallback to an older report."""
    return positive_or_null(figures["primary_value"])


def _valid_weight(figures: Column) -> Column:
    return when(valid_value(figures).isNotNull(), positive_or_null(figures["net_wgt"]))


def _filter_analysable(reports: DataFrame, config: StudyConfig) -> DataFrame:
    return with_analysable_key(reports, config).filter(
        cleaning_rules(config)["self_trade"]
    )


def latest_reports(
    reports: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the latest report per ``REPORT_KEY`` if its value is finite and positive. Invalid weights become null."""
    latest = aggregate_by_composite_key(
        _filter_analysable(reports, config),
        REPORT_KEY,
        latest_figures().alias("figures"),
    )
    figures = col("figures")
    return latest.filter(valid_value(figures).isNotNull()).select(
        *REPORT_KEY,
        positive_or_null(figures["net_wgt"]).alias("net_wgt"),
        "figures.primary_value",
    )


def reconciled_flows(
    reports: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Merge the latest exporter and importer reports into one row per ``FLOW_KEY``, preferring the importer's figures.

    A single aggregation selects each side's latest report and pairs the sides, so only one shuffle is needed.
    """
    paired = aggregate_by_composite_key(
        _filter_analysable(reports, config).withColumns(trader_role_columns()),
        FLOW_KEY,
        latest_figures(col("flow_code") == "X").alias("exported"),
        latest_figures(col("flow_code") == "M").alias("imported"),
    )
    exported = col("exported")
    imported = col("imported")
    value_exp = valid_value(exported)
    value_imp = valid_value(imported)
    reported_by = (
        when(value_imp.isNull(), "exporter")
        .when(value_exp.isNull(), "importer")
        .otherwise("both")
    )
    return paired.select(
        *FLOW_KEY,
        value_exp.alias("value_exp"),
        value_imp.alias("value_imp"),
        coalesce(value_imp, value_exp).alias("trade_value"),
        coalesce(_valid_weight(imported), _valid_weight(exported)).alias("net_wgt"),
        reported_by.alias("reported_by"),
    ).filter(col("trade_value").isNotNull())
