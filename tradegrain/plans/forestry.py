"""Jobs that combine forestry production statistics with trade data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradegrain.analyses import forestry, networks
from tradegrain.config import DEFAULT_CONFIG, StudyConfig
from tradegrain.plans.study import Study
from tradegrain.sources.formats import CSV


def item_correspondence(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the mapping from six-digit product codes to forestry items."""
    study = Study(spark, data_dir, config, out_dir)
    item_mapping = forestry.item_correspondence(
        study.table("item_bridge"), study.hierarchy
    )
    return CSV.store(item_mapping, study.output("item_correspondence"))


def production_balance(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish production, trade and apparent consumption per country, forestry item and year."""
    study = Study(spark, data_dir, config, out_dir)
    return CSV.store(study.balance(), study.output("production_balance"))


def domestic_flows(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate each country's domestic sales, the trade matrix diagonal that is missing from customs data."""
    study = Study(spark, data_dir, config)
    return forestry.domestic_flows(study.production(), study.shipments())


def forestry_trade_crosscheck(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare each country's export values in the forestry statistics with those in its customs reports."""
    study = Study(spark, data_dir, config)
    item_mapping = study.correspondence
    return forestry.crosscheck_exports(
        study.balance(), study.latest(item_mapping), item_mapping, config
    )


def risky_content_tracing(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the share of each country's wood supply from high-risk origins, including through re-exports."""
    study = Study(spark, data_dir, config)
    return networks.trace_risky_content(
        study.production(), study.shipments(), study.risky
    )
