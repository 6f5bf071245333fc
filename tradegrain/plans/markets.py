"""Jobs that describe markets and trade networks."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tradegrain.analyses import communities, markets, networks, prices, sketches
from tradegrain.config import DEFAULT_CONFIG, StudyConfig
from tradegrain.models import segments
from tradegrain.operators.cleaning import filter_reports
from tradegrain.plans.study import Study


def supplier_concentration(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each importer's supplier concentration and its share of supply from high-risk origins."""
    study = Study(spark, data_dir, config)
    return markets.supplier_concentration(study.flows(), study.risky)


def top_suppliers(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """List each importer's top five suppliers of regulated products per year, with their previous rank."""
    study = Study(spark, data_dir, config)
    return markets.top_suppliers(study.flows(study.products()))


def import_price_index(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Decompose each importer's change in import value into chained price and volume indexes per chapter."""
    return prices.import_price_index(Study(spark, data_dir, config).latest())


def heavy_export_lines(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find the exporter-heading pairs that dominate world import value (heavy hitters)."""
    return sketches.heavy_export_lines(Study(spark, data_dir, config).imports())


def exporter_segments(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Cluster exporters into five segments by their yearly product mix, to find comparable countries."""
    return segments.segment_exporters(Study(spark, data_dir, config).flows())


def network_degree_moments(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the moments of the trade network's degree distribution per heading and year."""
    return networks.degree_moments(Study(spark, data_dir, config).flows())


def supplier_centrality(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each country's centrality as a direct or indirect supplier, per year and chapter."""
    return networks.supplier_centrality(Study(spark, data_dir, config).flows())


def risky_origin_hops(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the minimum number of hops from a high-risk origin to each country, per year and heading."""
    study = Study(spark, data_dir, config)
    return networks.hops_from_risky_origins(study.flows(), study.risky)


def trade_communities(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Detect each year's communities of countries that trade regulated products mostly among themselves."""
    study = Study(spark, data_dir, config)
    return communities.detect_trade_communities(study.flows(study.products()))


def approx_outlier_cutoffs(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the outlier threshold and quartiles of cleaned imports for every heading, in a single pass."""
    return sketches.approximate_percentiles(
        Study(spark, data_dir, replace(config, flows=config.panel_flows)).cleaned
    )


def approx_distinct_links(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the distinct count of active exporter-importer-product links by year, by chapter and overall."""
    return sketches.approximate_link_counts(
        filter_reports(Study(spark, data_dir, config).reports, config)
    )
