"""Jobs that return analysis-ready trade records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradegrain.analyses import quality, sketches
from tradegrain.config import DEFAULT_CONFIG, StudyConfig
from tradegrain.operators import groups
from tradegrain.plans.study import Study
from tradegrain.sources.formats import GZIP_PARQUET


def clean_trade(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return deduplicated reports for the configured years and flows, excluding self-trade and non-country codes."""
    return Study(spark, data_dir, config).cleaned


def latest_reports(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the latest valid record per year, reporter, flow, partner and product."""
    return Study(spark, data_dir, config).latest()


def reconciled_flows(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Reconcile the latest exporter and importer reports into one value per flow, preferring the importer's."""
    return Study(spark, data_dir, config).flows()


def policy_exposure_flags(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Flag, for each law, whether a cleaned record's reporter and partner were subject to it that year."""
    study = Study(spark, data_dir, config)
    return groups.with_law_flags(
        study.cleaned, study.table("country_groups"), config.laws
    )


def group_indicators(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Flag whether a cleaned record's reporter and partner are trading bloc members or high-risk origins."""
    study = Study(spark, data_dir, config)
    return groups.with_group_flags(
        study.cleaned, {"bloc": study.bloc, "risky": study.risky}
    )


def impute_missing_weights(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Impute missing weights from typical prices per kilogram, so that quantity analyses can include those records."""
    return quality.impute_weights(Study(spark, data_dir, config).latest())


def bloc_as_one_trader(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the latest records with the trading bloc aggregated into one country, excluding intra-bloc trade."""
    study = Study(spark, data_dir, config, out_dir)
    return GZIP_PARQUET.store(
        groups.merge_bloc(study.latest(), study.bloc),
        study.output("bloc_as_one_trader"),
    )


def corridor_sample(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return all records for a deterministic 10% sample of country pairs, keeping mirror flows and series intact."""
    return sketches.sample_corridors(Study(spark, data_dir, config).latest())
