"""Jobs that drill down into the discrepancy ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradegrain.analyses import gaps
from tradegrain.config import DEFAULT_CONFIG, StudyConfig
from tradegrain.models import bias, bootstrap, misreporting
from tradegrain.operators.mirror import filter_product_family
from tradegrain.plans.study import Study


def discrepancy_by_heading(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute value and weight gaps per exporter, heading and year, skipping rows whose gap is undefined."""
    return gaps.gaps_by_heading(Study(spark, data_dir, config).mirror_flows())


def corridor_gaps(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rank the top twenty country pairs per year by the excess of reported imports over reported exports."""
    flows = Study(spark, data_dir, config).flows()
    return gaps.largest_corridor_gaps(
        filter_product_family(flows, config.product_prefix)
    )


def discrepancy_bootstrap(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each exporter's mean gap, to distinguish real gaps from noise."""
    return bootstrap.bootstrap_gap_intervals(
        Study(spark, data_dir, config).mirror_flows(config.product_prefix)
    )


def reporter_bias(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Decompose mirror gaps into a common margin and each country's reporting bias as exporter and importer."""
    return bias.estimate_reporter_bias(Study(spark, data_dir, config).flows())


def misreporting_scores(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Score every flow for an anomalous mirror gap, price or sudden change, and flag candidates for audit."""
    study = Study(spark, data_dir, config)
    return misreporting.score_misreporting(study.flows(), study.risky)
