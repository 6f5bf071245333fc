"""Jobs that operate on the product hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradegrain.analyses import markets
from tradegrain.analyses.links import REGULATED
from tradegrain.config import DEFAULT_CONFIG, StudyConfig
from tradegrain.operators import coverage, hierarchy
from tradegrain.plans.study import Study
from tradegrain.sources.formats import JSON_LINES, PARQUET


def child_code_lookup(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the direct children of every heading listed in a law, across all classifications."""
    study = Study(spark, data_dir, config)
    return hierarchy.children_of_listed(
        study.hierarchy, study.table("policy_codes"), hierarchy.HEADING
    )


def expand_chapters(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Expand the chapter-level codes listed in a law, which the standard coverage excludes."""
    study = Study(spark, data_dir, config)
    return hierarchy.expand_chapters(study.table("policy_codes"), study.hierarchy)


def products_per_policy(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish each law's six-digit products and the countries that apply it, as JSON."""
    study = Study(spark, data_dir, config, out_dir)
    policy_products = coverage.products_per_policy(study.coverage(REGULATED))
    return JSON_LINES.store(policy_products, study.output("products_per_policy"))


def hierarchy_closure(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """List every ancestor of every product code, so that trade and laws can be joined at any level."""
    return hierarchy.ancestors(Study(spark, data_dir, config).hierarchy)


def stable_product_families(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the code-to-family mapping across classifications, and return yearly imports per family."""
    study = Study(spark, data_dir, config, out_dir)
    families = hierarchy.product_families(study.table("hs_successions"))
    return markets.family_imports(
        study.flows(), PARQUET.store(families, study.output("product_families"))
    )


def product_rollup(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Roll up imports and exports to every level of the hierarchy, per reporter and across all reporters."""
    return markets.product_rollup(Study(spark, data_dir, config).latest())
