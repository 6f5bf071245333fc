"""Jobs for data profiling, completeness checks and data quality audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradegrain.analyses import quality
from tradegrain.analyses.links import PLACEBO, REGULATED
from tradegrain.concurrency import map_concurrently
from tradegrain.config import DEFAULT_CONFIG, RECORD_COLUMNS, StudyConfig
from tradegrain.operators import cleaning, coverage, extracts, groups, panels, profile
from tradegrain.operators.hierarchy import HEADING, disaggregate
from tradegrain.plans.study import DATA_SETS, Study
from tradegrain.scratch import materialize
from tradegrain.sources.formats import PARQUET

CUTOFF_PERCENTILES = (1, 5, 10, 25)


def trade_coverage_check(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare the ingested periods, flows and products with those requested for any product group."""
    study = Study(spark, data_dir, config)
    placebo = disaggregate(study.table("placebo_codes"), study.hierarchy, HEADING)
    placebo = coverage.expand_to_countries(
        placebo, study.table("countries"), config.default_policy
    )
    products = coverage.covered_products(study.coverage(REGULATED).union(placebo))
    return extracts.check_trade_coverage(study.reports, products, config)


def item_coverage_check(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare the items in the forestry statistics with each domain's list of leaf items."""
    study = Study(spark, data_dir, config)
    return extracts.check_item_coverage(
        study.table("forestry_stats"), study.table("forestry_codes")
    )


def country_list_pairing(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Pair each configured list of country names with its ISO codes, and validate the pairs against the reports."""
    study = Study(spark, data_dir, config)
    return groups.validate_country_pairs(
        groups.pair_country_lists(study.table("country_groups")), study.reports
    )


def coverage_losses(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """List the policy product entries that are silently dropped from the coverage, with the reason for each."""
    study = Study(spark, data_dir, config)
    codes = study.table("policy_codes")
    countries = study.table("countries")
    return coverage.find_unmatched_entries(
        codes, study.hierarchy, countries, config.default_policy
    )


def preview_head(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the first five rows of the regulated extract in a deterministic order, with its total row count."""
    study = Study(spark, data_dir, config)
    extract = study.extract(study.products()).select(*RECORD_COLUMNS)
    return profile.preview(extract, [*panels.PANEL_ORDER, "flow_code", "net_wgt"])


def outlier_cutoffs(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the exact cut-offs of both panels at several percentiles, and how many values each would remove."""
    study = Study(spark, data_dir, config)
    products = coverage.covered_products(study.coverages(), ["data_set"])
    extract = extracts.select_trade_per_group(study.reports, products, config)
    return panels.cutoff_table(
        panels.materialize_panel_records(extract, config, ["data_set"]),
        DATA_SETS,
        CUTOFF_PERCENTILES,
    )


def describe_profile(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Profile every column of both panels and of the mirror flows, with exact quartiles."""
    study = Study(spark, data_dir, config)
    builders = {
        "treatment_panel": lambda: study.trimmed_panel(REGULATED),
        "placebo_panel": lambda: study.trimmed_panel(PLACEBO),
        "mirror_flows": study.mirror_flows,
    }
    tables = map_concurrently(
        spark, lambda builder: materialize(builder()), builders.values()
    )
    return profile.describe(dict(zip(builders, tables)))


def cleaning_funnel(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Count the reports that each cleaning rule removes, and quarantine the rejected rows."""
    study = Study(spark, data_dir, config, out_dir)
    quarantine = PARQUET.store(
        cleaning.rejected_reports(study.reports, config), study.output("quarantine")
    )
    return cleaning.count_outcomes(study.reports, quarantine)


def conflicting_reports(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find records that still have duplicate keys after cleaning and would be double-counted."""
    return quality.conflicting_reports(
        cleaning.filter_reports(Study(spark, data_dir, config).reports, config)
    )


def mirror_name_mismatches(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find mismatched country name spellings that prevent a flow's export and import reports from joining."""
    return quality.name_mismatches(Study(spark, data_dir, config).cleaned)


def world_total_check(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Check each declared world total against the sum of the reporter's partner records, with a 1% tolerance."""
    return quality.world_total_check(Study(spark, data_dir, config).reports)


def reporting_gaps(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find consecutive years in which a country filed no reports although its partners reported trade with it."""
    return quality.reporting_gaps(Study(spark, data_dir, config).latest())


def unknown_product_codes(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find reported product codes that do not exist in the report's declared classification."""
    study = Study(spark, data_dir, config)
    return quality.unknown_product_codes(study.reports, study.hierarchy)


def unit_value_outliers(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Flag records whose price per kilogram differs tenfold from the norm, suggesting unit errors or misinvoicing."""
    return quality.unit_value_outliers(Study(spark, data_dir, config).latest())
