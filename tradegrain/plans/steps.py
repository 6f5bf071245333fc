"""Individual data preparation steps, exposed as standalone jobs so that their output can be inspected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from tradegrain.analyses.links import REGULATED
from tradegrain.config import DEFAULT_CONFIG, StudyConfig
from tradegrain.functions import codes, measures
from tradegrain.operators import (
    cleaning,
    columns,
    coverage,
    extracts,
    groups,
    hierarchy,
    mirror,
    panels,
    profile,
)
from tradegrain.operators.grouping import distinct_rows
from tradegrain.operators.quantiles import exact_quantiles, unpivot_measures
from tradegrain.plans import build
from tradegrain.plans.study import DATA_SETS, Study
from tradegrain.sources import responses
from tradegrain.sources.formats import (
    CSV,
    GZIP_PARQUET,
    SEMICOLON_CSV,
    read_csv_as_text,
)
from tradegrain.sources.inference import read_csv_inferred
from tradegrain.sources.schemas import RECORD_KEY


def _select_configured_columns(study: Study) -> DataFrame:
    return columns.keep_columns(study.reports, study.config.kept_columns)


def _filter_by_rule(study: Study, rule: str) -> DataFrame:
    return _select_configured_columns(study).filter(
        cleaning.cleaning_rules(study.config)[rule]
    )


# Reading and writing


def scan_parquet(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Read the raw reports with their declared schema."""
    return Study(spark, data_dir, config).reports


def scan_csv_strings(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the report keys to CSV and read them back as strings, preserving leading zeros."""
    study = Study(spark, data_dir, config, out_dir)
    CSV.write(study.reports.select(*RECORD_KEY), study.output("record_keys"))
    return read_csv_as_text(spark, study.output("record_keys"))


def scan_csv_inferred(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the latest records to CSV and read them back with schema inference, which parses codes as numbers."""
    study = Study(spark, data_dir, config, out_dir)
    CSV.write(study.latest(), study.output("latest_reports_untyped"))
    return read_csv_inferred(spark, study.output("latest_reports_untyped"))


def country_table(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Zip each group's country names and codes, emitting one ``rejected`` row if the list lengths differ."""
    pairs_df = groups.pair_country_lists(
        Study(spark, data_dir, config).table("country_groups")
    )
    return pairs_df.withColumn(
        "status", when(col("place") > 0, "ok").otherwise("rejected")
    )


def trade_extract(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Extract the requested reports for regulated products, without validation."""
    study = Study(spark, data_dir, config)
    return study.extract(study.products())


def production_extract(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Extract the requested forestry statistics, without validation."""
    return Study(spark, data_dir, config).production_extract()


def sink_csv(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the cleaned reports as comma-delimited CSV."""
    study = Study(spark, data_dir, config, out_dir)
    return CSV.store(study.cleaned, study.output("clean_trade"))


def sink_csv_semicolon(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish all forestry statistics as semicolon-delimited CSV."""
    study = Study(spark, data_dir, config, out_dir)
    return SEMICOLON_CSV.store(
        study.table("forestry_stats"), study.output("forestry_stats.csv")
    )


def sink_parquet_gzip(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish all reports as gzip-compressed Parquet."""
    study = Study(spark, data_dir, config, out_dir)
    return GZIP_PARQUET.store(study.reports, study.output("trade_reports.parquet.gzip"))


def gated_publish(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the three extracts and their upstream coverage tables, publishing each only if it passes validation."""
    targets = ["trade_ingest", "placebo_trade_ingest", "production_ingest"]
    return build.summary(
        spark, build.build(Study(spark, data_dir, config, out_dir), targets)
    )


# Columns


def keep_columns(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Select the configured columns from all reports."""
    return _select_configured_columns(Study(spark, data_dir, config))


def snake_case_columns(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Extract the records from all valid API responses, converting source field names to snake case."""
    responses_df = Study(spark, data_dir, config).table("trade_responses")
    return responses.extract_typed_records(
        responses.parse_responses(responses_df)
    ).drop("asked")


def drop_rename_columns(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the latest imports with flow and weight dropped and the country columns renamed by trade role."""
    return Study(spark, data_dir, config).imports()


def reorder_columns(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Select the configured report columns, placing ``classification_code`` directly after ``cmd_code``."""
    reports_df = Study(spark, data_dir, config).reports
    selected_df = columns.keep_columns(
        reports_df, [*config.kept_columns, "classification_code"]
    )
    return columns.move_column_after(selected_df, "classification_code", "cmd_code")


def one_side_flows(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the exporter side of the mirror join."""
    return mirror.one_side_flows(Study(spark, data_dir, config).cleaned, "X")


# Filters


def period_cutoff(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Filter reports to periods up to the last analysed year."""
    return _filter_by_rule(Study(spark, data_dir, config), "period")


def flow_filter(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Filter reports to the configured flows."""
    return _filter_by_rule(Study(spark, data_dir, config), "flow")


def exclude_non_countries(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Keep reports whose reporter and partner are both countries."""
    return _filter_by_rule(Study(spark, data_dir, config), "non_country")


def exclude_self_trade(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Keep reports whose reporter and partner names differ."""
    return _filter_by_rule(Study(spark, data_dir, config), "self_trade")


def level_filter(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Filter the product hierarchy to the subheading level."""
    return hierarchy.at_level(
        Study(spark, data_dir, config).hierarchy, hierarchy.SUBHEADING
    )


def placebo_selection(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Filter the placebo headings to the configured chapters."""
    return coverage.headings_in_chapters(
        Study(spark, data_dir, config).table("placebo_codes"), config.placebo_chapters
    )


def product_prefix_filter(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Filter reports to the product prefix used for the discrepancy ranking."""
    return mirror.filter_product_family(
        _select_configured_columns(Study(spark, data_dir, config)),
        config.product_prefix,
    )


def leaf_items(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Filter forestry statistics to the listed leaf items, excluding aggregate items."""
    study = Study(spark, data_dir, config)
    stats_df = study.table("forestry_stats")
    items_df = extracts.leaf_items(study.table("forestry_codes"))
    return stats_df.join(items_df, items_df.columns, "left_semi").select(
        *stats_df.columns
    )


def trim_low_outliers(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Trim low weight and value outliers from the cleaned imports of all products."""
    imports_df = panels.clean_panel_flows(
        Study(spark, data_dir, config).reports, config
    )
    return panels.trim_low_outliers(imports_df, config.trim_quantile)


# Joins


def hs_disaggregate(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Expand the headings listed by each policy into subheadings."""
    study = Study(spark, data_dir, config)
    return hierarchy.disaggregate(
        study.table("policy_codes"), study.hierarchy, hierarchy.HEADING
    )


def country_policy_lookup(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Map each regulating country to its policies."""
    study = Study(spark, data_dir, config)
    return coverage.country_policies(
        study.subheadings(REGULATED), study.table("countries"), config.default_policy
    )


def expand_to_countries(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Expand each policy's subheadings to every country where the policy applies."""
    return Study(spark, data_dir, config).coverage(REGULATED)


def attach_parent_code(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add the parent heading to the cleaned reports where a policy covers the product."""
    study = Study(spark, data_dir, config)
    return panels.attach_parent_code(study.cleaned, study.coverage(REGULATED))


def attach_policy_flag(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add the policy flag to the cleaned reports using the configured rule."""
    study = Study(spark, data_dir, config)
    return panels.attach_policy_flag(
        study.cleaned, study.coverage(REGULATED), config.policy_flag
    )


def mirror_join(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build mirror flows for all products, regulated or not."""
    return mirror.mirror_reports(Study(spark, data_dir, config).reports, config)


# Aggregations, sorting and unions


def dedup_rows(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Select the configured report columns and deduplicate the rows."""
    return distinct_rows(_select_configured_columns(Study(spark, data_dir, config)))


def distinct_keys(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the distinct (period, product) pairs in sorted order."""
    return profile.distinct_keys(
        Study(spark, data_dir, config).reports, ["period", "cmd_code"]
    )


def nearest_quantile(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the exact trimming quantile of both measures across all reports."""
    unpivoted_df = unpivot_measures(
        Study(spark, data_dir, config).reports, [], panels.MEASURES
    )
    return exact_quantiles(unpivoted_df, ["measure"], [config.trim_quantile])


def mean_by_exporter(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each exporter's mean discrepancy across all regulated products, ignoring non-finite values."""
    return mirror.mean_gap_by_exporter(
        Study(spark, data_dir, config).mirror_flows(), skip_undefined=True
    )


def table_shape(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the row and column counts of the cleaned reports."""
    return profile.table_shape(Study(spark, data_dir, config).cleaned)


def sort_panel(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Sort the cleaned imports of all products by the sort keys of published panels."""
    return panels.materialize_panel_records(
        Study(spark, data_dir, config).reports, config
    ).orderBy(*panels.PANEL_ORDER)


def sort_codes(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Sort the regulated subheadings by the sort keys of published coverage tables."""
    return (
        Study(spark, data_dir, config)
        .subheadings(REGULATED)
        .orderBy(*coverage.COVERAGE_ORDER)
    )


def rank_exporters(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rank exporters by mean discrepancy across all regulated products, ignoring non-finite values."""
    return mirror.rank_exporters(mean_by_exporter(spark, data_dir, config))


def union_strict(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Union the regulated and placebo extracts."""
    study = Study(spark, data_dir, config)
    combined_df = columns.union_strict(
        study.extract(study.products(data_set)) for data_set in DATA_SETS
    )
    return columns.keep_columns(combined_df, config.kept_columns)


def union_relaxed(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Union reports and revisions into one ingestion log, allowing their schemas to differ."""
    study = Study(spark, data_dir, config)
    return columns.union_relaxed([study.reports, study.table("trade_revisions")])


# Expressions


def casts(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each report's key with its period parsed as a year, where valid."""
    return Study(spark, data_dir, config).reports.select(
        *RECORD_KEY, codes.parse_year("period").alias("year")
    )


def string_predicates(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each report's key with pattern-match flags for its partner and product codes."""
    return Study(spark, data_dir, config).reports.select(
        *RECORD_KEY,
        codes.is_country("partner_iso", config.excluded_iso).alias(
            "partner_is_country"
        ),
        codes.is_digit_string("cmd_code", 6).alias("is_subheading"),
        col("cmd_code").startswith(config.product_prefix).alias("is_ranked_product"),
    )


def fill_nulls(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Fill null export and import values in the mirror flows with zero."""
    flows_df = Study(spark, data_dir, config).mirror_flows()
    return flows_df.withColumns(
        {
            name: measures.null_to_zero(name)
            for name in ("primary_value_exp", "primary_value_imp")
        }
    )


def row_discrepancy(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add the discrepancy index to each mirror flow, using null where it is not finite."""
    discrepancy = when(measures.is_finite(mirror.value_gap()), mirror.value_gap())
    return (
        Study(spark, data_dir, config)
        .mirror_flows()
        .withColumn("discrepancies_index", discrepancy)
    )


def conditional_literal(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add exporter and importer columns to the cleaned reports based on flow direction."""
    return Study(spark, data_dir, config).cleaned.withColumns(
        codes.trader_role_columns()
    )


def null_aware_logic(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count reports per combination of cleaning rule results: true, false, or null when an input is missing."""
    rule_flags = [
        predicate.alias(f"passes_{rule}")
        for rule, predicate in cleaning.cleaning_rules(config).items()
    ]
    return (
        Study(spark, data_dir, config)
        .reports.groupBy(*rule_flags)
        .agg(count("*").alias("reports"))
    )
