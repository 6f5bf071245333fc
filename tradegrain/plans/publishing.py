"""Publishing steps that write the study's output files, shared by standalone jobs and the build.

Each step takes its inputs, the ``config``, a new output ``path`` and a logger (``journal``). Unless documented
otherwise, it returns the written output, read back as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, collect_set, lit

from tradegrain.config import StudyConfig
from tradegrain.functions.measures import null_to_zero
from tradegrain.operators import coverage, extracts, mirror, panels
from tradegrain.operators.columns import union_labelled
from tradegrain.operators.panels import IS_FIRST
from tradegrain.plans.journal import BufferedLogger
from tradegrain.scratch import materialize
from tradegrain.sources.formats import CSV, GZIP_PARQUET, SEMICOLON_CSV

GROUP_COLUMN = "product_group"


def publish_policy_coverage(
    codes: DataFrame,
    hierarchy: DataFrame,
    countries: DataFrame,
    config: StudyConfig,
    path: str,
    journal: BufferedLogger,
) -> DataFrame:
    """Expand the regulated product list to subheadings and countries, and write it as sorted CSV."""
    return _publish_coverage(
        codes,
        coverage.regulated_subheadings(codes, hierarchy),
        countries,
        config,
        path,
        journal,
    )


def publish_placebo_coverage(
    codes: DataFrame,
    hierarchy: DataFrame,
    countries: DataFrame,
    config: StudyConfig,
    path: str,
    journal: BufferedLogger,
) -> DataFrame:
    """Expand the configured placebo product group to subheadings and countries, and write it as sorted CSV."""
    subheadings = coverage.placebo_subheadings(
        codes, hierarchy, config.placebo_chapters
    )
    return _publish_coverage(codes, subheadings, countries, config, path, journal)


def _publish_coverage(
    codes: DataFrame,
    subheadings: DataFrame,
    countries: DataFrame,
    config: StudyConfig,
    path: str,
    journal: BufferedLogger,
) -> DataFrame:
    expanded = coverage.expand_to_countries(
        subheadings, countries, config.default_policy
    )
    stored = CSV.store(expanded.orderBy(*coverage.COVERAGE_ORDER), path)
    journal.shapes(
        {
            "as listed": codes,
            "expanded to subheadings": subheadings,
            "expanded to countries": stored,
        }
    )
    journal.listing(
        "countries reached", stored.agg(collect_set("reporter_desc")).first()[0]
    )
    return stored


def publish_trade_extract(
    reports: DataFrame,
    of_coverage: DataFrame,
    config: StudyConfig,
    path: str,
    journal: BufferedLogger,
) -> DataFrame:
    """Write the requested reports as gzip Parquet partitioned by period, or raise ``CoverageError`` before writing."""
    products = materialize(coverage.covered_products(of_coverage))
    selected = extracts.select_trade(reports, products, config)
    # Safe to collect: only requested values are selected, so there is one row per requested period, flow and product.
    check_results = extracts.check_trade_coverage(selected, products, config).collect()
    journal.note(
        f"extract: {sum(row.row_count for row in check_results if row.dimension == 'period')} rows"
    )
    for column, label in (("cmd_code", "products"), ("period", "periods")):
        journal.listing(
            label,
            [
                row.dimension_value
                for row in check_results
                if row.dimension == column and row.row_count
            ],
        )
    require_complete(check_results)
    return GZIP_PARQUET.store(selected, path, ["period"])


def publish_group_extracts(
    reports: DataFrame,
    coverages: DataFrame,
    config: StudyConfig,
    path: str,
    journal: BufferedLogger,
) -> DataFrame:
    """Write the placebo groups with complete coverage in one pass, partitioned by group. Returns one row per group."""
    products = materialize(coverage.covered_products(coverages, [GROUP_COLUMN]))
    selected = extracts.select_trade_per_group(reports, products, config)
    requests = {
        group: extracts.build_trade_request(
            products.filter(col(GROUP_COLUMN) == group), config
        )
        for group in config.placebo_groups
    }
    observed_counts = extracts.trade_value_counts(selected, [GROUP_COLUMN])
    check_results = materialize(
        extracts.compare_with_request(
            union_labelled(requests, GROUP_COLUMN), observed_counts
        )
    )
    missing = check_results.filter(col("status") == "missing").collect()
    valid_groups = []
    for group in config.placebo_groups:
        try:
            require_complete(row for row in missing if row[GROUP_COLUMN] == group)
            valid_groups.append(group)
        except extracts.CoverageError as error:
            journal.warn(f"{group} is held back: {error}")
    stored = GZIP_PARQUET.store(
        selected.filter(col(GROUP_COLUMN).isin(valid_groups)), path, [GROUP_COLUMN]
    )
    summary = extracts.count_missing(check_results, GROUP_COLUMN).withColumn(
        "published", col(GROUP_COLUMN).isin(valid_groups)
    )
    summary_with_counts = summary.join(
        stored.groupBy(GROUP_COLUMN).count(), GROUP_COLUMN, "left"
    )
    return summary_with_counts.select(
        *summary.columns, null_to_zero("count").alias("stored_rows")
    )


def publish_production_extract(
    stats: DataFrame,
    codes: DataFrame,
    config: StudyConfig,
    path: str,
    journal: BufferedLogger,
) -> DataFrame:
    """Write the requested statistics as semicolon-delimited CSV, or raise ``CoverageError`` before writing."""
    selected = extracts.select_production(stats, codes, config.forestry_domain)
    item_coverage = extracts.check_item_coverage(
        selected, codes.filter(col("domain_code") == config.forestry_domain)
    )
    check_results = item_coverage.withColumns(
        {"dimension": lit("item_code"), "dimension_value": col("item_code")}
    ).collect()
    require_complete(check_results)
    journal.note(
        f"extract: {sum(row.row_count for row in check_results)} rows of {len(check_results)} items"
    )
    return SEMICOLON_CSV.store(selected, path)


def require_complete(check_results: Iterable[Row]) -> None:
    """Raise a ``CoverageError`` listing all requested values that are missing, if there are any."""
    missing: dict[str, list[str]] = {}
    for dimension, value in sorted(
        (row.dimension, row.dimension_value)
        for row in check_results
        if row.status == "missing"
    ):
        missing.setdefault(dimension, []).append(value)
    if missing:
        raise extracts.CoverageError(missing)


def publish_panel(
    extract: DataFrame,
    of_coverage: DataFrame,
    config: StudyConfig,
    path: str,
    journal: BufferedLogger,
) -> DataFrame:
    """Clean an extract, trim low outliers, label the records and write them as sorted CSV."""
    with journal.statistics(
        "after cleaning", panels.clean_panel_flows(extract, config)
    ) as cleaned:
        trimmed = panels.trim_low_outliers(cleaned, config.trim_quantile)
    labelled = panels.label_records(
        trimmed.withColumn(IS_FIRST, lit(True)), of_coverage, config
    )
    # A sort scans its input twice, so observe the trimmed records after it, counting each one's first output row only.
    with (
        journal.statistics(
            "panel",
            labelled.orderBy(*panels.PANEL_ORDER),
            labelled.drop(IS_FIRST).schema,
        ) as panel,
        journal.statistics("after trimming", panel, trimmed.schema, IS_FIRST) as panel,
    ):
        return CSV.store(panel.drop(IS_FIRST), path)


def publish_mirror_flows(
    extract: DataFrame, config: StudyConfig, path: str, journal: BufferedLogger
) -> DataFrame:
    """Clean an extract, pair each flow's exporter and importer reports, and write them as CSV."""
    with journal.statistics(
        "mirror flows", mirror.mirror_reports(extract, config)
    ) as flows:
        return CSV.store(flows, path)


def publish_ranking(
    flows: DataFrame, config: StudyConfig, path: str, journal: BufferedLogger
) -> DataFrame:
    """Write each exporter's mean discrepancy for the configured product family as CSV, sorted by rank."""
    family_flows = mirror.filter_product_family(flows, config.product_prefix)
    mean_gaps = mirror.mean_gap_by_exporter(family_flows, config.skip_undefined_gaps)
    journal.note(
        f"ranking exporters of products that start with {config.product_prefix}"
    )
    return CSV.store(mean_gaps.orderBy(*mirror.rank_order()), path)
