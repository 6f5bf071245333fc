"""The core jobs: coverage, validated extracts, panels, mirror flows and the discrepancy ranking."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tradegrain.analyses.links import PLACEBO, REGULATED
from tradegrain.concurrency import map_concurrently
from tradegrain.config import DEFAULT_CONFIG, StudyConfig
from tradegrain.operators import extracts, mirror, panels
from tradegrain.operators.columns import keep_columns, union_labelled
from tradegrain.operators.coverage import covered_products
from tradegrain.plans import build, configurations, publishing
from tradegrain.plans.journal import BufferedLogger
from tradegrain.plans.publishing import GROUP_COLUMN
from tradegrain.plans.study import Study
from tradegrain.scratch import materialize
from tradegrain.sources.formats import CSV, GZIP_PARQUET


def policy_coverage(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the coverage table of regulated six-digit products by country and year."""
    study = Study(spark, data_dir, config, out_dir)
    return _run_publish_step(
        study,
        "policy_coverage",
        publishing.publish_policy_coverage,
        *_store_code_lists(study, "policy_codes"),
    )


def placebo_coverage(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the coverage table for the configured placebo product group."""
    study = Study(spark, data_dir, config, out_dir)
    inputs = _store_code_lists(study, "placebo_codes")
    return _run_publish_step(
        study, "placebo_coverage", publishing.publish_placebo_coverage, *inputs
    )


def configured_coverage(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish policy and placebo coverage for the study's countries and for each alternative country group."""
    study = Study(spark, data_dir, config, out_dir)
    return configurations.publish_coverages(
        study, study.table("country_groups"), study.output("configured_coverage")
    )


def trade_ingest(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the reports on regulated products if they pass the coverage check; otherwise warn and return no rows."""
    study = Study(spark, data_dir, config, out_dir)
    return _run_publish_step(
        study,
        "trade_ingest",
        publishing.publish_trade_extract,
        study.reports,
        study.coverage(REGULATED),
    )


def placebo_trade_ingest(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the reports on placebo products if they pass the coverage check; otherwise warn and return no rows."""
    study = Study(spark, data_dir, config, out_dir)
    inputs = study.reports, study.coverage(PLACEBO)
    return _run_publish_step(
        study, "placebo_trade_ingest", publishing.publish_trade_extract, *inputs
    )


def production_ingest(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the forestry statistics if every listed item has data; otherwise warn and return no rows."""
    study = Study(spark, data_dir, config, out_dir)
    inputs = study.table("forestry_stats"), study.table("forestry_codes")
    return _run_publish_step(
        study, "production_ingest", publishing.publish_production_extract, *inputs
    )


def treatment_panel(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the cleaned and trimmed imports of regulated products, with parent code and policy flag."""
    study = Study(spark, data_dir, config, out_dir)
    return _run_publish_step(
        study,
        "treatment_panel",
        publishing.publish_panel,
        *_store_panel_inputs(study, REGULATED),
    )


def placebo_panel(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the panel for placebo products, with its own outlier thresholds and a placebo policy flag."""
    study = Study(spark, data_dir, config, out_dir)
    return _run_publish_step(
        study,
        "placebo_panel",
        publishing.publish_panel,
        *_store_panel_inputs(study, PLACEBO),
    )


def mirror_flows(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish each regulated flow with the exporter's and the importer's report side by side."""
    study = Study(spark, data_dir, config, out_dir)
    extract = _store_extract(study, study.products(), "mirror_flows")
    return _run_publish_step(
        study, "mirror_flows", publishing.publish_mirror_flows, extract
    )


def discrepancy_index(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Rank exporters by the discrepancy between exporter- and importer-reported values for one product family."""
    study = Study(spark, data_dir, config, out_dir)
    flows = CSV.store(
        study.mirror_flows(config.product_prefix),
        study.output("inputs/discrepancy_index/mirror_flows"),
    )
    return mirror.rank_exporters(
        _run_publish_step(study, "discrepancy_index", publishing.publish_ranking, flows)
    )


def build_all_targets(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Build all nine outputs in dependency order, or resume an earlier build, and list what was written."""
    return build.summary(spark, build.build(Study(spark, data_dir, config, out_dir)))


def gated_group_publish(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish an extract for each placebo group that passes the coverage check, and return every group's status."""
    study = Study(spark, data_dir, config, out_dir)
    inputs = study.reports, _build_group_coverages(study)
    return _run_publish_step(
        study, "placebo_extracts", publishing.publish_group_extracts, *inputs
    )


def placebo_group_panels(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish all placebo panels from one scan, partitioned by product group and with per-group outlier thresholds."""
    study = Study(spark, data_dir, config, out_dir)
    coverages = materialize(_build_group_coverages(study))
    selected = extracts.select_trade_per_group(
        study.reports, covered_products(coverages, [GROUP_COLUMN]), config
    )
    panel = panels.build_panel(selected, coverages, config, [GROUP_COLUMN])
    return CSV.store(
        panel.orderBy(GROUP_COLUMN, *panels.PANEL_ORDER),
        study.output("placebo_group_panels"),
        [GROUP_COLUMN],
    )


def _run_publish_step(
    study: Study, name: str, step: Callable[..., DataFrame], *inputs: DataFrame
) -> DataFrame:
    """Run a publishing step. If its coverage check fails, log a warning and return an empty DataFrame."""
    logger = BufferedLogger(name)
    try:
        return step(*inputs, study.config, study.output(name), logger)
    except extracts.CoverageError as error:
        logger.warn(str(error))
        return inputs[0].filter(lit(False))


def _store_code_lists(study: Study, codes_table: str) -> list[DataFrame]:
    """Return the coverage inputs, saving the code list and hierarchy as CSV, the format they are maintained in."""

    def store_table(name: str) -> DataFrame:
        return CSV.store(
            study.table(name), study.output(f"inputs/{codes_table}/{name}")
        )

    return [
        *map_concurrently(study.spark, store_table, [codes_table, "hs_classification"]),
        study.table("countries"),
    ]


def _store_panel_inputs(study: Study, data_set: str) -> tuple[DataFrame, DataFrame]:
    """Write and return a panel's extract and coverage table. Unlike in a build, the extract is not validated."""
    coverage = CSV.store(
        study.coverage(data_set), study.output(f"inputs/{data_set}/coverage")
    )
    return _store_extract(study, covered_products(coverage), data_set), coverage


def _store_extract(study: Study, products: DataFrame, subdir: str) -> DataFrame:
    extract = keep_columns(study.extract(products), study.config.kept_columns)
    return GZIP_PARQUET.store(extract, study.output(f"inputs/{subdir}/extract"))


def _build_group_coverages(study: Study) -> DataFrame:
    def build_coverage(group: str) -> DataFrame:
        return replace(
            study, config=replace(study.config, placebo_group=group)
        ).coverage(PLACEBO)

    return union_labelled(
        {group: build_coverage(group) for group in study.config.placebo_groups},
        GROUP_COLUMN,
    )
