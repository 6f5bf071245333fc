"""Ingestion and export jobs: parse raw API responses and write CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tradegrain.analyses.links import PLACEBO
from tradegrain.config import DEFAULT_CONFIG, StudyConfig
from tradegrain.plans.gate import publish_complete_answers, publish_extracts
from tradegrain.plans.study import Study
from tradegrain.scratch import materialize
from tradegrain.sources import responses
from tradegrain.sources.formats import CSV, PARQUET, csv_format, read_csv_as_text
from tradegrain.sources.inference import infer_column_types


def response_extract(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Parse each request's latest valid response into typed records, and quarantine invalid ones with a reason."""
    study = Study(spark, data_dir, config, out_dir)
    parsed = study.answers()
    attempts = materialize(parsed.drop("records", "asked"))
    PARQUET.write(
        attempts.filter(col("reason").isNotNull()), study.output("unusable_responses")
    )
    return responses.extract_current_records(parsed, attempts)


def response_ingest(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Ingest raw responses into validated extracts of both data sets. Incomplete extracts are not published."""
    study = Study(spark, data_dir, config, out_dir)
    records = materialize(response_extract(spark, data_dir, config, study.folder))
    return publish_extracts(study, records, "response_ingest")


def required_column_gate(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Write only the responses that have all required columns, and report the missing columns of the rest."""
    study = Study(spark, data_dir, config, out_dir)
    return publish_complete_answers(
        study, responses.parse_responses(study.table("trade_responses"))
    )


def response_schema_union(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the records of all valid responses as one table with widened types, and return the merged schema."""
    study = Study(spark, data_dir, config, out_dir)
    escaped_responses = responses.escape_long_integers(study.table("trade_responses"))
    records = responses.extract_record_fields(
        responses.parse_responses(escaped_responses)
    )
    schema_df = materialize(responses.infer_common_schema(records))
    if not schema_df.isEmpty():
        PARQUET.write(
            responses.apply_common_schema(records, schema_df),
            study.output("response_records"),
        )
    return schema_df.drop("stored_as")


def pending_requests(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """List the download requests that have no valid response yet and must be retried."""
    return responses.find_pending_requests(Study(spark, data_dir, config).answers())


def export_semicolon_csv(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Export all reports as semicolon-delimited CSV for statistical tools, and read the output back.

    Names and descriptions repeat on every row, so the files are gzipped unless configured otherwise.
    """
    study = Study(spark, data_dir, config, out_dir)
    return csv_format(";", config.export_compression).store(
        study.reports, study.output("trade_reports_export")
    )


def csv_type_inference(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Report the types that schema inference assigns to the placebo panel CSV, and which columns lose leading zeros."""
    study = Study(spark, data_dir, config, out_dir)
    path = study.output("placebo_panel_untyped")
    CSV.write(study.trimmed_panel(PLACEBO), path)
    return infer_column_types(read_csv_as_text(spark, path))
