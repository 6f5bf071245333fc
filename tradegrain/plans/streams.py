"""Streaming jobs that run against a data directory.

If the directory contains a Parquet landing directory named ``<table>.inbox``, a job reads it incrementally:
rerunning with the same ``out_dir`` processes only new files. Otherwise the job is backfilled by replaying
the stored table in several batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradegrain.config import DEFAULT_CONFIG, StudyConfig
from tradegrain.operators.columns import keep_columns
from tradegrain.plans.study import Study
from tradegrain.scratch import materialize
from tradegrain.sources import files
from tradegrain.sources.declared import read_with_declared_schema
from tradegrain.sources.schemas import SCHEMAS
from tradegrain.streaming import reports, revisions
from tradegrain.streaming.backfill import Backfill
from tradegrain.streaming.runner import read_landing_stream


def stream_clean_trade(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Clean and deduplicate incoming reports, appending each record to a table exactly once."""
    job = partial(reports.append_clean_records, config=config)
    return _run_streaming_job(
        Study(spark, data_dir, config, out_dir),
        "stream_clean_trade",
        job,
        config.required_columns,
    )


def stream_mirror_matches(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Join incoming export and import reports, waiting up to a year for a match."""
    study = Study(spark, data_dir, config, out_dir)
    job = partial(reports.append_mirror_matches, config=config)
    return _run_streaming_job(
        study, "stream_mirror_matches", job, config.required_columns
    )


def stream_discrepancy_index(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each exporter's mean discrepancy, handling out-of-order reports."""
    study = Study(spark, data_dir, config, out_dir)
    job = partial(
        reports.maintain_gap_totals,
        products=materialize(study.products()),
        config=config,
    )
    return _run_streaming_job(
        study, "stream_discrepancy_index", job, config.required_columns
    )


def stream_revision_upsert(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest revision per record from a feed with duplicate and out-of-order messages."""
    job = partial(revisions.maintain_newest_revisions, config=config)
    return _run_streaming_job(
        Study(spark, data_dir, config, out_dir),
        "stream_revision_upsert",
        job,
        table="trade_revisions",
    )


def stream_release_windows(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Track weekly counts of released and late-arriving records per reporter."""
    study = Study(spark, data_dir, config, out_dir)
    job = partial(reports.maintain_release_windows, config=config)
    return _run_streaming_job(
        study, "stream_release_windows", job, ["reporter_iso", "released_at"]
    )


def stream_year_readiness(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Flag a year as ready for analysis once 80% of the expected reporters have reported it."""
    job = partial(reports.maintain_year_readiness, config=config)
    columns = ["period", "reporter_iso", "flow_code"]
    return _run_streaming_job(
        Study(spark, data_dir, config, out_dir), "stream_year_readiness", job, columns
    )


def _run_streaming_job(
    study: Study,
    name: str,
    job: Callable[[DataFrame, str], DataFrame],
    columns: Sequence[str] | None = None,
    table: str = "trade_reports",
) -> DataFrame:
    """Run a streaming job over all available input. Backfills are pruned to the ``columns`` the job reads."""
    spark = study.spark
    output_dir = study.output(name)
    landing_dir = f"{study.data_dir}/{table}.inbox"
    if files.exists(spark, landing_dir):
        schema = StructType.fromDDL(SCHEMAS[table])
        read_with_declared_schema(
            spark,
            [landing_dir],
            schema,
            columns or schema.names,
            recursiveFileLookup=True,
        )
        return job(read_landing_stream(spark, landing_dir, table), output_dir)
    history_df = study.table(table)
    landing_dir = f"{output_dir}/backfill"
    backfill = Backfill(
        keep_columns(history_df, [*columns, "landed_at"]) if columns else history_df
    )
    for _ in backfill.deliver(landing_dir):
        result_df = job(read_landing_stream(spark, landing_dir, table), output_dir)
    return result_df
