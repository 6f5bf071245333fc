"""Jobs that apply the revision feed to stored tables or query its history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tradegrain.config import DEFAULT_CONFIG, StudyConfig
from tradegrain.operators import revisions
from tradegrain.operators.current import FLOW_KEY
from tradegrain.plans.study import Study
from tradegrain.scratch import materialize
from tradegrain.sources.formats import PARQUET
from tradegrain.sources.schemas import RECORD_KEY
from tradegrain.sources.versioned import KeyedTable

VINTAGES = (2015, 2020, 2025)


def apply_revisions(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert corrections, late-arriving reports and withdrawals into the stored reports and return the active records.

    The first run in an output directory loads the initial reports. The job is idempotent and safe to resume.
    Invalid revisions are written to ``rejected_revisions`` with a rejection reason.
    """
    study = Study(spark, data_dir, config, out_dir)
    revisions_df = study.table("trade_revisions")
    rejected_df = revisions.rejected_revisions(revisions_df)
    KeyedTable(
        spark, study.output("rejected_revisions"), rejected_df.schema, ["revision_id"]
    ).replace(rejected_df)
    table = _open(
        study,
        "revised_reports",
        revisions.reports_as_revisions(study.reports),
        RECORD_KEY,
    )
    table.upsert(revisions.effective_revisions(table.read(), revisions_df))
    return revisions.active_records(table.read())


def refresh_reconciled_flows(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Recompute the stored reconciled flows affected by revisions and return the changes.

    The first run in an output directory loads the unrevised flows. The feed must contain the full revision
    history. Rerunning with the same feed is a no-op.
    """
    study = Study(spark, data_dir, config, out_dir)
    table = _open(study, "reconciled_flows", study.flows(), FLOW_KEY)
    changes_df = materialize(
        revisions.flow_changes(
            table.read(), study.reports, study.table("trade_revisions"), config
        )
    )
    table.upsert(changes_df, delete_where=col("change_kind") == "delete")
    return changes_df.select(
        *FLOW_KEY, "change_kind", "value_exp", "value_imp", "net_wgt", "old_trade_value"
    )


def revision_history(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish every version of each revised record with its validity interval."""
    study = Study(spark, data_dir, config, out_dir)
    return PARQUET.store(
        revisions.version_history(study.table("trade_revisions")),
        study.output("revision_history"),
    )


def trade_vintages(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute point-in-time yearly totals for each vintage to show the impact of revisions."""
    study = Study(spark, data_dir, config)
    return revisions.totals_by_vintage(
        study.reports, study.table("trade_revisions"), VINTAGES, config
    )


def _open(
    study: Study, name: str, initial: DataFrame, key_columns: Sequence[str]
) -> KeyedTable:
    """Open a keyed table, initializing it with ``initial`` if it has no commits yet."""
    table = KeyedTable(study.spark, study.output(name), initial.schema, key_columns)
    if not table.commits():
        table.replace(initial)
    return table
