"""Revisions to trade records: corrections, late-arriving reports and withdrawals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tradegrain.config import RECORD_COLUMNS, StudyConfig
from tradegrain.functions.codes import trader_role_columns
from tradegrain.operators import current
from tradegrain.operators.cleaning import cleaning_rules
from tradegrain.operators.grouping import aggregate_by_composite_key, max_row_per_key
from tradegrain.operators.joins import broadcast_if_small
from tradegrain.operators.ordering import SLICE, SlicedWindow
from tradegrain.scratch import materialize
from tradegrain.sources.schemas import RECORD_KEY

# Sort key that orders a record's revisions from oldest to newest.
REVISION_ORDER = ("released_at", "revision_id")
REVISED_COLUMNS = (*RECORD_COLUMNS, *REVISION_ORDER)


def _rejection_reason() -> Column:
    return coalesce(
        *[
            when(isnull(column), f"null_{column}")
            for column in (*RECORD_KEY, "released_at")
        ]
    )


def accepted_revisions(revisions: DataFrame) -> DataFrame:
    """Return the revisions with no nulls in the record key or release time."""
    return revisions.dropna(subset=[*RECORD_KEY, "released_at"])


def rejected_revisions(revisions: DataFrame) -> DataFrame:
    """Return the invalid revisions, with a ``reason`` naming the first required column that is null."""
    return revisions.withColumn("reason", _rejection_reason()).filter(
        col("reason").isNotNull()
    )


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest accepted revision of each record, including withdrawals. Supports streaming DataFrames."""
    accepted = accepted_revisions(revisions).select(*REVISED_COLUMNS, "withdrawn")
    return max_row_per_key(accepted, RECORD_KEY, REVISION_ORDER)


def reports_as_revisions(reports: DataFrame) -> DataFrame:
    """Convert reports to the revision schema, with a null ``revision_id`` and ``withdrawn`` set to false."""
    unrevised = reports.withColumns(
        {"revision_id": lit(None).cast("bigint"), "withdrawn": lit(False)}
    )
    return unrevised.select(*REVISED_COLUMNS, "withdrawn")


def effective_revisions(stored: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each record, unless the stored table already has the same or a newer version."""
    keys = list(RECORD_KEY)
    latest = broadcast_if_small(latest_revisions(revisions))
    incoming_versions = latest.select(*keys, struct(*REVISION_ORDER).alias("_offered"))
    superseded = stored.join(incoming_versions, keys).filter(
        struct(*REVISION_ORDER) >= col("_offered")
    )
    return latest.join(superseded.select(*keys).distinct(), keys, "left_anti").select(
        *latest.columns
    )


def active_records(stored: DataFrame) -> DataFrame:
    """Filter out withdrawn records. They are stored as tombstones so that an older revision cannot restore them."""
    return stored.filter(~col("withdrawn")).select(*REVISED_COLUMNS)


def revised_reports(reports: DataFrame, revisions: DataFrame) -> DataFrame:
    """Merge effective revisions into the reports, upserting or deleting all rows with each revision's record key."""
    stored = reports_as_revisions(reports)
    effective = broadcast_if_small(effective_revisions(stored, revisions))
    return active_records(
        stored.join(effective, list(RECORD_KEY), "left_anti").unionByName(effective)
    )


def flow_changes(
    stored_flows: DataFrame,
    reports: DataFrame,
    revisions: DataFrame,
    config: StudyConfig,
) -> DataFrame:
    """Compute the change set that brings the stored reconciled flows up to date with the revisions.

    Only flows affected by a revision are recomputed. Each row contains the new state, its ``change_kind``
    (insert, update or delete) and the ``old_trade_value``.
    """
    keys = list(current.FLOW_KEY)

    def with_flow_key(records: DataFrame) -> DataFrame:
        return current.with_analysable_key(records, config).withColumns(
            trader_role_columns()
        )

    revised_keys = broadcast_if_small(
        with_flow_key(accepted_revisions(revisions)).select(*keys).distinct()
    )
    affected = materialize(
        with_flow_key(reports.select(*RECORD_COLUMNS, "released_at")).join(
            revised_keys, keys, "left_semi"
        )
    )
    new_flows = current.reconciled_flows(revised_reports(affected, revisions), config)
    measures = struct("value_exp", "value_imp", "net_wgt")
    old_flows = stored_flows.join(revised_keys, keys, "left_semi").select(
        *keys, measures.alias("_old"), col("trade_value").alias("old_trade_value")
    )
    change_kind = (
        when(col("old_trade_value").isNull(), "insert")
        .when(col("trade_value").isNull(), "delete")
        .when(measures != col("_old"), "update")
    )
    changes = new_flows.join(old_flows, keys, "full").withColumn(
        "change_kind", change_kind
    )
    return changes.filter(col("change_kind").isNotNull()).drop("_old")


def version_history(revisions: DataFrame) -> DataFrame:
    """Build each record's version history with validity intervals (SCD Type 2), skipping releases with no changes."""
    state_cols = ["net_wgt", "primary_value", "withdrawn"]
    accepted = accepted_revisions(revisions).select(
        *RECORD_KEY, *REVISION_ORDER, struct(*state_cols).alias("state")
    )
    releases = max_row_per_key(accepted, [*RECORD_KEY, "released_at"], ["revision_id"])
    release_window = SlicedWindow(RECORD_KEY, "released_at")
    lagged = release_window.with_previous(
        release_window.cut(releases), "state", "previous"
    )
    versions = lagged.filter(~col("state").eqNullSafe(col("previous")))
    return (
        release_window.with_number_and_end(versions, "version_number", "valid_to")
        .drop(SLICE)
        .select(
            *RECORD_KEY,
            col("version_number").cast("int"),
            "revision_id",
            "state.*",
            col("released_at").alias("valid_from"),
            "valid_to",
        )
    )


def totals_by_vintage(
    reports: DataFrame,
    revisions: DataFrame,
    vintages: Sequence[int],
    config: StudyConfig,
) -> DataFrame:
    """Compute yearly totals of the latest revised reports as of the start of each vintage year (UTC).

    Each record is resolved for all vintages in one aggregation, so the reports are shuffled once.
    """
    records = reports.select(*RECORD_COLUMNS, "released_at", "landed_at").unionByName(
        accepted_revisions(revisions), allowMissingColumns=True
    )
    records = current.with_analysable_key(records, config).filter(
        _landed_before(max(vintages))
    )
    records = records.withColumn(
        "between_countries", cleaning_rules(config)["self_trade"]
    )
    snapshots = [
        struct(lit(year).alias("vintage"), _value_as_of(year).alias("value"))
        for year in vintages
    ]
    return (
        aggregate_by_composite_key(
            records, current.REPORT_KEY, array(*snapshots).alias("known")
        )
        .select("year", "reporter_iso", "flow_code", inline("known"))
        .filter(col("value").isNotNull())
        .groupBy("vintage", "year", "reporter_iso", "flow_code")
        .agg(count("*").alias("records"), F.sum("value").alias("total_value"))
    )


def _landed_before(year: int) -> Column:
    return col("landed_at") < lit(datetime(year, 1, 1, tzinfo=timezone.utc))


def _value_as_of(vintage: int) -> Column:
    """Aggregate a record's reports and revisions to its valid value as of a vintage, or null if it has none."""
    is_report = _landed_before(vintage) & col("revision_id").isNull()
    is_revision = _landed_before(vintage) & col("revision_id").isNotNull()
    active_value = when(
        col("between_countries") & ~col("withdrawn"), col("primary_value")
    )
    revision = F.max(
        when(is_revision, struct(*REVISION_ORDER, active_value.alias("primary_value")))
    )
    is_stale = F.max(when(is_report, col("released_at"))) > revision["released_at"]
    report = current.latest_figures(is_report & col("between_countries"))
    return when(revision.isNull() | is_stale, current.valid_value(report)).otherwise(
        current.valid_value(revision)
    )
