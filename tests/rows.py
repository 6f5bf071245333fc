"""Helpers for building small test tables. All countries, laws and figures are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradegrain.sources.literals import literal_table
from tradegrain.sources.schemas import SCHEMAS

FLOWS_SCHEMA = "year int, exporter_iso string, importer_iso string, cmd_code string, trade_value double"
SHIPMENTS_SCHEMA = (
    "year int, item_code string, exporter_iso string, importer_iso string, kg double"
)


def timestamp_at_day(day_offset: float) -> datetime:
    """Return the UTC timestamp ``day_offset`` days after Monday, 6 January 2014."""
    return datetime(2014, 1, 6, tzinfo=timezone.utc) + timedelta(days=day_offset)


def report(
    reporter: str | None,
    flow: str | None,
    partner: str | None,
    value: float | None,
    **overrides,
) -> dict:
    """Build a report or revision record, deriving country names from their codes."""
    return {
        "batch_id": 1,
        "period": "2013",
        "reporter_iso": reporter,
        "reporter_desc": f"Land of {reporter}",
        "flow_code": flow,
        "partner_iso": partner,
        "partner_desc": f"Land of {partner}",
        "cmd_code": "440310",
        "net_wgt": 10.0,
        "primary_value": value,
        "released_at": timestamp_at_day(0),
        "landed_at": timestamp_at_day(1),
        "withdrawn": False,
    } | overrides


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Missing columns default to null."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return literal_table(
        spark, [[row.get(column) for column in schema.names] for row in rows], schema
    )


def make_iso_df(spark: SparkSession, *codes: str) -> DataFrame:
    return literal_table(spark, [(code,) for code in codes], "iso string")
