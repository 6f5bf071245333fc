"""Test the analyses on small synthetic inputs against hand-calculated results."""

from __future__ import annotations

import math
from datetime import datetime, timezone

from tests.rows import FLOWS_SCHEMA, timestamp_at_day, make_iso_df, report, table
from tests.support import assert_same_rows
from tradegrain import DEFAULT_CONFIG
from tradegrain.analyses import effects, links, prices
from tradegrain.operators import revisions
from tradegrain.sources.literals import literal_table

IMPORTS_SCHEMA = "year int, importer_iso string, exporter_iso string, cmd_code string, primary_value double"


def panel(spark, *series):
    """Build a single-product panel from each link's log values by year. Only importer ``LAW`` is treated, from 2010."""
    rows = [
        (
            data_set,
            year,
            importer,
            exporter,
            "440310",
            math.exp(log_value),
            2010 if importer == "LAW" else None,
        )
        for data_set, importer, exporter, log_values in series
        for year, log_value in log_values.items()
    ]
    return literal_table(
        spark, rows, f"data_set string, {IMPORTS_SCHEMA}, start_year int"
    )


def starts(spark):
    rows = [("LAW", "440310", 2010), ("LAW", "440710", 2012)]
    return literal_table(
        spark, rows, "importer_iso string, cmd_code string, start_year int"
    )


def test_triple_difference(spark):
    panel_df = panel(
        spark,
        ("regulated", "LAW", "A", {2008: 4, 2009: 6, 2010: 3}),
        ("regulated", "FREE", "A", {2009: 1, 2011: 2}),
        ("placebo", "LAW", "A", {2009: 2, 2010: 2}),
        ("placebo", "FREE", "A", {2009: 2, 2010: 2.5}),
    )
    assert_same_rows(
        effects.triple_difference(panel_df),
        [(2010, 3, (3 - 5) - (2 - 1.0), -0.5, -2.5)],
    )


def test_event_study(spark):
    panel_df = panel(
        spark,
        ("regulated", "LAW", "RISK", {2008: 5, 2009: 5, 2010: 3, 2011: 9}),
        ("regulated", "LAW", "SAFE", {2009: 1, 2010: 2}),
        ("regulated", "LAW", "NEW", {2010: 7}),
        ("regulated", "FREE", "RISK", {2008: 1, 2009: 2, 2010: 2}),
        ("regulated", "FREE", "SAFE", {2009: 2, 2010: 3}),
    )
    expected = [
        ("regulated", True, -2, 1, 1.0),
        ("regulated", True, 0, 1, -2.5),
        ("regulated", False, 0, 1, 0.5),
    ]
    assert_same_rows(
        effects.event_study(links.link_series(panel_df), make_iso_df(spark, "RISK")),
        expected,
    )


def test_code_shifting(spark):
    values = [
        (2006, "440310", 999),
        (2007, "440310", 90),
        (2009, "449999", 10),
        (2010, "440710", 20),
    ]
    values += [(2012, "449999", 60), (2013, "449999", 999), (2011, "070110", 999)]
    rows = [
        (year, importer, "A", code, float(value))
        for importer in ("LAW", "FREE")
        for year, code, value in values
    ]
    result_df = effects.code_shifting(
        literal_table(spark, rows, IMPORTS_SCHEMA), starts(spark)
    )
    assert_same_rows(result_df, [("LAW", "A", 2010, 100.0, 80.0, 0.1, 0.75)])


def test_transit_routes(spark):
    legs = [
        ("RISK", "HUB", "440310", 30),
        ("RISK", "HUB", "440399", 20),
        ("HUB", "LAW", "440310", 70),
    ]
    legs += [
        ("RISK", "HUB", "440710", 9),
        ("HUB", "LAW", "440710", 4),
        ("SAFE", "HUB", "440310", 999),
    ]
    rows = [
        (year, *leg, float(value), float(value))
        for year in (2009, 2010, 2012)
        for *leg, value in legs
    ]
    flows_df = literal_table(spark, rows, f"{FLOWS_SCHEMA}, value_imp double")
    result_df = effects.transit_routes(
        flows_df, starts(spark), make_iso_df(spark, "LAW"), make_iso_df(spark, "RISK")
    )
    assert_same_rows(
        result_df,
        [(2010, "RISK", "HUB", "LAW", 1, 50.0), (2012, "RISK", "HUB", "LAW", 2, 54.0)],
    )


def test_processing_shift(spark):
    exports = [
        (2009, "LAW", "440310", 3),
        (2007, "LAW", "440810", 1),
        (2012, "LAW", "440710", 1),
    ]
    exports += [
        (2010, "LAW", "441810", 3),
        (2013, "LAW", "440310", 99),
        (2010, "LAW", "070110", 99),
    ]
    exports += [
        (2009, "FREE", "440110", 5),
        (2011, "FREE", "440310", 9),
        (2011, "FREE", "440810", 1),
    ]
    rows = [
        (year, "RISK", importer, code, float(value))
        for year, importer, code, value in exports
    ]
    rows += [(2010, "NEW", "LAW", "440310", 1.0), (2010, "AWAY", "FREE", "440310", 1.0)]
    result_df = effects.processing_shift(
        literal_table(spark, rows, FLOWS_SCHEMA),
        starts(spark),
        make_iso_df(spark, "RISK"),
    )
    expected = [
        ("RISK", 2010, True, 0.25, 0.75, 0.0, 0.1, 0.4),
        ("NEW", 2010, False, None, 0.0, None, None, None),
    ]
    assert_same_rows(result_df, expected)


def test_import_price_index(spark):
    """In 2001 the Laspeyres index is 45 / 20 and the Paasche index 60 / 50; partner C is excluded as a unit error."""
    imports = [
        (2000, "A", 10, 10),
        (2000, "B", 10, 10),
        (2000, "C", 1000, 10),
        (2001, "C", 1, 10),
        (2001, "A", 10, 40),
    ]
    imports += [
        (2001, "B", 40, 20),
        (2002, "A", 10, 80),
        (2004, "A", 10, 10),
        (2005, "A", 30, 30),
    ]
    rows = [
        (year, "IMP", "M", partner, "440310", float(kg), float(value))
        for year, partner, kg, value in imports
    ]
    schema = "year int, reporter_iso string, flow_code string, partner_iso string, cmd_code string"
    result_df = prices.import_price_index(
        literal_table(spark, rows, f"{schema}, net_wgt double, primary_value double")
    )
    fisher = math.sqrt(2.25 * 1.2)
    expected = [
        (2001, 2, fisher, 3 / fisher, 2000, 100 * fisher, 300 / fisher),
        (2002, 1, 2.0, 1.0, 2000, 200 * fisher, 300 / fisher),
        (2005, 1, 1.0, 3.0, 2004, 100.0, 300.0),
    ]
    assert_same_rows(result_df, [("IMP", "44", *row) for row in expected])


def test_trade_vintages(spark):
    def make_revision(revision_id, partner, value, year, **overrides):
        landed_at = datetime(year, 1, 1, tzinfo=timezone.utc)
        return report(
            "AAA",
            "M",
            partner,
            value,
            revision_id=revision_id,
            released_at=timestamp_at_day(9),
            landed_at=landed_at,
            **overrides,
        )

    reports = [report("AAA", "M", "BBB", 1.0), report("AAA", "M", "CCC", 10.0)]
    revision_rows = [
        make_revision(1, "BBB", 2.0, 2015),
        make_revision(2, "DDD", 100.0, 2019),
    ]
    revision_rows.append(make_revision(3, "CCC", 0.0, 2021, withdrawn=True))
    tables = table(spark, "trade_reports", reports), table(
        spark, "trade_revisions", revision_rows
    )
    result_df = revisions.totals_by_vintage(*tables, [2015, 2020, 2025], DEFAULT_CONFIG)
    expected = [(2015, 2, 11.0), (2020, 3, 112.0), (2025, 2, 102.0)]
    assert_same_rows(result_df.select("vintage", "records", "total_value"), expected)
