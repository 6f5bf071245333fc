"""Tests for core data preparation on synthetic reports with hand-computed results. Each row covers one edge case."""

from __future__ import annotations

import math
from dataclasses import replace

import pytest

from tests.rows import report, table
from tests.support import assert_same_rows
from tradegrain import DEFAULT_CONFIG
from tradegrain.operators import cleaning, coverage, mirror, panels
from tradegrain.sources.literals import country_table, literal_table
from tradegrain.sources.schemas import SCHEMAS

BLOC_LAW = DEFAULT_CONFIG.default_policy

REPORTS = [
    report("BRA", "X", "FRA", 300.0, net_wgt=1000.0),
    report("FRA", "M", "BRA", 100.0, net_wgt=900.0),
    report("FRA", "M", "BRA", 100.0, net_wgt=900.0, batch_id=2),
    report("BRA", "X", "USA", 50.0, net_wgt=500.0, period="2014", cmd_code="440320"),
    report("BEL", "M", "CMR", 80.0, net_wgt=None),
    report("FRA", "M", "BRA", 200.0, net_wgt=700.0, period="2014"),
    report("GHA", "X", "FRA", 0.0),
    report("GHA", "X", "FRA", 40.0, period="2014"),
    report("USA", "M", "CHN", 60.0, net_wgt=400.0, period="2008", cmd_code="440710"),
    report("FRA", "M", "W00", 5.0),
    report("FRA", "M", "_X", 5.0),
    report("FRA", "M", "A٣B", 5.0),
    report("FRA", "M", "FRA", 5.0),
    report("FRA", "M", "BRA", 5.0, period="2024"),
    report("FRA", "RX", "BRA", 5.0),
    report("FRA", "M", None, 5.0),
    report("JPN", "M", "MYS", 500.0, net_wgt=1.0, period="2023", cmd_code="441210"),
    report("JPN", "M", "IDN", 2.0, net_wgt=300.0, period="2023", cmd_code="441210"),
    report("JPN", "M", "CHN", None, net_wgt=200.0, period="2023", cmd_code="441210"),
]

HIERARCHY = [
    ("H4", "4403", None, "44", "4"),
    ("H4", "440310", None, "4403", "6"),
    ("H4", "440320", None, "4403", "6"),
    ("H5", "440311", None, "4403", "6"),
    ("H3", "440710", None, "4407", "6"),
    ("H4", "070110", None, "0701", "6"),
    ("H4", "250100", None, "2501", "6"),
]

LAWS = [
    ("The Bloc", BLOC_LAW, "2010", "2013", "H4", "4403", "44", "4"),
    ("Land of USA", "Own Act", "2008", "2008", "H3", "440710", "4407", "6"),
    ("Land of USA", "Own Act", "2008", "2009", "H4", "44", "TOTAL", "2"),
    ("Land of USA", "Own Act", "2008", "2009", "H4", "4499", "44", "4"),
    ("Atlantis", "Other Act", "2015", "2016", "H4", "440310", "4403", "6"),
]


@pytest.fixture(scope="module")
def reports(spark):
    return table(spark, "trade_reports", REPORTS)


@pytest.fixture(scope="module")
def hierarchy(spark):
    return literal_table(spark, HIERARCHY, SCHEMAS["hs_classification"])


@pytest.fixture(scope="module")
def laws(spark):
    return literal_table(spark, LAWS, SCHEMAS["policy_codes"])


@pytest.fixture(scope="module")
def countries(spark):
    return country_table(
        spark,
        ["Land of BEL", "Old BEL", "Land of FRA", "Land of USA"],
        ["BEL", "BEL", "FRA", "USA"],
    )


@pytest.fixture(scope="module")
def covered(laws, hierarchy, countries):
    return coverage.expand_to_countries(
        coverage.regulated_subheadings(laws, hierarchy), countries, BLOC_LAW
    )


def test_cleaning_is_idempotent(reports):
    cleaned = cleaning.clean_reports(reports)
    assert cleaned.count() == 11
    assert_same_rows(cleaning.clean_reports(cleaned), cleaned)


def test_cleaning_accepts_source_column_names(reports):
    source_df = reports.withColumnsRenamed(
        {"reporter_iso": "reporterISO", "net_wgt": "netWgt"}
    )
    assert_same_rows(cleaning.clean_reports(source_df), cleaning.clean_reports(reports))


def test_empty_exclusion_list_disables_iso_exclusion(reports):
    assert (
        cleaning.clean_reports(
            reports, replace(DEFAULT_CONFIG, excluded_iso=())
        ).count()
        == 14
    )


def test_every_report_has_one_outcome(reports):
    rejected = cleaning.rejected_reports(reports)
    counts = {
        "period": 1,
        "flow": 1,
        "non_country": 4,
        "self_trade": 1,
        "duplicate": 1,
        "kept": 11,
    }
    assert dict(cleaning.count_outcomes(reports, rejected).collect()) == counts
    assert rejected.columns == [*reports.columns, "outcome"]


def test_coverage_expands_headings_within_classification_and_blocs_to_members(covered):
    members = [
        (iso, BLOC_LAW, code)
        for iso in ("BEL", "BEL", "FRA")
        for code in ("440310", "440320")
    ]
    actual = covered.select("reporter_iso", "due_diligence_policy", "code")
    assert_same_rows(actual, [*members, ("USA", "Own Act", "440710")])


def test_unmatched_entries_include_reason(laws, hierarchy, countries):
    unmatched = coverage.find_unmatched_entries(
        laws, hierarchy, countries, BLOC_LAW
    ).select("code", "reason")
    assert dict(unmatched.collect()) == {
        "44": "unused_level",
        "4499": "no_children",
        "440310": "no_country",
    }


def test_country_without_placebo_entries_falls_back_to_default_policy(
    spark, hierarchy, countries
):
    entries = [
        ("The Bloc", BLOC_LAW, "2010", "2013", "H4", code, code[:2], "4")
        for code in ("0701", "2501")
    ]
    codes = coverage.placebo_subheadings(
        literal_table(spark, entries, SCHEMAS["placebo_codes"]), hierarchy, ["07"]
    )
    actual = coverage.expand_to_countries(codes, countries, BLOC_LAW).select(
        "reporter_iso", "code"
    )
    assert_same_rows(actual, [(iso, "070110") for iso in ("BEL", "BEL", "FRA", "USA")])


@pytest.mark.parametrize(
    ("rule", "copies", "year_after"),
    [("listed", 2, 0), ("listed_once", 1, 0), ("in_force", 1, 1)],
)
def test_build_panel_applies_policy_flag_rule(
    reports, covered, rule, copies, year_after
):
    panel = panels.build_panel(
        reports, covered, replace(DEFAULT_CONFIG, policy_flag=rule)
    )
    expected = [
        ("2008", "USA", "4407", 1),
        *[("2013", "BEL", "4403", 1)] * copies,
        ("2013", "FRA", "4403", 1),
        ("2014", "FRA", "4403", year_after),
        ("2023", "JPN", None, 0),
    ]
    assert_same_rows(
        panel.select("period", "reporter_iso", "parent_code", "policy"), expected
    )


def test_exporter_with_undefined_gap_ranks_first(reports):
    flows = mirror.mirror_flows(cleaning.clean_reports(reports))
    assert flows.count() == 10
    means = mirror.mean_gap_by_exporter(mirror.filter_product_family(flows, "4403"))
    assert_same_rows(means, [("GHA", math.nan), ("BRA", 1 / 6), ("CMR", -1.0)])
    ranking = [
        ("GHA", None, True, 1),
        ("BRA", 1 / 6, False, 2),
        ("CMR", -1.0, False, 3),
    ]
    assert_same_rows(mirror.rank_exporters(means), ranking)


def test_ranking_breaks_ties_by_iso_code_regardless_of_summation_order(spark):
    means = [("BBB", 0.1 + 0.2 + 0.3), ("AAA", 0.3 + 0.2 + 0.1), ("CCC", math.inf)]
    ranked = mirror.rank_exporters(
        literal_table(spark, means, "exporter_iso string, discrepancies_index double")
    )
    assert dict(ranked.select("exporter_iso", "place").collect()) == {
        "CCC": 1,
        "AAA": 2,
        "BBB": 3,
    }


def test_undefined_gaps_can_be_skipped(reports):
    flows = mirror.filter_product_family(
        mirror.mirror_flows(cleaning.clean_reports(reports)), "4403"
    )
    assert (
        dict(mirror.mean_gap_by_exporter(flows, skip_undefined=True).collect())["GHA"]
        == 1.0
    )


def test_gap_follows_floating_point_rules_and_is_antisymmetric(spark):
    cases = [
        (3.0, 1.0, 0.5),
        (2.0, None, 1.0),
        (None, None, math.nan),
        (5.0, -5.0, math.inf),
        (0.0, 0.0, math.nan),
    ]
    cases += [(imported, exported, -gap) for exported, imported, gap in cases]
    flows = literal_table(
        spark,
        [case[:2] for case in cases],
        "primary_value_exp double, primary_value_imp double",
    )
    assert_same_rows(flows.withColumn("gap", mirror.value_gap()), cases)


def test_one_side_flows_rejects_unsupported_flow_code(reports):
    with pytest.raises(ValueError, match="RX"):
        mirror.one_side_flows(reports, "RX")


def test_country_table_rejects_mismatched_list_lengths(spark):
    with pytest.raises(ValueError, match="2 country names with 1 ISO"):
        country_table(spark, ["One", "Two"], ["ONE"])
