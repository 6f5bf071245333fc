"""Test ingestion from raw API responses to published files, using synthetic data small enough to verify by hand."""

from __future__ import annotations

import csv
import json
import logging
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.rows import timestamp_at_day
from tests.support import assert_same_rows
from tradegrain import StudyConfig
from tradegrain.operators import mirror, panels
from tradegrain.plans import exchange, preparation
from tradegrain.plans.build import build
from tradegrain.plans.configurations import DEFAULT_CONFIGURATION, read_coverage
from tradegrain.plans.gate import publish_extracts
from tradegrain.plans.study import Study
from tradegrain.sources.schemas import SCHEMAS
from tradegrain.sources.tables import read_extract, read_landed_reports

# The years 2012 to 2014 are requested, but only 2012 and 2013 are analysed.
CONFIG = StudyConfig(
    2012,
    2015,
    country_names=("North",),
    country_isos=("NNN",),
    default_policy="Bloc Law",
)
LOGS = "440310"
POTATOES = "070190"
SEED_POTATOES = "070110"


def record(period, flow, code, value, **overrides):
    reporter, partner = [("NNN", "North"), ("SSS", "South")][
        :: 1 if flow == "M" else -1
    ]
    fields = {
        "typeCode": "C",
        "freqCode": "A",
        "classificationSearchCode": "HS",
        "period": period,
        "flowCode": flow,
    }
    fields |= dict(
        zip(
            ["reporterISO", "reporterDesc", "partnerISO", "partnerDesc"],
            reporter + partner,
        )
    )
    return (
        fields
        | {"cmdCode": code, "netWgt": 10 * value, "primaryValue": value}
        | overrides
    )


def make_response_body(*records):
    return json.dumps({"count": len(records), "data": records})


def omit_fields(fields, *names):
    return {name: value for name, value in fields.items() if name not in names}


LOG_RECORDS = [
    record(2012, "M", LOGS, 1),
    record("2012", "M", LOGS, 20),
    record(2013, "M", int(LOGS), 30),
]
LOG_RECORDS += [record(2013, "X", LOGS, 90), record(2014, "M", LOGS, 40)]

# (request ID, HTTP status, response body) for each attempt, in arrival order.
ATTEMPTS = [
    (1, 200, make_response_body(record(2012, "M", LOGS, 999))),
    (1, 200, make_response_body(*LOG_RECORDS)),
    (1, 503, "<html>busy</html>"),
    (2, 200, make_response_body(record(2014, "X", SEED_POTATOES, 5))),
    (
        2,
        200,
        make_response_body(
            record(2012, "M", POTATOES, 6), record(2013, "M", POTATOES, 7)
        ),
    ),
    (3, 200, make_response_body(record(2014, "X", SEED_POTATOES, 8, freqCode="M"))),
    (4, 200, make_response_body(record(2014, "X", SEED_POTATOES, 9))[:-5]),
]


@pytest.fixture
def store(spark, tmp_path):
    def write_table(name, rows):
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        rows = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet")

    bloc_policy = ("The Bloc", "Bloc Law", "2010", "2013", "H4")
    write_table(
        "hs_classification",
        [("H4", code, None, code[:4], "6") for code in (LOGS, POTATOES, SEED_POTATOES)],
    )
    national_policy = ("West", "West Act", "2008", "2009", "H4", "440710", "4407", "6")
    write_table("policy_codes", [(*bloc_policy, "4403", "44", "4"), national_policy])
    write_table("placebo_codes", [(*bloc_policy, "0701", "07", "4")])
    return write_table


@pytest.fixture
def download(store):
    def write_responses(attempts):
        params = {
            "periods": ["2012", "2013", "2014"],
            "cmd_codes": [LOGS, POTATOES, SEED_POTATOES],
        }
        params |= {"flow_codes": ["M", "X"]}
        rows = [
            (i, request_id, params, status, timestamp_at_day(i), body)
            for i, (request_id, status, body) in enumerate(attempts)
        ]
        store("trade_responses", rows)

    return write_responses


def test_publishes_only_data_set_with_complete_coverage(
    spark, tmp_path, mounted, download
):
    download(ATTEMPTS)
    result_df = exchange.response_ingest(spark, mounted, CONFIG, f"{mounted}/out")
    expected = [
        ("regulated", LOGS, float(value), 0, True) for value in (1, 20, 30, 90, 40)
    ]
    expected += [("placebo", POTATOES, value, 3, False) for value in (6.0, 7.0)]
    assert_same_rows(
        result_df.select(
            "data_set", "cmd_code", "primary_value", "missing_values", "published"
        ),
        expected,
    )

    out_dir = tmp_path / "out"
    assert [path.name for path in (out_dir / "response_ingest").iterdir()] == [
        "regulated.parquet.gzip"
    ]
    placebo_log, regulated_log = (
        (out_dir / f"response_ingest_logs/{name}.log").read_text()
        for name in ("placebo", "regulated")
    )
    assert f"cmd_code: {SEED_POTATOES}; flow_code: X; period: 2014" in placebo_log
    assert all(
        line in regulated_log
        for line in ("5 rows", f"1 products: {LOGS}", "3 periods: 2012, 2013, 2014")
    )
    unusable_df = spark.read.parquet(f"{out_dir}/unusable_responses").select(
        "response_id", "reason"
    )
    assert_same_rows(unusable_df, [(2, "http_error"), (6, "bad_body")])

    extract_df = read_extract(
        spark,
        f"{mounted}/out/response_ingest/regulated.parquet.gzip",
        CONFIG.kept_columns,
    )
    panel_df = panels.build_panel(
        extract_df, Study(spark, mounted, CONFIG).coverage("regulated"), CONFIG
    )
    expected_panel = [("2012", "4403", 20.0, 0), ("2013", "4403", 30.0, 1)]
    assert_same_rows(
        panel_df.select("period", "parent_code", "primary_value", "policy"),
        expected_panel,
    )
    mirror_df = (
        mirror.mirror_reports(extract_df, CONFIG)
        .select("period", "primary_value_exp", "primary_value_imp")
        .dropna()
    )
    assert_same_rows(mirror_df, [("2013", 90.0, 30.0)])


def test_build_from_raw_responses_completes_after_failed_request_is_retried(
    spark, tmp_path, download
):
    study = Study(
        spark,
        str(tmp_path),
        replace(CONFIG, report_source="trade_responses"),
        f"{tmp_path}/out",
    )
    download(ATTEMPTS)
    outputs = build(study, ["discrepancy_index", "placebo_panel"])
    assert outputs["placebo_panel"].outcome == "failed"
    assert_same_rows(
        outputs["discrepancy_index"].read(spark), [("SSS", (-1 - 1 + 0.5) / 3)]
    )

    download(
        [*ATTEMPTS, (4, 200, make_response_body(record(2014, "X", SEED_POTATOES, 9)))]
    )
    outputs = build(replace(study), ["placebo_panel"])
    assert outputs["placebo_coverage"].outcome == "kept"
    assert_same_rows(
        outputs["placebo_panel"].read(spark).select("cmd_code", "policy"),
        [(POTATOES, 1)],
    )


def test_publishes_batches_with_schema_drift_to_hadoop_filesystem(
    spark, tmp_path, mounted, store
):
    (tmp_path / "landed").mkdir()
    for batch_id, fields in enumerate(
        [*LOG_RECORDS, omit_fields(record(2012, "M", POTATOES, 2.5), "netWgt")]
    ):
        pq.write_table(
            pa.Table.from_pylist([fields]), tmp_path / "landed" / str(batch_id)
        )
    study = Study(spark, mounted, CONFIG, f"{mounted}/out")
    result_df = publish_extracts(
        study, read_landed_reports(spark, f"{mounted}/landed"), "extracts"
    )
    expected = [
        (str(i), LOGS, float(fields["netWgt"]), True)
        for i, fields in enumerate(LOG_RECORDS)
    ]
    expected.append(("5", POTATOES, None, False))
    assert_same_rows(
        result_df.select("delivery", "cmd_code", "net_wgt", "published"), expected
    )


def test_stores_only_responses_with_all_required_columns(
    spark, tmp_path, mounted, download, caplog
):
    complete = record(2013, "M", POTATOES, 2)
    incomplete = omit_fields(complete, "primaryValue")
    bodies = [
        make_response_body(
            complete, complete, "no record", None, [complete], json.dumps(complete)
        ),
        make_response_body(
            incomplete,
            incomplete | {"Primary Value": 3},
            incomplete | {"PRIMARY_VALUE": None, "primary_value": 4},
        ),
        make_response_body(
            incomplete | {"primaryvalue": 5, "netWgt": None, "period": None}
        ),
        make_response_body(
            complete | {"netWgt": None, "freqCode": "M", "primaryValue": "7"}
        ).replace("netWgt", r"net\u0057gt"),
        make_response_body({}),
        make_response_body(),
        make_response_body(1),
        make_response_body(complete)[:-1],
    ]
    download(
        [(1, 200, body) for body in bodies] + [(1, 500, make_response_body(complete))]
    )
    with caplog.at_level(logging.WARNING, "tradegrain"):
        result_df = exchange.required_column_gate(
            spark, mounted, CONFIG, f"{mounted}/out"
        )
    required_columns = sorted(CONFIG.kept_columns)
    expected = [
        (0, 2, [], [], True, 2),
        (1, 3, [], [], True, 3),
        (3, 1, [], ["net_wgt"], True, 1),
    ]
    expected += [
        (2, 1, ["primary_value"], ["net_wgt", "period"], False, 0),
        (4, 1, required_columns, [], False, 0),
    ]
    assert_same_rows(result_df, expected)
    assert "the column primary_value: 2" in caplog.text
    assert_same_rows(
        spark.read.parquet(f"{mounted}/out/refused_responses"),
        [(2, ["primary_value"]), (4, required_columns)],
    )

    accepted_df = spark.read.parquet(f"{mounted}/out/accepted_records.parquet.gzip")
    assert accepted_df.columns == ["response_id", *CONFIG.kept_columns]
    expected_values = [(0, 2.0), (0, 2.0), (1, None), (1, 3.0), (1, 4.0), (3, None)]
    assert_same_rows(
        accepted_df.where(f"cmd_code = '{POTATOES}'").select(
            "response_id", "primary_value"
        ),
        expected_values,
    )
    part_metadata = map(
        pq.read_metadata,
        (tmp_path / "out/accepted_records.parquet.gzip").glob("*.parquet"),
    )
    assert {
        metadata.row_group(0).column(0).compression for metadata in part_metadata
    } == {"GZIP"}


def test_required_response_columns_are_configurable(spark, tmp_path, download):
    download(
        [
            (1, 200, make_response_body({"period": 2013, "Qty (m3)": 7})),
            (2, 200, make_response_body(record(2013, "M", LOGS, 1))),
        ]
    )
    config = replace(CONFIG, kept_columns=("period", "Qty (m3)"))
    result_df = exchange.required_column_gate(
        spark, str(tmp_path), config, f"{tmp_path}/out"
    )
    assert_same_rows(
        result_df.select("response_id", "absent_columns"), [(0, []), (1, ["qty_(m3)"])]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/accepted_records.parquet.gzip"),
        [(0, "2013", "7")],
    )


def test_incomplete_response_counts_as_failed_when_configured(
    spark, tmp_path, download
):
    complete = record(2013, "M", LOGS, 1)
    incomplete = omit_fields(record(2013, "M", LOGS, 2), "netWgt")
    download(
        [
            (1, 200, make_response_body(complete)),
            (1, 200, make_response_body(incomplete)),
            (2, 200, make_response_body(incomplete)),
            (3, 200, make_response_body()),
        ]
    )
    strict_config = replace(CONFIG, refuse_incomplete_answers=True)
    for config, expected_values, expected_pending in (
        (CONFIG, [(2.0,), (2.0,)], []),
        (strict_config, [(1.0,)], [(2, "absent_columns")]),
    ):
        assert_same_rows(
            exchange.response_extract(spark, str(tmp_path), config).select(
                "primary_value"
            ),
            expected_values,
        )
        pending_df = exchange.pending_requests(spark, str(tmp_path), config)
        assert_same_rows(pending_df.select("request_id", "reason"), expected_pending)


def test_writes_coverage_only_for_valid_country_groups(
    spark, tmp_path, mounted, store, caplog
):
    country_groups = {
        "2008": (["West", "East", "East"], ["WWW", "EEE", "EEE"]),
        "a/b: [100%]": (["West"], ["NNN"]),
        "": (["West"], ["WWW"]),
        "nobody": ([], []),
        "uneven": (["West", "East"], ["WWW"]),
        "with null": (["West"], [None]),
    }
    store(
        "country_groups",
        [
            (name, None, *names_and_isos)
            for name, names_and_isos in country_groups.items()
        ],
    )
    with caplog.at_level(logging.WARNING, "tradegrain"):
        result_df = preparation.configured_coverage(
            spark, mounted, CONFIG, f"{mounted}/out"
        )

    def make_placebo_rows(*isos):
        return [(iso, code) for iso in isos for code in (SEED_POTATOES, POTATOES)]

    # West's national policy covers only regulated products, so placebo products fall back to the bloc's policy.
    expected = {
        DEFAULT_CONFIGURATION: ([("NNN", LOGS)], make_placebo_rows("NNN")),
        "2008": (
            [("WWW", "440710"), ("EEE", LOGS), ("EEE", LOGS)],
            make_placebo_rows("WWW", "EEE", "EEE"),
        ),
        "a/b: [100%]": ([("NNN", "440710")], make_placebo_rows("NNN")),
        "": ([("WWW", "440710")], make_placebo_rows("WWW")),
        "nobody": ([], []),
    }
    coverage_dir = f"{mounted}/out/configured_coverage"
    expected_rows = [
        (name, "rejected", None, None, None) for name in ("uneven", "with null")
    ]
    for name, coverages in expected.items():
        for data_set, rows in zip(("regulated", "placebo"), coverages):
            assert_same_rows(
                read_coverage(spark, coverage_dir, name, data_set).select(
                    "reporter_iso", "code"
                ),
                rows,
            )
            expected_rows += [(name, "ok", data_set, *row) for row in rows]
    assert_same_rows(
        result_df.select("configuration", "status", "data_set", "reporter_iso", "code"),
        expected_rows,
    )

    part_files = sorted(
        (
            tmp_path / "out/configured_coverage/configuration=2008/data_set=regulated"
        ).glob("*.csv")
    )
    csv_rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert [row["due_diligence_policy"] for row in csv_rows] == [
        "West Act",
        "Bloc Law",
        "Bloc Law",
    ]
    assert len(list((tmp_path / "out/configured_coverage").glob("*/"))) == len(expected)
    assert (
        "uneven is rejected: 2 names cannot be paired with 1 codes" in caplog.text
        and "with null is" in caplog.text
    )
    with pytest.raises(FileNotFoundError, match="uneven"):
        read_coverage(spark, coverage_dir, "uneven", "regulated")
