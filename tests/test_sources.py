"""Tests for readers and writers: round trips, third-party files, API responses and versioned tables."""

from __future__ import annotations

import csv
import json
import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import isnull, spark_partition_id
from pyspark.sql.types import StructType

from tests.rows import timestamp_at_day, table
from tests.support import assert_same_rows, run_reference_sql_as_pandas
from tradegrain.plans import exchange
from tradegrain.sources import files, responses
from tradegrain.sources.formats import (
    CSV,
    GZIP_PARQUET,
    SEMICOLON_CSV,
    read_csv_as_text,
)
from tradegrain.sources.inference import infer_column_types, read_csv_inferred
from tradegrain.sources.literals import literal_table
from tradegrain.sources.tables import read_landed_reports, read_table
from tradegrain.sources.versioned import AppendTable, KeyedTable

# Synthetic strings covering serialization edge cases.
TEXTS = ["", None, " a ", "a\rb", "a\r\nb", "a\nb", '"', '""', "\\", 'a\\"b']
TEXTS += [";", ",", "#x", "007", "null", "é\U0001f332"]
NUMBERS = [None, 0.1 + 0.2, 12345678.9, 5e-324, math.nan, math.inf, -math.inf, -0.0]


@pytest.mark.parametrize(
    "file_format",
    [CSV, SEMICOLON_CSV, GZIP_PARQUET],
    ids=["comma", "semicolon", "gzip"],
)
def test_round_trip_preserves_all_values(spark, tmp_path, file_format):
    rows = [
        (text, number, timestamp_at_day(1 / 7), text)
        for text in TEXTS
        for number in NUMBERS
    ] + [(None,) * 4]
    df = literal_table(
        spark, rows, "first string, number double, time timestamp, last string"
    )
    assert_same_rows(file_format.store(df, str(tmp_path / "out")), df, tolerance=0)


def test_csv_part_files_are_readable_by_standard_parser(spark, tmp_path):
    rows = [(str(i), text or "") for i, text in enumerate(TEXTS)]
    SEMICOLON_CSV.write(
        literal_table(spark, rows, "id string, text string").repartition(3),
        str(tmp_path / "out"),
    )
    actual = []
    for path in (tmp_path / "out").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *lines = csv.reader(file, delimiter=";")
        assert header == ["id", "text"]
        actual += lines
    assert_same_rows(actual, rows)


def test_writers_never_overwrite(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep me")
    with pytest.raises(AnalysisException, match="already exists"):
        CSV.write(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious.txt").exists()


def test_list_data_files_recurses_and_skips_hidden_files(spark, tmp_path):
    data_dir = tmp_path / "landed [1] 100%"
    for name in (
        "a.csv",
        "period=2001/b c.csv",
        "_SUCCESS",
        ".hidden",
        "_temporary/d.csv",
    ):
        (data_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (data_dir / name).write_text(name)
    data_files = files.list_data_files(spark, str(data_dir))
    assert [(file.name, file.size) for file in data_files] == [
        ("/a.csv", 5),
        ("/period=2001/b c.csv", 19),
    ]
    assert data_files[0].modified == pytest.approx(
        1000 * (data_dir / "a.csv").stat().st_mtime, abs=1000
    )
    assert files.list_data_files(spark, str(data_dir / "a.csv")) == [
        data_files[0]._replace(name="")
    ]
    assert files.list_data_files(spark, str(tmp_path / "missing")) == []


def test_types_are_inferred_from_all_rows(spark, tmp_path):
    path = tmp_path / "panel.csv"
    path.write_text(
        "code,weight,mixed,blank\r\n070110,1,1,\r\n-0,2.5E3,NaN,\r\n0,,2,\r\n"
    )
    expected = [
        ("code", "integer", 0, 2),
        ("weight", "float", 1, 0),
        ("mixed", "text", 0, 0),
        ("blank", "text", 3, 0),
    ]
    assert_same_rows(infer_column_types(read_csv_as_text(spark, str(path))), expected)
    assert read_csv_inferred(spark, str(path)).first() == (70110, 1.0, "1", None)


def test_read_table_maps_source_column_names(spark, tmp_path):
    (tmp_path / "forestry_stats.csv").write_text(
        "Domain Code;Area Code (ISO3);Area;Element Code;Element;Item Code;Item;Year;Unit;Value\n"
        'FO;AAA;"Land; North";01;Production;0007;Logs;2013;m3;12.5\n'
    )
    record = {
        "period": 2013,
        "reporterISO": "AAA",
        "reporterDesc": "A",
        "flowCode": "M",
        "partnerISO": "BBB",
    }
    record |= {
        "partnerDesc": "B",
        "cmdCode": "070110",
        "netWgt": None,
        "primaryValue": 3,
        "extra": True,
    }
    (tmp_path / "trade_reports.json").write_text(json.dumps(record))
    stats = read_table(spark, str(tmp_path), "forestry_stats").first()
    assert (stats.area_code_iso3, stats.area, stats.item_code, stats.value) == (
        "AAA",
        "Land; North",
        "0007",
        12.5,
    )
    trade = read_table(spark, str(tmp_path), "trade_reports").first()
    assert (trade.period, trade.cmd_code, trade.primary_value, trade.released_at) == (
        "2013",
        "070110",
        3.0,
        None,
    )


def test_errors_identify_missing_tables_and_columns(spark, tmp_path):
    (tmp_path / "countries.csv").write_text("name,reporter_iso\nLand,AAA\n")
    with pytest.raises(ValueError, match="reporter_desc"):
        read_table(spark, str(tmp_path), "countries")
    with pytest.raises(FileNotFoundError, match="item_bridge"):
        read_table(spark, str(tmp_path), "item_bridge")


def answers(spark, bodies, statuses=None):
    """Build and parse synthetic API responses that share the same request parameters."""
    params = {
        "reporter_iso": "AAA",
        "periods": ["2013"],
        "cmd_codes": ["440310", "070110"],
        "flow_codes": ["M"],
    }
    rows = [
        {
            "response_id": n,
            "request_id": n,
            "asked": params,
            "http_status": status,
            "landed_at": timestamp_at_day(n),
            "body": body,
        }
        for n, (body, status) in enumerate(zip(bodies, statuses or [200] * len(bodies)))
    ]
    return responses.parse_responses(table(spark, "trade_responses", rows))


def test_valid_response_requires_single_json_object_with_data_array(spark):
    valid = ['{"data":[]}', ' \n{"d\\u0061ta": [1, null, {}]}\n']
    invalid = [
        None,
        "",
        "<html>",
        '{"data":[{"a":1}',
        '{"data":null}',
        '{"data":{}}',
        '{"data":"[]"}',
        "{'data':[]}",
    ]
    invalid += [
        '[{"data":[]}]',
        '{"Data":[]}',
        '{"data":[]} x',
        '{"data":[]},{"data":[]}',
        '{"data":[]},1]',
    ]
    reasons = dict(
        answers(spark, valid + invalid).select("response_id", "reason").collect()
    )
    assert reasons == {
        n: None if n < len(valid) else "bad_body" for n in range(len(valid + invalid))
    }
    failed = answers(spark, valid, [None, 503]).select("reason")
    assert_same_rows(failed, [("no_answer",), ("http_error",)])


def test_records_are_typed_and_filtered_by_request_params(spark):
    base_record = {
        "typeCode": "C",
        "freqCode": "A",
        "classificationSearchCode": "HS",
        "flowCode": "M",
    }
    base_record |= {
        "period": "2013",
        "cmdCode": "070110",
        "netWgt": 1,
        "primaryValue": 2.5e3,
    }
    records = [
        base_record,
        base_record,
        base_record
        | {"period": 2013, "cmdCode": 440310, "netWgt": "7", "primaryValue": True},
        base_record | {"netWgt": [1], "primaryValue": None},
        base_record | {"cmdCode": 70110},
        base_record | {"freqCode": "M"},
        base_record | {"period": "2014"},
        "no record",
    ]
    actual = responses.extract_requested_records(
        answers(spark, [json.dumps({"data": records})])
    )
    expected = [("070110", 1.0, 2500.0)] * 2 + [
        ("440310", None, None),
        ("070110", None, None),
    ]
    assert_same_rows(actual.select("cmd_code", "net_wgt", "primary_value"), expected)


def test_schema_drift_is_resolved_by_type_widening(spark):
    bodies = [
        '{"data":[{"cmdCode":"070110","netWgt":1,"n":1,"whole":1.0,"Note (raw)":null,"ok":true}]}',
        '{"data":[{"n":-2,"netWgt":2.5,"cmdCode":440310,"net_wgt":"x","a.b":false,"ok":1}]}',
    ]
    records = responses.extract_record_fields(answers(spark, bodies))
    schema = responses.infer_common_schema(records)
    types = {
        "cmdCode": "string",
        "netWgt": "double",
        "n": "long",
        "whole": "double",
        "Note (raw)": "null",
    }
    types |= {"ok": "string", "net_wgt": "string", "a.b": "boolean"}
    assert dict(schema.select("field_name", "common_type").collect()) == types
    actual = responses.apply_common_schema(records, schema).select(
        "cmd_code", "net_wgt", "net_wgt_2", "n"
    )
    assert_same_rows(actual, [("070110", 1.0, None, 1), ("440310", 2.5, "x", -2)])


def test_duplicate_json_key_uses_last_value(spark):
    parsed = answers(spark, ['{"data":1,"data":[{"netWgt":1,"netWgt":2}]}'])
    assert_same_rows(
        responses.extract_typed_records(parsed).select("net_wgt"), [(2.0,)]
    )


def test_large_integers_are_typed_from_literals_and_stored_losslessly(spark, tmp_path):
    record = {
        "fits": 2**63 - 1,
        "wide": -12345678901234567890,
        "huge": 10**45 + 1,
        "text": f'\\":{10**20},',
    }
    body = (
        json.dumps({"data": [record | {"list": [10**20]}, {"wide": 7}]})[:-3]
        + f',"fraction":{10**20}.0}}]}}'
    )
    response_df = table(spark, "trade_responses", [{"http_status": 200, "body": body}])
    response_df.write.parquet(f"{tmp_path}/trade_responses.parquet")
    schema = exchange.response_schema_union(spark, str(tmp_path), out_dir=str(tmp_path))
    types = {
        "fits": "long",
        "wide": "long",
        "huge": "long",
        "text": "string",
        "list": "string",
        "fraction": "double",
    }
    assert dict(schema.select("field_name", "common_type").collect()) == types
    stored = (
        spark.read.parquet(f"{tmp_path}/response_records")
        .orderBy("wide")
        .first()
        .asDict()
    )
    assert stored == record | {
        "huge": str(10**45 + 1),
        "list": f"[{10**20}]",
        "fraction": None,
    }


def test_invalid_responses_are_written_with_reason(spark, small_dir, tmp_path):
    exchange.response_extract(spark, small_dir, out_dir=str(tmp_path))
    reasons = {200: "bad_body", 0: "no_answer"}
    invalid = (
        run_reference_sql_as_pandas(small_dir, "judged_responses")
        .query("not usable")
        .fillna({"http_status": 0})
        .itertuples()
    )
    expected = [
        (row.response_id, reasons.get(row.http_status, "http_error")) for row in invalid
    ]
    assert expected
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/unusable_responses").select(
            "response_id", "reason"
        ),
        expected,
    )


def test_landed_batches_are_type_widened_and_filtered_to_annual_goods(spark, tmp_path):
    base_record = {
        "reporterISO": "AAA",
        "reporterDesc": "A",
        "flowCode": "M",
        "partnerISO": "BBB",
        "partnerDesc": "B",
    }
    int_record = base_record | {
        "period": 2013,
        "cmdCode": 440310,
        "netWgt": 1,
        "primaryValue": 2,
    }
    float_record = base_record | {
        "primaryValue": 2.5,
        "cmdCode": "070110",
        "period": "2014",
        "freqCode": "A",
    }
    batch_dir = tmp_path / "trade_reports.batches"
    (batch_dir / "week [2]+").mkdir(parents=True)
    pq.write_table(pa.Table.from_pylist([int_record]), batch_dir / "first")
    pq.write_table(
        pa.Table.from_pylist([float_record, float_record | {"freqCode": "M"}]),
        batch_dir / "week [2]+" / "part",
    )
    pq.write_table(pa.table({"netWgt": pa.array([], pa.string())}), batch_dir / "empty")
    expected = [("2013", "440310", 1.0, 2.0), ("2014", "070110", None, 2.5)]
    reports = read_table(spark, str(tmp_path), "trade_reports")
    assert_same_rows(
        reports.select("period", "cmd_code", "net_wgt", "primary_value"), expected
    )
    assert_same_rows(
        read_landed_reports(spark, str(batch_dir)).select("delivery"),
        [("first",), ("week [2]+",)],
    )


def test_csv_without_multiline_values_is_split_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    (tmp_path / "countries.csv").write_text(
        "reporter_desc,reporter_iso\n" + "Land,AAA\n" * 1000
    )
    df = read_table(session, str(tmp_path), "countries", csv_line_breaks=False)
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) > 1 and sum(partition_sizes) == 1000


def make_key_value_df(spark, *rows):
    return literal_table(spark, rows, "key string, value int")


@pytest.mark.parametrize("compact_after", [2, 100])
def test_keyed_table_applies_inserts_updates_and_deletes(
    spark, tmp_path, compact_after
):
    target_table = KeyedTable(
        spark, str(tmp_path), make_key_value_df(spark).schema, ["key"], compact_after
    )
    assert target_table.read().isEmpty()
    target_table.replace(
        make_key_value_df(
            spark, ("a", 1), ("a", 2), ("b", 1), ("c", 1), ("c", 1), (None, 1)
        )
    )
    for changes in (
        [("a", 3), ("b", None), ("d", 1)],
        [("b", 4), ("d", None)],
        [("a", 5)],
    ):
        target_table.upsert(
            make_key_value_df(spark, *changes), delete_where=isnull("value")
        )
    assert_same_rows(
        target_table.read(), [("a", 5), ("b", 4), ("c", 1), ("c", 1), (None, 1)]
    )
    assert_same_rows(
        target_table.read(before=2), [("a", 3), ("c", 1), ("c", 1), ("d", 1), (None, 1)]
    )


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    target_table = AppendTable(
        spark, str(tmp_path), StructType.fromDDL("key string, value int")
    )
    target_table.append(make_key_value_df(spark, ("a", 1)), 0)
    make_key_value_df(spark, ("half", 0)).write.parquet(
        str(tmp_path / "0000000001-rows-stopped")
    )
    assert_same_rows(target_table.read(), [("a", 1)])
    for _ in range(2):
        target_table.append(make_key_value_df(spark, ("b", 2)), 1)
    assert_same_rows(target_table.read(), [("a", 1), ("b", 2)])


def test_compaction_preserves_rows_and_previous_version(spark, tmp_path):
    target_table = AppendTable(
        spark,
        str(tmp_path),
        make_key_value_df(spark).schema,
        ["key"],
        ["value"],
        fan_in=2,
    )
    for version in (0, 1, 2, 3, 4, 4):
        target_table.append(
            make_key_value_df(spark, ("ab"[version % 2], version)), version
        )
    assert_same_rows(
        target_table.read(), [("ab"[version % 2], version) for version in range(5)]
    )
    assert (
        target_table.read(before=4).count() == 4
        and len(target_table.read(before=4).inputFiles()) == 2
    )
