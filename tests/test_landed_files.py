"""Tests for reading landed files on any file system and naming convention, without null-filling required columns."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, get_physical_plan
from tradegrain import DEFAULT_CONFIG, StudyConfig
from tradegrain.operators.columns import MissingColumnsError
from tradegrain.plans import records, steps, streams
from tradegrain.sources.batches import read_batches
from tradegrain.sources.declared import read_with_declared_schema
from tradegrain.sources.footers import SMALL_FILE_BYTES
from tradegrain.sources.tables import read_extract, read_landed_reports, read_table

# A synthetic report using the publisher's field names.
RECORD = {
    "period": 2013,
    "reporterISO": "AAA",
    "reporterDesc": "A",
    "flowCode": "M",
    "partnerISO": "BBB",
}
RECORD |= {"partnerDesc": "B", "cmdCode": "070110", "netWgt": 1.5, "primaryValue": 3}
EXPECTED_ROW = ("2013", "AAA", "A", "M", "BBB", "B", "070110", 1.5, 3.0)
COLUMNS = DEFAULT_CONFIG.required_columns

parametrize_file_size = pytest.mark.parametrize(
    "limit", [SMALL_FILE_BYTES, 0], ids=["small files", "large files"]
)


def write_landing_file(path, *rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    if path.suffix == ".json":
        path.write_text("\n".join(map(json.dumps, rows)))
    elif path.suffix == ".csv":
        pyarrow.csv.write_csv(pa.Table.from_pylist(rows), path)
    else:
        pq.write_table(pa.Table.from_pylist(rows), path, compression="gzip")


def omit_fields(record, *field_names):
    return {name: value for name, value in record.items() if name not in field_names}


@pytest.mark.parametrize(
    "name",
    ["parquet.gzip", "parquet.gzip/part-0", "batches/week 1/part-0", "json", "csv"],
)
def test_reads_every_format_from_spark_only_file_system(spark, tmp_path, mounted, name):
    write_landing_file(tmp_path / f"trade_reports.{name}", RECORD)
    assert_same_rows(
        steps.scan_parquet(spark, mounted).select(*COLUMNS), [EXPECTED_ROW]
    )


def test_derives_delivery_names_on_spark_only_file_system(spark, tmp_path, mounted):
    write_landing_file(tmp_path / "landed" / "first", RECORD)
    write_landing_file(
        tmp_path / "landed" / "100% [late]" / "deep" / "part",
        RECORD | {"period": "2014"},
    )
    actual_df = read_landed_reports(spark, f"{mounted}/landed").select(
        "delivery", "period"
    )
    assert_same_rows(actual_df, [("first", "2013"), ("100% [late]", "2014")])


@parametrize_file_size
def test_batches_use_one_scan_per_schema(spark, tmp_path, mounted, limit):
    schema_variants = [
        {"code": 440310, "kg": 1},
        {"kg": 2.5, "code": "070110"},
        {"code": "0801", "kg": 3},
    ]
    for i in range(15):
        write_landing_file(tmp_path / f"batch-{i:02d}", schema_variants[i // 2 % 3])
    df = read_batches(spark, mounted, small_file_bytes=limit).select("code", "kg")
    assert_same_rows(
        df, [("440310", 1.0)] * 6 + [("070110", 2.5)] * 5 + [("0801", 3.0)] * 4
    )
    assert get_physical_plan(df).count("FileScan") == 3


@parametrize_file_size
def test_normalizes_column_names_across_batches(spark, tmp_path, limit):
    for i, row in enumerate(
        [{"netWgt": 1}, {"net_wgt": 2.5}, {"Net Wgt": 3}, {"other": "x"}]
    ):
        write_landing_file(tmp_path / str(i), row)
    df = read_batches(spark, str(tmp_path), small_file_bytes=limit)
    assert_same_rows(
        df.select("net_wgt", "other"),
        [(1.0, None), (2.5, None), (3.0, None), (None, "x")],
    )


def test_all_null_column_does_not_widen_types(spark, tmp_path):
    write_landing_file(tmp_path / "first", {"id": 1, "kg": None})
    write_landing_file(tmp_path / "second", {"id": 2, "kg": 2.5})
    assert_same_rows(read_batches(spark, str(tmp_path)), [(1, None), (2, 2.5)])


def test_empty_batch_does_not_widen_types(spark, tmp_path):
    write_landing_file(tmp_path / "filled", {"kg": 2.5})
    pq.write_table(pa.table({"kg": pa.array([], pa.string())}), tmp_path / "empty")
    assert_same_rows(read_batches(spark, str(tmp_path)).filter("kg > 1"), [(2.5,)])


@pytest.mark.parametrize("kept", [slice(None, -3), slice(None, 2), slice(-20, None)])
def test_truncated_batch_error_includes_file_name(spark, tmp_path, kept):
    write_landing_file(tmp_path / "whole", RECORD)
    (tmp_path / "partial").write_bytes((tmp_path / "whole").read_bytes()[kept])
    with pytest.raises(ValueError, match="partial is not a complete"):
        read_batches(spark, str(tmp_path))


def test_directory_without_batches_raises(spark, tmp_path):
    (tmp_path / "_SUCCESS").touch()
    with pytest.raises(FileNotFoundError, match="no batch"):
        read_batches(spark, str(tmp_path))


@parametrize_file_size
def test_partition_columns_are_strings_and_support_pruning(spark, tmp_path, limit):
    write_landing_file(tmp_path / "chapter=07" / "part", {"kg": 1})
    write_landing_file(tmp_path / "chapter=n%2Fa" / "part", {"kg": 2})
    write_landing_file(tmp_path / "late" / "chapter=08" / "part", {"kg": 3.5})
    write_landing_file(tmp_path / "loose", {"kg": 4, "chapter": 44})
    df = read_batches(spark, str(tmp_path), small_file_bytes=limit).select(
        "chapter", "kg"
    )
    assert_same_rows(df, [("07", 1.0), ("n/a", 2.0), ("08", 3.5), ("44", 4.0)])
    (tmp_path / "chapter=n%2Fa" / "part").write_text("damaged for the test")
    assert_same_rows(df.filter(col("chapter") == "07"), [("07", 1.0)])


@pytest.mark.parametrize(
    "suffix", ["parquet", "parquet.gzip", "batches/part", "json", "csv"]
)
def test_reports_missing_columns_for_every_format(spark, tmp_path, suffix):
    write_landing_file(
        tmp_path / f"trade_reports.{suffix}",
        omit_fields(dict(zip(COLUMNS, EXPECTED_ROW)), "primary_value", "flow_code"),
    )
    with pytest.raises(MissingColumnsError, match="trade_reports") as exc_info:
        steps.scan_parquet(spark, str(tmp_path))
    assert exc_info.value.missing == ["flow_code", "primary_value"]


@pytest.mark.parametrize("suffix", ["parquet", "parquet.gzip", "json", "csv"])
def test_config_can_require_additional_columns(spark, tmp_path, suffix):
    write_landing_file(
        tmp_path / f"trade_reports.{suffix}",
        dict(zip(COLUMNS, EXPECTED_ROW)) | {"qty_unit": "m3", "unwanted": "x"},
    )
    config = StudyConfig(kept_columns=(*COLUMNS, "qtyUnit"))
    assert_same_rows(
        records.clean_trade(spark, str(tmp_path), config), [(*EXPECTED_ROW, "m3")]
    )
    with pytest.raises(MissingColumnsError, match="cmd_desc"):
        records.clean_trade(
            spark, str(tmp_path), StudyConfig(kept_columns=(*COLUMNS, "cmdDesc"))
        )


def test_schema_validation_skips_zero_byte_files(spark, tmp_path):
    write_landing_file(
        tmp_path / "trade_reports.parquet" / "5", dict(zip(COLUMNS, EXPECTED_ROW))
    )
    for name in "012346789":
        (tmp_path / "trade_reports.parquet" / name).touch()
    assert_same_rows(
        steps.scan_parquet(spark, str(tmp_path)).select(*COLUMNS), [EXPECTED_ROW]
    )


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        ("string", "\U0010ffff"),
        ("double", float("nan")),
        ("bigint", 1 - 2**63),
        ("boolean", False),
        ("timestamp", datetime(2020, 1, 1, tzinfo=timezone.utc)),
        ("array<string>", ["a"]),
    ],
)
def test_distinguishes_missing_from_null_columns_for_any_type(
    spark, tmp_path, mounted, kind, value
):
    schema = StructType.fromDDL(f"id bigint, other {kind}")
    arrow_table = pa.table({"id": [1, 2], "other": [value, None]})
    for i in range(2):
        pq.write_table(arrow_table.slice(i, 1), tmp_path / str(i))
    assert (
        read_with_declared_schema(spark, [mounted], schema, schema.names).count() == 2
    )
    write_landing_file(tmp_path / "100% + late", {"id": 3})
    paths = [f"{mounted}/{name}" for name in ("0", "1", "100% + late")]
    with pytest.raises(
        MissingColumnsError, match=r"100% \+ late lacks the columns \['other'\]"
    ):
        read_with_declared_schema(spark, paths, schema, schema.names)


@pytest.mark.parametrize("incomplete", ["2012", "2013"])
def test_validates_required_columns_in_every_file(spark, tmp_path, incomplete):
    for period in ("2012", "2013"):
        record = omit_fields(
            dict(zip(COLUMNS, EXPECTED_ROW)),
            "period",
            *["primary_value"] * (period == incomplete),
        )
        write_landing_file(
            tmp_path / "trade_reports.parquet" / f"period={period}" / "part", record
        )
    with pytest.raises(
        MissingColumnsError,
        match=rf"{incomplete}/part lacks the columns \['primary_value'\]",
    ):
        steps.scan_parquet(spark, str(tmp_path))


def test_schema_validation_reads_only_footers_of_valid_files(spark, tmp_path):
    for name in "abc":
        write_landing_file(
            path := tmp_path / "trade_reports.parquet" / name,
            dict(zip(COLUMNS, EXPECTED_ROW)),
        )
        # Zero out the data pages, keeping only the four leading magic bytes and the footer.
        content = path.read_bytes()
        footer_size = pq.read_metadata(path).serialized_size + 8
        path.write_bytes(
            content[:4].ljust(len(content) - footer_size, b"\0")
            + content[-footer_size:]
        )
    reports_df = steps.scan_parquet(spark, str(tmp_path))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        reports_df.collect()


@parametrize_file_size
@pytest.mark.parametrize("incomplete", ["a", "z"])
def test_validates_required_columns_in_every_batch_by_normalized_name(
    spark, tmp_path, limit, incomplete
):
    write_landing_file(tmp_path / "m", RECORD)
    write_landing_file(tmp_path / "n", omit_fields(RECORD, "netWgt") | {"Net Wgt": 1.5})
    assert (
        read_batches(spark, str(tmp_path), None, limit, COLUMNS)
        .filter("net_wgt = 1.5")
        .count()
        == 2
    )
    write_landing_file(tmp_path / incomplete, omit_fields(RECORD, "netWgt"))
    with pytest.raises(
        MissingColumnsError, match=rf"/{incomplete} lacks the columns \['net_wgt'\]"
    ):
        read_batches(spark, str(tmp_path), None, limit, COLUMNS)


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    write_landing_file(tmp_path / "trade_reports.csv" / "first.csv", RECORD)
    write_landing_file(
        tmp_path / "trade_reports.csv" / "second.csv",
        omit_fields(RECORD, "netWgt") | {"netWgt": 1.5},
    )
    with pytest.raises(Exception, match="header does not conform"):
        steps.scan_parquet(spark, str(tmp_path)).collect()


def test_stream_fails_to_start_when_inbox_is_missing_a_column(spark, tmp_path):
    write_landing_file(
        tmp_path / "trade_reports.inbox" / "monday" / "part",
        omit_fields(dict(zip(COLUMNS, EXPECTED_ROW)), "net_wgt"),
    )
    with pytest.raises(MissingColumnsError, match="net_wgt"):
        streams.stream_clean_trade(spark, str(tmp_path))


@pytest.mark.parametrize("incomplete", ["monday", "tuesday"])
def test_stream_fails_to_start_when_any_delivery_is_missing_a_column(
    spark, tmp_path, incomplete
):
    for day in ("monday", "tuesday"):
        record = omit_fields(
            dict(zip(COLUMNS, EXPECTED_ROW)), *["net_wgt"] * (day == incomplete)
        )
        write_landing_file(tmp_path / "trade_reports.inbox" / day / "part", record)
    with pytest.raises(MissingColumnsError, match=f"{incomplete}/part lacks"):
        streams.stream_clean_trade(spark, str(tmp_path))


def test_stream_does_not_infer_partition_columns_from_inbox_directories(
    spark, tmp_path
):
    write_landing_file(
        tmp_path / "trade_reports.inbox" / "period=2013" / "part",
        omit_fields(dict(zip(COLUMNS, EXPECTED_ROW)), "period"),
    )
    with pytest.raises(MissingColumnsError, match=r"\['period'\]"):
        streams.stream_clean_trade(spark, str(tmp_path))


def test_read_extract_validates_required_columns(spark, tmp_path, mounted):
    write_landing_file(
        tmp_path / "extract.parquet.gzip" / "period=2013" / "part",
        {"note": "x"} | omit_fields(RECORD, "period"),
    )
    assert_same_rows(
        read_extract(spark, f"{mounted}/extract.parquet.gzip", COLUMNS),
        [(*EXPECTED_ROW, "x")],
    )
    with pytest.raises(MissingColumnsError, match=r"lacks the columns \['period'\]"):
        read_extract(spark, f"{mounted}/extract.parquet.gzip/period=2013", COLUMNS)


def test_json_fields_are_matched_by_snake_case(spark, tmp_path):
    name_variants = [
        {"PRIMARY_VALUE": 3},
        {"Primary Value": 3.0},
        {"primary_value": "3", "PrimaryValue": None},
    ]
    write_landing_file(
        tmp_path / "trade_reports.json",
        *[omit_fields(RECORD, "primaryValue") | variant for variant in name_variants],
    )
    assert_same_rows(
        read_table(spark, str(tmp_path), "trade_reports").select(*COLUMNS),
        [EXPECTED_ROW] * 3,
    )


def test_missing_column_error_lists_misnamed_json_field(spark, tmp_path):
    write_landing_file(
        tmp_path / "trade_reports.json",
        omit_fields(RECORD, "primaryValue") | {"primaryvalue": 3},
    )
    with pytest.raises(
        MissingColumnsError, match=r"\['primary_value'\]; found .*'primaryvalue'"
    ):
        read_table(spark, str(tmp_path), "trade_reports")


def test_detects_json_field_in_any_record_even_if_null(spark, tmp_path):
    write_landing_file(
        tmp_path / "trade_reports.json" / "early.json",
        *[omit_fields(RECORD, "netWgt")] * 5000,
    )
    write_landing_file(
        tmp_path / "trade_reports.json" / "later" / "last.json",
        RECORD | {"netWgt": None},
    )
    reports_df = read_table(spark, str(tmp_path), "trade_reports")
    assert reports_df.agg(count("*"), count("net_wgt")).first() == (5001, 0)


@pytest.mark.parametrize("indent", [None, 2], ids=["one line", "laid out"])
def test_reads_json_records_arrays_and_api_responses(spark, tmp_path, indent):
    payloads = [RECORD | {"data": []}, [RECORD, None, RECORD | {"freqCode": "M"}]]
    payloads += [{"count": 2, "data": [RECORD, RECORD]}, {"count": 0, "data": None}]
    (tmp_path / "trade_reports.json").mkdir()
    for i, payload in enumerate(payloads):
        text = f"\n{json.dumps(payload, indent=indent)}\r\n\n"
        (tmp_path / "trade_reports.json" / str(i)).write_text(
            text, encoding="utf-8-sig"
        )
    assert_same_rows(
        read_table(spark, str(tmp_path), "trade_reports").select(*COLUMNS),
        [EXPECTED_ROW] * 4,
    )


def test_json_without_records_is_empty_and_truncated_json_raises(spark, tmp_path):
    write_landing_file(tmp_path / "trade_reports.json", [], {"data": []})
    assert read_table(spark, str(tmp_path), "trade_reports").isEmpty()
    (tmp_path / "trade_reports.json").write_text(
        f"{json.dumps(RECORD)}\n{json.dumps(RECORD)[:-9]}"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_table(spark, str(tmp_path), "trade_reports")


def test_json_array_fields_use_declared_type(spark, tmp_path):
    group = {
        "groupName": "bloc",
        "policyYear": None,
        "countryNames": ["A", "B"],
        "isoCodes": ["AAA", "BBB"],
    }
    write_landing_file(tmp_path / "country_groups.json", group)
    assert_same_rows(
        read_table(spark, str(tmp_path), "country_groups"), [group.values()]
    )
