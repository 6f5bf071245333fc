"""Test output formats and sort order, coverage validation and incremental builds."""

from __future__ import annotations

import csv
import logging
import math
import re
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_sql, assert_same_rows
from tradegrain import DEFAULT_CONFIG, StudyConfig
from tradegrain.cli import main
from tradegrain.plans import preparation, steps
from tradegrain.plans.build import TARGETS, build
from tradegrain.plans.study import Study
from tradegrain.sources.schemas import SCHEMAS

CODE_SORT_COLUMNS = ["year_signature", "year_implementation", "code"]
PANEL_SORT_COLUMNS = [
    "period",
    "reporter_iso",
    "partner_iso",
    "cmd_code",
    "primary_value",
]


@pytest.fixture(scope="module")
def first_build(spark, small_dir, tmp_path_factory):
    study = Study(
        spark, small_dir, DEFAULT_CONFIG, str(tmp_path_factory.mktemp("build"))
    )
    return study, build(study)


@pytest.fixture
def finished(first_build, tmp_path):
    """Return a study whose output directory is an isolated copy of a completed build."""
    study, _ = first_build
    return replace(study, out_dir=str(shutil.copytree(study.out_dir, tmp_path / "out")))


@pytest.fixture
def own_data(small_dir, tmp_path):
    """Copy the input tables to a temporary directory that the test can modify."""
    data_dir = tmp_path / "data"
    data_dir.mkdir()
    for name in SCHEMAS:
        shutil.copyfile(
            Path(small_dir, f"{name}.parquet"), data_dir / f"{name}.parquet"
        )
    return data_dir


def get_outputs_with_outcome(outputs, outcome):
    return {name for name, output in outputs.items() if output.outcome == outcome}


def read_csv_rows(path):
    for part_file in sorted(Path(path).glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            yield from csv.DictReader(file)


def assert_ordered(rows, columns):
    """Assert that rows are sorted ascending with nulls first and NaN last. Empty CSV fields count as null."""

    def get_sort_key(column, value):
        if value in (None, ""):
            return (0,)
        if column != "primary_value":
            return 1, value
        return (2,) if math.isnan(float(value)) else (1, float(value))

    keys = [[get_sort_key(column, row[column]) for column in columns] for row in rows]
    assert len(keys) > 10 and keys == sorted(keys)


def drop_rows(data_dir, table_name, condition):
    path = data_dir / f"{table_name}.parquet"
    pq.write_table(pq.read_table(path).filter(~condition), path)


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (steps.sort_panel, PANEL_SORT_COLUMNS),
        (steps.sort_codes, CODE_SORT_COLUMNS),
        (steps.distinct_keys, ["period", "cmd_code"]),
    ],
)
def test_sorting_steps_put_nulls_first(spark, awkward_dir, job, order):
    assert_ordered(
        [row for row in job(spark, awkward_dir).collect() if "" not in tuple(row)],
        order,
    )


def test_uses_configured_countries_without_countries_table(spark, own_data, tmp_path):
    (own_data / "countries.parquet").unlink()
    for isos in (("AAA", "BBB"), ("AAA", "CCC")):
        config = StudyConfig(country_names=("One", "Two"), country_isos=isos)
        output = build(
            Study(spark, str(own_data), config, str(tmp_path)), ["policy_coverage"]
        )["policy_coverage"]
        assert {row["reporter_iso"] for row in read_csv_rows(output.path)} == set(isos)
    with pytest.raises(ValueError, match="same length"):
        StudyConfig(country_names=("One", "Two"), country_isos=("AAA",))


def test_skips_up_to_date_outputs(finished):
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(finished.out_dir).rglob("*")
    }
    assert get_outputs_with_outcome(build(finished), "kept") == set(TARGETS)
    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in Path(finished.out_dir).rglob("*")
    }


@pytest.mark.parametrize("lost", ["*.json", "*/*.csv"], ids=["manifest", "data file"])
def test_rebuilds_incomplete_output_and_downstream_targets(
    spark, first_build, finished, lost
):
    next(Path(finished.output("mirror_flows")).glob(lost)).unlink()
    outputs = build(finished)
    assert get_outputs_with_outcome(outputs, "built") == {
        "mirror_flows",
        "discrepancy_index",
    }
    assert_same_rows(
        outputs["mirror_flows"].read(spark), first_build[1]["mirror_flows"].read(spark)
    )


def test_config_change_invalidates_only_affected_outputs(finished):
    outputs = build(
        replace(
            finished, config=replace(DEFAULT_CONFIG, placebo_group="plastic_rubber")
        )
    )
    assert set(TARGETS) - get_outputs_with_outcome(outputs, "kept") == {
        "placebo_coverage",
        "placebo_trade_ingest",
        "placebo_panel",
    }


def test_input_change_invalidates_output(spark, own_data, tmp_path):
    study = Study(spark, str(own_data), DEFAULT_CONFIG, str(tmp_path / "out"))
    first = build(study, ["production_ingest"])["production_ingest"]
    drop_rows(own_data, "forestry_stats", pc.field("element") == "Import Value")
    second = build(study, ["production_ingest"])["production_ingest"]
    assert second.outcome == "built" and second.row_count < first.row_count


def test_failed_validation_logs_missing_values_and_blocks_only_downstream_targets(
    spark, own_data, tmp_path
):
    drop_rows(own_data, "trade_reports", pc.field("period") == "2001")
    outputs = build(Study(spark, str(own_data), DEFAULT_CONFIG, str(tmp_path / "out")))
    assert get_outputs_with_outcome(outputs, "built") == {
        "policy_coverage",
        "placebo_coverage",
        "production_ingest",
    }
    (log_file,) = (tmp_path / "out" / "trade_ingest").glob("[!.]*")
    assert "period: 2001" in log_file.read_text()


def test_writes_no_files_for_group_that_fails_validation(
    spark, own_data, tmp_path, caplog
):
    drop_rows(own_data, "trade_reports", pc.starts_with(pc.field("cmd_code"), "07"))
    with caplog.at_level(logging.WARNING, "tradegrain"):
        groups = preparation.gated_group_publish(
            spark, str(own_data), out_dir=str(tmp_path / "out")
        ).collect()
    published = {group.product_group for group in groups if group.published}
    assert published and "vegetable" not in published
    assert {
        path.name.split("=")[1]
        for path in (tmp_path / "out" / "placebo_extracts").glob("*/")
    } == published
    assert "vegetable is held back" in caplog.text


def test_cli_builds_target_and_its_dependencies(spark, small_dir, tmp_path, capsys):
    (tmp_path / "study.yaml").write_text("year_start: 1995\nflows: [M, X, RX]\n")
    path_args = [
        "--data",
        small_dir,
        "--out",
        str(tmp_path / "out"),
        "--config",
        str(tmp_path / "study.yaml"),
    ]
    assert main(["build", *path_args, "--target", "trade_ingest"]) == 0
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "policy_coverage",
        "trade_ingest",
    }
    output_df = spark.read.schema(SCHEMAS["trade_reports"]).parquet(
        capsys.readouterr().out.split()[-1]
    )
    assert output_df.selectExpr("min(period)", "count(DISTINCT flow_code)").first() == (
        "1995",
        3,
    )


def test_cli_exits_nonzero_on_validation_failure(spark, small_dir, tmp_path):
    (tmp_path / "study.yaml").write_text("year_start: 1980\n")
    path_args = [
        "--data",
        small_dir,
        "--out",
        str(tmp_path / "out"),
        "--config",
        str(tmp_path / "study.yaml"),
    ]
    assert main(["build", *path_args, "--target", "trade_ingest"]) == 1


def test_cli_saves_job_result(spark, small_dir, tmp_path):
    assert (
        main(
            [
                "run",
                "reporting_gaps",
                "--data",
                small_dir,
                "--save",
                str(tmp_path / "gaps"),
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "gaps")), small_dir, "reporting_gaps"
    )


def test_example_config_matches_defaults():
    assert (
        StudyConfig.from_yaml(Path(__file__).parent.parent / "examples" / "study.yaml")
        == DEFAULT_CONFIG
    )


@pytest.mark.parametrize(
    "text",
    [
        "year_stpo: 2020",
        "placebo_group: cheese",
        "product_prefix: 4403",
        "year_stop: 1990",
        "flows: M",
    ],
)
def test_rejects_invalid_config(tmp_path, text):
    (tmp_path / "study.yaml").write_text(text)
    with pytest.raises(ValueError):
        StudyConfig.from_yaml(tmp_path / "study.yaml")
