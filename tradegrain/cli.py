"""Command-line interface: ``python -m tradegrain list | build | run``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tradegrain.config import DEFAULT_CONFIG, StudyConfig
from tradegrain.plans import build
from tradegrain.plans.catalog import JOBS, MODULES
from tradegrain.plans.study import Study
from tradegrain.scratch import scratch_scope
from tradegrain.session import get_session
from tradegrain.sources.formats import CSV, PARQUET


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 1 if a build target failed validation."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        return _list_jobs()
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tradegrain").setLevel(logging.INFO)
    config = StudyConfig.from_yaml(options.config) if options.config else DEFAULT_CONFIG
    spark = get_session(options.master)
    with scratch_scope(spark):
        return options.action(spark, config, options)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    common_parser.add_argument("--config", help="YAML file that overrides settings")
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )

    parser = argparse.ArgumentParser(
        prog="tradegrain", description="Spark jobs on timber laws and bilateral trade."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list all jobs")

    build_parser = subparsers.add_parser(
        "build", parents=[common_parser], help="build or resume the study's outputs"
    )
    build_parser.add_argument("--out", required=True, help="folder of the outputs")
    build_parser.add_argument(
        "--target",
        action="append",
        choices=build.TARGETS,
        help="build only this; repeatable",
    )
    build_parser.set_defaults(action=_build)

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job"
    )
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from the list command"
    )
    run_parser.add_argument("--out", help="folder for the files that the job publishes")
    run_parser.add_argument(
        "--save",
        help="new folder for the result: CSV if it ends in .csv, otherwise Parquet",
    )
    run_parser.set_defaults(action=_run)
    return parser


def _list_jobs() -> int:
    for module in MODULES:
        print(f"\n{module.__doc__.splitlines()[0]}")
        for name, job in JOBS.items():
            if job.__module__ == module.__name__:
                print(f"  {name:<27}{job.__doc__.splitlines()[0]}")
    return 0


def _build(
    spark: SparkSession, config: StudyConfig, options: argparse.Namespace
) -> int:
    outputs = build.build(
        Study(spark, options.data, config, options.out), options.target
    )
    for name, output in outputs.items():
        detail = f"{output.row_count:>12} rows  {output.path}" if output.written else ""
        print(f"{name:<22}{output.outcome:<7}{detail}")
    return 0 if all(output.written for output in outputs.values()) else 1


def _run(spark: SparkSession, config: StudyConfig, options: argparse.Namespace) -> int:
    job = JOBS[options.job]
    accepts_out_dir = "out_dir" in inspect.signature(job).parameters
    result = job(
        spark,
        options.data,
        config,
        **({"out_dir": options.out} if accepts_out_dir else {}),
    )
    if options.save:
        (CSV if options.save.endswith(".csv") else PARQUET).write(result, options.save)
    else:
        result.show(truncate=40)
    return 0
