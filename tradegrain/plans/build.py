"""Incremental, resumable builds of the study's nine outputs, each from its stored upstream outputs.

An output is written to ``<out_dir>/<target>/<fingerprint>-<attempt>``. The fingerprint covers its settings, its
input files and its upstream outputs. A sidecar manifest listing its files is written last, so an output is complete
and up to date only if a manifest matches both the fingerprint and the files. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tradegrain.concurrency import map_concurrently
from tradegrain.operators.extracts import CoverageError
from tradegrain.plans import publishing
from tradegrain.plans.journal import BufferedLogger
from tradegrain.plans.study import Study
from tradegrain.sources import files
from tradegrain.sources.formats import CSV, GZIP_PARQUET, SEMICOLON_CSV, FileFormat
from tradegrain.sources.literals import literal_table
from tradegrain.sources.tables import table_path


@dataclass(frozen=True)
class Target:
    """A build target: its ``publish`` function, input ``tables``, ``upstream`` targets and config ``settings``."""

    publish: Callable[..., DataFrame]
    file_format: FileFormat
    tables: Sequence[str] = ()
    upstream: Sequence[str] = ()
    settings: Sequence[str] = ()


_COUNTRY_SETTINGS = ("default_policy", "country_names", "country_isos")
_REQUEST_SETTINGS = (
    "requested_periods",
    "flows",
    "further_columns",
    "refuse_incomplete_answers",
)
_CLEANING_SETTINGS = ("last_year", "excluded_iso", "kept_columns")
_PANEL_SETTINGS = (*_CLEANING_SETTINGS, "panel_flows", "trim_quantile", "policy_flag")

TARGETS = {
    "policy_coverage": Target(
        publishing.publish_policy_coverage,
        CSV,
        tables=["policy_codes", "hs_classification", "countries"],
        settings=_COUNTRY_SETTINGS,
    ),
    "placebo_coverage": Target(
        publishing.publish_placebo_coverage,
        CSV,
        tables=["placebo_codes", "hs_classification", "countries"],
        settings=[*_COUNTRY_SETTINGS, "placebo_chapters"],
    ),
    "production_ingest": Target(
        publishing.publish_production_extract,
        SEMICOLON_CSV,
        tables=["forestry_stats", "forestry_codes"],
        settings=["forestry_domain"],
    ),
    "trade_ingest": Target(
        publishing.publish_trade_extract,
        GZIP_PARQUET,
        ["trade_reports"],
        ["policy_coverage"],
        _REQUEST_SETTINGS,
    ),
    "placebo_trade_ingest": Target(
        publishing.publish_trade_extract,
        GZIP_PARQUET,
        ["trade_reports"],
        ["placebo_coverage"],
        _REQUEST_SETTINGS,
    ),
    "treatment_panel": Target(
        publishing.publish_panel,
        CSV,
        upstream=["trade_ingest", "policy_coverage"],
        settings=_PANEL_SETTINGS,
    ),
    "placebo_panel": Target(
        publishing.publish_panel,
        CSV,
        upstream=["placebo_trade_ingest", "placebo_coverage"],
        settings=_PANEL_SETTINGS,
    ),
    "mirror_flows": Target(
        publishing.publish_mirror_flows,
        CSV,
        upstream=["trade_ingest"],
        settings=[*_CLEANING_SETTINGS, "flows"],
    ),
    "discrepancy_index": Target(
        publishing.publish_ranking,
        CSV,
        upstream=["mirror_flows"],
        settings=["product_prefix", "skip_undefined_gaps"],
    ),
}


@dataclass(frozen=True)
class BuildResult:
    """The result of building a target: ``kept``, ``built`` or ``failed``. On failure, only ``outcome`` is set."""

    outcome: str
    path: str | None = None
    file_format: FileFormat | None = None
    schema: str | None = None
    row_count: int | None = None

    @property
    def written(self) -> bool:
        """Whether a complete, up-to-date output exists."""
        return self.path is not None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the stored output using the schema it was written with."""
        return self.file_format.read(spark, self.path, self.schema)


def build(
    study: Study,
    names: Iterable[str] | None = None,
    targets: Mapping[str, Target] = TARGETS,
) -> dict[str, BuildResult]:
    """Bring the named targets (all by default) and their dependencies up to date in the study's output directory.

    A failed coverage check fails the target and its downstream targets only. Any other error is raised.
    """
    required = _resolve_dependencies(names or targets, targets)
    results: dict[str, BuildResult] = {}
    while ready := [
        name
        for name in required
        if name not in results and set(targets[name].upstream) <= set(results)
    ]:
        completed = map_concurrently(
            study.spark,
            lambda name: _build_target(study, name, targets[name], results),
            ready,
        )
        results.update(zip(ready, completed))
    return results


def summary(spark: SparkSession, results: Mapping[str, BuildResult]) -> DataFrame:
    """Return one row per target with its write status and the row count read back from its output."""
    rows = [
        (name, result.written, result.row_count) for name, result in results.items()
    ]
    return literal_table(
        spark, rows, "target string, written boolean, row_count bigint"
    )


def _resolve_dependencies(
    names: Iterable[str], targets: Mapping[str, Target]
) -> list[str]:
    build_order = []
    for name in names:
        if name not in targets:
            raise ValueError(
                f"unknown target {name!r}; choose from {', '.join(targets)}"
            )
        build_order += [*_resolve_dependencies(targets[name].upstream, targets), name]
    return list(dict.fromkeys(build_order))


def _build_target(
    study: Study, name: str, target: Target, results: Mapping[str, BuildResult]
) -> BuildResult:
    """Reuse the target's output if it is complete and up to date; otherwise start a new attempt with its own log."""
    spark = study.spark
    target_dir = study.output(name)
    upstream = [results[dependency] for dependency in target.upstream]
    fingerprint = _fingerprint(study, target, upstream)
    if existing_output := _find_complete_output(spark, target_dir, fingerprint, target):
        return existing_output
    path = f"{target_dir}/{fingerprint}-{uuid.uuid4().hex[:8]}"
    logger = BufferedLogger(name)
    try:
        if failed := [
            dependency
            for dependency in target.upstream
            if not results[dependency].written
        ]:
            logger.warn(f"not built, because {' and '.join(failed)} failed")
            return BuildResult("failed")
        inputs = [
            *map(study.table, target.tables),
            *(result.read(spark) for result in upstream),
        ]
        stored = target.publish(*inputs, study.config, path, logger)
        manifest = {
            "schema": stored.schema.toDDL(),
            "row_count": stored.count(),
            "files": _file_sizes(spark, path),
        }
        files.write_text(spark, f"{path}.json", json.dumps(manifest, indent=1))
        logger.note(f"wrote {manifest['row_count']} rows to {path}")
        return BuildResult(
            "built", path, target.file_format, manifest["schema"], manifest["row_count"]
        )
    except CoverageError as error:
        logger.warn(str(error))
        return BuildResult("failed")
    finally:
        files.write_text(spark, f"{path}.log", logger.text)


def _fingerprint(study: Study, target: Target, upstream: Sequence[BuildResult]) -> str:
    spark = study.spark
    table_names = filter(None, map(study.stored_as, target.tables))
    payload = {
        "settings": {name: getattr(study.config, name) for name in target.settings},
        "tables": {
            name: files.list_data_files(spark, table_path(spark, study.data_dir, name))
            for name in table_names
        },
        "upstream": [
            result.written and result.path.removeprefix(study.folder)
            for result in upstream
        ],
    }
    return hashlib.sha256(json.dumps(payload, sort_keys=True).encode()).hexdigest()[:16]


def _find_complete_output(
    spark: SparkSession, target_dir: str, fingerprint: str, target: Target
) -> BuildResult | None:
    for manifest_name in files.list_matching_names(
        spark, target_dir, f"{fingerprint}-*.json"
    ):
        path = f"{target_dir}/{manifest_name.removesuffix('.json')}"
        try:
            manifest = json.loads(files.read_text(spark, f"{path}.json"))
        except json.JSONDecodeError:
            continue
        if manifest["files"] == _file_sizes(spark, path):
            return BuildResult(
                "kept",
                path,
                target.file_format,
                manifest["schema"],
                manifest["row_count"],
            )
    return None


def _file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    return {file.name: file.size for file in files.list_data_files(spark, path)}
