"""Registry of jobs by name, and the reference SQL that defines the expected result for most of them."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tradegrain.plans import (
    audits,
    discrepancies,
    exchange,
    forestry,
    markets,
    policy,
    predictions,
    preparation,
    products,
    records,
    revisions,
    steps,
    streams,
)

MODULES = (
    preparation,
    records,
    exchange,
    audits,
    products,
    discrepancies,
    policy,
    markets,
    forestry,
    predictions,
    revisions,
    streams,
    steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL = resources.files(__package__) / "sql"
_USES_PREFIX = "-- uses:"


def has_sql(name: str) -> bool:
    """Return whether ``sql/`` contains a query with the given name."""
    return (_SQL / f"{name}.sql").is_file()


def sql_definition(name: str) -> str:
    """Return a DuckDB query over the input tables that reproduces a job's result under the default configuration.

    A file's first line may declare dependencies with ``-- uses:``; they are inlined as common table expressions.
    """
    *dependencies, (_, query) = _load_with_dependencies(name).items()
    if not dependencies:
        return query
    ctes = ",\n".join(f"{dependency} AS (\n{sql})" for dependency, sql in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = (_SQL / f"{name}.sql").read_text(encoding="utf-8")
    queries = {}
    if sql.startswith(_USES_PREFIX):
        for dependency in sql.splitlines()[0].removeprefix(_USES_PREFIX).split(","):
            queries |= _load_with_dependencies(dependency.strip())
    return queries | {name: sql}
