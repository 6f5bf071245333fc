"""Column naming utilities."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace

_WORD_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])| ")


def snake_case(name: str) -> str:
    """``reporterISO`` becomes ``reporter_iso`` and ``Area Code (ISO3)`` becomes ``area_code_(iso3)``."""
    return _WORD_BOUNDARY.sub("_", name).lower()


def snake_case_column(column: Column | str) -> Column:
    """Apply the ``snake_case`` conversion to the values of a string column."""
    return lower(regexp_replace(column, _WORD_BOUNDARY.pattern, "_"))


def quoted(name: str) -> str:
    """Quote a column name so that Spark reads it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def make_names_unique(names: Iterable[str]) -> list[str]:
    """Append a numeric suffix to duplicate names, preserving order."""
    seen: dict[str, None] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen[candidate] = None
    return list(seen)
