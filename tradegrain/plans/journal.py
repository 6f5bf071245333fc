"""Buffered logging of job messages and DataFrame statistics."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import to_json
from pyspark.sql.types import StructType

from tradegrain.operators.columns import union_labelled
from tradegrain.operators.profile import column_summaries, table_shape


class BufferedLogger:
    """Forwards messages to the ``tradegrain.<name>`` logger and buffers them so that a build can save them."""

    def __init__(self, name: str):
        self._logger = logging.getLogger(f"tradegrain.{name}")
        self._lines: list[str] = []

    @property
    def text(self) -> str:
        """All buffered messages, each prefixed with its timestamp."""
        return "".join(self._lines)

    def note(self, message: str, level: int = logging.INFO) -> None:
        """Log a message and append it to the buffer."""
        self._logger.log(level, "%s", message)
        self._lines.append(
            f"{datetime.now(timezone.utc).isoformat(timespec='seconds')} {message}\n"
        )

    def warn(self, message: str) -> None:
        """Log a warning."""
        self.note(message, logging.WARNING)

    def listing(self, label: str, values: Iterable[str]) -> None:
        """Log a short list of codes or names in sorted order, with their count."""
        values = sorted(values)
        self.note(f"{len(values)} {label}: {', '.join(values)}")

    def shapes(self, tables: Mapping[str, DataFrame]) -> None:
        """Log the row and column counts of each table using a single Spark query."""
        for shape in union_labelled(
            {name: table_shape(df) for name, df in tables.items()}, "table"
        ).collect():
            self.note(
                f"{shape.table}: {shape.row_count} rows, {shape.column_count} columns"
            )

    @contextmanager
    def statistics(
        self,
        name: str,
        df: DataFrame,
        schema: StructType | None = None,
        condition: str = "true",
    ) -> Iterator[DataFrame]:
        """Yield ``df`` with an observation attached, and log statistics for the columns in ``schema`` on exit.

        The caller must write the yielded DataFrame once; the statistics are collected during that write.
        """
        observation = Observation()
        yield df.observe(
            observation,
            to_json(column_summaries(schema or df.schema, {}, condition)).alias(
                "found"
            ),
        )
        stats = pd.DataFrame.from_dict(
            json.loads(observation.get["found"]), orient="index"
        )
        self.note(f"{name}:\n{stats.to_string(na_rep='-')}")
