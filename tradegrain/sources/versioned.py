"""Versioned Parquet tables whose files are never rewritten or deleted.

Each commit is a new directory that becomes visible only once an empty marker file is written next to it, so an
interrupted write leaves the table unchanged. Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tradegrain.operators.grouping import max_row_per_key
from tradegrain.sources import files
from tradegrain.sources.literals import literal_table

_COMMIT_MARKER = ".done"

# Prefix of a compacted commit's kind, followed by the first commit number it covers.
_MERGED = "since"


class Commit(NamedTuple):
    """A completed commit: its sequence number, kind and data directory."""

    number: int
    kind: str
    folder: str


@dataclass(frozen=True)
class _CommitFolder:
    spark: SparkSession
    path: str
    schema: StructType

    def commits(self, before: int | None = None) -> list[Commit]:
        """List completed commits in order, deduplicated by number. A compacted commit takes precedence."""
        by_number = {}
        for marker in files.list_matching_names(
            self.spark, self.path, f"*{_COMMIT_MARKER}"
        ):
            name = marker.removesuffix(_COMMIT_MARKER)
            number, kind, _ = name.split("-")
            by_number[int(number)] = Commit(int(number), kind, f"{self.path}/{name}")
        return [
            commit
            for commit in by_number.values()
            if before is None or commit.number < before
        ]

    def _next_number(self) -> int:
        return max((commit.number + 1 for commit in self.commits()), default=0)

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        number: int | None,
        *partition_by: str,
        **options: int,
    ) -> None:
        number = self._next_number() if number is None else number
        commit_dir = f"{self.path}/{number:010d}-{kind}-{uuid.uuid4().hex}"
        commit_df = rows.withColumn("_commit", lit(number).cast("bigint"))
        commit_df.write.options(**options).partitionBy(*partition_by).parquet(
            commit_dir
        )
        files.write_text(self.spark, commit_dir + _COMMIT_MARKER, "")

    def _read(self, commits: Sequence[Commit], schema: StructType) -> DataFrame:
        if not commits:
            return literal_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[commit.folder for commit in commits]
        )


@dataclass(frozen=True)
class AppendTable(_CommitFolder):
    """An append-only table. Appends are idempotent for a given commit number.

    Each commit is partitioned by ``partition_by`` and sorted by ``sort_by``, so filters on either can skip data, down
    to Parquet pages of ``page_rows`` rows. Compaction is tiered: every ``fan_in`` commits are compacted, then every
    ``fan_in`` compacted commits, and so on. This keeps both read and write amplification low.
    """

    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    fan_in: int = 8
    page_rows: int = 20_000

    def append(
        self, rows: DataFrame, number: int | None = None, in_ranges: bool = False
    ) -> None:
        """Append rows, by default as the next commit. ``in_ranges`` skips the shuffle for range-partitioned input."""
        number = self._next_number() if number is None else number
        span = 1
        while number and number % (span * self.fan_in) == 0:
            span *= self.fan_in
        # Exclude the new commit from compaction so that a retried batch can read the table without it.
        to_compact = [
            commit for commit in self._live(number) if commit.number >= number - span
        ]
        if len(to_compact) > 1:
            self._store(
                self._read_all(to_compact), f"{_MERGED}{number - span}", number - 1
            )
        self._store(rows, "rows", number, in_ranges)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given commit number."""
        return self._read_all(self._live(before))

    def _live(self, before: int | None) -> list[Commit]:
        live = []
        for commit in self.commits(before):
            if commit.kind.startswith(_MERGED):
                live = [
                    earlier
                    for earlier in live
                    if earlier.number < int(commit.kind.removeprefix(_MERGED))
                ]
            live.append(commit)
        return live

    def _read_all(self, commits: Sequence[Commit]) -> DataFrame:
        commit_dfs = [self._read([commit], self.schema) for commit in commits] or [
            self._read([], self.schema)
        ]
        return reduce(DataFrame.unionByName, commit_dfs).select(*self.schema.names)

    def _store(
        self, rows: DataFrame, kind: str, number: int, in_ranges: bool = False
    ) -> None:
        rows = rows.select(*self.schema.names)
        sort_cols = [*self.partition_by, *self.sort_by]
        if sort_cols:
            rows = (
                rows
                if in_ranges
                else rows.repartitionByRange(*sort_cols, F.hash(*rows.columns))
            )
            rows = rows.sortWithinPartitions(*sort_cols)
        self._write(
            rows,
            kind,
            number,
            *self.partition_by,
            **{"parquet.page.row.count.limit": self.page_rows},
        )


@dataclass(frozen=True)
class KeyedTable(_CommitFolder):
    """A merge-on-read table: a snapshot plus later changes by key, so updates do not require a full rewrite."""

    keys: Sequence[str]
    compact_after: int = 64

    def replace(self, rows: DataFrame, number: int | None = None) -> None:
        """Replace the table's contents with a snapshot of ``rows``. Duplicate keys are allowed."""
        self._write(rows.select(*self.schema.names), "snapshot", number)

    def upsert(
        self,
        changes_df: DataFrame,
        number: int | None = None,
        delete_where: Column | None = None,
    ) -> None:
        """Upsert or delete by key, superseding all stored rows for it. ``changes_df`` must have unique keys."""
        is_deleted = lit(False) if delete_where is None else delete_where
        self._write(
            changes_df.select(*self.schema.names, is_deleted.alias("_deleted")),
            "changes",
            number,
        )
        _, deltas = self._current()
        if len(deltas) >= self.compact_after:
            self.replace(self.read(), deltas[-1].number)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given commit number."""
        snapshot, deltas = self._current(before)
        snapshot_df = self._read(snapshot, self.schema)
        if not deltas:
            return snapshot_df
        schema = (
            StructType(list(self.schema))
            .add("_commit", "long")
            .add("_deleted", "boolean")
        )
        changes_df = self._read(deltas, schema)
        latest_df = (
            max_row_per_key(changes_df, self.keys, ["_commit"])
            if len(deltas) > 1
            else changes_df
        )
        unchanged_df = snapshot_df.join(
            changes_df, list(self.keys), "left_anti"
        ).select(*self.schema.names)
        return unchanged_df.unionByName(
            latest_df.filter(~col("_deleted")).select(*self.schema.names)
        )

    def _current(self, before: int | None = None) -> tuple[list[Commit], list[Commit]]:
        """Return the latest snapshot commit, if any, and the delta commits after it."""
        snapshot, deltas = [], []
        for commit in self.commits(before):
            if commit.kind == "snapshot":
                snapshot, deltas = [commit], []
            else:
                deltas.append(commit)
        return snapshot, deltas
