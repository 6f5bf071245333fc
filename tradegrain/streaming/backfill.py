"""Backfill a streaming job from a historical table that predates it."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_seconds, unix_seconds

from tradegrain.sources import files


class Backfill:
    """Splits a table's rows, unchanged, into deliveries that cover equal, consecutive ``landed_at`` intervals.

    Rows with a null ``landed_at`` go into the first delivery.
    """

    def __init__(self, history_df: DataFrame, num_deliveries: int = 3):
        landed_seconds = unix_seconds("landed_at")
        min_ts, max_ts = (
            history_df.agg(F.min(landed_seconds), F.max(landed_seconds))
            .fillna(0)
            .first()
        )
        self.history = history_df
        self._span = (max_ts - min_ts) // num_deliveries + 1
        self._starts = range(min_ts, min_ts + num_deliveries * self._span, self._span)

    def deliver(self, landing_dir: str) -> Iterator[None]:
        """Write deliveries to ``landing_dir`` in order, yielding after each. Existing ones are not rewritten."""
        spark = self.history.sparkSession
        for start in self._starts:
            end = start + self._span
            path = f"{landing_dir}/landed-{start}-{end}"
            if not files.exists(spark, path):
                gte_start, gte_end = (
                    col("landed_at") >= timestamp_seconds(lit(bound))
                    for bound in (start, end)
                )
                staging_path = f"{landing_dir}-staging/{uuid.uuid4().hex}"
                self.history.filter(
                    coalesce(gte_start & ~gte_end, lit(start == self._starts[0]))
                ).write.parquet(staging_path)
                files.move_into_place(spark, staging_path, path)
            yield
