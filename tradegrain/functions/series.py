"""Window expressions for yearly time series. A series has one row per ``year``, so window partitions stay small."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    map_from_entries,
    row_number,
    struct,
)


def year_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by year. Aggregates over it are cumulative."""
    return Window.partitionBy(*keys).orderBy("year")


def value_at_year_offset(offset: int, value: Column | str, *keys: str) -> Column:
    """Return the value ``offset`` calendar years from the current row, or null if that year is missing."""
    return F.max(value).over(year_window(*keys).rangeBetween(offset, offset))


def consecutive_run_id(*keys: str) -> Column:
    """Return an id for each run of consecutive years within a series (gaps and islands)."""
    return col("year") - row_number().over(year_window(*keys))


def collect_year_map(value: Column | str) -> Column:
    """Aggregate a series to a map from year to value."""
    return map_from_entries(collect_list(struct("year", value)))
