"""Build small DataFrames from configuration values and fitted coefficients."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which gives Spark size statistics and avoids starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def country_table(
    spark: SparkSession, names: Sequence[str], iso_codes: Sequence[str]
) -> DataFrame:
    """Create a ``countries`` table by pairing names and ISO codes by position."""
    if len(names) != len(iso_codes):
        raise ValueError(
            f"cannot pair {len(names)} country names with {len(iso_codes)} ISO codes"
        )
    return literal_table(
        spark, zip(names, iso_codes), "reporter_desc string, reporter_iso string"
    )
