"""File format readers and writers. Writes fail if the path exists, so nothing is ever overwritten."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradegrain.functions.names import quoted

# Standard CSV quoting: embedded quotes are doubled, backslashes are literal and surrounding whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files cannot be split across tasks, so keep them small.
CSV_ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with the options needed for a lossless write/read round trip."""

    source: str
    options: Mapping[str, object] = field(default_factory=dict)
    read_options: Mapping[str, object] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` to a new directory."""
        df.write.format(self.source).options(**self.options).partitionBy(
            *partition_by
        ).save(path)

    def read(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> DataFrame:
        """Read a directory created by ``write``, restoring partition columns to their positions in ``schema``."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        reader = spark.read.format(self.source).options(
            **self.options, **self.read_options
        )
        return reader.schema(schema).load(path).select(*map(quoted, schema.names))

    def store(
        self, df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` and return a DataFrame read back from the written files."""
        self.write(df, path, partition_by)
        return self.read(df.sparkSession, path, df.schema)


def csv_format(separator: str, compression: str = "none") -> FileFormat:
    """Build a CSV format with a header row that writes nulls as empty fields and empty strings as ``""``."""
    return FileFormat(
        "csv",
        {
            **_CSV_DIALECT,
            "sep": separator,
            "compression": compression,
            "lineSep": "\n",
            "timeZone": "UTC",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            "maxRecordsPerFile": CSV_ROWS_PER_FILE,
        },
        # Spark reads "" as null unless nullValue is set to something else; empty fields stay null either way.
        {"nullValue": "\0null\0", "mode": "FAILFAST"},
    )


CSV = csv_format(",")
SEMICOLON_CSV = csv_format(";")
PARQUET = FileFormat("parquet")
GZIP_PARQUET = FileFormat("parquet", {"compression": "gzip"})
JSON_LINES = FileFormat("json", {"ignoreNullFields": False})


def read_csv_as_text(
    spark: SparkSession, path: str, separator: str = ",", multiline: bool = True
) -> DataFrame:
    """Read any CSV with a header row, loading every column as a string and empty fields as null.

    Files can be split across tasks only if ``multiline`` is false. A header mismatch between files fails the job,
    since the columns would otherwise be matched by position.
    """
    return spark.read.options(**_CSV_DIALECT).csv(
        path, sep=separator, multiLine=multiline, enforceSchema=False
    )
