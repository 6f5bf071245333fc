"""Read JSON records saved by a download tool, regardless of their field naming convention."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    explode_outer,
    from_json,
    isnotnull,
    json_array_length,
    lit,
    lower,
    map_contains_key,
    map_keys,
    regexp_replace,
    try_element_at,
    when,
)

# Whitespace and the byte order mark (BOM).
_PADDING = " \t\r\n\ufeff"

_SEPARATORS = "[^a-z0-9]"


def read_json_records(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read the JSON fields that match any of ``columns`` as strings, keeping their original names.

    Each line holds a record, an array of records, or a saved response with a ``data`` array. A multiline file may
    hold one of these. Name matching ignores case and non-alphanumeric characters, so the caller can report near
    misses. A field absent from every record produces no column, whereas an always-null field does. If there are no
    records, all ``columns`` are returned. Malformed or truncated JSON fails the job.

    Discovering field names takes one pass, with each task deduplicating its names before the shuffle.
    """
    records_df = _read_raw_records(spark, path, columns)
    is_match = _matches_any_column(col("name"), columns)
    names_df = records_df.select(
        explode_outer(map_keys("record")).alias("name")
    ).distinct()
    field_names, name_count = names_df.agg(
        collect_list(when(is_match, col("name"))), count("*")
    ).first()
    field_names = sorted(field_names) if name_count else columns
    return records_df.select(
        *[try_element_at("record", lit(name)) for name in field_names]
    ).toDF(*field_names)


def _matches_any_column(name: Column, columns: Sequence[str]) -> Column:
    normalized_names = [re.sub(_SEPARATORS, "", column.lower()) for column in columns]
    return regexp_replace(lower(name), _SEPARATORS, "").isin(normalized_names)


def _read_raw_records(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    def read_arrays(multiline: bool) -> DataFrame:
        text = btrim("value", lit(_PADDING))
        json_array = when(text.startswith("["), text).otherwise(
            concat(lit("["), text, lit("]"))
        )
        text_df = spark.read.text(path, wholetext=multiline, recursiveFileLookup=True)
        return text_df.filter(text != "").select(json_array.alias("list"))

    def parse_array(text: Column | str) -> Column:
        return from_json(text, "array<map<string, string>>", {"mode": "FAILFAST"})

    first_line = read_arrays(multiline=False).select(json_array_length("list")).first()
    objects_df = read_arrays(multiline=first_line == (None,)).select(
        explode(parse_array("list")).alias("object")
    )
    is_record = ~map_contains_key("object", "data") | exists(
        map_keys("object"), lambda n: _matches_any_column(n, columns)
    )
    unwrapped = when(is_record, array("object")).otherwise(
        parse_array(col("object")["data"])
    )
    return objects_df.select(explode(unwrapped).alias("record")).filter(
        isnotnull("record")
    )
