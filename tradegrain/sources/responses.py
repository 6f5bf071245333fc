"""Validate raw JSON responses from the trade download and extract their records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    crc32,
    explode,
    get,
    inline,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)

from tradegrain.functions.names import snake_case_column, make_names_unique
from tradegrain.operators.columns import snake_case_columns
from tradegrain.operators.joins import broadcast_if_small
from tradegrain.session import apply_preferred_setting

# Declared record schema. Measures stay variants so that quoted digits are not coerced to numbers.
RECORD_TYPE = """struct<
    typeCode: string, freqCode: string, classificationSearchCode: string, period: string,
    reporterISO: string, reporterDesc: string, flowCode: string, partnerISO: string, partnerDesc: string,
    cmdCode: string, netWgt: variant, primaryValue: variant
>"""

# Field values that identify annual trade in goods, classified under the Harmonized System.
ANNUAL_GOODS = {"type_code": "C", "freq_code": "A", "classification_search_code": "HS"}

# Match integers that may overflow 64 bits, skipping over strings and all other numbers.
_LONG_INTEGER_PATTERN = r"-?[1-9][0-9]{18,}+(?![.eE])"
_UP_TO_LONG_INTEGER_PATTERN = rf"""\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?!{_LONG_INTEGER_PATTERN})[-+.eE0-9]++)*+)({_LONG_INTEGER_PATTERN})"""

# Storage types for integers, narrowest first. Integers that fit neither are stored as strings.
_INTEGER_TYPES = ("bigint", "decimal(38,0)")


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Replace ``body`` with the parsed ``records`` and a failure ``reason``, which is null for usable responses.

    A response is usable if its status is 200 and its body is a single complete JSON object with a ``data`` array.
    For duplicate keys the last value is used, unless the session disallows duplicates.
    """
    apply_preferred_setting(
        responses_df.sparkSession, "spark.sql.variant.allowDuplicateKeys"
    )
    # Spark stops parsing after the first JSON value. Parsing [body, checksum] detects trailing content.
    checksum = crc32("body").cast("string")
    wrapped = concat(lit("["), "body", lit(","), checksum, lit("]"))
    parts = when(
        col("http_status") == 200,
        try_variant_get(try_parse_json(wrapped), "$", "array<variant>"),
    )
    is_complete = (array_size("parts") == 2) & (
        get("parts", 1).try_cast("string") == checksum
    )
    reason = (
        when(col("http_status").isNull(), "no_answer")
        .when(col("http_status") != 200, "http_error")
        .when(col("records").isNull(), "bad_body")
    )
    # The explode blocks predicate pushdown, so each body is parsed once regardless of downstream filters.
    return (
        responses_df.withColumn("parts", explode(array(parts)))
        .withColumn(
            "records",
            when(
                is_complete,
                try_variant_get(get("parts", 0), "$.data", "array<variant>"),
            ),
        )
        .withColumn("reason", reason)
        .drop("parts", "body")
    )


def get_latest_usable_response_ids(attempts_df: DataFrame) -> DataFrame:
    """Return the ``response_id`` of the latest usable response for each request."""
    latest_id = F.max(struct("landed_at", "response_id"))["response_id"]
    usable_df = attempts_df.filter(col("reason").isNull())
    return (
        usable_df.groupBy("request_id")
        .agg(latest_id.alias("response_id"))
        .select("response_id")
    )


def extract_typed_records(parsed_df: DataFrame) -> DataFrame:
    """Explode usable responses into typed records with snake_case columns and the request parameters (``asked``)."""
    typed_df = parsed_df.select(
        "request_id", "asked", inline(col("records").try_cast(f"array<{RECORD_TYPE}>"))
    )
    measures = {name: json_number(col(name)) for name in ("netWgt", "primaryValue")}
    return snake_case_columns(typed_df.withColumns(measures))


def json_number(value: Column) -> Column:
    """Cast a JSON number to double. Any other value, including a numeric string, becomes null."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def extract_requested_records(parsed_df: DataFrame) -> DataFrame:
    """Return the annual goods records that match each response's request parameters."""
    records_df = extract_typed_records(parsed_df)
    for column, expected in ANNUAL_GOODS.items():
        records_df = records_df.filter(col(column) == expected)
    return records_df.filter(
        array_contains("asked.periods", col("period"))
        & array_contains("asked.cmd_codes", col("cmd_code"))
        & array_contains("asked.flow_codes", col("flow_code"))
    ).drop("asked", *ANNUAL_GOODS)


def extract_current_records(parsed_df: DataFrame, attempts_df: DataFrame) -> DataFrame:
    """Return the requested records from each request's latest usable response. ``attempts_df`` may omit ``records``."""
    return extract_requested_records(
        parsed_df.join(
            broadcast_if_small(get_latest_usable_response_ids(attempts_df)),
            "response_id",
            "left_semi",
        )
    )


def find_pending_requests(attempts_df: DataFrame) -> DataFrame:
    """Return the requests that have no usable response, with details of their last attempt."""
    last_attempt = F.max(
        struct("landed_at", "response_id", "http_status", "asked", "reason")
    )
    return (
        attempts_df.groupBy("request_id")
        .agg(
            count("*").alias("attempts"),
            count("reason").alias("failures"),
            last_attempt.alias("last"),
        )
        .filter(col("failures") == col("attempts"))
        .select(
            "request_id",
            "attempts",
            col("last.http_status").alias("last_status"),
            col("last.landed_at").alias("last_landed_at"),
            "last.asked.reporter_iso",
            "last.asked.periods",
            "last.asked.cmd_codes",
            "last.reason",
        )
    )


def escape_long_integers(responses_df: DataFrame) -> DataFrame:
    """Escape integers of 19+ digits as NUL-prefixed strings, which ``infer_common_schema`` recognizes as integers.

    The JSON parser would otherwise read them as decimals or doubles, losing precision on the longest.
    """
    escaped = regexp_replace(
        "body", _UP_TO_LONG_INTEGER_PATTERN + r"(?!\s*:)", r'$1"\\u0000$2"'
    )
    return responses_df.withColumn(
        "body", when(col("body").rlike("[0-9]{19}"), escaped).otherwise(col("body"))
    )


def extract_record_fields(parsed_df: DataFrame) -> DataFrame:
    """Return one row per record in the usable responses, with ``fields`` mapping each name to its JSON value."""
    records_df = parsed_df.select(explode("records").alias("record"))
    return records_df.select(
        try_variant_get("record", "$", "map<string,variant>").alias("fields")
    )


def infer_common_schema(records_df: DataFrame) -> DataFrame:
    """Return one row per field with its column name, narrowest common type and non-null count.

    ``stored_as`` is the Spark type that holds all of the field's values without loss.
    """
    value = col("value")
    fields_df = records_df.select(
        explode("fields").alias("field_name", "value")
    ).withColumn("type", _json_type(value))
    all_of_type = {
        json_type: bool_and(col("type") == json_type)
        for json_type in ("boolean", "long")
    }
    common_type = (
        when(count("type") == 0, "null")
        .when(all_of_type["boolean"], "boolean")
        .when(all_of_type["long"], "long")
        .when(bool_and(col("type").isin("long", "double")), "double")
        .otherwise("string")
    )
    digits = when(col("type") == "long", _json_text(value))
    int_types = [
        when(all_of_type["long"] & (count(digits.try_cast(t)) == count("type")), t)
        for t in _INTEGER_TYPES
    ]
    stored_as = coalesce(
        *int_types,
        when(common_type.isin("boolean", "double"), common_type),
        lit("string"),
    )
    return fields_df.groupBy("field_name").agg(
        snake_case_column("field_name").alias("column_name"),
        common_type.alias("common_type"),
        count("type").alias("filled_records"),
        stored_as.alias("stored_as"),
    )


def apply_common_schema(records_df: DataFrame, schema_df: DataFrame) -> DataFrame:
    """Cast records to the schema from ``infer_common_schema``. Duplicate column names get a numeric suffix."""
    fields = sorted(schema_df.collect())
    names = make_names_unique(field.column_name or "_" for field in fields)
    values = [
        _json_text(col("fields")[field.field_name]).try_cast(field.stored_as)
        for field in fields
    ]
    return records_df.filter(col("fields").isNotNull()).select(*values).toDF(*names)


def _json_type(value: Column) -> Column:
    """Return ``boolean``, ``long``, ``double`` or ``string``, or null for JSON null. Arrays and objects are strings."""
    variant_type = schema_of_variant(value)
    return (
        when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "BIGINT", "long")
        .when((variant_type == "DOUBLE") | variant_type.startswith("DECIMAL"), "double")
        .when(
            value.try_cast("string").rlike(rf"^\x00{_LONG_INTEGER_PATTERN}\z"), "long"
        )
        .when(variant_type != "VOID", "string")
    )


def _json_text(value: Column) -> Column:
    """Cast a JSON value to string and unescape long integers, including those nested in arrays or objects."""
    return regexp_replace(
        value.try_cast("string"),
        rf'^\x00({_LONG_INTEGER_PATTERN})\z|"\\u0000({_LONG_INTEGER_PATTERN})"',
        "$1$2",
    )
