"""Streaming jobs over landed trade reports. Each takes a stream and a dedicated folder and returns its output table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    floor,
    lit,
    sequence,
    try_divide,
    unix_micros,
    when,
    window,
)
from pyspark.sql.types import StructType

from tradegrain.config import DEFAULT_CONFIG, StudyConfig
from tradegrain.functions.measures import is_finite
from tradegrain.operators import mirror
from tradegrain.operators.cleaning import filter_reports
from tradegrain.operators.extracts import in_requested_periods_and_flows, select_trade
from tradegrain.operators.joins import (
    find_hot_keys,
    salted_inner_join,
    broadcast_if_small,
)
from tradegrain.operators.panels import MEASURES
from tradegrain.sources.versioned import AppendTable, KeyedTable
from tradegrain.streaming.history import RecordHistory
from tradegrain.streaming.runner import run_until_caught_up

_HOUR_MICROS = 3_600_000_000

# A join key is hot if its exports and imports could produce more pairs than this threshold squared.
_SKEW_THRESHOLD = 1_000

# Sum gaps as decimals so that retracting a flow's previous contribution leaves no floating-point error.
_GAP_TYPE = "decimal(38, 18)"
_GAP_TOTALS_SCHEMA = (
    f"exporter_iso string, flow_rows bigint, undefined_rows bigint, gap_sum {_GAP_TYPE}"
)
_READINESS_SCHEMA = "year int, reporters bigint, expected_reporters bigint, returning_reporters bigint, ready_at timestamp_ltz"


def append_clean_records(
    reports: DataFrame, folder: str, config: StudyConfig
) -> DataFrame:
    """Clean, deduplicate and append records. No watermark is used because duplicates can arrive years later.

    A record is new if it was first and last seen in the same batch. Unlike ``dropDuplicates``,
    this aggregation lets each task combine duplicates map-side before the shuffle.
    """
    records = filter_reports(reports, config)
    # In a streaming query this is the batch timestamp, which Spark preserves when it replays a batch.
    timestamped = records.withColumn("batch_time", current_timestamp())
    deduplicated = timestamped.groupBy(*records.columns).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    table = AppendTable(reports.sparkSession, f"{folder}/table", records.schema)
    writer = (
        deduplicated.filter("is_new")
        .writeStream.outputMode("update")
        .foreachBatch(table.append)
    )
    run_until_caught_up(
        reports.sparkSession, folder, config.stream_partitions, table=writer
    )
    return table.read()


def append_mirror_matches(
    reports: DataFrame, folder: str, config: StudyConfig, wait_days: int = 365
) -> DataFrame:
    """Append each pair of matching export and import reports that land within ``wait_days`` of each other.

    Each batch is joined to the stored reports for its corridors, which are read once. Unlike a stream-stream join,
    this needs no watermark, so late files are never dropped. Reports with a null ``landed_at`` are never matched.
    """
    spark = reports.sparkSession
    wait_micros = wait_days * 24 * _HOUR_MICROS
    records = filter_reports(reports, config, ["landed_at"])
    history = RecordHistory(records, f"{folder}/records")
    exports, imports, join_keys = _split_join_sides(records)
    columns = [
        *join_keys,
        *(measure + suffix for suffix in ("_exp", "_imp") for measure in MEASURES),
    ]
    schema = (
        exports.join(imports, join_keys)
        .select(*columns, "landed_at_exp", "landed_at_imp")
        .schema
    )
    matches = AppendTable(spark, f"{folder}/table", schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_records = history.with_earlier(batch_df, batch_id)
        matches.append(_join_new_pairs(affected_records, wait_micros), batch_id)
        history.remember(affected_records, batch_id)

    run_until_caught_up(
        spark,
        folder,
        config.stream_partitions,
        table=records.writeStream.foreachBatch(process_batch),
    )
    return matches.read()


def _split_join_sides(records: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the export side, the import side and their join keys."""
    exports, imports = (
        mirror.one_side_flows(records, flow, [*MEASURES, "landed_at", "known"])
        for flow in "XM"
    )
    return (
        exports,
        imports,
        [column for column in exports.columns if column in imports.columns],
    )


def _join_new_pairs(
    affected_records: DataFrame, wait_micros: int, skew_threshold: int = _SKEW_THRESHOLD
) -> DataFrame:
    """Join exports to imports that landed within ``wait_micros``, where at least one side is not yet ``known``.

    For hot keys, both conditions are encoded in the join key, so known pairs and reports that landed years apart are
    never compared. This requires up to two copies of each report, so all other keys use a plain join.
    """

    def to_time_bucket(micros: Column) -> Column:
        return floor(micros / (2 * wait_micros + 1))

    exports, imports, join_keys = _split_join_sides(
        affected_records.dropna(subset=["landed_at", "cmd_code"])
    )
    export_micros = unix_micros("landed_at_exp")
    import_micros = unix_micros("landed_at_imp")
    is_new_match = (F.abs(export_micros - import_micros) <= wait_micros) & ~(
        col("known_exp") & col("known_imp")
    )
    hot_keys = find_hot_keys(exports, imports, join_keys, skew_threshold)
    if hot_keys.isEmpty():
        return exports.join(imports, join_keys).filter(is_new_match)
    hot_keys = broadcast_if_small(hot_keys)
    unskewed_pairs = exports.join(hot_keys, join_keys, "left_anti").join(
        imports.join(hot_keys, join_keys, "left_anti"), join_keys
    )
    exports, imports = (
        side.join(hot_keys, join_keys, "left_semi") for side in (exports, imports)
    )
    exports = exports.withColumn(
        "era",
        explode(
            sequence(
                to_time_bucket(export_micros - wait_micros),
                to_time_bucket(export_micros + wait_micros),
            )
        ),
    )
    allowed_known_flags = when(col("known_imp"), lit([False])).otherwise(
        lit([False, True])
    )
    imports = imports.withColumn("era", to_time_bucket(import_micros)).withColumn(
        "known_exp", explode(allowed_known_flags)
    )
    return unskewed_pairs.unionByName(
        salted_inner_join(exports, imports, [*join_keys, "era", "known_exp"]).drop(
            "era"
        )
    ).filter(is_new_match)


def maintain_gap_totals(
    reports: DataFrame, folder: str, products: DataFrame, config: StudyConfig
) -> DataFrame:
    """Incrementally update each exporter's mean mirror gap for the configured product family.

    Each batch looks up the stored records of the affected flows, retracts their previous contributions and adds
    their current ones. A one-sided report is therefore replaced by the matched pair however late the match arrives.
    """
    spark = reports.sparkSession
    selected_reports = select_trade(
        mirror.filter_product_family(reports, config.product_prefix), products, config
    )
    records = filter_reports(selected_reports, config)
    history = RecordHistory(records, f"{folder}/records")
    totals = KeyedTable(
        spark,
        f"{folder}/table",
        StructType.fromDDL(_GAP_TOTALS_SCHEMA),
        ["exporter_iso"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_records = history.with_earlier(batch_df, batch_id)
        additions = affected_records.withColumn("sign", lit(1))
        retractions = affected_records.filter("known").withColumn("sign", lit(-1))
        deltas = _gap_contributions(
            mirror.mirror_flows(additions.union(retractions).drop("known"))
        )
        updated_totals = (
            totals.read(before=batch_id).union(deltas).groupBy("exporter_iso").sum()
        )
        totals.replace(updated_totals.toDF(*totals.schema.names), batch_id)
        history.remember(affected_records, batch_id)

    run_until_caught_up(
        spark,
        folder,
        config.stream_partitions,
        table=records.writeStream.foreachBatch(process_batch),
    )
    mean_gap = try_divide(
        col("gap_sum").cast("double"), col("flow_rows") - col("undefined_rows")
    )
    return totals.read().withColumn("defined_index", mean_gap).drop("gap_sum")


def _gap_contributions(flows: DataFrame) -> DataFrame:
    gap, sign = mirror.value_gap(), col("sign")
    return flows.select(
        "exporter_iso",
        sign.alias("flow_rows"),
        when(is_finite(gap), 0).otherwise(sign).alias("undefined_rows"),
        when(is_finite(gap), sign * gap).otherwise(0).cast(_GAP_TYPE).alias("gap_sum"),
    )


def maintain_release_windows(
    reports: DataFrame,
    folder: str,
    config: StudyConfig = DEFAULT_CONFIG,
    late_hours: int = 168,
) -> DataFrame:
    """Maintain counts per reporter and release week. No watermark is used, so late rows still update their window."""
    delay_micros = unix_micros("landed_at") - unix_micros("released_at")
    # Windows align to the Unix epoch (Thursday, 1970-01-01 UTC); a four-day offset starts them on Monday.
    week = window("released_at", "7 days", startTime="4 days")
    counts = (
        reports.dropna(subset=["released_at", "reporter_iso"])
        .groupBy(week["start"].alias("window_start"), "reporter_iso")
        .agg(
            count("*").alias("records"),
            count_if(delay_micros > late_hours * _HOUR_MICROS).alias("late_records"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    table = KeyedTable(
        reports.sparkSession,
        f"{folder}/table",
        counts.schema,
        ["window_start", "reporter_iso"],
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(table.upsert)
    run_until_caught_up(
        reports.sparkSession, folder, config.stream_partitions, table=writer
    )
    return table.read()


def maintain_year_readiness(
    reports: DataFrame, folder: str, config: StudyConfig, quorum_percent: int = 80
) -> DataFrame:
    """Track who has filed for each trade year and when a quorum of the previous year's reporters was reached."""
    spark = reports.sparkSession
    first_filings = (
        in_requested_periods_and_flows(reports, config)
        .filter(col("reporter_iso").isNotNull())
        .groupBy(col("period").try_cast("int").alias("year"), "reporter_iso")
        .agg(F.min("landed_at").alias("filed_at"))
    )
    filings = KeyedTable(
        spark, f"{folder}/filings", first_filings.schema, ["year", "reporter_iso"]
    )
    readiness = KeyedTable(
        spark, f"{folder}/table", StructType.fromDDL(_READINESS_SCHEMA), ["year"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        filings.upsert(batch_df, batch_id)
        readiness.replace(
            compute_year_readiness(filings.read(), quorum_percent), batch_id
        )

    writer = first_filings.writeStream.outputMode("update").foreachBatch(process_batch)
    run_until_caught_up(spark, folder, config.stream_partitions, table=writer)
    return readiness.read()


def compute_year_readiness(filings: DataFrame, quorum_percent: int) -> DataFrame:
    """Compute each year's reporter counts and quorum timestamp from one ``filed_at`` per year and reporter."""
    expected_reporters = filings.select(
        (col("year") + 1).alias("year"), "reporter_iso", lit(True).alias("expected")
    )
    year_window = Window.partitionBy("year")
    returning_filed_at = when(col("expected"), col("filed_at"))
    cumulative_returning = count(returning_filed_at).over(
        year_window.orderBy("filed_at")
    )
    has_quorum = 100 * cumulative_returning >= quorum_percent * count("expected").over(
        year_window
    )
    return (
        filings.join(expected_reporters, ["year", "reporter_iso"], "full")
        .withColumn("ready_at", when(has_quorum, returning_filed_at))
        .groupBy("year")
        .agg(
            count("filed_at").alias("reporters"),
            count("expected").alias("expected_reporters"),
            count(returning_filed_at).alias("returning_reporters"),
            F.min("ready_at").alias("ready_at"),
        )
        .filter(col("reporters") > 0)
    )
