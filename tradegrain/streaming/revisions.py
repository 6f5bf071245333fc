"""Streaming job for the revisions feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tradegrain.config import DEFAULT_CONFIG, StudyConfig
from tradegrain.operators.revisions import latest_revisions, rejected_revisions
from tradegrain.sources.schemas import RECORD_KEY
from tradegrain.sources.versioned import KeyedTable
from tradegrain.streaming.runner import run_until_caught_up


def maintain_newest_revisions(
    revisions: DataFrame, folder: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Upsert the latest revision of each record, delete withdrawn records and return the resulting table.

    Withdrawals stay in the streaming state as tombstones, so a late-arriving older revision cannot restore a record.
    Rejected revisions are appended to ``rejected`` in the job's folder.
    """
    spark = revisions.sparkSession
    latest = latest_revisions(revisions)
    table = KeyedTable(
        spark, f"{folder}/table", latest.drop("withdrawn").schema, RECORD_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, batch_id, delete_where=col("withdrawn"))

    run_until_caught_up(
        spark,
        folder,
        config.stream_partitions,
        table=latest.writeStream.outputMode("update").foreachBatch(process_batch),
        rejected=rejected_revisions(revisions)
        .writeStream.format("parquet")
        .option("path", f"{folder}/rejected"),
    )
    return table.read()
