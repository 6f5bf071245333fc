"""Validate required columns and coverage of downloaded data before publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, inline, lit

from tradegrain.concurrency import map_concurrently
from tradegrain.functions.measures import null_to_zero
from tradegrain.operators.columns import union_labelled
from tradegrain.operators.extracts import CoverageError, select_trade
from tradegrain.plans.journal import BufferedLogger
from tradegrain.plans.publishing import publish_trade_extract
from tradegrain.plans.study import DATA_SETS, Study
from tradegrain.scratch import materialize
from tradegrain.sources import files
from tradegrain.sources.column_gate import check_columns
from tradegrain.sources.formats import GZIP_PARQUET, PARQUET
from tradegrain.sources.tables import read_extract


def publish_extracts(study: Study, reports: DataFrame, name: str) -> DataFrame:
    """Publish each data set's extract of ``reports`` as ``<name>/<data set>.parquet.gzip`` if it covers its request.

    Returns the selected reports of both, with their number of ``missing_values`` and whether they were
    ``published``: as read back if so, and otherwise as held back. Either way, ``<name>_logs/<data set>.log`` tells the
    extract's size, products and periods, and names what is missing.
    """

    def publish_data_set(data_set: str) -> DataFrame:
        logger = BufferedLogger(f"{name}.{data_set}")
        path = study.output(f"{name}/{data_set}.parquet.gzip")
        try:
            extract, missing_count = (
                publish_trade_extract(
                    reports, study.coverage(data_set), study.config, path, logger
                ),
                0,
            )
        except CoverageError as error:
            logger.warn(str(error))
            extract = select_trade(reports, study.products(data_set), study.config)
            missing_count = sum(map(len, error.missing.values()))
        files.write_text(
            study.spark, study.output(f"{name}_logs/{data_set}.log"), logger.text
        )
        return extract.withColumns(
            {
                "missing_values": lit(missing_count).cast("long"),
                "published": lit(not missing_count),
            }
        )

    return union_labelled(
        dict(
            zip(DATA_SETS, map_concurrently(study.spark, publish_data_set, DATA_SETS))
        ),
        "data_set",
    )


def publish_complete_answers(study: Study, parsed_responses: DataFrame) -> DataFrame:
    """Write the records of responses that have all required columns, and quarantine the other responses.

    The outputs are ``accepted_records.parquet.gzip`` and ``refused_responses``. Returns each response's validation
    result with a ``stored_records`` count read back from the output.
    """
    required_columns = study.config.required_columns
    path = study.output("accepted_records.parquet.gzip")
    checked = materialize(check_columns(parsed_responses, required_columns))
    GZIP_PARQUET.write(checked.select("response_id", inline("rows")), path)
    rejected = checked.filter(~col("accepted")).select("response_id", "absent_columns")
    PARQUET.write(rejected, study.output("refused_responses"))
    logger = BufferedLogger("required_column_gate")
    for column, response_count in sorted(
        rejected.select(explode("absent_columns")).groupBy("col").count().collect()
    ):
        logger.warn(
            f"answers refused for lack of the column {column}: {response_count}"
        )

    record_counts = (
        read_extract(study.spark, path, ["response_id", *required_columns])
        .groupBy("response_id")
        .count()
    )
    results = checked.drop("rows").join(record_counts, "response_id", "left")
    return results.withColumn("stored_records", null_to_zero("count")).drop("count")
