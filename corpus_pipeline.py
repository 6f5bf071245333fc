"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the last preserve the
input columns, so extra columns pass through unchanged regardless of their names. Empty input produces empty output.
No stage truncates very long texts or evaluates only part of a text.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    length,
    monotonically_increasing_id,
    regexp_extract,
    struct,
)

from tradegrain.llm.corpus import (
    SOURCE_WEIGHTS,
    read_corpus_table,
    train_toxicity_model,
)
from tradegrain.llm.mixing import mix_sources
from tradegrain.llm.near_duplicates import drop_near_duplicates
from tradegrain.llm.packing import pack_documents
from tradegrain.llm.pii import fit_pii, mask_pii
from tradegrain.llm.toxicity import drop_toxic
from tradegrain.scratch import LoopState, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score >= 0.5. Null and empty texts are kept; duplicates get the same result."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest ID per near-duplicate cluster.

    Null and empty texts form a single cluster. Rows with a null ID are kept.
    """
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders in every row and recompute ``n_chars`` if present. Null texts remain null."""
    masked_df = mask_pii(docs, fit_pii(docs))
    return (
        masked_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked_df
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times, ordered so that every prefix matches the target source mixture.

    A null source is treated as a separate source. Null and blank texts contain no words and are excluded.
    """
    return mix_sources(docs, SOURCE_WEIGHTS).documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, in input order. A null text is treated as an empty document."""
    return pack_documents(_with_row_position(docs), col("position")).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as Parquet to the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    state = LoopState()
    for _, stage in STAGES:
        docs = state.advance_by(partial(stage, spark, docs, sf_dir))
    return docs


def _with_row_position(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and a ``position`` sort key that reflects the input row order.

    Spark orders files by size when reading, so for Parquet scans the file order is derived from the part numbers
    in the file names.
    """
    plan = docs._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return materialize(
            docs.select(
                "doc_id", "text", monotonically_increasing_id().alias("position")
            )
        )
    metadata = docs.metadataColumn("_metadata")
    part_numbers = [
        regexp_extract(metadata["file_name"], pattern, 1).try_cast("long")
        for pattern in (r"^part-(\d+)", r"c(\d+)\.")
    ]
    position = struct(
        array(*part_numbers).alias("part"), metadata["row_index"].alias("row")
    )
    return docs.select("doc_id", "text", position.alias("position"))
