"""Corpus table loading and the split into training and held-out documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, crc32

from tradegrain.llm.toxicity import ToxicityModel, fit_toxicity

# Weights assigned to the sources in round-robin order.
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``pages``, ``embeddings`` or ``benchmark``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the deterministic 20% holdout set, which no model is trained on."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity model on the training split.

    Documents with ``labels.toxic`` 1 are the labelled positives. Labels of 0 are only used to estimate the class prior.
    """
    train_labels = labels.filter(~is_held_out())
    prior = train_labels.agg(avg((col("toxic") == 1).cast("int"))).first()[0]
    return fit_toxicity(
        docs.filter(~is_held_out()),
        train_labels.filter(col("toxic") == 1),
        prior or 0.0,
    )
