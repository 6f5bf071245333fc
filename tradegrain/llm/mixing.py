"""Mix sources to target weights by weighted fair queueing, using built-in expressions only.

Each source is a queue of its shuffled documents, repeated up to ``max_epochs`` times. A queued document's
virtual finish time is the source's cumulative word count through that document, divided by the source's weight.
Sorting all queues by that time gives a stream in which every prefix has the target mixture, and the stream is
truncated at the budget. When a queue is exhausted, its remaining share is redistributed to the others by weight.

Only ids, sources and sizes are sorted; texts are read once to compute their sizes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tradegrain.llm.ranges import SLICE_ROWS, with_running_totals
from tradegrain.operators.joins import broadcast_if_small
from tradegrain.scratch import materialize, materialize_with_metrics

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mixture:
    """The result of ``mix_sources``. Duplicate input rows share a ``row`` key, but each has a unique ``serial``."""

    sizes: DataFrame  # row, doc_id, source, size, serial: one per input row
    targets: DataFrame  # source, source_size, weight, target: one per source
    served: DataFrame  # the columns of ``stream``, plus serial

    @property
    def stream(self) -> DataFrame:
        """One record per sampled copy of a row: ``row``, ``source``, ``size``, ``finish`` and 1-based ``position``."""
        return self.served.drop("serial")

    def report(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, source size and target, and sampled word and copy counts."""
        sampled_totals = self.served.groupBy("serial").agg(
            F.sum("size").alias("taken"), count("*").alias("copies")
        )
        documents = _with_source_columns(
            self.sizes.join(sampled_totals, "serial", "left"), self.targets
        )
        counts = [zeroifnull(name).alias(name) for name in ("taken", "copies")]
        return documents.select(
            "doc_id", "size", "source_size", "target", *counts, "source"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs`` with all their columns, once per sampled copy and in stream order."""
        keyed = docs.select(_row_key().alias("row"), struct("*").alias("document"))
        if not self.sizes.groupBy("row").count().filter("count > 1").isEmpty():
            # Deduplicate on the join key to avoid fan-out; the remaining row matches every duplicate's positions.
            keyed = keyed.dropDuplicates(["row"])
        return (
            keyed.join(broadcast_if_small(self.stream.select("row", "position")), "row")
            .orderBy("position")
            .select("document.*")
        )


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    slice_rows: int = SLICE_ROWS,
) -> Mixture:
    """Mix ``docs`` (``doc_id``, ``text``, ``source``) up to ``budget_share`` times their total word count.

    ``weights`` maps sources to weights, or lists weights to assign round-robin to the sources in code-point order.
    Documents are never split, so each source ends within about one document of its target.

    A null source is treated as a separate source and is assigned its weight last. Null or blank texts and sources
    without a positive weight are never sampled. Null ids are treated like any other id. Duplicate rows are each
    counted, queued and reported. Ties in finish time are broken by the shuffled order. Other columns are ignored,
    and empty input gives an empty mixture.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative and max_epochs must be at least 1"
        )
    sizes = docs.select(
        _row_key().alias("row"), "doc_id", "source", word_count("text").alias("size")
    )
    # Serial numbers only break ties between otherwise identical rows, so their assignment order does not matter.
    sizes = sizes.withColumn("serial", monotonically_increasing_id())
    sizes, metrics = materialize_with_metrics(
        sizes, rows=count("*"), words=zeroifnull(F.sum("size"))
    )
    budget = budget_share * metrics["words"]
    targets = broadcast_if_small(
        _compute_source_targets(sizes, weights, budget, max_epochs, slice_rows)
    )

    shuffled = sizes.filter(col("size") > 0).withColumn(
        "turn", xxhash64(lit(seed), "row")
    )
    tie_break = ["turn", "row", "serial"]
    queues = with_running_totals(
        shuffled,
        metrics["rows"],
        tie_break,
        {"sent": col("size")},
        ["source"],
        slice_rows,
    )

    queued = _with_source_columns(queues, targets).filter(col("weight") > 0)
    queued = queued.withColumn("epoch", explode(lit(list(range(max_epochs)))))
    finish_time = (col("epoch") * col("source_size") + col("sent")) / col("weight")
    queued = materialize(
        queued.select(finish_time.alias("finish"), *tie_break, "source", "size")
    )

    totals = {"words": col("size"), "position": lit(1)}
    stream = with_running_totals(
        queued,
        metrics["rows"] * max_epochs,
        ["finish", *tie_break],
        totals,
        (),
        slice_rows,
    )
    sampled = stream.filter(col("words") <= budget).select(
        "row", "source", "size", "finish", "position", "serial"
    )
    return Mixture(sizes, targets, sampled)


def _row_key() -> Column:
    """Build a key that distinguishes rows even when ids are null or duplicated."""
    return struct(
        "doc_id", xxhash64("source", isnull("source"), "text").alias("content")
    )


def _with_source_columns(df: DataFrame, targets: DataFrame) -> DataFrame:
    per_source = targets.withColumnRenamed("source", "_source")
    return df.join(per_source, col("source").eqNullSafe(col("_source"))).drop("_source")


def _compute_source_targets(
    sizes: DataFrame, weights: Weights, budget: float, max_epochs: int, slice_rows: int
) -> DataFrame:
    """Compute each source's target word count by water-filling, as if documents could be split.

    Sources are exhausted in order of capacity per unit weight. Assuming that all sources before a given one are
    exhausted gives a lower bound on the words per unit weight of the rest. The fill level is the highest such bound.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources, metrics = materialize_with_metrics(sources, rows=count("*"))
    capacity = col("source_size") * float(max_epochs)
    weighted = _with_weights(sources, metrics["rows"], weights, slice_rows)
    active = weighted.filter(col("weight") > 0).withColumn(
        "dry_at", capacity / col("weight")
    )
    totals = {"supplied": capacity, "weighed": col("weight")}
    active = with_running_totals(
        active, metrics["rows"], ["dry_at", "source"], totals, (), slice_rows
    )
    remaining_weight = (
        active.select(F.max("weighed")).scalar() - col("weighed") + col("weight")
    )
    level = active.select(
        ((budget - col("supplied") + capacity) / remaining_weight).alias("level")
    ).agg(F.max("level"))
    return weighted.withColumn(
        "target", least(capacity, col("weight") * (level.first()[0] or 0.0))
    )


def _with_weights(
    sources: DataFrame, num_sources: int, weights: Weights, slice_rows: int
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(lit(name)), float(weight))
            for name, weight in weights.items()
        ]
        weight = coalesce(*cases, lit(0.0))
    else:
        sources = sources.withColumn("unnamed", isnull("source"))
        sources = with_running_totals(
            sources,
            num_sources,
            ["unnamed", "source"],
            {"place": lit(1)},
            (),
            slice_rows,
        )
        weight = lit([float(weight) for weight in weights])[
            ((col("place") - 1) % len(weights)).cast("int")
        ]
    return sources.select(
        "source", "source_size", greatest(weight, lit(0.0)).alias("weight")
    )
