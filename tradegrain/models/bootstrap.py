"""A cluster bootstrap of each exporter's mean mirror gap, resampling its importers.

An exporter's importers are split into chunks of bounded size. Using the exporter's seed, every chunk computes
the same multinomial allocation of each resample's draws to chunks, then samples its own share locally.
This is exactly equivalent to sampling with replacement, without any task having to load all importers.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from tradegrain.functions.hashing import hash_bucket
from tradegrain.functions.measures import is_finite
from tradegrain.operators.grouping import apply_to_groups, keyed_schema
from tradegrain.operators.mirror import value_gap
from tradegrain.scratch import materialize

CHUNK_IMPORTERS = 1000

_SUMS_SCHEMA = "importers bigint, gap_sum array<double>, rows array<double>"
_INTERVAL_SCHEMA = (
    "importers bigint, defined_index double, interval_low double, interval_high double"
)


def bootstrap_gap_intervals(
    mirror: DataFrame,
    level: float = 0.95,
    resamples: int = 2000,
    seed: int = 0,
    chunk_importers: int = CHUNK_IMPORTERS,
) -> DataFrame:
    """Return each exporter's number of ``importers``, mean finite gap and bootstrap percentile interval."""
    exporter_key = ["exporter_iso"]
    chunk_key = ["exporter_iso", "chunk"]
    pairs = materialize(
        mirror.where(is_finite(value_gap()))
        .groupBy(*exporter_key, "importer_iso")
        .agg(F.sum(value_gap()).alias("gap_sum"), count("*").alias("rows"))
    )
    chunk_counts = pairs.groupBy(*exporter_key).agg(
        ceil(count("*") / chunk_importers).alias("chunks")
    )
    chunked = pairs.join(chunk_counts, exporter_key).withColumn(
        "chunk", hash_bucket(col("chunks"), "importer_iso")
    )
    sizes = sort_array(collect_list(struct("chunk", "count")))
    chunk_layout = (
        chunked.groupBy(*chunk_key)
        .count()
        .groupBy(*exporter_key)
        .agg(sizes["chunk"].alias("chunk_ids"), sizes["count"].alias("chunk_sizes"))
        .withColumn("seed", shiftrightunsigned(xxhash64(lit(seed), *exporter_key), 1))
    )
    resample = partial(_resample_chunk, resamples=resamples)
    sums = apply_to_groups(
        chunked.join(chunk_layout, exporter_key),
        chunk_key,
        resample,
        keyed_schema(chunked, chunk_key, _SUMS_SCHEMA),
    )
    return apply_to_groups(
        sums,
        exporter_key,
        partial(_percentile_interval, level=level),
        keyed_schema(sums, exporter_key, _INTERVAL_SCHEMA),
    )


def _resample_chunk(pairs: pd.DataFrame, resamples: int) -> pd.DataFrame:
    """Return the chunk's sums for the original sample, followed by its sums for each resample."""
    pairs, first_row = pairs.sort_values("importer_iso"), pairs.iloc[0]
    sizes = first_row["chunk_sizes"]
    allocation = np.random.default_rng(first_row["seed"]).multinomial(
        sizes.sum(), sizes / sizes.sum(), resamples
    )
    draw_counts = allocation[
        :, np.searchsorted(first_row["chunk_ids"], first_row["chunk"])
    ]
    chunk_rng = np.random.default_rng([first_row["seed"], first_row["chunk"] + 1])
    weights = np.vstack(
        [
            np.ones(len(pairs)),
            chunk_rng.multinomial(draw_counts, np.full(len(pairs), 1 / len(pairs))),
        ]
    )
    sums = {
        name: (weights * pairs[name].to_numpy(float)).sum(axis=1)
        for name in ("gap_sum", "rows")
    }
    return pd.DataFrame([{"importers": len(pairs), **sums}])


def _percentile_interval(chunks: pd.DataFrame, level: float) -> pd.DataFrame:
    chunks = chunks.sort_values("chunk")
    means = chunks["gap_sum"].sum() / chunks["rows"].sum()
    low, high = np.quantile(
        means[1:], [(1 - level) / 2, (1 + level) / 2], method="inverted_cdf"
    )
    interval = {"defined_index": means[0], "interval_low": low, "interval_high": high}
    return pd.DataFrame([{"importers": chunks["importers"].sum(), **interval}])
