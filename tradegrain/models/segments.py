"""K-means segmentation of exporters by product mix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    map_keys,
    sqrt,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zip_with,
)

from tradegrain.functions.codes import heading_of
from tradegrain.functions.measures import null_to_zero
from tradegrain.models.estimation import ConvergenceError
from tradegrain.scratch import checkpoint, materialize_with_metrics
from tradegrain.sources.literals import literal_table

_KEY = ("exporter_iso", "year")

# Spark's k-means samples initial centroids per partition, so partitioning must depend only on the data.
_SHARES_PER_PARTITION = 1_000_000

# Round shares to this many decimals so that floating-point summation order cannot make equal profiles differ.
_DECIMALS = 12


def segment_exporters(
    flows: DataFrame, segments: int = 5, seed: int = 0, max_attempts: int = 20
) -> DataFrame:
    """Assign each exporter-year a ``segment``, numbered by descending size, and its ``distance`` to the centroid."""
    profiles = _build_export_profiles(flows)
    segments = min(segments, profiles.select(xxhash64("profile")).distinct().count())
    if segments <= 1:
        return profiles.select(
            *_KEY, "total_value", lit(1).alias("segment"), lit(0.0).alias("distance")
        )
    profiles = profiles.withColumn("features", array_to_vector(col("profile")))
    for attempt in range(max_attempts):
        model = KMeans(k=segments, seed=seed + attempt, maxIter=500, tol=1e-10).fit(
            profiles
        )
        sizes = model.summary.clusterSizes
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        if len(centroids) == segments and all(sizes):
            return _label_segments(model.transform(profiles), sizes, centroids)
    raise ConvergenceError(
        f"k-means left a segment empty in each of {max_attempts} attempts"
    )


def _build_export_profiles(flows: DataFrame) -> DataFrame:
    """Compute each exporter-year's ``total_value`` and ``profile``, an array of every traded heading's share of it."""
    sales = flows.groupBy(*_KEY, heading_of().alias("heading")).agg(
        F.sum("trade_value").alias("value")
    )
    mix = map_from_entries(collect_list(struct("heading", "value")))
    mixes = sales.groupBy(*_KEY).agg(
        F.sum("value").alias("total_value"), mix.alias("mix")
    )
    mixes, metrics = materialize_with_metrics(mixes, rows=count("*"))
    # Safe to collect: headings have four digits, so there are at most 10,000.
    headings = sorted(
        row[0] for row in mixes.select(explode(map_keys("mix"))).distinct().collect()
    )
    profile = transform(
        lit(headings).cast("array<string>"),
        lambda heading: null_to_zero(
            F.round(try_element_at("mix", heading) / col("total_value"), _DECIMALS)
        ),
    )
    num_partitions = 1 + metrics["rows"] * len(headings) // _SHARES_PER_PARTITION
    partitioned = mixes.repartition(num_partitions, *_KEY).sortWithinPartitions(*_KEY)
    return checkpoint(
        partitioned.select(*_KEY, "total_value", profile.alias("profile"))
    )


def _label_segments(
    predictions: DataFrame, sizes: list[int], centroids: list[list[float]]
) -> DataFrame:
    order = sorted(
        range(len(centroids)), key=lambda cluster: (-sizes[cluster], centroids[cluster])
    )
    segment_lookup = literal_table(
        predictions.sparkSession,
        [
            (cluster, segment, centroids[cluster])
            for segment, cluster in enumerate(order, start=1)
        ],
        "prediction int, segment int, centre array<double>",
    )
    squared_diffs = zip_with(
        "profile",
        "centre",
        lambda share, mean_share: (share - mean_share) * (share - mean_share),
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, value: acc + value))
    return predictions.join(segment_lookup, "prediction").select(
        *_KEY, "total_value", "segment", distance.alias("distance")
    )
