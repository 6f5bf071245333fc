"""Trade network analyses: degree distributions, supplier centrality and propagation of wood from risky origins."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    kurtosis,
    lit,
    skewness,
    try_divide,
    var_pop,
    when,
)

from tradegrain.functions.codes import chapter_of, heading_of
from tradegrain.functions.measures import clamp
from tradegrain.operators.graphs import find_nearest_origins, propagate_scores
from tradegrain.operators.grouping import TASK_ROWS
from tradegrain.operators.joins import with_membership_flag
from tradegrain.scratch import materialize


def degree_moments(flows: DataFrame, decimals: int = 9) -> DataFrame:
    """Compute population moments of country degree (number of partners) per year, heading and side."""
    edges = flows.select(
        "year", heading_of(), "exporter_iso", "importer_iso"
    ).distinct()
    endpoints = edges.toDF("year", "heading", "exporter", "importer").unpivot(
        ["year", "heading"], None, "side", "iso"
    )
    degrees = endpoints.groupBy("year", "heading", "side", "iso").agg(
        count("*").alias("degree")
    )
    has_variance = F.min("degree") < F.max("degree")
    return degrees.groupBy("year", "heading", "side").agg(
        count("*").alias("traders"),
        avg("degree").alias("mean_degree"),
        F.max("degree").alias("max_degree"),
        var_pop("degree").alias("degree_variance"),
        when(has_variance, F.round(skewness("degree"), decimals)).alias(
            "degree_skewness"
        ),
        when(has_variance, F.round(kurtosis("degree"), decimals)).alias(
            "degree_kurtosis"
        ),
    )


def supplier_centrality(
    flows: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Compute PageRank per year and chapter over importer-to-supplier edges weighted by trade value.

    Teleportation and the scores of dangling nodes (countries with no imports) are distributed uniformly. PageRank is
    therefore proportional to the solution of ``score = 1 + damping * received``, and is normalized once at the end.
    """
    network_key = ["year", "chapter"]
    edges = flows.groupBy("year", chapter_of(), "exporter_iso", "importer_iso").sum(
        "trade_value"
    )
    edges = materialize(edges.toDF(*network_key, "node", "source", "value"))
    import_totals = edges.groupBy(*network_key, "source").agg(
        F.sum("value").alias("spent")
    )
    edge_weights = edges.join(import_totals, [*network_key, "source"]).select(
        *network_key,
        "node",
        "source",
        (damping * col("value") / col("spent")).alias("weight"),
    )
    base_scores = edges.select(
        *network_key,
        explode(array("node", "source")).alias("node"),
        lit(1.0).alias("weight"),
    )
    terms = edge_weights.unionByName(base_scores.distinct(), allowMissingColumns=True)
    scores = propagate_scores(
        terms,
        network_key,
        math.ceil(math.log(tolerance, damping)),
        tolerance,
        task_rows,
    )
    centrality = col("score") / F.sum("score").over(Window.partitionBy(*network_key))
    return scores.select(
        *network_key, col("node").alias("iso"), centrality.alias("centrality")
    )


def hops_from_risky_origins(flows: DataFrame, risky_origins: DataFrame) -> DataFrame:
    """Compute the shortest path length from any risky origin to each reachable country, per year and heading."""
    network_key = ["year", "heading"]
    edges = flows.select("year", heading_of(), "exporter_iso", "importer_iso").toDF(
        *network_key, "source", "target"
    )
    edges = materialize(edges.distinct())
    nodes = edges.select(*network_key, explode(array("source", "target")).alias("node"))
    origins = nodes.join(risky_origins.toDF("node"), "node", "left_semi").distinct()
    return find_nearest_origins(edges, origins, network_key).toDF(
        *network_key, "iso", "hops", "nearest_origin"
    )


def trace_risky_content(
    production: DataFrame,
    shipments: DataFrame,
    risky_origins: DataFrame,
    steps: int = 10,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Estimate the share of each country's supply of an item that was produced in a risky country.

    Exports are assumed to have the same origin mix as the exporter's supply. Shares propagate for ``steps`` iterations.
    """
    network_key = ["year", "item_code"]
    imports = (
        shipments.filter(col("kg").isNotNull())
        .groupBy(*network_key, "importer_iso", "exporter_iso")
        .sum("kg")
    )
    imports = materialize(imports.toDF(*network_key, "node", "source", "kg"))
    zero = lit(0.0)
    supply_components = (
        production.select(
            *network_key, col("iso").alias("node"), "production_kg", zero.alias("kg")
        )
        .union(imports.select(*network_key, "node", zero, "kg"))
        .union(imports.select(*network_key, "source", zero, zero))
    )
    supply = materialize(
        supply_components.groupBy(*network_key, "node").agg(
            F.sum("production_kg").alias("production_kg"),
            (F.sum("production_kg") + F.sum("kg")).alias("supply_kg"),
        )
    )
    domestic_share = coalesce(try_divide("production_kg", "supply_kg"), lit(1.0))
    base_scores = with_membership_flag(supply, "node", risky_origins, "risky").select(
        *network_key,
        "node",
        when(col("risky"), domestic_share).otherwise(zero).alias("weight"),
    )
    edge_weights = imports.join(
        supply.filter(col("supply_kg") > 0), [*network_key, "node"]
    ).select(
        *network_key, "node", "source", try_divide("kg", "supply_kg").alias("weight")
    )
    shares = propagate_scores(
        edge_weights.unionByName(base_scores, allowMissingColumns=True),
        network_key,
        steps,
        task_rows=task_rows,
    )
    return supply.join(shares, [*network_key, "node"]).select(
        *network_key,
        col("node").alias("iso"),
        "supply_kg",
        clamp(col("score"), 0.0, 1.0).alias("risky_share"),
    )
