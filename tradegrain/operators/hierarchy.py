"""The product hierarchy: chapters (2 digits), headings (4) and subheadings (6), per classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tradegrain.operators.columns import union_strict
from tradegrain.operators.graphs import connected_components
from tradegrain.scratch import LoopState

CHAPTER, HEADING, SUBHEADING = "2", "4", "6"


def at_level(codes: DataFrame, level: str) -> DataFrame:
    """Filter a code list or the hierarchy to one level."""
    return codes.filter(col("level") == level)


def children_of_listed(hierarchy: DataFrame, codes: DataFrame, level: str) -> DataFrame:
    """Return the direct children of the codes listed at ``level``, matching across classifications."""
    parents = at_level(codes, level).select(col("code").alias("parent_code"))
    return hierarchy.join(parents, "parent_code", "left_semi").select(
        "classification", "code", "parent_code", "level"
    )


def disaggregate(codes: DataFrame, hierarchy: DataFrame, level: str) -> DataFrame:
    """Replace each code listed at ``level`` with its children in the same classification.

    Other columns of ``codes`` are preserved. Codes at other levels and codes without children are dropped.
    """
    parents = (
        at_level(codes, level)
        .drop("parent_code", "level")
        .withColumnRenamed("code", "parent_code")
    )
    children = hierarchy.select("classification", "parent_code", "code", "level")
    return parents.join(children, ["classification", "parent_code"]).select(
        *codes.columns
    )


def expand_chapters(codes: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Expand each chapter-level entry in ``codes`` into its headings and subheadings."""
    headings = disaggregate(codes, hierarchy, CHAPTER)
    return union_strict([headings, disaggregate(headings, hierarchy, HEADING)])


def ancestors(hierarchy: DataFrame) -> DataFrame:
    """Return all ancestors of each code with their shortest distances. Multiple parents and cycles are allowed.

    Uses path doubling: each iteration joins the longest known paths to all known paths, doubling the search depth.
    """
    keys = ["classification", "code", "ancestor_code"]
    paths = hierarchy.select(
        "classification", "code", col("parent_code").alias("ancestor_code")
    )
    paths = paths.withColumn("distance", lit(1))
    depth = 1
    loop = LoopState()
    while True:
        shortest_paths = (
            paths.filter(col("code") != col("ancestor_code"))
            .groupBy(*keys)
            .min("distance")
        )
        paths, metrics = loop.advance(
            shortest_paths.toDF(*keys, "distance"), longest=F.max("distance")
        )
        if metrics["longest"] != depth:
            break
        frontier = paths.filter(col("distance") == depth).toDF(
            "classification", "code", "via", "walked"
        )
        extended_paths = frontier.join(
            paths.withColumnRenamed("code", "via"), ["classification", "via"]
        )
        paths = paths.union(
            extended_paths.select(*keys, col("walked") + col("distance"))
        )
        depth *= 2
    known_codes = hierarchy.select(
        "classification", col("code").alias("ancestor_code"), lit(True).alias("known")
    )
    return paths.join(
        known_codes.distinct(), ["classification", "ancestor_code"], "left"
    ).select(*keys, "distance", col("known").isNotNull().alias("ancestor_known"))


def product_families(successions: DataFrame) -> DataFrame:
    """Map each split, merged or renumbered code to the smallest code in its family and the family's size."""
    members = connected_components(successions.select("from_code", "to_code")).toDF(
        "cmd_code", "family_code"
    )
    sizes = members.groupBy("family_code").agg(count("*").alias("family_size"))
    return members.join(sizes, "family_code").select(
        "cmd_code", "family_code", "family_size"
    )
