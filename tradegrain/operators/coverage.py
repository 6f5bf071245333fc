"""Derive coverage from manually maintained product lists: which country regulates which six-digit product in which year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    size,
    when,
)

from tradegrain.functions.codes import parse_year
from tradegrain.operators.columns import union_strict
from tradegrain.operators.hierarchy import HEADING, SUBHEADING, at_level, disaggregate
from tradegrain.operators.joins import with_membership_flag

POLICY = "due_diligence_policy"
COUNTRY = ("reporter_iso", "reporter_desc")
COVERAGE_ORDER = ("year_signature", "year_implementation", "code")


def regulated_subheadings(codes: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return the listed subheadings plus the children of listed headings. Whole chapters are not expanded."""
    return union_strict(
        [at_level(codes, SUBHEADING), disaggregate(codes, hierarchy, HEADING)]
    )


def headings_in_chapters(codes: DataFrame, chapters: Sequence[str]) -> DataFrame:
    """Return the listed headings that belong to the given chapters."""
    return at_level(codes, HEADING).filter(col("parent_code").isin(list(chapters)))


def placebo_subheadings(
    codes: DataFrame, hierarchy: DataFrame, chapters: Sequence[str]
) -> DataFrame:
    """Expand the listed headings in the given chapters to their subheadings."""
    return disaggregate(headings_in_chapters(codes, chapters), hierarchy, HEADING)


def country_policies(
    codes: DataFrame, countries: DataFrame, default_policy: str
) -> DataFrame:
    """Map each country to the policies listed under its name, falling back to ``default_policy``.

    A bloc's law is listed under the bloc's name, so its members are exactly the countries with no entries.
    An entry with a null policy also maps to the default, as a separate row. Additional columns of
    ``countries`` are preserved.
    """
    listed = codes.select(col("country").alias("reporter_desc"), POLICY).distinct()
    policy = coalesce(POLICY, lit(default_policy)).alias(POLICY)
    return countries.join(listed, "reporter_desc", "left").select(
        *countries.drop(*COUNTRY).columns, *COUNTRY, policy
    )


def expand_to_countries(
    codes: DataFrame, countries: DataFrame, default_policy: str
) -> DataFrame:
    """Return one row per list entry and country with that entry's policy. Duplicate entries are preserved."""
    passthrough_cols = [
        column for column in codes.columns if column not in ("country", "level")
    ]
    policy_countries = country_policies(codes, countries, default_policy)
    return codes.join(policy_countries, POLICY).select(
        *policy_countries.drop(POLICY).columns, *passthrough_cols
    )


def covered_products(coverage: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct non-null product codes in ``coverage`` as ``cmd_code``."""
    return (
        coverage.filter(col("code").isNotNull())
        .select(*by, col("code").alias("cmd_code"))
        .distinct()
    )


def start_years(coverage: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the first year each importer regulates each product, or null if no listed year can be parsed."""
    keys = [
        *by,
        col("reporter_iso").alias("importer_iso"),
        col("code").alias("cmd_code"),
    ]
    return coverage.groupBy(*keys).agg(
        F.min(parse_year("year_implementation")).alias("start_year")
    )


def products_per_policy(coverage: DataFrame) -> DataFrame:
    """Collect each policy's sorted products and countries. Array sizes are bounded by the manually maintained tables."""
    products = array_sort(collect_set("code"))
    return coverage.groupBy(POLICY).agg(
        products.alias("product_codes"),
        size(products).alias("product_count"),
        array_sort(collect_set("reporter_iso")).alias("reporter_isos"),
        F.min(parse_year("year_implementation")).alias("first_year"),
    )


def find_unmatched_entries(
    codes: DataFrame, hierarchy: DataFrame, countries: DataFrame, default_policy: str
) -> DataFrame:
    """Return the distinct list entries that produce no coverage, with their row count (``copies``) and ``reason``."""
    matched_policies = country_policies(
        regulated_subheadings(codes, hierarchy), countries, default_policy
    ).select(POLICY)
    parents = hierarchy.select(
        "classification", col("parent_code").alias("code"), lit(True).alias("is_parent")
    )
    entries = codes.groupBy(*codes.columns).agg(count("*").alias("copies"))
    entries = with_membership_flag(entries, POLICY, matched_policies, "held")
    entries = entries.join(parents.distinct(), ["classification", "code"], "left")
    is_heading = col("level").eqNullSafe(HEADING)
    is_subheading = col("level").eqNullSafe(SUBHEADING)
    reason = (
        when(~is_heading & ~is_subheading, "unused_level")
        .when(is_heading & col("is_parent").isNull(), "no_children")
        .when(~col("held"), "no_country")
    )
    return entries.select(*codes.columns, "copies", reason.alias("reason")).filter(
        col("reason").isNotNull()
    )
