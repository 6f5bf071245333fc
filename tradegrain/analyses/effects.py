"""Descriptive analyses of the trade effects of timber laws: comparisons over time, diversion and circumvention.

``risky_origins`` is a one-column table of the ISO codes of origins with a risk of illegal logging, and
``start_years`` holds the first year in which each importer regulates each product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    log,
    sequence,
    try_divide,
    try_element_at,
)

from tradegrain.analyses.links import PLACEBO, REGULATED
from tradegrain.functions.codes import chapter_of, heading_of
from tradegrain.functions.measures import sum_where
from tradegrain.functions.series import value_at_year_offset
from tradegrain.operators.columns import move_column_after
from tradegrain.operators.joins import broadcast_if_small, with_membership_flag
from tradegrain.scratch import materialize

# Inclusive range of HS headings for raw wood, from fuel wood to sawn wood.
RAW_HEADINGS = ("4401", "4407")


def triple_difference(panel: DataFrame) -> DataFrame:
    """Compute the regulated, placebo and net difference-in-differences in mean log imports per start year."""
    return triple_difference_from_sums(materialize(aggregate_log_sums(panel)))


def aggregate_log_sums(panel: DataFrame, *extra_keys: str) -> DataFrame:
    """Count ``rows`` and sum log values as ``log_sum`` by data set, start year, year and ``extra_keys``."""
    grouped = panel.groupBy("data_set", "start_year", "year", *extra_keys)
    return grouped.agg(
        count("*").alias("rows"), F.sum(log("primary_value")).alias("log_sum")
    )


def triple_difference_from_sums(log_sums: DataFrame) -> DataFrame:
    """Compute ``triple_difference`` from the output of ``aggregate_log_sums``, which is read several times."""
    cells = log_sums.groupBy("data_set", "start_year", "year").agg(
        *[F.sum(c).alias(c) for c in ("rows", "log_sum")]
    )
    treated = cells.filter(col("start_year").isNotNull())
    cohorts = treated.select("data_set", "start_year").distinct()
    controls = (
        cells.filter(col("start_year").isNull())
        .drop("start_year")
        .join(cohorts, "data_set")
    )
    stacked = treated.withColumn("treated", lit(True)).unionByName(
        controls.withColumn("treated", lit(False))
    )

    def mean_log_value(condition: Column) -> Column:
        return try_divide(sum_where(condition, "log_sum"), sum_where(condition, "rows"))

    def pre_post_change(in_group: Column) -> Column:
        is_post = col("year") >= col("start_year")
        return mean_log_value(in_group & is_post) - mean_log_value(in_group & ~is_post)

    def diff_in_diff(data_set: str) -> Column:
        in_data_set = col("data_set") == data_set
        return pre_post_change(in_data_set & col("treated")) - pre_post_change(
            in_data_set & ~col("treated")
        )

    return (
        stacked.groupBy("start_year")
        .agg(
            sum_where((col("data_set") == REGULATED) & col("treated"), "rows").alias(
                "treated_rows"
            ),
            diff_in_diff(REGULATED).alias("regulated_effect"),
            diff_in_diff(PLACEBO).alias("placebo_effect"),
        )
        .filter(col("treated_rows") > 0)
        .withColumn("net_effect", col("regulated_effect") - col("placebo_effect"))
    )


def event_study(
    links: DataFrame, risky_origins: DataFrame, horizon: int = 5
) -> DataFrame:
    """Compute mean log growth of regulated links since the year before regulation, net of never-regulated controls.

    Controls are matched on the product and both calendar years. Both groups are aggregated per cohort before
    they are compared, which avoids a link-to-link join.
    """
    links = materialize(links)
    product_key = ["data_set", "cmd_code"]
    cell_key = [*product_key, "start_year", "event_year"]
    treated = links.filter(col("start_year").isNotNull())
    cohorts = broadcast_if_small(treated.select(*product_key, "start_year").distinct())
    controls = (
        links.filter(col("start_year").isNull())
        .drop("start_year")
        .join(cohorts, product_key)
    )
    expected = (
        _compute_log_changes(controls, horizon)
        .groupBy(*cell_key)
        .agg(avg("change").alias("expected"))
    )
    observed = (
        _compute_log_changes(
            with_membership_flag(
                treated, "exporter_iso", risky_origins, "risky_origin"
            ),
            horizon,
        )
        .groupBy(*cell_key, "risky_origin")
        .agg(count("*").alias("links"), F.sum("change").alias("change"))
    )
    excess_growth = F.sum(col("change") - col("links") * col("expected"))
    return (
        observed.join(expected, cell_key)
        .groupBy("data_set", "risky_origin", "event_year")
        .agg(
            F.sum("links").alias("links"),
            (excess_growth / F.sum("links")).alias("effect"),
        )
    )


def _compute_log_changes(links: DataFrame, horizon: int) -> DataFrame:
    """Compute each link's log ``change`` from the year before ``start_year`` to every ``event_year`` with trade."""

    def log_value(offset: Column | int) -> Column:
        return log(try_element_at("values", col("start_year") + offset))

    event_years = [offset for offset in range(-horizon, horizon + 1) if offset != -1]
    return (
        links.withColumn("base", log_value(-1))
        .filter(col("base").isNotNull())
        .withColumn("event_year", explode(lit(event_years)))
        .withColumn("change", log_value(col("event_year")) - col("base"))
        .filter(col("change").isNotNull())
    )


def trade_diversion(regulated_panel: DataFrame, risky_origins: DataFrame) -> DataFrame:
    """Sum each exporter's yearly sales to markets where a law is in force, is pending, or never applies."""
    unregulated_value = sum_where(col("start_year").isNull(), "primary_value")
    sales = regulated_panel.groupBy("exporter_iso", "year").agg(
        sum_where(col("policy") == 1, "primary_value").alias("in_force_value"),
        sum_where(col("start_year") > col("year"), "primary_value").alias(
            "pending_value"
        ),
        unregulated_value.alias("free_value"),
        (unregulated_value / F.sum("primary_value")).alias("free_share"),
    )
    sales = sales.withColumn(
        "previous_free_share", value_at_year_offset(-1, "free_share", "exporter_iso")
    )
    return move_column_after(
        with_membership_flag(sales, "exporter_iso", risky_origins, "risky_origin"),
        "risky_origin",
        "year",
    )


def code_shifting(
    imports: DataFrame, start_years: DataFrame, window_years: int = 3
) -> DataFrame:
    """Compute the share of unlisted products in an importer's listed chapters, before and after its first law."""
    chapters = start_years.select(
        "importer_iso", chapter_of().alias("chapter")
    ).distinct()
    first_years = start_years.groupBy("importer_iso").agg(
        F.min("start_year").alias("start_year")
    )
    listed_products = start_years.select(
        "importer_iso", "cmd_code", lit(True).alias("listed")
    )
    event_year = col("year") - col("start_year")
    periods = {"before": event_year < 0, "after": event_year >= 0}
    totals = {
        name: sum_where(in_period, "primary_value")
        for name, in_period in periods.items()
    }
    unlisted_totals = {
        name: sum_where(in_period & col("listed").isNull(), "primary_value")
        for name, in_period in periods.items()
    }
    return (
        imports.withColumn("chapter", chapter_of())
        .join(chapters, ["importer_iso", "chapter"], "left_semi")
        .join(first_years, "importer_iso")
        .filter(event_year.between(-window_years, window_years - 1))
        .join(listed_products, ["importer_iso", "cmd_code"], "left")
        .groupBy("importer_iso", "exporter_iso", "start_year")
        .agg(
            *[totals[name].alias(f"value_{name}") for name in periods],
            *[
                try_divide(unlisted_totals[name], totals[name]).alias(
                    f"unlisted_share_{name}"
                )
                for name in periods
            ],
        )
    )


def processing_shift(
    flows: DataFrame,
    start_years: DataFrame,
    risky_origins: DataFrame,
    window_years: int = 3,
) -> DataFrame:
    """Compare each exporter's processed wood share around a start year in that cohort's and unregulated markets."""
    first_years = broadcast_if_small(
        start_years.groupBy("importer_iso")
        .agg(F.min("start_year").alias("start_year"))
        .dropna()
    )
    processed_value = sum_where(~heading_of().between(*RAW_HEADINGS), "trade_value")
    sales = materialize(
        flows.withColumn("chapter", chapter_of())
        .join(
            start_years.select(chapter_of().alias("chapter")).distinct(),
            "chapter",
            "left_semi",
        )
        .join(first_years, "importer_iso", "left")
        .groupBy("exporter_iso", col("start_year").alias("market"), "year")
        .agg(F.sum("trade_value").alias("value"), processed_value.alias("processed"))
    )
    event_window = sequence(
        col("start_year") - window_years, col("start_year") + window_years - 1
    )
    cohort_years = (
        first_years.select("start_year")
        .distinct()
        .withColumn("year", explode(event_window))
    )
    is_treated = col("market") == col("start_year")
    is_unregulated = col("market").isNull()
    is_post = col("year") >= col("start_year")
    shares = [
        try_divide(
            sum_where(in_market & in_period, "processed"),
            sum_where(in_market & in_period, "value"),
        ).alias(f"{name}_{period}")
        for name, in_market in (("share", is_treated), ("free_share", is_unregulated))
        for period, in_period in (("before", ~is_post), ("after", is_post))
    ]
    shift = expr(
        "(share_after - share_before) - (free_share_after - free_share_before)"
    )
    comparison = (
        sales.join(cohort_years, "year")
        .groupBy("exporter_iso", "start_year")
        .agg(*shares)
    )
    comparison = comparison.dropna(
        "all", subset=["share_before", "share_after"]
    ).withColumn("shift", F.round(shift, 9))
    return move_column_after(
        with_membership_flag(comparison, "exporter_iso", risky_origins, "risky_origin"),
        "risky_origin",
        "start_year",
    )


def transit_routes(
    flows: DataFrame,
    start_years: DataFrame,
    regulators: DataFrame,
    risky_origins: DataFrame,
) -> DataFrame:
    """Find routes from a risky origin through an unregulated hub to a market whose law is in force.

    Legs are aggregated per heading before the join. Origins and destinations both come from configured lists,
    which bounds the join fan-out per hub regardless of trade volume.
    """
    excluded_hubs = regulators.union(risky_origins)
    inbound = flows.join(
        risky_origins.toDF("exporter_iso"), "exporter_iso", "left_semi"
    )
    inbound = inbound.join(
        excluded_hubs.toDF("importer_iso"), "importer_iso", "left_anti"
    )
    outbound = flows.join(
        excluded_hubs.toDF("exporter_iso"), "exporter_iso", "left_anti"
    )
    outbound = outbound.join(start_years, ["importer_iso", "cmd_code"]).filter(
        col("year") >= col("start_year")
    )
    join_key = ["year", "heading", "hub_iso"]

    def aggregate_legs(
        df: DataFrame, value_col: str, exporter_alias: str, importer_alias: str
    ) -> DataFrame:
        totals = (
            df.filter(isnotnull(value_col))
            .groupBy("year", heading_of(), "exporter_iso", "importer_iso")
            .sum(value_col)
        )
        return totals.toDF("year", "heading", exporter_alias, importer_alias, value_col)

    return (
        aggregate_legs(inbound, "trade_value", "origin_iso", "hub_iso")
        .join(
            aggregate_legs(outbound, "value_imp", "hub_iso", "destination_iso"),
            join_key,
        )
        .filter(col("origin_iso") != col("destination_iso"))
        .groupBy("year", "origin_iso", "hub_iso", "destination_iso")
        .agg(
            count("*").alias("headings"),
            F.sum(least("trade_value", "value_imp")).alias("possible_value"),
        )
    )
