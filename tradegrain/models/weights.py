"""Predict a record's net weight from its value using estimated prices per kilogram."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    log,
    median,
    regr_sxx,
    regr_sxy,
    try_divide,
)

from tradegrain.functions.codes import chapter_of, heading_of, trader_role_columns
from tradegrain.functions.measures import clamp, null_to_zero, clamped_exp
from tradegrain.operators.current import REPORT_KEY
from tradegrain.operators.joins import broadcast_if_small
from tradegrain.scratch import materialize_with_metrics

_LINK_KEY = ("exporter_iso", "importer_iso", "cmd_code")
_PRODUCT_LEVELS = ("cmd_code", "heading", "chapter")

# Weight of the product and exporter prior, as a pseudo-count of records, when shrinking a link's price.
_PRIOR_RECORDS = 0.5

# A log price further than this from its link's median is treated as a unit error and clipped.
_CLIP = 1.0

# Round log prices to this many decimals so that floating-point summation order cannot change a prediction.
_DECIMALS = 6


def predict_weights(latest_reports: DataFrame, first_predicted_year: int) -> DataFrame:
    """Return records from ``first_predicted_year`` onwards with ``predicted_wgt``, trained on earlier records only.

    The log price is a common yearly trend plus the link's intercept, shrunk towards the product mean plus an
    exporter premium. An unseen product falls back to its heading, its chapter, then the global mean.
    """
    records = latest_reports.withColumns(
        trader_role_columns() | {"age": col("year") - first_predicted_year}
    )
    links, global_stats = materialize_with_metrics(
        _link_prices(records.filter((col("age") < 0) & col("net_wgt").isNotNull())),
        trend=null_to_zero(try_divide(F.sum("co_movement"), F.sum("age_spread"))),
        price=null_to_zero(avg("price")),
        age=null_to_zero(avg("age")),
    )
    trend = global_stats["trend"]
    levels = {"heading": heading_of(), "chapter": chapter_of()}
    links = links.select(
        *_LINK_KEY, "records", (col("price") - trend * col("age")).alias("own")
    ).withColumns(levels)
    mean_prices = {
        key: broadcast_if_small(
            links.groupBy(key).agg(avg("own").alias(f"{key}_price"))
        )
        for key in _PRODUCT_LEVELS
    }
    premium = F.sum(col("own") - col("cmd_code_price")) / (count("*") + 1)
    premiums = (
        links.join(mean_prices["cmd_code"], "cmd_code")
        .groupBy("exporter_iso")
        .agg(premium.alias("premium"))
    )

    to_predict = (
        records.filter(col("age") >= 0)
        .withColumns(levels)
        .join(links.drop(*levels), list(_LINK_KEY), "left")
    )
    for key, lookup in (
        *mean_prices.items(),
        ("exporter_iso", broadcast_if_small(premiums)),
    ):
        to_predict = to_predict.join(lookup, key, "left")
    fallback = lit(global_stats["price"] - trend * global_stats["age"])
    prior = coalesce(
        *[f"{key}_price" for key in _PRODUCT_LEVELS], fallback
    ) + null_to_zero("premium")
    price = prior + null_to_zero(
        (col("own") - prior) * col("records") / (col("records") + _PRIOR_RECORDS)
    )
    log_weight = log("primary_value") - F.round(price + trend * col("age"), _DECIMALS)
    return to_predict.select(
        *REPORT_KEY, "net_wgt", clamped_exp(log_weight).alias("predicted_wgt")
    )


def _link_prices(training_records: DataFrame) -> DataFrame:
    """Compute each link's mean clipped log ``price``, mean ``age``, and regression sums for the within-link trend.

    A link has at most two records a year, so its median is cheap to compute.
    """
    priced = training_records.withColumn("price", log("primary_value") - log("net_wgt"))
    priced = priced.withColumn(
        "median", median("price").over(Window.partitionBy(*_LINK_KEY))
    )
    clipped = clamp(col("price"), col("median") - _CLIP, col("median") + _CLIP)
    return priced.groupBy(*_LINK_KEY).agg(
        count("*").alias("records"),
        avg(clipped).alias("price"),
        avg("age").alias("age"),
        regr_sxy(clipped, "age").alias("co_movement"),
        regr_sxx(clipped, "age").alias("age_spread"),
    )
