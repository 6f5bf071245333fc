"""Predict exit probabilities and future trade values for import relationships.

Each past year of each series is a training example with backward-looking features only. One pooled
model is fitted to all examples and applied to the last observed year.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    exp,
    lit,
    log,
    posexplode,
    when,
)

from tradegrain.functions.codes import heading_of
from tradegrain.functions.measures import as_flag, null_to_zero, clamped_exp
from tradegrain.functions.series import value_at_year_offset, year_window
from tradegrain.models.estimation import elements, sum_products
from tradegrain.operators.joins import broadcast_if_small
from tradegrain.scratch import materialize, materialize_with_metrics

_LINK_KEY = ("importer_iso", "exporter_iso", "cmd_code")
_SERIES_KEY = ("importer_iso", "exporter_iso", "heading")

# Round coefficients to this many decimals so that summation order cannot change a prediction.
_DECIMALS = 6

# Pseudo-counts that smooth exit rates and provide a default for markets with no history.
_PRIOR_EXITS, _PRIOR_LINKS = 4, 20


def predict_exit_probabilities(imports: DataFrame, year: int) -> DataFrame:
    """Return the exit probability and actual outcome of links active in ``year`` whose importer reports the next year.

    The model is a logistic regression trained on exits up to ``year``. Features are a link's size, growth and regularity,
    historical importer and product exit rates, and the change in the product's link count, which captures retired codes.
    """
    imports = materialize(imports.filter(col("year") <= year + 1))
    labelled_years = broadcast_if_small(
        imports.select("importer_iso", (col("year") - 1).alias("year")).distinct()
    )
    log_value = log("primary_value")
    link_window = year_window(*_LINK_KEY)
    prev_log_value = value_at_year_offset(-1, log_value, *_LINK_KEY)
    features = [
        log_value,
        avg(log_value).over(link_window) - log_value,
        null_to_zero(log_value - prev_log_value),
        as_flag(prev_log_value.isNull()),
        count("*").over(link_window.rangeBetween(-4, 0)),
        log(count("*").over(link_window)),
        count("*").over(link_window)
        / (col("year") - F.min("year").over(link_window) + 1),
    ]
    exited = as_flag(value_at_year_offset(1, log_value, *_LINK_KEY).isNull())
    examples = imports.select(
        *_LINK_KEY, "year", array(*features).alias("features"), exited.alias("exited")
    )
    is_past = col("year") < year
    examples, metrics = materialize_with_metrics(
        examples.join(labelled_years, ["importer_iso", "year"], "left_semi"),
        rows=count_if(is_past),
        exits=count_if(is_past & (col("exited") == 1)),
    )
    examples = _with_market_features(examples)
    if 0 < metrics["exits"] < metrics["rows"]:
        training = examples.filter(is_past).select(
            array_to_vector(col("features")).alias("features"), "exited"
        )
        model = LogisticRegression(labelCol="exited", regParam=1e-3, tol=1e-5).fit(
            training
        )
        probability = 1 / (
            1 + exp(-_linear_predictor([model.intercept, *model.coefficients]))
        )
    else:
        probability = lit((metrics["exits"] + 1) / (metrics["rows"] + 2))
    return examples.filter(col("year") == year).select(
        *_LINK_KEY, "exited", probability.alias("exit_probability")
    )


def _with_market_features(examples: DataFrame) -> DataFrame:
    """Append historical importer and product exit rates, and the product's link count growth, to the features."""
    enriched = examples
    for key in ("importer_iso", "cmd_code"):
        yearly = examples.groupBy(key, "year").agg(
            count("*").alias("links"), F.sum("exited").alias("exits")
        )
        past_exits, past_links = (
            F.sum(name).over(year_window(key)) - col(name)
            for name in ("exits", "links")
        )
        features = [(past_exits + _PRIOR_EXITS) / (past_links + _PRIOR_LINKS)]
        if key == "cmd_code":
            features.append(
                log(
                    (col("links") + 3)
                    / (null_to_zero(value_at_year_offset(-1, "links", key)) + 3)
                )
            )
        enriched = enriched.join(
            broadcast_if_small(
                yearly.select(key, "year", array(*features).alias("more"))
            ),
            [key, "year"],
        )
        enriched = enriched.withColumn("features", concat("features", "more")).drop(
            "more"
        )
    return enriched


def forecast_imports(imports: DataFrame, year: int, horizon: int = 3) -> DataFrame:
    """Forecast imports up to ``horizon`` years ahead for each importer, exporter and heading active in ``year``.

    One pooled ridge regression per forecast step estimates drift and reversion to the recent and
    long-run means. With no training data, the forecast falls back to the last observed value.
    """
    yearly = imports.withColumn("heading", heading_of()).groupBy(*_SERIES_KEY, "year")
    yearly = yearly.agg(
        F.sum("primary_value").alias("value"),
        log(F.sum("primary_value")).alias("level"),
    )
    series_window = year_window(*_SERIES_KEY)
    windows = (
        series_window.rangeBetween(-2, 0),
        series_window.rangeBetween(-7, 0),
        series_window,
    )
    features = [avg("level").over(window) - col("level") for window in windows]
    features.append(col("year") - avg("year").over(series_window))
    future_values = array(
        *[
            value_at_year_offset(step, "value", *_SERIES_KEY)
            for step in range(1, horizon + 1)
        ]
    )
    forecast_origins = yearly.select(
        *_SERIES_KEY,
        "year",
        "level",
        array(*features).alias("features"),
        future_values.alias("future"),
    )
    examples = (
        materialize(forecast_origins.filter(col("year") <= year))
        .select("*", posexplode("future").alias("step", "actual_value"))
        .withColumn("target_year", col("year") + col("step") + 1)
    )
    regressors = ["1", *elements("features", len(features))]
    training = examples.filter(
        (col("target_year") <= year) & col("actual_value").isNotNull()
    )
    products_by_step = training.groupBy("step").agg(
        sum_products([*regressors, "(ln(actual_value) - level)"])
    )
    log_growth = lit(0.0)
    for step, products in products_by_step.collect():
        products = np.array(products)
        coefficients = np.linalg.solve(
            products[:-1, :-1] + np.eye(len(regressors)), products[:-1, -1]
        )
        log_growth = when(
            col("step") == step, _linear_predictor(coefficients)
        ).otherwise(log_growth)
    return examples.filter(col("year") == year).select(
        *_SERIES_KEY,
        col("target_year").alias("year"),
        "actual_value",
        clamped_exp(F.round(col("level") + log_growth, _DECIMALS)).alias(
            "forecast_value"
        ),
    )


def _linear_predictor(coefficients: Sequence[float]) -> Column:
    """Return the intercept (the first coefficient) plus the dot product of the other coefficients and ``features``."""
    intercept, *slopes = np.round(coefficients, _DECIMALS).tolist()
    return sum(
        (slope * col("features")[index] for index, slope in enumerate(slopes)),
        lit(intercept),
    )
