"""Backtesting jobs that train on earlier years and compare predictions with actuals for the final years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradegrain.config import DEFAULT_CONFIG, StudyConfig
from tradegrain.models import forecasts, weights
from tradegrain.plans.study import Study

WEIGHT_HOLDOUT_YEARS = 4
FORECAST_YEARS = 3


def weight_model(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Predict the weights of the last four years' records from value, product and countries."""
    latest_reports = Study(spark, data_dir, config).latest()
    return weights.predict_weights(
        latest_reports, config.last_year + 1 - WEIGHT_HOLDOUT_YEARS
    )


def link_exit_model(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Predict the one-year exit probability of each import relationship active in the second-to-last year."""
    return forecasts.predict_exit_probabilities(
        Study(spark, data_dir, config).imports(), config.last_year - 1
    )


def import_forecast(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Forecast every bilateral import series over the last three years, as a proxy for late-arriving reports."""
    imports = Study(spark, data_dir, config).imports()
    return forecasts.forecast_imports(
        imports, config.last_year - FORECAST_YEARS, FORECAST_YEARS
    )
