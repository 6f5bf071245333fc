"""SparkSession setup with the library's preferred settings. Jobs produce the same results in any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs that need the next two settings apply them to any session where they are unset.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site for every expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tradegrain").config(
        map={**PREFERRED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_preferred_setting(spark: SparkSession, key: str) -> None:
    """Apply a preferred setting to an externally created session, unless it is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, PREFERRED_SETTINGS[key])
