"""Flag trade flows for audit when they are outliers for their product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    expm1,
    greatest,
    length,
    lit,
    log,
    max_by,
    sqrt,
    struct,
    substring,
    when,
)

from tradegrain.functions.measures import null_to_zero, max_where
from tradegrain.functions.series import year_window
from tradegrain.operators.current import FLOW_KEY
from tradegrain.operators.joins import broadcast_if_small, with_membership_flag
from tradegrain.operators.quantiles import exact_quantiles, unpivot_measures
from tradegrain.scratch import materialize

SIGNALS = ("mirror_gap", "unit_value", "sudden_change")

# Product code prefix lengths that define the peer groups: subheading, heading, chapter, all trade.
_PEER_DIGITS = (6, 4, 2, 0)

# The interquartile range of a standard normal distribution.
_NORMAL_IQR = 1.349

# Signals are on a log scale. Floor the spread so a few percent is not an outlier for low-variance products.
_MIN_SPREAD = 0.05


def score_misreporting(
    flows: DataFrame,
    risky_origins: DataFrame,
    min_peers: int = 10,
    threshold: float = 5.0,
) -> DataFrame:
    """Return each flow with a robust z-score per signal, a combined ``score`` and a ``needs_audit`` flag.

    The signals are the log gap between importer- and exporter-reported values, the log price per kilogram, and the log
    change from the link's previous three years. Each is standardised by its product's median and scaled
    interquartile range, which are robust to the outliers being detected. ``value_at_stake`` is the portion
    of the flow's value called into question by its strongest signal, and is meant for prioritising audits.

    If fewer than ``min_peers`` flows of a product have a signal, the peer group falls back to heading, then chapter, then
    all trade. A one-sided first report with no weight has no signals: ``is_scored`` is false and its score is null.
    """
    log_value = log("trade_value")
    lookback_window = year_window(
        "exporter_iso", "importer_iso", "cmd_code"
    ).rangeBetween(-3, -1)
    signals = materialize(
        flows.select(
            *FLOW_KEY,
            "trade_value",
            (log("value_imp") - log("value_exp")).alias("mirror_gap"),
            (log_value - log("net_wgt")).alias("unit_value"),
            (log_value - avg(log_value).over(lookback_window)).alias("sudden_change"),
        )
    )
    scored = (
        with_membership_flag(signals, "exporter_iso", risky_origins, "risky_origin")
        .join(
            broadcast_if_small(_compute_peer_statistics(signals, min_peers)),
            "cmd_code",
            "left",
        )
        .withColumns({name: col(name) - col(f"{name}_median") for name in SIGNALS})
        .withColumns(
            {f"{name}_z": col(name) / col(f"{name}_spread") for name in SIGNALS}
        )
    )
    strongest_signal = greatest(*[_evidence(name) for name in SIGNALS])
    score = when(
        strongest_signal.isNotNull(),
        sqrt(sum(null_to_zero(f"{name}_z") ** 2 for name in SIGNALS)),
    )
    return scored.select(
        *FLOW_KEY,
        "risky_origin",
        "trade_value",
        *[f"{name}_z" for name in SIGNALS],
        strongest_signal.isNotNull().alias("is_scored"),
        score.alias("score"),
        strongest_signal["signal"].alias("main_signal"),
        null_to_zero(-expm1(-strongest_signal["departure"]) * col("trade_value")).alias(
            "value_at_stake"
        ),
        (score >= threshold).alias("needs_audit"),
    )


def _compute_peer_statistics(signals: DataFrame, min_peers: int) -> DataFrame:
    """Return each signal's median and spread per product, from the most specific peer group that is large enough."""
    prefixes = explode(
        array(*[substring("cmd_code", 1, digits) for digits in _PEER_DIGITS])
    )
    values = unpivot_measures(
        signals.withColumn("peers", prefixes), ["peers"], SIGNALS, "signal"
    )
    quartiles = exact_quantiles(values, ["peers", "signal"], [0.25, 0.5, 0.75])
    eligible_quartiles = quartiles.filter(
        (col("value_count") >= min_peers) | (col("peers") == "")
    )
    peer_stats = eligible_quartiles.groupBy("peers", "signal").agg(
        max_where(col("quantile") == 0.5, "value").alias("median"),
        greatest(
            (F.max("value") - F.min("value")) / _NORMAL_IQR, lit(_MIN_SPREAD)
        ).alias("spread"),
    )
    longest_prefix_stats = [
        max_by(stat, when(col("signal") == name, length("peers"))).alias(
            f"{name}_{stat}"
        )
        for name in SIGNALS
        for stat in ("median", "spread")
    ]
    products = signals.select("cmd_code").distinct().withColumn("peers", prefixes)
    return (
        products.join(peer_stats, "peers")
        .groupBy("cmd_code")
        .agg(*longest_prefix_stats)
    )


def _evidence(name: str) -> Column:
    abs_z_score = F.abs(f"{name}_z")
    evidence = struct(
        abs_z_score.alias("strength"),
        lit(name).alias("signal"),
        F.abs(name).alias("departure"),
    )
    return when(abs_z_score.isNotNull(), evidence)
