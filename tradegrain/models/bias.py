"""Decompose mirror gaps into exporter and importer reporting bias."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log, stack, try_divide

from tradegrain.functions.measures import sum_where, max_where
from tradegrain.models.crossed import SHARD_ROWS, CrossedEffects
from tradegrain.scratch import materialize, materialize_with_metrics

_ROLES = {"exporter": ["exporter_iso"], "importer": ["importer_iso"]}


def estimate_reporter_bias(
    flows: DataFrame, penalty: float = 1.0, task_rows: int = SHARD_ROWS
) -> DataFrame:
    """Fit the ridge regression ``log(value_imp / value_exp) = common_margin + import_bias - export_bias``.

    Flows are aggregated to one weighted mean per country pair. The margin is an unpenalised intercept, so the gap
    and a constant are each regressed on the country effects. The margin is the multiple of the second fit that,
    subtracted from the first, makes all effects sum to zero, as they must at the optimum.
    """
    pairs = materialize(
        flows.filter(col("reported_by") == "both")
        .groupBy("exporter_iso", "importer_iso")
        .agg(
            count("*").alias("rows"),
            avg(log("value_imp") - log("value_exp")).alias("gap"),
        )
        .withColumn("one", lit(1.0))
    )
    model = CrossedEffects(
        [], _ROLES, ["gap", "one"], "rows", penalty, 1e-13, task_rows=task_rows
    )
    stack_args = [
        arg
        for role in _ROLES
        for arg in (lit(role), f"{role}_iso", f"gap_{role}", f"one_{role}")
    ]
    role_effects = (
        model.fit(pairs)
        .select(
            "rows",
            stack(lit(len(_ROLES)), *stack_args).alias("role", "iso", "gap", "one"),
        )
        .groupBy("role", "iso")
        .agg(
            F.sum("rows").alias("rows"),
            F.max("gap").alias("gap"),
            F.max("one").alias("one"),
        )
    )
    role_effects, metrics = materialize_with_metrics(
        role_effects, margin=try_divide(F.sum("gap"), F.sum("one"))
    )
    margin = lit(metrics["margin"]).cast("double")
    is_exporter = col("role") == "exporter"
    return (
        role_effects.withColumn("effect", col("gap") - margin * col("one"))
        .groupBy("iso")
        .agg(
            sum_where(is_exporter, "rows").alias("export_rows"),
            sum_where(~is_exporter, "rows").alias("import_rows"),
            (-max_where(is_exporter, "effect")).alias("export_bias"),
            max_where(~is_exporter, "effect").alias("import_bias"),
            margin.alias("common_margin"),
        )
    )
