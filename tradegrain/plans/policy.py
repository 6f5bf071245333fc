"""Jobs that estimate the effects of timber laws on trade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradegrain.analyses import effects, forestry, links, quality, trade_costs
from tradegrain.analyses.links import REGULATED
from tradegrain.config import DEFAULT_CONFIG, StudyConfig
from tradegrain.models import (
    counterfactual,
    gravity,
    permutation,
    poisson,
    regression,
    synthetic,
)
from tradegrain.plans.study import Study
from tradegrain.scratch import materialize
from tradegrain.sources.formats import PARQUET


def panel_in_force(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish one estimation panel with the policy flag set from each law's start year onward, without join fan-out."""
    study = Study(spark, data_dir, config, out_dir)
    return PARQUET.store(study.panel(), study.output("panel_in_force"), ["data_set"])


def balanced_panel(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Zero-fill unreported flows, except for non-reporting countries and retired product codes."""
    return links.balanced_panel(Study(spark, data_dir, config).observable_links())


def trade_spells(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the duration of import relationships, and whether they ended while a law was in force."""
    study = Study(spark, data_dir, config)
    imports = materialize(study.imports())
    return links.trade_spells(
        links.build_policy_panel(imports, study.starts()), imports
    )


def trade_margins(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Decompose each importer's year-over-year change into new, dropped and continuing trade links."""
    return links.trade_margins(Study(spark, data_dir, config).panel())


def triple_difference(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare import changes in regulated and other markets, net of the same comparison for placebo products."""
    return effects.triple_difference(Study(spark, data_dir, config).panel())


def policy_permutation_test(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Test the significance of the triple differences by randomly reassigning the laws across importers."""
    study = Study(spark, data_dir, config)
    start_years = study.starts()
    panel = links.build_policy_panel(study.imports(start_years), start_years)
    return permutation.permutation_test(panel, start_years, config.permutation_draws)


def event_study(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Track imports from five years before a law to five years after it, with never-regulated links as controls."""
    study = Study(spark, data_dir, config)
    return effects.event_study(links.link_series(study.panel()), study.risky)


def trade_diversion(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Measure whether exporters divert regulated products from regulated to unregulated markets."""
    study = Study(spark, data_dir, config)
    return effects.trade_diversion(study.panel([REGULATED]), study.risky)


def code_shifting(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Measure whether trade shifts to unlisted codes in the regulated chapters once an importer's law takes effect."""
    study = Study(spark, data_dir, config)
    return effects.code_shifting(study.imports(), study.starts([REGULATED]))


def processing_shift(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Measure whether exports shift from raw to processed wood under a law, relative to unregulated markets."""
    study = Study(spark, data_dir, config)
    return effects.processing_shift(
        study.flows(), study.starts([REGULATED]), study.risky
    )


def transit_routes(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find unregulated countries through which wood from high-risk origins could reach regulated markets."""
    study = Study(spark, data_dir, config)
    regulating_countries = study.table("countries").select("reporter_iso")
    return effects.transit_routes(
        study.flows(), study.starts([REGULATED]), regulating_countries, study.risky
    )


def policy_effect_regression(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the laws' effect on log imports and their additional effect on high-risk origins, with a placebo run."""
    study = Study(spark, data_dir, config)
    return regression.estimate_policy_effects(
        links.link_series(study.panel()), study.risky, config.years
    )


def gravity_poisson(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the laws' effect on import levels with a Poisson model that includes zero flows."""
    return poisson.estimate_poisson_policy_effect(
        Study(spark, data_dir, config).observable_links(), config.years
    )


def structural_gravity(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate how the laws shift wood between regulated markets, other markets and domestic sales."""
    return gravity.fit_gravity(_build_gravity_cells(Study(spark, data_dir, config)))


def counterfactual_trade(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate counterfactual bilateral wood trade without the laws, including domestic sales."""
    cells = materialize(_build_gravity_cells(Study(spark, data_dir, config)))
    coefficients = dict(
        gravity.fit_gravity(cells).select("term", "coefficient").collect()
    )
    return counterfactual.trade_without(cells, coefficients)


def bilateral_trade_costs(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute bilateral trade costs as tariff equivalents, and measure whether the laws increased them."""
    cells = materialize(
        gravity.with_policy(
            *_build_trade_matrix_and_laws(Study(spark, data_dir, config))
        )
    )
    return trade_costs.bilateral_trade_costs(cells, config.trade_elasticity)


def synthetic_control(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare each regulating importer with a weighted mix of unregulated importers fitted on its pre-policy years."""
    return synthetic.fit_synthetic_controls(
        Study(spark, data_dir, config).panel([REGULATED]), config.years
    )


def _build_gravity_cells(study: Study) -> DataFrame:
    return gravity.with_terms(
        *_build_trade_matrix_and_laws(study), study.risky, study.config.year_start
    )


def _build_trade_matrix_and_laws(study: Study) -> tuple[DataFrame, DataFrame]:
    """Return the trade matrix and the policy start years per forestry item.

    Missing weights are imputed; cells that depend on weights that could not be imputed are excluded from the matrix.
    """
    flows = quality.with_filled_weights(study.flows(study.correspondence))
    shipments = materialize(forestry.item_shipments(flows, study.correspondence))
    domestic_flows = forestry.domestic_flows(study.production(), shipments).filter(
        "unweighed_flows = 0"
    )
    start_years = gravity.item_start_years(
        study.starts([REGULATED]), study.correspondence
    )
    return gravity.trade_matrix(shipments, domestic_flows), start_years
