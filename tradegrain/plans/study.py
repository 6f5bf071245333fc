"""Access to a data directory's input tables and the derived tables common to many jobs."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tradegrain.analyses import forestry, links
from tradegrain.analyses.links import PLACEBO, REGULATED
from tradegrain.config import DEFAULT_CONFIG, StudyConfig
from tradegrain.operators import (
    cleaning,
    coverage,
    current,
    extracts,
    groups,
    mirror,
    panels,
)
from tradegrain.operators.columns import union_labelled
from tradegrain.operators.joins import filter_by_membership, broadcast_if_small
from tradegrain.scratch import materialize, scratch_path
from tradegrain.sources import column_gate, responses
from tradegrain.sources.literals import country_table
from tradegrain.sources.tables import conform_to_report_schema, read_table

DATA_SETS = (REGULATED, PLACEBO)


@dataclass(frozen=True)
class Study:
    """Per-job context for a data directory. Tables are loaded lazily and are not shared between jobs."""

    spark: SparkSession
    data_dir: str
    config: StudyConfig = DEFAULT_CONFIG
    out_dir: str | None = None
    run_id: uuid.UUID = field(default_factory=uuid.uuid4)
    _reading: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    def table(self, name: str) -> DataFrame:
        """Load an input table by name."""
        if name == "trade_reports":
            return self.reports
        if not self.stored_as(name):
            return country_table(
                self.spark, self.config.country_names, self.config.country_isos or ()
            )
        return read_table(self.spark, self.data_dir, name, self.config.csv_line_breaks)

    def stored_as(self, name: str) -> str | None:
        """Return the source table name for an input, or None if the input is defined in the config."""
        if name == "countries" and self.config.country_names is not None:
            return None
        return self.config.report_source if name == "trade_reports" else name

    def output(self, name: str) -> str:
        """Return the path of the named job output."""
        return f"{self.folder}/{name}"

    @property
    def folder(self) -> str:
        """The job's output directory."""
        return self.out_dir or scratch_path(self.spark, "output", self.run_id)

    @property
    def reports(self) -> DataFrame:
        """All raw trade reports. A lock ensures that concurrent steps load them only once."""
        with self._reading:
            return self._reports

    @cached_property
    def _reports(self) -> DataFrame:
        source = self.config.report_source
        extra_columns = self.config.further_columns
        if source == "trade_reports":
            return read_table(
                self.spark,
                self.data_dir,
                source,
                self.config.csv_line_breaks,
                extra_columns,
            )
        parsed_df = self.answers()
        records_df = responses.extract_current_records(
            parsed_df, parsed_df
        ).withColumnRenamed("request_id", "batch_id")
        return materialize(conform_to_report_schema(records_df, source, extra_columns))

    def answers(self) -> DataFrame:
        """Return the parsed API responses, each with its ``records`` or a rejection ``reason``."""
        parsed_df = responses.parse_responses(self.table("trade_responses"))
        if self.config.refuse_incomplete_answers:
            return column_gate.reject_incomplete_responses(
                parsed_df, self.config.required_columns
            )
        return parsed_df

    @cached_property
    def hierarchy(self) -> DataFrame:
        """The product hierarchy of every classification."""
        return self.table("hs_classification")

    @cached_property
    def risky(self) -> DataFrame:
        """ISO codes of origin countries at risk of illegal logging."""
        return groups.group_members(
            self.table("country_groups"), self.config.risky_group
        )

    @cached_property
    def bloc(self) -> DataFrame:
        """ISO codes of the trading bloc's members."""
        return groups.group_members(
            self.table("country_groups"), self.config.bloc_group
        )

    def subheadings(self, data_set: str) -> DataFrame:
        """Return a data set's product list, expanded to six-digit subheadings."""
        if data_set == REGULATED:
            return coverage.regulated_subheadings(
                self.table("policy_codes"), self.hierarchy
            )
        return coverage.placebo_subheadings(
            self.table("placebo_codes"), self.hierarchy, self.config.placebo_chapters
        )

    def coverage(self, data_set: str) -> DataFrame:
        """Return policy coverage by country, product and period. Coverage is synthetic for the placebo data set."""
        countries_df = self.table("countries")
        return coverage.expand_to_countries(
            self.subheadings(data_set), countries_df, self.config.default_policy
        )

    def coverages(self, data_sets: Sequence[str] = DATA_SETS) -> DataFrame:
        """Union the coverage of the given data sets, labelled by a ``data_set`` column."""
        return union_labelled(
            {name: self.coverage(name) for name in data_sets}, "data_set"
        )

    def products(self, data_set: str = REGULATED) -> DataFrame:
        """Return the products covered by a data set."""
        return coverage.covered_products(self.coverage(data_set))

    def extract(self, products: DataFrame) -> DataFrame:
        """Extract the requested reports for ``products``, without validation."""
        return extracts.select_trade(self.reports, products, self.config)

    def trimmed_panel(self, data_set: str) -> DataFrame:
        """Return a data set's cleaned imports with outliers trimmed and policy flags added."""
        coverage_df = materialize(self.coverage(data_set))
        return panels.build_panel(
            self.extract(coverage.covered_products(coverage_df)),
            coverage_df,
            self.config,
        )

    @cached_property
    def cleaned(self) -> DataFrame:
        """All reports after the standard cleaning."""
        return cleaning.clean_reports(self.reports, self.config)

    def mirror_flows(self, prefix: str = "") -> DataFrame:
        """Return mirror flows for regulated products whose code starts with ``prefix``."""
        extract_df = mirror.filter_product_family(self.extract(self.products()), prefix)
        return mirror.mirror_reports(extract_df, self.config)

    def latest(self, products: DataFrame | None = None) -> DataFrame:
        """Return the latest report per record, optionally filtered to the ``cmd_code`` values in ``products``."""
        return current.latest_reports(self._reports_of(products), self.config)

    def imports(self, products: DataFrame | None = None) -> DataFrame:
        """Return the import records from ``latest``."""
        return links.select_imports(self.latest(products))

    def flows(self, products: DataFrame | None = None) -> DataFrame:
        """Return one reconciled row per flow, optionally filtered to the ``cmd_code`` values in ``products``."""
        return current.reconciled_flows(self._reports_of(products), self.config)

    def starts(self, data_sets: Sequence[str] = DATA_SETS) -> DataFrame:
        """Return the policy start year per data set, importer and product, with a broadcast hint if small."""
        return broadcast_if_small(
            coverage.start_years(self.coverages(data_sets), ["data_set"])
        )

    def panel(self, data_sets: Sequence[str] = DATA_SETS) -> DataFrame:
        """Build the estimation panel, flagging rows from each policy's start year onward."""
        start_years_df = self.starts(data_sets)
        return links.build_policy_panel(self.imports(start_years_df), start_years_df)

    def observable_links(self) -> DataFrame:
        """Return the panel's trade links with the years in which a missing record implies zero trade."""
        imports_df = materialize(self.imports())
        return links.with_observable_years(
            links.link_series(links.build_policy_panel(imports_df, self.starts())),
            imports_df,
        )

    def production_extract(self) -> DataFrame:
        """Extract the requested forestry statistics, without validation."""
        stats_df = self.table("forestry_stats")
        codes_df = self.table("forestry_codes")
        return extracts.select_production(
            stats_df, codes_df, self.config.forestry_domain
        )

    def balance(self) -> DataFrame:
        """Return production, trade and consumption per country, forestry item and year."""
        return forestry.production_balance(self.production_extract(), self.config)

    def production(self) -> DataFrame:
        """Return production in kilograms per country, forestry item and year."""
        return forestry.production_weights(
            self.balance(), self.table("item_bridge"), self.config
        )

    @cached_property
    def correspondence(self) -> DataFrame:
        """The lookup table from products to forestry items, with a broadcast hint if small."""
        return broadcast_if_small(
            forestry.item_correspondence(self.table("item_bridge"), self.hierarchy)
        )

    def shipments(self) -> DataFrame:
        """Return reconciled flows by forestry item, in kilograms."""
        return forestry.item_shipments(
            self.flows(self.correspondence), self.correspondence
        )

    def _reports_of(self, products: DataFrame | None) -> DataFrame:
        """Filter reports to ``products``, if given, to reduce the data shuffled when selecting the latest reports."""
        return (
            self.reports
            if products is None
            else filter_by_membership(self.reports, "cmd_code", products)
        )
