"""Study configuration shared by all jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from pathlib import Path

import yaml

from tradegrain.functions.names import snake_case

# Trade report columns retained by the study.
RECORD_COLUMNS = (
    "period",
    "reporter_iso",
    "reporter_desc",
    "flow_code",
    "partner_iso",
    "partner_desc",
    "cmd_code",
    "net_wgt",
    "primary_value",
)

# Patterns that match non-country ISO codes: world totals, free zones, unspecified areas.
NON_COUNTRY_PATTERNS = ("XX", "_X", r"\d")

# Product chapters of the placebo groups, which are not covered by any timber law.
PLACEBO_GROUPS = {
    "vegetable": ("06", "07", "08", "09", "10", "11"),
    "mineral": ("25", "26", "27"),
    "plastic_rubber": ("39", "40"),
    "stone_ceramic_glass": ("68", "69", "70"),
}

POLICY_FLAG_RULES = ("listed", "listed_once", "in_force")
REPORT_SOURCES = ("trade_reports", "trade_responses")


@dataclass(frozen=True)
class StudyConfig:
    """Years, products and cleaning rules of a study.

    Attributes:
        year_start: First year that is requested and analysed.
        year_stop: Exclusive end of the requested years. The year before it is requested but not
            analysed, because many countries have not reported it yet.
        flows: Trade flows that are requested and cleaned; ``M`` is an import and ``X`` an export.
        panel_flows: Trade flows included in the panels.
        excluded_iso: Regular expressions; an ISO code containing a match is not treated as a country.
        kept_columns: Columns retained by cleaning, which also form the deduplication key. A source must have them all.
        report_source: Source table for reports: landed reports, or the raw responses of a download.
        refuse_incomplete_answers: Treat a response that is missing any of ``kept_columns`` as failed.
        placebo_groups: Product chapters of each placebo group.
        placebo_group: The group used for the placebo panel.
        country_names: Names of the regulating countries. If unset, they are read from the ``countries`` table.
        country_isos: ISO codes of ``country_names``, in the same order.
        default_policy: Fallback policy for a regulating country with none listed under its own name.
        trim_quantile: Panels drop weights and values at or below this quantile.
        policy_flag: Rule used to flag panels; see ``operators.panels.attach_policy_flag``.
        product_prefix: Code prefix of the products whose mirror gaps are ranked; 4403 is wood in the rough.
        skip_undefined_gaps: Exclude flows without a finite gap from an exporter's mean gap.
        forestry_domain: Domain code for forestry data in the statistics source.
        trade_elasticity: Percentage drop in trade for a one percent increase in trade cost.
        permutation_draws: Number of random reassignments of the laws in a permutation test.
        laws: The country groups that represent laws.
        bloc_group: The country group that represents a trading bloc.
        risky_group: The country group of origins with a risk of illegal logging.
        csv_line_breaks: Whether CSV inputs may have multiline fields. If not, a file can be split across tasks.
        export_compression: Compression codec for the semicolon-delimited export: ``gzip``, or ``none`` for plain text.
        stream_partitions: Number of state partitions for a new stream, fixed for the lifetime of the stream.
            Defaults to the session's ``spark.sql.shuffle.partitions`` if that is set, and otherwise to 32.
    """

    year_start: int = 1996
    year_stop: int = 2025
    flows: tuple[str, ...] = ("M", "X")
    panel_flows: tuple[str, ...] = ("M",)
    excluded_iso: tuple[str, ...] = NON_COUNTRY_PATTERNS
    kept_columns: tuple[str, ...] = RECORD_COLUMNS
    report_source: str = "trade_reports"
    refuse_incomplete_answers: bool = False
    placebo_groups: Mapping[str, tuple[str, ...]] = field(
        default_factory=PLACEBO_GROUPS.copy
    )
    placebo_group: str = "vegetable"
    country_names: tuple[str, ...] | None = None
    country_isos: tuple[str, ...] | None = None
    default_policy: str = "European Union Timber Regulation"
    trim_quantile: float = 0.05
    policy_flag: str = "listed"
    product_prefix: str = "4403"
    skip_undefined_gaps: bool = False
    forestry_domain: str = "FO"
    trade_elasticity: float = 7
    permutation_draws: int = 10_000
    laws: tuple[str, ...] = ("act_a", "act_b", "act_c", "act_d", "act_e")
    bloc_group: str = "bloc"
    risky_group: str = "risky"
    csv_line_breaks: bool = True
    stream_partitions: int | None = None
    export_compression: str = "gzip"

    def __post_init__(self) -> None:
        for setting in fields(self):
            if setting.type.startswith("tuple") and isinstance(
                getattr(self, setting.name), str
            ):
                raise ValueError(f"{setting.name} must be a list")
        names = self.country_names or ()
        isos = self.country_isos or ()
        if len(names) != len(isos) or not all(
            isinstance(entry, str) for entry in (*names, *isos)
        ):
            raise ValueError(
                "country_names and country_isos must be lists of text of the same length"
            )
        if self.last_year < self.year_start:
            raise ValueError("year_stop must be at least two years after year_start")
        if self.placebo_group not in self.placebo_groups:
            raise ValueError(
                f"placebo_group must be one of {sorted(self.placebo_groups)}"
            )
        if self.policy_flag not in POLICY_FLAG_RULES:
            raise ValueError(f"policy_flag must be one of {POLICY_FLAG_RULES}")
        if self.report_source not in REPORT_SOURCES:
            raise ValueError(f"report_source must be one of {REPORT_SOURCES}")
        if self.trade_elasticity <= 0 or self.permutation_draws <= 0:
            raise ValueError("trade_elasticity and permutation_draws must be positive")
        if not 0 <= self.trim_quantile <= 1:
            raise ValueError("trim_quantile must lie between 0 and 1")
        codes = [
            self.product_prefix,
            *(code for group in self.placebo_groups.values() for code in group),
        ]
        if not all(isinstance(code, str) for code in codes):
            raise ValueError(
                "product codes must be quoted text, or they lose their leading zeros"
            )

    @property
    def last_year(self) -> int:
        """The last year that is analysed."""
        return self.year_stop - 2

    @property
    def years(self) -> range:
        """The years that are analysed."""
        return range(self.year_start, self.last_year + 1)

    @property
    def requested_periods(self) -> list[str]:
        """The years that an extract must cover, as report period strings."""
        return [str(year) for year in range(self.year_start, self.year_stop)]

    @property
    def required_columns(self) -> list[str]:
        """``kept_columns`` converted to snake case and deduplicated."""
        return list(dict.fromkeys(map(snake_case, self.kept_columns)))

    @property
    def further_columns(self) -> list[str]:
        """The required columns that are not among the standard ``RECORD_COLUMNS``."""
        return [
            column for column in self.required_columns if column not in RECORD_COLUMNS
        ]

    @property
    def placebo_chapters(self) -> tuple[str, ...]:
        """The product chapters of the selected placebo group."""
        return tuple(self.placebo_groups[self.placebo_group])

    @classmethod
    def from_yaml(cls, path: str | Path) -> StudyConfig:
        """Load a config from a YAML file whose keys override the defaults."""
        settings = yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
        unknown_keys = sorted(set(settings) - {setting.name for setting in fields(cls)})
        if unknown_keys:
            raise ValueError(f"unknown settings in {path}: {unknown_keys}")
        return cls(**_lists_to_tuples(settings))


def _lists_to_tuples(value: object) -> object:
    """Convert the lists in a parsed YAML value to tuples, recursing into dicts."""
    if isinstance(value, dict):
        return {key: _lists_to_tuples(item) for key, item in value.items()}
    return tuple(value) if isinstance(value, list) else value


DEFAULT_CONFIG = StudyConfig()
