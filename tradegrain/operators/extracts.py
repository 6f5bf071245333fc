"""Select requested extracts from landed data and check them for completeness."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from tradegrain.config import StudyConfig
from tradegrain.functions.measures import null_to_zero
from tradegrain.operators.joins import filter_by_membership, broadcast_if_small
from tradegrain.sources.literals import literal_table

TRADE_DIMENSIONS = ("period", "flow_code", "cmd_code")
NULL_LABEL = "(null)"

# In the statistics source's item list, this character marks an item group.
ITEM_GROUP_MARK = ">"


class CoverageError(ValueError):
    """Raised when an extract is missing requested values and must not be published."""

    def __init__(self, missing: Mapping[str, Sequence[str]]):
        self.missing = dict(missing)
        details = "; ".join(
            f"{dimension}: {', '.join(values)}" for dimension, values in missing.items()
        )
        super().__init__(f"requested values are missing from the extract - {details}")


def in_requested_periods_and_flows(
    reports: DataFrame, config: StudyConfig
) -> DataFrame:
    """Filter reports to the requested years and flows, regardless of product."""
    return reports.filter(
        col("period").isin(config.requested_periods)
        & col("flow_code").isin(*config.flows)
    )


def select_trade(
    reports: DataFrame, products: DataFrame, config: StudyConfig
) -> DataFrame:
    """Filter reports to ``products`` in the requested years and flows, for all reporters and partners."""
    return filter_by_membership(
        in_requested_periods_and_flows(reports, config), "cmd_code", products
    )


def select_trade_per_group(
    reports: DataFrame, products: DataFrame, config: StudyConfig
) -> DataFrame:
    """Run ``select_trade`` for several product groups in one scan, joining the group columns onto each report."""
    products = broadcast_if_small(products)
    return select_trade(reports, products, config).join(products, "cmd_code")


def build_trade_request(products: DataFrame, config: StudyConfig) -> DataFrame:
    """Return the values that ``select_trade`` filters on, as rows of ``dimension`` and ``dimension_value``."""
    config_values = [("period", period) for period in config.requested_periods]
    config_values += [("flow_code", flow) for flow in config.flows]
    request = literal_table(
        products.sparkSession, config_values, "dimension string, dimension_value string"
    )
    return request.union(products.select(lit("cmd_code"), "cmd_code"))


def trade_value_counts(reports: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count reports for each period, flow and product. A value's count may be split across several rows."""
    counts = reports.groupBy(*group_cols, *TRADE_DIMENSIONS).agg(
        count("*").alias("row_count")
    )
    return counts.unpivot(
        [*group_cols, "row_count"],
        list(TRADE_DIMENSIONS),
        "dimension",
        "dimension_value",
    )


def check_trade_coverage(
    reports: DataFrame, products: DataFrame, config: StudyConfig
) -> DataFrame:
    """Compare reports with the request, per dimension rather than per combination of dimensions."""
    return compare_with_request(
        build_trade_request(products, config), trade_value_counts(reports)
    )


def count_missing(coverage: DataFrame, group_col: str) -> DataFrame:
    """Count the requested products and the missing periods, flows and products per group of coverage results."""
    dimension = col("dimension")
    is_missing = col("status") == "missing"
    aliases = zip(
        TRADE_DIMENSIONS, ("missing_periods", "missing_flows", "missing_products")
    )
    return coverage.groupBy(group_col).agg(
        count_if((dimension == "cmd_code") & (col("status") != "unexpected")).alias(
            "requested_products"
        ),
        *[
            count_if(is_missing & (dimension == name)).alias(alias)
            for name, alias in aliases
        ],
    )


def leaf_items(codes: DataFrame) -> DataFrame:
    """Return the ``domain_code`` and ``item_code`` of each listed item, excluding item groups."""
    items = codes.filter(
        (col("dimension") == "item") & ~col("code").contains(ITEM_GROUP_MARK)
    )
    return items.select("domain_code", col("code").alias("item_code"))


def select_production(stats: DataFrame, codes: DataFrame, domain: str) -> DataFrame:
    """Filter statistics to one domain's listed elements and leaf items, for all areas and years."""
    elements = codes.filter(col("dimension") == "element").select(
        "domain_code", col("code").alias("element_code")
    )
    return (
        stats.filter(col("domain_code") == domain)
        .join(elements, ["domain_code", "element_code"], "left_semi")
        .join(leaf_items(codes), ["domain_code", "item_code"], "left_semi")
        .select(*stats.columns)
    )


def check_item_coverage(stats: DataFrame, codes: DataFrame) -> DataFrame:
    """Compare the items in the statistics with each domain's leaf items."""
    return compare_with_request(
        leaf_items(codes), stats.withColumn("row_count", lit(1))
    )


def compare_with_request(requested: DataFrame, observed: DataFrame) -> DataFrame:
    """Return the ``status`` (ok, missing or unexpected) and total ``row_count`` of each requested or observed key.

    The key consists of all columns of ``requested``. Nulls in observed keys are replaced with ``(null)``.
    """
    keys = [coalesce(key, lit(NULL_LABEL)).alias(key) for key in requested.columns]
    combined = observed.select(*keys, "row_count").unionByName(
        requested, allowMissingColumns=True
    )
    status = (
        when(count("row_count") == 0, "missing")
        .when(bool_or(col("row_count").isNull()), "ok")
        .otherwise("unexpected")
    )
    return combined.groupBy(*requested.columns).agg(
        status.alias("status"), null_to_zero(F.sum("row_count")).alias("row_count")
    )
