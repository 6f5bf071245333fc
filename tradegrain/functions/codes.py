"""Column expressions for years, country codes and product codes, all of which are stored as strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, substring, when

# Placeholder code for rollup rows that aggregate over all values of a column.
ALL_LABEL = "(all)"


def is_digit_string(column: str, num_digits: int) -> Column:
    """Check whether the string is exactly ``num_digits`` ASCII digits."""
    return col(column).rlike(rf"^[0-9]{{{num_digits}}}\z")


def parse_year(column: str) -> Column:
    """Parse a four-digit year, returning null for months, ranges and any other format."""
    return when(is_digit_string(column, 4), col(column).try_cast("int"))


def is_country(column: str, excluded_patterns: Sequence[str]) -> Column:
    """Check whether an ISO code contains none of ``excluded_patterns``. ``\\d`` matches any Unicode digit."""
    if not excluded_patterns:
        return col(column).isNotNull()
    return ~col(column).rlike("(?U)" + "|".join(excluded_patterns))


def heading_of(column: str = "cmd_code") -> Column:
    """Extract the four-digit heading of a product code."""
    return substring(column, 1, 4)


def chapter_of(column: str = "cmd_code") -> Column:
    """Extract the two-digit chapter of a product code."""
    return substring(column, 1, 2)


def trader_role_columns() -> dict[str, Column]:
    """Derive ``exporter_iso`` and ``importer_iso``: the reporter exports in flow X and imports in flow M."""
    is_export = col("flow_code") == "X"
    return {
        "exporter_iso": when(is_export, col("reporter_iso")).otherwise(
            col("partner_iso")
        ),
        "importer_iso": when(is_export, col("partner_iso")).otherwise(
            col("reporter_iso")
        ),
    }
