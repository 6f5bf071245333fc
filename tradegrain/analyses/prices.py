"""Price and volume indexes of imports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, product, sqrt, try_divide

from tradegrain.functions.codes import chapter_of
from tradegrain.functions.series import (
    value_at_year_offset,
    consecutive_run_id,
    year_window,
)

_SUPPLY_LINE_KEY = ("reporter_iso", "partner_iso", "cmd_code")
_MARKET_KEY = ("importer_iso", "chapter")


def import_price_index(
    latest_reports: DataFrame, max_price_ratio: float = 10.0
) -> DataFrame:
    """Compute chained Fisher indexes per importer, chapter and year, over supply lines matched to the previous year.

    A line whose price per kilogram changes by more than a factor of ``max_price_ratio`` is excluded as a unit error
    or a quality change. A year without a comparable line ends the chain, and the next chain is rebased to 100.
    """
    supply_lines = latest_reports.filter(
        (col("flow_code") == "M") & isnotnull("net_wgt")
    )
    supply_lines = supply_lines.withColumn(
        "price", col("primary_value") / col("net_wgt")
    )
    supply_lines = supply_lines.withColumns(
        {
            f"old_{c}": value_at_year_offset(-1, c, *_SUPPLY_LINE_KEY)
            for c in ("price", "net_wgt", "primary_value")
        }
    )
    price = col("price")
    previous_price = col("old_price")
    laspeyres = F.sum(price * col("old_net_wgt")) / F.sum("old_primary_value")
    paasche = try_divide(F.sum("primary_value"), F.sum(previous_price * col("net_wgt")))
    fisher = sqrt(laspeyres * paasche)
    chain_links = (
        supply_lines.filter(
            (price <= max_price_ratio * previous_price)
            & (previous_price <= max_price_ratio * price)
        )
        .groupBy(
            col("reporter_iso").alias("importer_iso"),
            chapter_of().alias("chapter"),
            "year",
        )
        .agg(
            count("*").alias("matched_lines"),
            fisher.alias("price_link"),
            try_divide(
                F.sum("primary_value") / F.sum("old_primary_value"), fisher
            ).alias("volume_link"),
        )
    )
    chain_window = year_window(*_MARKET_KEY, "chain")
    return chain_links.withColumn("chain", consecutive_run_id(*_MARKET_KEY)).select(
        *chain_links.columns,
        (F.min("year").over(chain_window) - 1).alias("base_year"),
        *[
            (100 * product(f"{kind}_link").over(chain_window)).alias(f"{kind}_index")
            for kind in ("price", "volume")
        ],
    )
