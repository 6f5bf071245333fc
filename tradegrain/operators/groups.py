"""Configured country groups: countries covered by each law, trading bloc members and high-risk origins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    exists,
    explode,
    format_string,
    inline,
    isnull,
    lit,
    posexplode,
    size,
    when,
)

from tradegrain.functions.codes import parse_year
from tradegrain.functions.measures import as_flag, null_to_zero
from tradegrain.operators.current import REPORT_KEY
from tradegrain.operators.joins import with_membership_flag

SIDES = ("reporter", "partner")
BLOC_ISO = "BLOC"


def group_members(groups: DataFrame, group_name: str) -> DataFrame:
    """Return the ``iso`` codes of a group, or no rows if the group does not exist."""
    return groups.filter(col("group_name") == group_name).select(
        explode("iso_codes").alias("iso")
    )


def with_group_flags(
    records: DataFrame, members_by_group: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``reporter_<group>`` and ``partner_<group>`` flags: 1 if that side's ISO code is in the group, else 0."""
    for group_name, codes in members_by_group.items():
        for side in SIDES:
            flag = f"{side}_{group_name}"
            records = with_membership_flag(
                records, f"{side}_iso", codes, flag
            ).withColumn(flag, as_flag(col(flag)))
    return records


def with_law_flags(
    records: DataFrame, groups: DataFrame, laws: Sequence[str]
) -> DataFrame:
    """Add ``year`` and the flags ``reporter_<law>`` and ``partner_<law>``: 1 for listed names from the policy year on.

    The laws are first pivoted to one row per country name, so two joins suffice for any number of laws.
    """
    countries = groups.select(
        "group_name", "policy_year", explode("country_names").alias("name")
    )
    start_year_exprs = [
        F.min(when(col("group_name") == law, col("policy_year"))) for law in laws
    ]
    start_years = countries.groupBy("name").agg(array(*start_year_exprs))
    joined = records.withColumn("year", parse_year("period"))
    for side in SIDES:
        joined = joined.join(
            start_years.toDF(f"{side}_desc", f"_{side}_since"), f"{side}_desc", "left"
        )
    flags = [
        as_flag(col("year") >= col(f"_{side}_since")[index]).alias(f"{side}_{law}")
        for index, law in enumerate(laws)
        for side in SIDES
    ]
    return joined.select(*records.columns, "year", *flags)


def pair_country_lists(groups: DataFrame) -> DataFrame:
    """Pair each group's names and ISO codes by position (``place``). A length mismatch gives a null pair at place 0."""
    lengths_match = size("country_names") == size("iso_codes")
    pairs = groups.filter(lengths_match).select(
        "group_name", posexplode(arrays_zip("country_names", "iso_codes"))
    )
    return pairs.select(
        "group_name",
        (col("pos") + 1).alias("place"),
        col("col.country_names").alias("country_name"),
        col("col.iso_codes").alias("iso"),
    ).unionByName(
        groups.filter(~lengths_match).select("group_name", lit(0).alias("place")),
        allowMissingColumns=True,
    )


def country_configurations(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the regulating countries of each valid group (``configuration``) and a validation result for every group.

    Lists that are missing, differ in length or contain a null are invalid. ``fault`` gives the reason, or is null.
    """
    name_count = size("country_names")
    code_count = size("iso_codes")
    error_message = (
        when(isnull("country_names") | isnull("iso_codes"), "a list is missing")
        .when(
            name_count != code_count,
            format_string(
                "%d names cannot be paired with %d codes", name_count, code_count
            ),
        )
        .when(
            exists(concat("country_names", "iso_codes"), isnull), "a list holds a null"
        )
    )
    validated = groups.withColumnRenamed("group_name", "configuration").withColumn(
        "fault", error_message
    )
    pairs = inline(arrays_zip("country_names", "iso_codes")).alias(
        "reporter_desc", "reporter_iso"
    )
    return validated.filter(isnull("fault")).select(
        "configuration", pairs
    ), validated.select("configuration", "fault")


def validate_country_pairs(pairs: DataFrame, reports: DataFrame) -> DataFrame:
    """Count the reports for each country name and ISO code pair. An ``unseen`` pair may indicate misaligned lists."""
    report_counts = reports.groupBy(
        col("reporter_desc").alias("country_name"), col("reporter_iso").alias("iso")
    ).count()
    is_rejected = col("place") == 0
    status = (
        when(is_rejected, "rejected")
        .when(col("count") > 0, "confirmed")
        .otherwise("unseen")
    )
    return pairs.join(report_counts, ["country_name", "iso"], "left").select(
        *pairs.columns,
        when(~is_rejected, null_to_zero("count")).alias("report_rows"),
        status.alias("status"),
    )


def merge_bloc(reports: DataFrame, members: DataFrame) -> DataFrame:
    """Aggregate the latest reports with bloc members merged under the code ``BLOC``, excluding intra-bloc trade."""
    for side in SIDES:
        iso_col = f"{side}_iso"
        reports = with_membership_flag(reports, iso_col, members, "_member")
        reports = reports.withColumn(
            iso_col, when(col("_member"), BLOC_ISO).otherwise(col(iso_col))
        ).drop("_member")
    return (
        reports.filter(col("reporter_iso") != col("partner_iso"))
        .groupBy(*REPORT_KEY)
        .agg(
            count("*").alias("records"),
            F.sum("primary_value").alias("primary_value"),
            F.sum("net_wgt").alias("net_wgt"),
            count_if(col("net_wgt").isNull()).alias("records_without_wgt"),
        )
    )
