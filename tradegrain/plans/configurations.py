"""Coverage tables for multiple configurations of regulating countries, partitioned by configuration name.

Each ``configuration=<name>/data_set=<data set>/`` partition contains CSV files in the same format as a single
coverage table, so it can be used directly as input to the panels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, isnotnull, isnull, lit

from tradegrain.operators import groups
from tradegrain.operators.columns import union_labelled
from tradegrain.operators.coverage import COVERAGE_ORDER, expand_to_countries
from tradegrain.plans.journal import BufferedLogger
from tradegrain.plans.study import DATA_SETS, Study
from tradegrain.scratch import materialize
from tradegrain.sources import files
from tradegrain.sources.formats import CSV, read_csv_as_text
from tradegrain.sources.literals import literal_table

# Configuration name for the study's own regulating countries.
DEFAULT_CONFIGURATION = "(countries)"

_PARTITION_COLUMNS = ("configuration", "data_set")


def publish_coverages(
    study: Study, country_lists: DataFrame, base_dir: str
) -> DataFrame:
    """Write both coverage tables for the study's own countries and for each row of ``country_lists``.

    Returns the rows read back from storage with ``status`` ok. A configuration whose names and codes cannot be paired
    is logged and returned as a single row with status rejected; nothing is written for it. A valid configuration with
    empty coverage gets header-only files, which distinguishes it from a rejected one.
    """
    spark = study.spark
    policy = study.config.default_policy
    countries, validation_results = groups.country_configurations(country_lists)
    countries = countries.unionByName(
        study.table("countries").withColumn("configuration", lit(DEFAULT_CONFIGURATION))
    )
    validation_results = validation_results.union(
        literal_table(spark, [(DEFAULT_CONFIGURATION, None)], validation_results.schema)
    )
    rejected = validation_results.filter(isnotnull("fault"))
    logger = BufferedLogger("configured_coverage")
    for name, reason in rejected.toLocalIterator():
        logger.warn(f"{name} is rejected: {reason}")

    expanded = {
        name: expand_to_countries(study.subheadings(name), countries, policy)
        for name in DATA_SETS
    }
    coverages = materialize(union_labelled(expanded, "data_set"))
    columns = coverages.drop(*_PARTITION_COLUMNS).columns
    CSV.write(
        coverages.orderBy(*_PARTITION_COLUMNS, *COVERAGE_ORDER),
        base_dir,
        _PARTITION_COLUMNS,
    )
    expected_partitions = validation_results.filter(isnull("fault")).select(
        "configuration", explode(lit(list(DATA_SETS)))
    )
    for name, data_set in expected_partitions.subtract(
        coverages.select(*_PARTITION_COLUMNS)
    ).toLocalIterator():
        files.write_text(
            spark,
            f"{_path(base_dir, name, data_set)}/part-00000.csv",
            ",".join(columns) + "\n",
        )

    # An empty string partition value is read back as null.
    stored = CSV.read(spark, base_dir, coverages.schema).fillna({"configuration": ""})
    accepted = stored.select(
        "configuration", lit("ok").alias("status"), "data_set", *columns
    )
    return accepted.unionByName(
        rejected.select("configuration", lit("rejected").alias("status")), True
    )


def read_coverage(
    spark: SparkSession, base_dir: str, configuration: str, data_set: str
) -> DataFrame:
    """Read one coverage table written by ``publish_coverages``. Raises if the configuration is rejected or unknown."""
    path = _path(base_dir, configuration, data_set)
    if not files.exists(spark, path):
        raise FileNotFoundError(
            f"{base_dir} holds no {data_set} coverage for the configuration {configuration!r}"
        )
    raw_df = read_csv_as_text(spark, files.literal_pattern(path))
    return CSV.read(spark, files.literal_pattern(path), raw_df.schema)


def _path(base_dir: str, *partition_values: str) -> str:
    return "/".join(
        [base_dir, *map(files.partition_folder, _PARTITION_COLUMNS, partition_values)]
    )
