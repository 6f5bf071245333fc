"""Helpers for building small test corpora. All words and documents are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tradegrain.sources.literals import literal_table

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "a anchors b block bucket class_id count cut digest document item key keep kept length once payload position rank "
    "row rows runs score size slice spans target terms vector_id weight _part"
).split()


def words(seed: object, count: int, alphabet: str = "abcdefghiklmnoprstu") -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def make_prose(seed: object, count: int) -> str:
    """Generate random text with sentences averaging about 12 words."""
    rng = random.Random(f"stops {seed}")
    return " ".join(word + "." * (rng.random() < 1 / 12) for word in words(seed, count))


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any columns in the ``extra_schema`` DDL string."""
    return literal_table(
        spark, rows, f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )
