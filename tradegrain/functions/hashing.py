"""Deterministic, hash-based replacements for random numbers, so a retried task produces the same values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64


def unit_hash(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniformly distributed value in ``[0, 1)``."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash ``columns`` to a bucket id in ``[0, num_buckets)``."""
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")
