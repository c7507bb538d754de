"""Deterministic, hash-based pseudorandom values that are stable across task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_to_unit_interval(*columns: Column | str) -> Column:
    """Hash the column values to a uniformly distributed number between 0 and 1."""
    return F.xxhash64(*columns) / 2.0**64 + 0.5
