"""Arithmetic on ``array<double>`` columns, for work that is linear in the number of rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

VECTOR_FIELD_DDL = "vector array<double>"
LENGTH_MISMATCH_MESSAGE = "Vectors differ in length"


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product, or null if either vector is null. A length mismatch fails the job."""
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.when(
        F.array_size(left) != F.array_size(right),
        F.raise_error(LENGTH_MISMATCH_MESSAGE),
    ).otherwise(F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x))


def norm(vector: Column | str) -> Column:
    """Return the L2 norm, or null if the vector contains NaN."""
    sum_of_squares = F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)
    return F.nanvl(F.sqrt(sum_of_squares), F.lit(None))


def has_direction(vector: Column | str) -> Column:
    """Check that cosine similarity is defined: the vector's elements are finite and not all zero."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    # array_max and array_min skip null elements, but array_contains returns null when it finds
    # a null and no match.
    has_no_nulls = ~F.array_contains(vector, float("inf"))
    return (max_abs > 0) & (max_abs < float("inf")) & has_no_nulls


def cosine_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity, or null if either vector is null, all zero or contains NaN."""
    return F.try_divide(dot(left, right), norm(left) * norm(right))
