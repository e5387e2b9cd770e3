"""Validity checks and statistics for prices and quantities."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, covar_pop, stddev_pop, try_divide, when

# A series whose standard deviation is below this is constant up to floating-point noise.
MIN_DEVIATION = 1e-12


def is_finite(column: str) -> Column:
    """Check whether a double is neither infinite nor NaN. Null input returns null."""
    return F.abs(column) < float("inf")


def is_finite_positive(column: str) -> Column:
    """Check whether a double is positive and finite. Null input returns null.

    Spark orders NaN above infinity, so two comparisons suffice. Both are pushed down to Parquet.
    """
    return (col(column) > 0) & (col(column) < float("inf"))


def correlation(x: str, y: str, min_deviation: float = MIN_DEVIATION) -> Column:
    """Return a Pearson correlation aggregate; a constant column yields null, not an error."""
    stddev_x = stddev_pop(x)
    stddev_y = stddev_pop(y)
    has_variance = (stddev_x >= min_deviation) & (stddev_y >= min_deviation)
    return when(has_variance, try_divide(covar_pop(x, y), stddev_x * stddev_y))
