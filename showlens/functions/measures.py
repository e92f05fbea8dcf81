"""Rating statistics that are independent of row order and safe on zero-variance data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences smaller than this are floating-point noise.
EPSILON = 1e-9


def to_tenths(rating_col: str = "rating") -> Column:
    """Convert a rating to tenths of a point.

    Ratings have one decimal place, so the result is a whole number and sums exactly in any order.
    """
    return F.col(rating_col) * 10


def mean_rating(rating_col: str = "rating") -> Column:
    """Return an aggregate expression for the mean of the non-null ratings."""
    return F.avg(to_tenths(rating_col)) / 10


def mean_from_tenths(total: Column, count: Column) -> Column:
    """Compute the mean rating from a sum in tenths, or null if the count is zero."""
    return F.try_divide(total, count) / 10


def has_variation(column: Column | str) -> Column:
    """Return an aggregate expression that checks for at least two distinct non-null values."""
    return F.min(column) < F.max(column)


def sample_stddev(column: str) -> Column:
    """Return an aggregate expression for the sample standard deviation, exactly 0 if constant."""
    return F.when(has_variation(column), F.stddev_samp(column)).when(
        F.count(column) > 1, 0.0
    )


def pearson(x: str, y: str) -> Column:
    """Return an aggregate expression for Pearson's r over rows where both columns are non-null.

    The result is null if either column is constant, where the built-in ``corr`` fails in ANSI mode.
    """
    paired_x = F.when(F.isnotnull(y), F.col(x))
    paired_y = F.when(F.isnotnull(x), F.col(y))
    stddev_product = F.stddev_pop(paired_x) * F.stddev_pop(paired_y)
    is_defined = has_variation(paired_x) & has_variation(paired_y)
    return snap_to_zero(
        F.when(is_defined, F.try_divide(F.covar_pop(x, y), stddev_product))
    )


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``EPSILON`` of zero with exactly 0."""
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def sort_key(value: Column | str) -> Column:
    """Round to nine decimal places so that floating-point noise cannot break ties."""
    return F.round(value, 9)
