"""Numeric column expressions that safely handle nulls, NaN and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to the denominator of every feature ratio, so that a user with no activity gets 0 instead of null.
EPSILON = 1e-6


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark otherwise propagates NaN through sums and sorts it above every number."""
    return F.nanvl(value, F.lit(None).cast("double"))


def null_to_zero(value: Column) -> Column:
    """Replace null with a zero of the same type."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return null_to_zero(F.sum(value))


def to_indicator(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def share(part: Column, total: Column) -> Column:
    """Return ``part / total``, or 0 if either is null or ``total`` is zero."""
    return F.coalesce(F.try_divide(part, total), F.lit(0.0))


def smoothed_ratio(
    numerator: Column, denominator: Column, cap: float | None = None
) -> Column:
    """Return ``numerator / (denominator + EPSILON)``, capped at ``cap``. An undefined ratio stays null."""
    ratio = nan_to_null(F.try_divide(numerator, denominator + EPSILON))
    return ratio if cap is None else F.when(ratio > cap, cap).otherwise(ratio)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even in floating point. Unlike ``bround``, this avoids allocating a decimal object per row."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def last_value(value: Column, order_by: Column) -> Column:
    """Aggregate function: return the non-null ``value`` with the greatest ``order_by``, regardless of row order."""
    return F.max_by(value, F.when(value.isNotNull(), order_by))


def between_group_sum_of_squares(count: Column, mean: Column) -> Column:
    """Aggregate function: sum ``count * (mean - grand mean)^2`` over rows that each summarise ``count`` values.

    Adding the within-group sum of squares gives the total sum of squares. Uses Spark's running co-moments, because
    the textbook difference of two sums of squares suffers from catastrophic cancellation when values are large and
    close together.
    """
    group_sum = count * mean
    grand_mean = F.try_divide(F.sum(group_sum), F.sum(count))
    return F.greatest(
        F.regr_sxy(group_sum, mean) - grand_mean * F.regr_sxy(count, mean), F.lit(0.0)
    )


def sample_stddev(sum_of_squares: Column, count: Column) -> Column:
    """Compute the sample standard deviation from a sum of squared deviations. Return null if ``count`` is below 2."""
    return F.when(
        count > 1, nan_to_null(F.sqrt(F.try_divide(sum_of_squares, count - 1)))
    )
