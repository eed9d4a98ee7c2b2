"""Exact quantiles for groups of any size, without sorting or shuffling the values.

Spark's built-in ``percentile`` holds every distinct value of a group in the memory of one task. This module instead
builds a fine-grained histogram in a first scan to find the few bins that contain a target position. Later scans
refine only those bins, until each holds a single distinct value. That usually takes two scans, three for a trillion
values, and never more than four. Only the bin counts are shuffled.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.operators.cleaning import column_nan_to_null
from lapsewatch.operators.joins import broadcast_if_small, null_safe_join
from lapsewatch.runtime import checkpoint

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# Accuracy for approximate quantiles: the relative rank error is about 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
# Number of equal-width sub-bins per refinement. A bin with at most this many values is split by distinct value instead.
BIN_SPLITS = 250_000

_BINS_PER_LOG_UNIT = 256
# Upper bound on abs(ln(abs(x))) for every finite, non-zero double x.
_LOG_RANGE = 745


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
    splits: int = BIN_SPLITS,
) -> DataFrame:
    """Return one row per group, with a column for each named quantile of ``value_col``. Null and NaN are ignored.

    Quantile ``p`` lies at position ``p * (n - 1)`` among the ``n`` sorted values, linearly interpolated. ``df`` is
    scanned several times and must return the same values each time, so it should be materialized.
    """
    if not all(0 <= p <= 1 for p in quantiles.values()):
        raise ValueError(f"quantiles must lie between 0 and 1: {dict(quantiles)}")
    positions = {name: _quantile_position(p) for name, p in quantiles.items()}
    is_target = F.greatest(
        *[
            _bin_contains_position(index + offset)
            for index, _ in positions.values()
            for offset in (0, 1)
        ]
    )

    values = df.select(
        *by, column_nan_to_null(df, value_col).cast("double").alias("_value")
    ).dropna(subset="_value")
    values = values.withColumn("_first_bin", _logarithmic_bin(F.col("_value")))
    bins = checkpoint(_build_initial_bins(values, by).filter(is_target))
    is_resolved = F.col("_low") == F.col("_high")
    while not (unresolved := bins.filter(~is_resolved)).isEmpty():
        bins = checkpoint(
            bins.filter(is_resolved).unionByName(
                _refine_bins(values, unresolved, by, splits).filter(is_target)
            )
        )

    def interpolate(index: Column, fraction: Column) -> Column:
        low, high = (
            F.max(F.when(_bin_contains_position(position), F.col("_low")))
            for position in (index, index + 1)
        )
        return F.when((F.max(fraction) == 0) | (low == high), low).otherwise(
            low + (high - low) * F.max(fraction)
        )

    return bins.groupBy(*by).agg(
        *[interpolate(*position).alias(name) for name, position in positions.items()]
    )


def _quantile_position(p: float) -> tuple[Column, Column]:
    """Split ``p * (size - 1)`` into integer and fractional parts. Integer arithmetic keeps whole positions exact."""
    ratio = Fraction(p).limit_denominator(1_000_000)
    scaled = (F.col("_size") - 1) * ratio.numerator
    return (
        F.call_function("div", scaled, F.lit(ratio.denominator)),
        scaled % ratio.denominator / ratio.denominator,
    )


def _bin_contains_position(position: Column) -> Column:
    return position.between(F.col("_before"), F.col("_before") + F.col("_count") - 1)


def _logarithmic_bin(value: Column) -> Column:
    """Assign a log-scale bin with a relative width of 0.4%, which suits any scale without a pass to find the range.

    Bin IDs are integers because Spark groups by integers twice as fast as by doubles.
    """
    magnitude = F.least(F.log(F.abs(value)), F.lit(_LOG_RANGE)) + _LOG_RANGE
    return (F.signum(value) * magnitude * _BINS_PER_LOG_UNIT).cast("int")


def _count_bins(
    values: DataFrame, group_cols: Sequence[str], bin_expr: Column
) -> DataFrame:
    """Compute each bin's min, max and count, plus the cumulative count of the lower bins in the same group."""
    bins = values.groupBy(*group_cols, bin_expr).agg(
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        F.count("*").alias("_count"),
    )
    # The window runs over bins, of which there are a few hundred thousand at most, however many values they hold.
    window = Window.partitionBy(*group_cols).orderBy("_low")
    return bins.withColumn("_lower", F.sum("_count").over(window) - F.col("_count"))


def _build_initial_bins(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build all bins, each with the count of lower values in its group (``_before``) and the group size (``_size``)."""
    bins = _count_bins(values, by, F.col("_first_bin")).withColumnRenamed(
        "_lower", "_before"
    )
    return bins.withColumn("_size", F.sum("_count").over(Window.partitionBy(*by)))


def _refine_bins(
    values: DataFrame, bins: DataFrame, by: Sequence[str], splits: int
) -> DataFrame:
    """Split ``bins`` into sub-bins with the same schema."""
    join_keys = [*by, "_first_bin"]
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    matched_df = null_safe_join(values, broadcast_if_small(bins), join_keys).filter(
        value.between(low, high)
    )
    bin_expr = F.when(F.col("_count") <= splits, value).otherwise(
        F.rint(F.try_divide(value - low, high - low) * splits)
    )
    sub_bins = _count_bins(matched_df, [*join_keys, "_before", "_size"], bin_expr)
    return sub_bins.withColumn("_before", F.col("_before") + F.col("_lower")).select(
        bins.columns
    )
