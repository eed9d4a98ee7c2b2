"""Exploratory analysis of how features and segments relate to churn. Inputs have one row per labelled user."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.numeric import (
    nan_to_null,
    null_to_zero,
    round_half_even,
    smoothed_ratio,
)
from lapsewatch.operators.cleaning import column_nan_to_null
from lapsewatch.operators.evaluation import model_metrics
from lapsewatch.operators.joins import join_to_population, count_rows_per_key
from lapsewatch.operators.ordering import with_position
from lapsewatch.operators.quantiles import exact_quantiles
from lapsewatch.operators.reshaping import aggregate_each, melt, alias_columns
from lapsewatch.runtime import checkpoint
from lapsewatch.schema import LABEL_COL, MODEL_COL, SCORE_COL

FEATURE_COL = "feature"
HISTOGRAM_BINS = 40
HISTOGRAM_CAP_QUANTILE = 0.99


def churn_by_presence(labels: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute the user count and churn rate for users with logs, users without logs, and all users."""
    has_logs = F.col("log_rows").isNotNull()
    segments = {"with_logs": has_logs, "without_logs": ~has_logs, "all": F.lit(True)}

    def build_aggs(segment: str) -> dict[str, Column]:
        user_count = F.count_if(segments[segment])
        churner_count = F.count_if(segments[segment] & (F.col(LABEL_COL) == 1))
        return {
            "user_count": user_count,
            "churners": churner_count,
            "user_share": F.try_divide(user_count, F.count("*")),
            "churn_rate": F.try_divide(churner_count, user_count),
        }

    return aggregate_each(
        join_to_population(labels, count_rows_per_key(logs, "log_rows")),
        segments,
        "segment",
        build_aggs,
    )


def churn_by_segment(users: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute the user count and churn rate for each value of each dimension. Nulls form the ``unknown`` segment."""
    segment_exprs = {
        name: F.coalesce(F.col(name).cast("string"), F.lit("unknown"))
        for name in dimensions
    }
    segments = checkpoint(
        users.select(LABEL_COL, *alias_columns(segment_exprs))
        .unpivot(LABEL_COL, list(dimensions), "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(
            F.count("*").alias("user_count"),
            F.count_if(F.col(LABEL_COL) == 1).alias("churners"),
        )
    )
    total_users = segments.agg(F.sum("user_count") / len(dimensions)).scalar()
    return segments.withColumns(
        {
            "churn_rate": F.col("churners") / F.col("user_count"),
            "user_share": F.col("user_count") / total_users,
        }
    )


def class_means(users: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's mean per class, ignoring nulls, and the ratio of the means as rounded for display."""

    def build_aggs(name: str) -> dict[str, Column]:
        value = column_nan_to_null(users, name).cast("double")
        return {
            "mean_no_churn": F.avg(F.when(F.col(LABEL_COL) == 0, value)),
            "mean_churn": F.avg(F.when(F.col(LABEL_COL) == 1, value)),
        }

    ratio = F.bround(
        smoothed_ratio(F.bround("mean_churn", 3), F.bround("mean_no_churn", 3)), 2
    )
    return aggregate_each(users, features, FEATURE_COL, build_aggs).withColumn(
        "ratio", ratio
    )


def class_histograms(
    users: DataFrame,
    features: Sequence[str],
    num_bins: int = HISTOGRAM_BINS,
    cap_quantile: float = HISTOGRAM_CAP_QUANTILE,
) -> DataFrame:
    """Compute each feature's density per class in equal-width bins, including empty bins.

    Values are clipped at ``cap_quantile`` so that outliers do not stretch the range. A constant feature gets a range
    of width 1 centred on its value. ``users`` is scanned several times, so it should be materialized.
    """
    keys = [FEATURE_COL, LABEL_COL]
    values = melt(users, features, FEATURE_COL, keep=[LABEL_COL])
    bounds = exact_quantiles(
        values, "value", {"least": 0, "cap": cap_quantile}, by=keys
    )
    padding = F.when(F.col("least") == F.col("cap"), 0.5).otherwise(0.0)
    ranges = bounds.withColumns(
        {"low": F.col("least") - padding, "high": F.col("cap") + padding}
    )

    low = F.col("low")
    range_width = F.col("high") - F.col("low")
    bin_index = F.least(
        F.floor(F.try_divide(num_bins * (F.least("value", "cap") - low), range_width))
        + 1,
        F.lit(num_bins),
    )
    counts_by_bin = F.map_from_entries(F.collect_list(F.struct("bin", "count")))
    # Both stay small: the broadcast table has one row per feature and class, and each map at most one entry per bin.
    histograms = (
        values.join(F.broadcast(ranges), keys)
        .groupBy(*keys, "low", "high", bin_index.cast("int").alias("bin"))
        .count()
        .groupBy(*keys, "low", "high")
        .agg(counts_by_bin.alias("counts"), F.sum("count").alias("users"))
    )
    bin_width = range_width / num_bins
    user_count = null_to_zero(F.try_element_at("counts", "bin"))
    bin_low = low + (F.col("bin") - 1) * bin_width
    return histograms.withColumn(
        "bin", F.explode(F.sequence(F.lit(1), F.lit(num_bins)))
    ).select(
        *keys,
        "bin",
        bin_low.alias("bin_low"),
        (bin_low + bin_width).alias("bin_high"),
        user_count.alias("user_count"),
        F.try_divide(user_count, F.col("users") * bin_width).alias("density"),
    )


def label_correlations(users: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank features by absolute Pearson correlation with the label. The correlation is null if either is constant."""

    def build_aggs(name: str) -> dict[str, Column]:
        value = column_nan_to_null(users, name).cast("double")
        label = F.when(value.isNotNull(), F.col(LABEL_COL).cast("double"))
        # Rounding error can give a constant column a tiny non-zero standard deviation, so compare min and max instead.
        has_variance = (F.min(value) < F.max(value)) & (F.min(label) < F.max(label))
        pearson = nan_to_null(
            F.try_divide(
                F.covar_pop(value, label), F.stddev_pop(value) * F.stddev_pop(label)
            )
        )
        return {
            "correlation": F.when(
                has_variance, pearson / F.greatest(F.abs(pearson), F.lit(1.0))
            )
        }

    correlations = aggregate_each(users, features, FEATURE_COL, build_aggs)
    return with_position(
        correlations, F.abs("correlation").desc_nulls_last(), FEATURE_COL
    )


def single_feature_auc(users: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC of each feature used as a score, and its ``strength``, ``max(auc, 1 - auc)``.

    Values are rounded to 6 decimals first, so that floating-point noise does not break ties.
    """
    scores = melt(users, features, MODEL_COL, keep=[LABEL_COL]).withColumn(
        SCORE_COL, round_half_even(F.col("value"), 6)
    )
    auc = F.col("roc_auc")
    return model_metrics(scores).select(
        F.col(MODEL_COL).alias(FEATURE_COL),
        auc,
        F.greatest(auc, 1 - auc).alias("strength"),
    )
