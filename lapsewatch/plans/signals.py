"""Exploratory jobs that measure churn signal in the features before model training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.feature_sets import DEFAULT_VERSION, get_feature_names
from lapsewatch.operators import features, profiling, signals
from lapsewatch.plans.features import compute_features, labelled_usage
from lapsewatch.sources.tables import DataLocation, load_tables

# Default features and dimensions for each report.
KEY_USAGE_FEATURES = (
    "total_secs_sum",
    "total_secs_mean",
    "active_days",
    "num_100_sum",
    "num_unq_sum",
    "completion_rate",
    "days_since_last_log",
    "has_recent_activity",
    "activity_cv",
)
KEY_PAYMENT_FEATURES = (
    "txn_count",
    "has_txn_history",
    "auto_renew_last",
    "payment_plan_days_last",
    "days_since_last_txn",
    "has_recent_txn",
    "txn_per_day",
    "avg_payment",
)
HISTOGRAM_FEATURES = (
    "total_secs_sum",
    "active_days",
    "num_100_sum",
    "completion_rate",
    "days_since_last_log",
    "activity_cv",
)
SEGMENT_DIMENSIONS = (
    "city",
    "gender",
    "registered_via",
    "auto_renew_last",
    "payment_plan_days_last",
    "has_cancelled",
)


def label_rate_by_presence(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Compare the churn rates of users with and without listening logs."""
    return signals.churn_by_presence(
        *load_tables(spark, data_dir, "churn_labels", "user_logs")
    )


def class_means(
    spark: SparkSession,
    data_dir: DataLocation,
    names: Sequence[str] = KEY_USAGE_FEATURES + KEY_PAYMENT_FEATURES,
) -> DataFrame:
    """Compute each feature's mean for churners and non-churners. Missing last-payment values are ignored."""
    features_df = features.build_behaviour_features(
        *load_tables(spark, data_dir, "churn_labels", "payments", "user_logs")
    )
    return signals.class_means(features_df, names)


def class_histograms(
    spark: SparkSession,
    data_dir: DataLocation,
    names: Sequence[str] = HISTOGRAM_FEATURES,
) -> DataFrame:
    """Compute 40-bin density histograms of the usage features per class, clipped at the 99th percentile."""
    return signals.class_histograms(labelled_usage(spark, data_dir), names)


def target_correlations(
    spark: SparkSession,
    data_dir: DataLocation,
    names: Sequence[str] = KEY_USAGE_FEATURES,
) -> DataFrame:
    """Rank the usage features by absolute Pearson correlation with the churn label."""
    return signals.label_correlations(labelled_usage(spark, data_dir), names)


def describe_features(
    spark: SparkSession, data_dir: DataLocation, version: int = DEFAULT_VERSION
) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of every model feature."""
    features_df, _ = compute_features(spark, data_dir, version)
    summary_df = profiling.describe_numeric(
        {"features": features_df.select(*get_feature_names(version))}
    )
    return summary_df.drop(profiling.TABLE).withColumnRenamed(
        profiling.COLUMN, signals.FEATURE_COL
    )


def churn_rate_by_segment(
    spark: SparkSession,
    data_dir: DataLocation,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
) -> DataFrame:
    """Compute the churn rate by city, gender, sign-up channel, auto-renewal, plan length and cancellation."""
    baseline_df = features.build_baseline_table(
        *load_tables(spark, data_dir, "churn_labels", "members", "payments")
    )
    return signals.churn_by_segment(baseline_df, dimensions)


def single_feature_auc(
    spark: SparkSession, data_dir: DataLocation, version: int = DEFAULT_VERSION
) -> DataFrame:
    """Compute each feature's univariate ROC AUC, as a model baseline and a check for target leakage."""
    features_df, _ = compute_features(spark, data_dir, version)
    return signals.single_feature_auc(features_df, get_feature_names(version))
