"""Jobs that build per-user features from the raw tables."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.feature_sets import (
    DEFAULT_VERSION,
    INTERACTION_FEATURES,
    PAYMENT_FEATURES,
    REPLACED_IN_V2,
    get_feature_names,
)
from lapsewatch.operators import activity, audits, features, payments
from lapsewatch.operators.joins import join_to_population, filter_to_population
from lapsewatch.operators.reshaping import alias_columns
from lapsewatch.runtime import checkpoint, run_in_parallel, new_scratch_path
from lapsewatch.schema import CUTOFF, LABEL_COL, RAW_TABLES, SEED, USER_COL
from lapsewatch.sources import files
from lapsewatch.sources.csv_tables import stage
from lapsewatch.sources.feature_store import (
    FeatureRecipe,
    StagedFeatures,
    find_staged_features,
    stage_features,
)
from lapsewatch.sources.tables import DataLocation, load_table, load_tables

MONTH_ENDS = (
    date(2016, 11, 30),
    date(2016, 12, 31),
    date(2017, 1, 31),
    date(2017, 2, 28),
)
WEEK_ENDS = (date(2017, 3, 7), date(2017, 3, 14), date(2017, 3, 21), date(2017, 3, 28))


def compute_features(
    spark: SparkSession,
    data_dir: DataLocation,
    version: int = DEFAULT_VERSION,
    cutoff: date = CUTOFF,
) -> tuple[DataFrame, features.FeatureConstants]:
    """Return the validated feature table for labelled users and its constants, without writing either.

    An unknown version or a missing input fails before any data is read. An invalid population fails before any
    feature is computed.
    """
    get_feature_names(version)
    labels, members, transactions, logs = load_tables(spark, data_dir, *RAW_TABLES)
    features.validate_population(labels, members)
    return features.build_feature_table(
        labels.select(USER_COL, LABEL_COL),
        members,
        transactions,
        logs,
        version=version,
        cutoff=cutoff,
    )


def build_features(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    *,
    version: int = DEFAULT_VERSION,
    cutoff: date = CUTOFF,
    resume: bool = False,
) -> StagedFeatures:
    """Compute a feature table and overwrite ``<out_dir>/features_v<version>`` with it, as CSV with a header.

    With ``resume``, reuse a table that a previous run fully staged there and skip reading the raw tables.
    """
    out_dir = out_dir or new_scratch_path(spark, "features")
    if resume and (staged := find_staged_features(spark, out_dir, version, cutoff)):
        return staged
    feature_table, constants = compute_features(spark, data_dir, version, cutoff)
    return stage_features(
        feature_table, FeatureRecipe(version, cutoff, constants), out_dir
    )


def feature_table_v1(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Write the model-ready table of 26 payment, tenure and usage features per labelled user."""
    return build_features(spark, data_dir, out_dir, version=1, cutoff=cutoff).table


def feature_table_v2(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Write the model-ready table of 44 features, which adds listening trends and interaction flags."""
    return build_features(spark, data_dir, out_dir, version=2, cutoff=cutoff).table


def feature_version_parity(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Write both feature table versions and compare the written outputs, feature by feature."""
    jobs = (feature_table_v1, feature_table_v2)
    v1, v2 = run_in_parallel(
        spark, *[partial(job, spark, data_dir, out_dir) for job in jobs]
    )
    return audits.compare_versions(
        v1, v2, {name: REPLACED_IN_V2.get(name, name) for name in get_feature_names(1)}
    )


def baseline_dataset(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Stage each labelled user's cleaned profile and payment history as of the cutoff in ``<out_dir>/baseline``."""
    labels, members, transactions = load_tables(
        spark, data_dir, "churn_labels", "members", "payments"
    )
    baseline = features.build_baseline_table(
        labels.select(USER_COL, LABEL_COL), members, transactions, cutoff
    )
    return stage(baseline, f"{out_dir or new_scratch_path(spark, 'staging')}/baseline")


def transaction_aggregates(
    spark: SparkSession, data_dir: DataLocation, cutoff: date = CUTOFF
) -> DataFrame:
    """Aggregate payments up to the cutoff for each labelled user who has any, without filling nulls."""
    labels, transactions = load_tables(spark, data_dir, "churn_labels", "payments")
    return filter_to_population(payments.payment_history(transactions, cutoff), labels)


def activity_aggregates(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Compute the 11 v1 usage features for every listener, labelled or not, without filling nulls."""
    return features.build_listener_features(load_table(spark, data_dir, "user_logs"))


def activity_aggregates_windowed(
    spark: SparkSession, data_dir: DataLocation
) -> DataFrame:
    """Compute the 25 v2 usage and trend features for every listener, labelled or not, without filling nulls."""
    logs = load_table(spark, data_dir, "user_logs")
    return features.build_listener_features(logs, activity.WINDOW_DAYS).drop(
        *REPLACED_IN_V2
    )


def labelled_usage(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return each labelled user's label and 11 usage features, zero-filled for users with no activity."""
    labels, logs = load_tables(spark, data_dir, "churn_labels", "user_logs")
    return features.with_activity_features(
        labels.select(USER_COL, LABEL_COL), activity.activity_totals(logs)
    )


def log_feature_table(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Stage each labelled user's 11 usage features as ``log_features``, zero-filled for users with no activity."""
    usage = labelled_usage(spark, data_dir).drop(LABEL_COL)
    return stage(usage, f"{out_dir or new_scratch_path(spark, 'staging')}/log_features")


def lifetime_member_profile(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return each labelled user's uncleaned profile and lifetime payment summary, for exploratory analysis."""
    labels, members, transactions = load_tables(
        spark, data_dir, "churn_labels", "members", "payments"
    )
    return join_to_population(
        labels.select(USER_COL, LABEL_COL),
        features.parse_member_profiles(members),
        payments.lifetime_history(transactions),
    )


def payment_derived_features(
    spark: SparkSession, data_dir: DataLocation, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute each labelled user's payment recency, frequency, median amount, discount and plan consistency."""
    labels, transactions = load_tables(spark, data_dir, "churn_labels", "payments")
    history = checkpoint(
        join_to_population(
            labels.select(USER_COL), payments.payment_history(transactions, cutoff)
        )
    )
    return features.with_payment_features(history, cutoff).select(
        USER_COL, *PAYMENT_FEATURES
    )


def activity_window_features(
    spark: SparkSession,
    data_dir: DataLocation,
    windows: Sequence[int] = activity.WINDOW_DAYS,
) -> DataFrame:
    """Compare each listener's first and last activity windows to detect declining usage."""
    logs = load_table(spark, data_dir, "user_logs").filter(F.col(USER_COL).isNotNull())
    return activity.activity_totals(logs, windows).select(
        USER_COL, *alias_columns(activity.trend_features(windows))
    )


def interaction_flags(
    spark: SparkSession, data_dir: DataLocation, cutoff: date = CUTOFF, seed: int = SEED
) -> DataFrame:
    """Return each labelled user's interaction flags, with the usage threshold and a calibration sample indicator."""
    labels, transactions, logs = load_tables(
        spark, data_dir, "churn_labels", "payments", "user_logs"
    )
    user_features = features.build_behaviour_features(
        labels, transactions, logs, cutoff
    )
    in_sample = features.in_calibration(labels, seed)
    usage_median = features.usage_median(user_features.filter(in_sample))
    calibration_cols = {
        "in_calibration": in_sample,
        "usage_median": F.lit(usage_median),
    }
    flagged = features.with_interaction_flags(user_features, usage_median)
    return flagged.select(
        USER_COL,
        LABEL_COL,
        "total_secs_sum",
        *alias_columns(calibration_cols),
        *INTERACTION_FEATURES,
    )


def latest_expiry(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return the latest membership expiry date for each labelled user with payments."""
    labels, transactions = load_tables(spark, data_dir, "churn_labels", "payments")
    return filter_to_population(payments.latest_expiry(transactions), labels)


def activity_span_offsets(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Compute each log row's day offsets from its user's first and last activity, for windows of any length."""
    return activity.with_span_offsets(load_table(spark, data_dir, "user_logs"))


def payment_features_at_cutoffs(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    cutoffs: Sequence[date] = MONTH_ENDS,
) -> DataFrame:
    """Backfill point-in-time payment and tenure features for each cutoff.

    ``<out_dir>/payment_features`` is partitioned by cutoff. A run overwrites only the partitions for its own
    cutoffs and returns the full table.
    """
    path = f"{out_dir or new_scratch_path(spark, 'backfill')}/payment_features"
    labels, members, transactions = load_tables(
        spark, data_dir, "churn_labels", "members", "payments"
    )
    snapshots = features.payment_features_at(labels, members, transactions, cutoffs)
    snapshots.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("cutoff").parquet(path)
    return (
        spark.read.schema(snapshots.schema)
        .parquet(files.escape_glob(path))
        .select(snapshots.columns)
    )


def log_features_as_of(
    spark: SparkSession, data_dir: DataLocation, days: Sequence[date] = WEEK_ENDS
) -> DataFrame:
    """Compute point-in-time usage features for each date, to prevent leakage from later activity."""
    return features.usage_features_as_of(
        *load_tables(spark, data_dir, "churn_labels", "user_logs"), days
    )
