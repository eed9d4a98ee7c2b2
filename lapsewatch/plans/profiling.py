"""Jobs that compute column-level profiles of the raw tables and the per-user tables derived from them."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from lapsewatch.functions.numeric import sum_or_zero
from lapsewatch.operators import features, profiling
from lapsewatch.operators.payments import lifetime_history
from lapsewatch.operators.reshaping import melt, union_with_tag, union_all
from lapsewatch.plans.features import lifetime_member_profile
from lapsewatch.runtime import checkpoint
from lapsewatch.schema import CUTOFF, DATE_COLUMNS, LABEL_COL, USER_COL
from lapsewatch.sources.tables import (
    DataLocation,
    load_tables_by_name,
    load_table,
    load_tables,
)

EMPTIEST_COLUMNS = 10
LOG_PERCENTS = (25, 50, 75, 99)
PLAN_VARIABLES = ("plan_days_median", "last_plan_days", "avg_plan_price")


def _profile_raw_tables(
    spark: SparkSession,
    data_dir: DataLocation,
    profile: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return union_with_tag(
        {
            name: profile(table)
            for name, table in load_tables_by_name(spark, data_dir).items()
        },
        profiling.TABLE,
    )


def _select_measures(table_name: str, table: DataFrame) -> DataFrame:
    """Select the numeric columns, excluding dates and sequence numbers, which are numeric but not measures."""
    return profiling.select_columns_by_type(
        table.drop("seq", *DATE_COLUMNS.get(table_name, ())), NumericType
    )


def table_overview(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return each raw table's row count and each column's data type and non-null count."""
    return _profile_raw_tables(spark, data_dir, profiling.overview)


def describe_numeric_columns(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each raw numeric column."""
    tables = load_tables_by_name(spark, data_dir)
    return profiling.describe_numeric(
        {name: _select_measures(name, table) for name, table in tables.items()}
    )


def describe_date_columns(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Compute the valid and invalid counts, mean, min, max and exact quartiles of each raw date column."""
    tables = load_tables_by_name(spark, data_dir, tuple(DATE_COLUMNS))
    return profiling.describe_dates(
        {name: table.select(*DATE_COLUMNS[name]) for name, table in tables.items()}
    )


def describe_text_columns(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Compute the count, distinct count and most frequent value of each raw string column, to expose hot keys."""
    return _profile_raw_tables(
        spark,
        data_dir,
        lambda table: profiling.describe_text(
            profiling.select_columns_by_type(table, StringType)
        ),
    )


def distinct_counts(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Compute the exact distinct count of each raw column."""
    return _profile_raw_tables(spark, data_dir, profiling.distinct_counts)


def approx_distinct_counts(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Estimate the distinct count of each raw column, for routine profiling of very large inputs."""
    return _profile_raw_tables(spark, data_dir, profiling.estimated_distinct_counts)


def approx_log_percentiles(
    spark: SparkSession, data_dir: DataLocation, percents: Sequence[int] = LOG_PERCENTS
) -> DataFrame:
    """Estimate percentiles of each listening measure in one scan of the logs (by default, quartiles and p99)."""
    return profiling.approx_percentiles(
        _select_measures("user_logs", load_table(spark, data_dir, "user_logs")),
        percents,
    )


def value_counts(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Build frequency tables for the label, registration channel, payment flags and per-user sums of those flags."""
    labels, members, payments = load_tables(
        spark, data_dir, "churn_labels", "members", "payments"
    )
    user_flag_counts = (
        payments.filter(F.col(USER_COL).isNotNull())
        .groupBy(USER_COL)
        .agg(
            sum_or_zero("is_cancel").alias("cancel_count"),
            sum_or_zero("is_auto_renew").alias("auto_renew_count"),
        )
    )
    variable_tables = (
        labels.select(LABEL_COL),
        members.select("registered_via"),
        payments.select("is_cancel", "is_auto_renew"),
        user_flag_counts.drop(USER_COL),
    )
    unpivoted = union_all(
        table.unpivot([], table.columns, "variable", "value")
        for table in variable_tables
    )
    return profiling.frequency_tables(unpivoted, "value", by=["variable"])


def plan_value_counts(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Build frequency tables for paying users' median plan length, latest plan length and mean list price."""
    history = lifetime_history(load_table(spark, data_dir, "payments"))
    return profiling.frequency_tables(
        melt(history, PLAN_VARIABLES, "variable"), "value", by=["variable"]
    )


def _load_joined_users(
    spark: SparkSession, data_dir: DataLocation, cutoff: date
) -> DataFrame:
    labels, members, payments = load_tables(
        spark, data_dir, "churn_labels", "members", "payments"
    )
    return features.join_history(
        labels.select(USER_COL, LABEL_COL), members, payments, cutoff
    )


def null_counts(
    spark: SparkSession, data_dir: DataLocation, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the ten joined user columns with the most nulls before imputation, to decide which need a default."""
    return profiling.top_null_columns(
        _load_joined_users(spark, data_dir, cutoff), EMPTIEST_COLUMNS
    )


def describe_joined_users(
    spark: SparkSession, data_dir: DataLocation, cutoff: date = CUTOFF
) -> DataFrame:
    """Profile every column of the joined user table before imputation, to decide which need cleaning."""
    return profiling.describe_table(
        checkpoint(_load_joined_users(spark, data_dir, cutoff))
    )


def describe_member_profile(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Profile every column of the labelled users' member data and lifetime payment summary."""
    return profiling.describe_table(
        checkpoint(lifetime_member_profile(spark, data_dir))
    )


def temporal_coverage(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return the date range and distinct user count of each raw table with date columns."""
    tables = load_tables_by_name(spark, data_dir, tuple(DATE_COLUMNS))
    coverage = {
        name: profiling.date_coverage(table, DATE_COLUMNS[name])
        for name, table in tables.items()
    }
    return union_with_tag(coverage, profiling.TABLE)
