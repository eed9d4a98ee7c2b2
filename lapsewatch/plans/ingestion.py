"""Jobs that load, cast and stage raw data."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapsewatch.functions.numeric import sum_or_zero
from lapsewatch.operators import activity, audits, profiling
from lapsewatch.operators.cleaning import cast_columns
from lapsewatch.operators.ordering import with_row_numbers
from lapsewatch.operators.reshaping import union_with_tag
from lapsewatch.plans.features import baseline_dataset
from lapsewatch.runtime import checkpoint, run_in_parallel, new_scratch_path
from lapsewatch.schema import LABEL_COL, PLAY_COLUMNS, USER_COL, require_columns
from lapsewatch.sources import daily_logs, payment_exports
from lapsewatch.sources.csv_tables import read_csv
from lapsewatch.sources.tables import DataLocation, load_tables_by_name, load_table

# The narrowest types that fit every valid value of these payment columns.
PAYMENT_TYPES = {
    "payment_method_id": "smallint",
    "payment_plan_days": "smallint",
    "is_auto_renew": "tinyint",
    "transaction_date": "date",
    "membership_expire_date": "date",
    "is_cancel": "tinyint",
}
LOG_ORDER = ("log_date", USER_COL, *PLAY_COLUMNS, "num_unq", "total_secs")
HANDOVER_COLUMNS = (
    USER_COL,
    LABEL_COL,
    "gender",
    "registration_init_time",
    "txn_first_date",
    "txn_last_date",
    "txn_count",
    "actual_amount_paid_median",
)


def load_control_totals(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Load the four raw tables and compute per-column counts and control totals to check for data loss."""
    tables = load_tables_by_name(spark, data_dir)
    return union_with_tag(
        {name: profiling.control_totals(table) for name, table in tables.items()},
        profiling.TABLE,
    )


def ingest_payment_exports(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Parse the reseller payment exports and return every line with its status.

    Valid rows are written to the typed table ``<out_dir>/payments``. Rejected lines are written unmodified to
    ``<out_dir>/quarantine``.
    """
    out_dir = out_dir or new_scratch_path(spark, "exports")
    parsed_lines = checkpoint(
        payment_exports.parse_exports(load_table(spark, data_dir, "payment_exports"))
    )
    outputs = {
        "payments": payment_exports.accepted_rows(parsed_lines),
        "quarantine": payment_exports.rejected_lines(parsed_lines),
    }
    write_tasks = [
        partial(df.write.mode("overwrite").parquet, f"{out_dir}/{name}")
        for name, df in outputs.items()
    ]
    run_in_parallel(spark, *write_tasks)
    return parsed_lines.drop("text")


def store_logs_by_day(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    only_day: date | None = None,
) -> DataFrame:
    """Write the logs as a typed table partitioned by day, and return row, play and second totals per partition.

    The table is written to ``<out_dir>/logs_by_day``. With ``only_day``, only that day's partition is overwritten.
    """
    path = f"{out_dir or new_scratch_path(spark, 'logs')}/logs_by_day"
    logs = load_table(spark, data_dir, "user_logs")
    if only_day:
        daily_logs.overwrite_day(logs, path, only_day)
    else:
        daily_logs.write_by_day(logs, path)
    stored_logs = activity.clean_logs(daily_logs.read_days(spark, path))
    return stored_logs.groupBy(daily_logs.DAY_COL).agg(
        F.count("*").alias("row_count"),
        sum_or_zero("total_songs").alias("plays"),
        sum_or_zero("total_secs").alias("total_secs"),
    )


def read_staged_table(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    columns: Sequence[str] = HANDOVER_COLUMNS,
) -> DataFrame:
    """Stage the baseline table and read back the selected columns by name, preserving their types, including dates."""
    out_dir = out_dir or new_scratch_path(spark, "staging")
    staged_schema = baseline_dataset(spark, data_dir, out_dir).schema
    require_columns(staged_schema.names, columns, "the staged baseline table")
    return read_csv(
        spark,
        f"{out_dir}/baseline",
        StructType([staged_schema[name] for name in columns]),
        multi_line=True,
    )


def typed_payments(
    spark: SparkSession, data_dir: DataLocation, strict: bool = False
) -> DataFrame:
    """Cast payment columns to date and narrow integer types. Failed casts are flagged, or raise in strict mode."""
    return cast_columns(
        load_table(spark, data_dir, "payments"), PAYMENT_TYPES, strict=strict
    )


def number_log_rows(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Assign consecutive zero-based row IDs to the logs, which have no primary key, independent of storage layout."""
    logs = load_table(spark, data_dir, "user_logs")
    return with_row_numbers(logs, LOG_ORDER, "row_id", start=0, has_copies=True).select(
        "row_id", *logs.columns
    )


def distinct_log_rows(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Deduplicate the logs on all columns and return each distinct row with its occurrence count."""
    return audits.count_duplicates(load_table(spark, data_dir, "user_logs"))
