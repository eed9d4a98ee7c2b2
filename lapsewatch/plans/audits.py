"""Data quality jobs that audit the raw tables before feature engineering."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import audits
from lapsewatch.operators.cleaning import parse_dates
from lapsewatch.operators.features import parse_member_profiles
from lapsewatch.operators.joins import filter_to_population
from lapsewatch.operators.ordering import top_n_rows
from lapsewatch.operators.payments import find_stale_last_values
from lapsewatch.operators.reshaping import union_with_tag
from lapsewatch.runtime import run_in_parallel, new_scratch_path
from lapsewatch.schema import CUTOFF, DATE_COLUMNS
from lapsewatch.sources.tables import (
    DataLocation,
    load_tables_by_name,
    load_table,
    load_tables,
)

ADULT_AGE = 18
# Payment columns to inspect for high outliers, and the number of top rows to list for each.
OUTLIER_LISTS = {
    "membership_expire_date": 40,
    "actual_amount_paid": 10,
    "payment_plan_days": 30,
}


def payment_cutoff_funnel(
    spark: SparkSession, data_dir: DataLocation, cutoff: date = CUTOFF
) -> DataFrame:
    """Count the payments and users that remain after each filter applied before feature engineering."""
    return audits.payment_funnel(
        *load_tables(spark, data_dir, "churn_labels", "payments"), cutoff
    )


def last_value_order_audit(
    spark: SparkSession, data_dir: DataLocation, cutoff: date = CUTOFF
) -> DataFrame:
    """Find labelled users whose last payment values are stale because an older row arrived out of order."""
    labels, payments = load_tables(spark, data_dir, "churn_labels", "payments")
    return filter_to_population(find_stale_last_values(payments, cutoff), labels)


def minor_members(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return members whose reported age is under 18, including zero and negative ages, to audit the age column."""
    return parse_member_profiles(
        load_table(spark, data_dir, "members").filter(F.col("bd") < ADULT_AGE)
    )


def one_to_one_join_check(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Check whether each raw table joins one-to-one to the labels, and measure the join fan-out."""
    tables = load_tables_by_name(spark, data_dir)
    labels = tables.pop("churn_labels")
    return union_with_tag(
        {
            name: audits.check_join_cardinality(labels, table)
            for name, table in tables.items()
        },
        "right_table",
    )


def key_overlap(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Count the labelled users present in each raw table, and the table's keys that have no label."""
    tables = load_tables_by_name(spark, data_dir)
    labels = tables.pop("churn_labels")
    return union_with_tag(
        {
            name: audits.compute_key_overlap(labels, table)
            for name, table in tables.items()
        },
        "other_table",
    )


def top_payments(
    spark: SparkSession,
    data_dir: DataLocation,
    lists: Mapping[str, int] = OUTLIER_LISTS,
) -> DataFrame:
    """Return the top payments by expiry date, amount and plan length, to spot outliers. Ties go to the earlier row."""
    payments = parse_dates(
        load_table(spark, data_dir, "payments"), *DATE_COLUMNS["payments"]
    )
    top_rows_by_column = {
        name: top_n_rows(
            payments.filter(F.col(name).isNotNull()), limit, F.desc(name), "seq"
        )
        for name, limit in lists.items()
    }
    return union_with_tag(top_rows_by_column, "ranked_by").select(
        "ranked_by", "position", *payments.columns
    )


def duplicate_audit(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Count the exact duplicates in payments and logs, and write them out for inspection.

    Duplicate rows are written to ``<out_dir>/duplicate_<table>``. Payments are compared without ``seq``, which differs
    even between duplicates.
    """
    out_dir = out_dir or new_scratch_path(spark, "duplicates")
    tables = load_tables_by_name(spark, data_dir, ("payments", "user_logs"))

    def audit_table(name: str) -> DataFrame:
        groups = audits.duplicate_groups(tables[name], ignore=["seq"])
        audits.get_duplicate_rows(tables[name], groups).write.mode("overwrite").parquet(
            f"{out_dir}/duplicate_{name}"
        )
        return audits.summarize_duplicates(tables[name], groups)

    summaries = run_in_parallel(spark, *[partial(audit_table, name) for name in tables])
    return union_with_tag(dict(zip(tables, summaries, strict=True)), "table_name")


def duplicate_payment_rows(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return payments that are duplicates on every column except ``seq`` (file position), as possible double charges."""
    payments = load_table(spark, data_dir, "payments")
    return audits.get_duplicate_rows(
        payments, audits.duplicate_groups(payments, ignore=["seq"])
    )


def plan_duration_audit(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Count how often a payment's expiry date equals its transaction date plus its plan length."""
    return audits.check_plan_duration(load_table(spark, data_dir, "payments"))
