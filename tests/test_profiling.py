"""Test audits on the four-user dataset, duplicate row reports, and error bounds of approximate statistics."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewatch.operators import audits, profiling, signals
from lapsewatch.plans import audits as audit_jobs
from lapsewatch.plans import profiling as profiling_jobs
from lapsewatch.plans.profiling_sql import DISTINCT_COUNTS
from lapsewatch.sources.tables import load_table
from tests import samples
from tests.compare import assert_same_rows, run_sql
from tests.samples import NAN, create_df


def test_audits_on_four_user_dataset(spark, four_users_dir):
    assert audit_jobs.plan_duration_audit(spark, four_users_dir).collect() == [
        (7, 6, 1, 1)
    ]
    assert ("payments", 8, 7, 1, 1, 2) in audit_jobs.duplicate_audit(
        spark, four_users_dir
    ).collect()
    assert ("payments", 4, 4, 3, 1, 1, 0.75) in audit_jobs.key_overlap(
        spark, four_users_dir
    ).collect()


def test_duplicate_audit_writes_all_duplicate_rows(spark, awkward_dir, tmp_path):
    audit_jobs.duplicate_audit(spark, awkward_dir, str(tmp_path))
    for table, start_index in (("payments", 1), ("user_logs", 0)):
        rows = samples.generate_edge_case_tables()[table]
        row_counts = Counter(repr(row[start_index:]) for row in rows)
        rows_with_counts = [(*row, row_counts[repr(row[start_index:])]) for row in rows]
        written_rows = spark.read.parquet(
            str(tmp_path / f"duplicate_{table}")
        ).collect()
        assert_same_rows(written_rows, [row for row in rows_with_counts if row[-1] > 1])


def test_large_duplicate_group_is_returned_in_full_across_partitions(spark):
    df = spark.range(1_250_001).select(F.lit("same").alias("v"))
    duplicates_df = audits.get_duplicate_rows(df, audits.duplicate_groups(df))
    partition_sizes = [
        count
        for _, count in duplicates_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_250_001
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_profiles_include_columns_without_valid_values(spark):
    numeric_df = create_df(spark, [(None,), (NAN,)], "v DOUBLE")
    text_df = create_df(spark, [(None,)], "v STRING")
    dates_df = create_df(spark, [(None,), (20170231,)], "v INT")
    assert profiling.describe_numeric({"t": numeric_df}).collect() == [
        ("t", "v", 0, *[None] * 7)
    ]
    assert profiling.describe_dates({"t": dates_df}).collect() == [
        ("t", "v", 0, 1, 1, *[None] * 6)
    ]
    assert profiling.describe_text(text_df).collect() == [("v", 0, 0, None, 0)]
    assert profiling.estimated_distinct_counts(numeric_df).collect() == [("v", 0, 0)]
    assert profiling.approx_percentiles(numeric_df, [50]).collect() == [
        ("v", 50, 0, None)
    ]


def test_constant_feature_has_null_correlation_and_one_nonempty_bin(spark):
    users_df = create_df(
        spark, [(label, 0.1) for label in (0, 1, 0) * 7], "is_churn INT, flat DOUBLE"
    ).repartition(4)
    assert signals.label_correlations(users_df, ["flat"]).collect() == [
        ("flat", None, 1)
    ]
    histograms_df = signals.class_histograms(users_df, ["flat"])
    assert histograms_df.count() == 80
    assert_same_rows(
        histograms_df.where("user_count > 0").collect(),
        [("flat", 0, 21, 0.1, 0.125, 14, 40.0), ("flat", 1, 21, 0.1, 0.125, 7, 40.0)],
    )


def test_approx_distinct_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    estimates_df = profiling_jobs.approx_distinct_counts(spark, awkward_dir).drop(
        "value_count"
    )
    assert_same_rows(estimates_df.collect(), run_sql(DISTINCT_COUNTS, awkward_dir)[1])


def test_approx_distinct_counts_are_close_at_high_cardinality_regardless_of_partitioning(
    spark,
):
    def estimate_distinct_count(num_partitions: int) -> int:
        df = spark.range(600_000, numPartitions=num_partitions).select(
            (F.col("id") % 400_000).alias("v")
        )
        return profiling.estimated_distinct_counts(df).first()["approx_distinct"]

    assert (
        estimate_distinct_count(1)
        == estimate_distinct_count(7)
        == pytest.approx(400_000, rel=0.02)
    )


def test_approx_percentiles_are_within_rank_error_bound(spark, medium_dir):
    logs_pdf = load_table(spark, medium_dir, "user_logs").toArrow().to_pandas()
    estimates = profiling_jobs.approx_log_percentiles(spark, medium_dir).collect()
    assert len(estimates) == 7 * 4
    for column, percent, count, estimate in estimates:
        values = logs_pdf[column].dropna().to_numpy()
        assert count == len(values)
        assert np.sum(values < estimate) <= (percent / 100 + 0.001) * count + 1
        assert np.sum(values <= estimate) >= (percent / 100 - 0.001) * count - 1
