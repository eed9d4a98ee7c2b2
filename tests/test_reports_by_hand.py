"""Test reports on the four-user dataset against hand-calculated values."""

from datetime import date
from pathlib import Path

import pytest

from lapsewatch.plans import audits, evaluation, profiling, ranking, signals
from tests import samples
from tests.compare import assert_same_rows

# Synthetic scores. The champion's p75 is 0.8 and its p90 is 0.86; user z has no label and therefore no features.
SCORES_CSV = """model,msno,is_churn,score
champion,a,0,0.1
champion,b,1,0.9
champion,c,1,0.3
champion,d,0,0.8
champion,z,0,0.2
legacy,a,0,0.4
legacy,b,1,0.4
"""


@pytest.fixture
def scored_dir(four_users_dir):
    return samples.write_csv_files(Path(four_users_dir), {"model_scores": SCORES_CSV})


def test_null_counts_ranks_columns_with_most_nulls(spark, four_users_dir):
    rows = sorted(
        profiling.null_counts(spark, four_users_dir).collect(),
        key=lambda row: row.position,
    )
    single_null_cols = [
        "actual_amount_paid_last",
        "actual_amount_paid_median",
        "auto_renew_last",
        "bd",
        "cancel_count",
        "city",
    ]
    single_null_cols += ["days_between_first_last_txn", "has_cancelled"]
    expected = [
        ("gender", 2, 0.5),
        ("registration_init_time", 2, 0.5),
        *((name, 1, 0.25) for name in single_null_cols),
    ]
    assert [
        (row.column_name, row.null_count, row.null_share) for row in rows
    ] == expected


def test_temporal_coverage_reports_date_ranges(spark, four_users_dir):
    expected = [
        (
            "members",
            "registration_init_time",
            date(2015, 1, 1),
            date(2017, 3, 10),
            3,
            4,
            4,
        ),
        ("payments", "transaction_date", date(2016, 12, 1), date(2017, 3, 1), 6, 4, 8),
        (
            "payments",
            "membership_expire_date",
            date(2017, 1, 31),
            date(2017, 4, 1),
            6,
            4,
            8,
        ),
        ("user_logs", "log_date", date(2017, 3, 1), date(2017, 3, 31), 6, 4, 9),
    ]
    assert_same_rows(
        profiling.temporal_coverage(spark, four_users_dir).collect(), expected
    )


def test_cutoff_funnel_drops_unlabelled_undated_and_post_cutoff_payments(
    spark, four_users_dir
):
    expected = [
        ("all", 1, 8, 4, 0),
        ("keyed", 2, 8, 4, 0),
        ("labelled", 3, 7, 3, 1),
        ("dated", 4, 6, 3, 1),
        ("before_cutoff", 5, 5, 3, 1),
    ]
    assert_same_rows(
        audits.payment_cutoff_funnel(spark, four_users_dir).collect(), expected
    )


def test_class_means_include_imputed_zeros_but_skip_null_last_values(
    spark, four_users_dir
):
    expected = [
        ("total_secs_sum", 950.0, 0.0, 0.0),
        ("active_days", 3.0, 0.5, 0.17),
        ("txn_count", 2.0, 0.5, 0.25),
        ("payment_plan_days_last", 60.0, 30.0, 0.5),
        ("days_since_last_txn", 14.5, 30.5, 2.1),
        ("avg_payment", 124.5, 64.5, 0.52),
    ]
    rows_by_feature = {
        row.feature: row for row in signals.class_means(spark, four_users_dir).collect()
    }
    assert_same_rows([rows_by_feature[name] for name, *_ in expected], expected)


def test_risk_tier_profile_excludes_unlabelled_users_only_from_feature_means(
    spark, scored_dir
):
    expected = [
        ("champion", "high", 1, 1, 1.0, 0.5, 0.9, 0.0, 30.0, 129.0, 1.0, 0.0),
        ("champion", "medium", 1, 0, 0.0, 0.0, 0.8, 1.0, 29.0, 100.0, 2.0, 900.0),
        ("champion", "low", 3, 1, 1 / 3, 0.5, 0.2, 0.0, 15.5, 74.5, 2.0, 500.0),
        ("legacy", "high", 2, 1, 0.5, 1.0, 0.4, 0.0, 15.0, 139.0, 2.5, 500.0),
    ]
    assert_same_rows(ranking.risk_tier_profile(spark, scored_dir).collect(), expected)


def test_metrics_pivot_includes_every_k_from_any_model(spark, scored_dir):
    # With so few users, every percentage budget gives k = 1. The legacy model's tie resolves to user a, a non-churner.
    expected = [
        ("recall", 1, 0.5, None, 0.0, None),
        ("precision", 1, 1.0, None, 0.0, None),
        ("recall", 5, 1.0, None, None, None),
        ("precision", 5, 0.4, None, None, None),
        ("recall", 2, None, None, 1.0, None),
        ("precision", 2, None, None, 0.5, None),
    ]
    assert_same_rows(
        evaluation.pivot_metrics_at_k(spark, scored_dir).collect(), expected
    )
