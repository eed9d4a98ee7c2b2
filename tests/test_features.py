"""Tests for the feature tables: hand-computed expected values and invariants."""

import math
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from lapsewatch.feature_sets import FEATURES_BY_VERSION, feature_table_schema
from lapsewatch.operators import activity, features, payments
from lapsewatch.plans import features as jobs
from lapsewatch.schema import RAW_TABLES, InputError
from lapsewatch.sources.tables import load_table, load_tables
from tests import samples
from tests.compare import assert_same_rows, read_csv_records, get_physical_plan
from tests.samples import create_df

# Expected feature values for users a, b, c and d in the four-user sample.
EXPECTED_FEATURES = {
    "txn_count": (2, 1, 0, 2),
    "has_txn_history": (1, 1, 0, 1),
    "auto_renew_last": (0, 0, 0, 1),
    "payment_plan_days_last": (90, 30, 0, 30),
    "plan_list_price_last": (400, 99, 0, 149),
    "actual_amount_paid_last": (149, 129, 0, 100),
    "cancel_count": (1, 0, 0, 0),
    "has_cancelled": (1, 0, 0, 0),
    "days_since_registration": (366, -10, 0, 0),
    "days_since_last_txn": (0, 30, 31, 29),
    "has_recent_txn": (1, 0, 0, 1),
    "txn_per_day": (0.022222, 1, 0, 2),
    "avg_payment": (149, 129, 0, 100),
    "price_discount": (251, 0, 0, 49),
    "plan_consistency": (0, 1, 0, 1),
    "total_secs_sum": (1000, 0, 0, 900),
    "total_secs_mean": (250, 0, 0, 300),
    "active_days": (4, 1, 0, 2),
    "num_100_sum": (7, 0, 0, 7),
    "num_unq_sum": (10, 0, 0, 8),
    "num_unq_mean": (2.5, 0, 0, 2.666667),
    "completion_rate": (0.7, 0, 0, 0.875),
    "days_since_last_log": (7, 8, 0, 0),
    "has_recent_activity": (1, 0, 0, 1),
    "peak_day_secs": (400, 0, 0, 600),
    "activity_cv": (0.516398, 0, 0, 1),
    "completion_ratio": (0.7, 0, 0, 0.875),
    "avg_secs_per_active_day": (249.999938, 0, 0, 449.999775),
    "std_usage": (129.099445, 0, 0, 300),
    "secs_first_10d": (300, 0, 0, 0),
    "secs_last_10d": (400, 0, 0, 900),
    "secs_10d_tail_head_ratio": (1.333333, 0, 0, 50),
    "plays_first_10d": (6, 0, 0, 0),
    "plays_last_10d": (2, 0, 0, 8),
    "plays_10d_tail_head_ratio": (0.333333, 0, 0, 50),
    "secs_first_30d": (1000, 0, 0, 0),
    "secs_last_30d": (1000, 0, 0, 900),
    "secs_30d_tail_head_ratio": (1, 0, 0, 50),
    "plays_first_30d": (10, 0, 0, 0),
    "plays_last_30d": (10, 0, 0, 8),
    "plays_30d_tail_head_ratio": (1, 0, 0, 50),
    "low_usage_no_autorenew": (0, 1, 1, 0),
    "high_usage_autorenew": (0, 0, 0, 1),
    "recent_activity_recent_txn": (1, 0, 0, 1),
    "low_usage_no_recent_txn": (0, 1, 1, 0),
}


@pytest.mark.parametrize("version, width", [(1, 26), (2, 44)])
def test_end_to_end_features_match_hand_computed_values(
    spark, four_users_dir, tmp_path, version, width
):
    staged = jobs.build_features(spark, four_users_dir, str(tmp_path), version=version)

    records = sorted(
        read_csv_records(tmp_path / f"features_v{version}"),
        key=lambda record: record["msno"],
    )
    names = (
        list(EXPECTED_FEATURES)[:26]
        if version == 1
        else [name for name in EXPECTED_FEATURES if name != "completion_rate"]
    )
    assert len(names) == width
    assert list(records[0]) == ["msno", "is_churn", *names]
    for name in names:
        assert [float(record[name]) for record in records] == pytest.approx(
            EXPECTED_FEATURES[name], abs=1e-5
        ), name
    assert staged.table.schema == feature_table_schema(version)
    assert staged.recipe.constants.absent_recency == 31


def test_last_payment_uses_file_order_for_features_and_date_order_for_profile(
    spark, four_users_dir
):
    payments_df = load_table(spark, four_users_dir, "payments").filter(
        F.col("msno") == "a"
    )
    assert payments.payment_history(payments_df).first()["payment_plan_days_last"] == 90
    assert payments.lifetime_history(payments_df).first()["last_plan_days"] == 30


def test_users_without_payments_count_as_recent_when_all_others_paid_recently(
    spark, four_users_dir
):
    labels_df, members_df, payments_df = load_tables(
        spark, four_users_dir, "churn_labels", "members", "payments"
    )
    users_df = features.with_payment_features(
        features.build_baseline_table(
            labels_df, members_df, payments_df.filter(F.col("msno") == "a")
        )
    )
    recency = users_df.select("msno", "days_since_last_txn", "has_recent_txn").collect()
    assert_same_rows(recency, [("a", 0, 1), ("b", 1, 1), ("c", 1, 1), ("d", 1, 1)])


def test_cutoff_is_configurable(spark, four_users_dir):
    baseline_df = jobs.baseline_dataset(spark, four_users_dir, cutoff=date(2017, 1, 29))
    actual = baseline_df.select(
        "msno", "txn_count", "days_since_registration"
    ).collect()
    assert_same_rows(
        actual, [("a", 1, 336), ("b", 1, -40), ("c", 0, None), ("d", 0, None)]
    )


def test_features_ignore_row_order_and_payments_after_cutoff(spark, awkward_dir):
    labels_df, members_df, payments_df, logs_df = load_tables(
        spark, awkward_dir, *RAW_TABLES
    )
    expected_df, expected_constants = features.build_feature_table(
        labels_df, members_df, payments_df, logs_df, version=2
    )

    post_cutoff_df = payments_df.withColumns(
        {"seq": F.col("seq") + 2**50, "transaction_date": F.lit(20170301)}
    )
    shuffled_dfs = [
        df.repartition(5)
        for df in (
            labels_df,
            members_df,
            payments_df.unionByName(post_cutoff_df),
            logs_df,
        )
    ]
    actual_df, actual_constants = features.build_feature_table(*shuffled_dfs, version=2)
    assert actual_constants == expected_constants
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_saved_constants_make_features_independent_of_batch(spark, four_users_dir):
    labels_df, *other_dfs = load_tables(spark, four_users_dir, *RAW_TABLES)
    single_user_df = labels_df.filter(F.col("msno") == "c").select("msno")
    features_df, _ = features.build_feature_table(
        single_user_df,
        *other_dfs,
        version=2,
        constants=features.FeatureConstants(31, 450.0),
    )
    assert features_df.first().asDict() == {"msno": "c"} | {
        name: EXPECTED_FEATURES[name][2] for name in FEATURES_BY_VERSION[2]
    }


def test_no_null_or_nan_features_with_empty_tables_and_infinite_seconds(spark):
    labels_df = create_df(spark, [("a", 0), ("b", 1)], "churn_labels")
    logs_df = create_df(
        spark,
        [("a", 20170301, *[1] * 6, math.inf), ("a", 20170302, *[1] * 6, -math.inf)],
        "user_logs",
    )
    empty_members_df = create_df(spark, [], "members")
    empty_payments_df = create_df(spark, [], "payments")
    features_df, _ = features.build_feature_table(
        labels_df, empty_members_df, empty_payments_df, logs_df, version=2
    )
    rows = features_df.drop("msno").collect()
    assert len(rows) == 2
    assert not [
        value for row in rows for value in row if value is None or math.isnan(value)
    ]


@pytest.mark.parametrize(
    "table, extra_line, complaint",
    [
        ("churn_labels", "a,1\n", "churn_labels repeats the labelled user 'a'"),
        ("churn_labels", ",1\n", "null msno"),
        ("members", "a,1,1,male,1,20170101\n", "members repeats the labelled user 'a'"),
    ],
)
def test_invalid_population_raises_before_writing_output(
    spark, tmp_path, table, extra_line, complaint
):
    input_dir = samples.write_csv_files(
        tmp_path / "raw",
        samples.FOUR_USER_CSVS | {table: samples.FOUR_USER_CSVS[table] + extra_line},
    )
    with pytest.raises(InputError, match=complaint):
        jobs.feature_table_v1(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_duplicate_unlabelled_member_passes_validation(spark):
    features.validate_population(
        create_df(spark, [("a",)], "msno STRING"),
        create_df(spark, [("z",), ("z",)], "msno STRING"),
    )


def test_all_missing_feature_columns_are_reported(spark):
    with pytest.raises(InputError, match="lacks the columns: y, z"):
        features.build_feature_matrix(
            create_df(spark, [("a", 1)], "msno STRING, x INT"),
            ["x", "y", "z"],
            keep=["msno"],
        )


def test_window_lengths_are_configurable(spark, four_users_dir):
    trends_df = jobs.activity_window_features(
        spark, four_users_dir, windows=[1, 14]
    ).filter(F.col("msno") == "a")
    sums_df = trends_df.select(
        "secs_first_1d", "secs_last_1d", "secs_first_14d", "secs_last_14d"
    )
    assert sums_df.collect() == [(100, 400, 600, 700)]


def test_days_with_same_bit_position_in_different_buckets_are_counted_separately(spark):
    dates_df = spark.range(-300, 300).select(
        F.date_from_unix_date(F.col("id").cast("int")).alias("log_date")
    )
    count_columns = {
        name: F.lit(1)
        for name in ("num_25", "num_50", "num_75", "num_985", "num_100", "num_unq")
    }
    logs_df = dates_df.unionAll(dates_df).withColumns(
        {"msno": F.lit("a"), "total_secs": F.lit(0.1), **count_columns}
    )
    totals = activity.activity_totals(logs_df).first()
    assert (totals.row_count, totals.active_days) == (1_200, 600)
    assert totals.secs_squares == pytest.approx(0, abs=1e-20)


def test_rebuilding_one_cutoff_preserves_other_partitions(
    spark, tmp_path, four_users_dir
):
    january = date(2017, 1, 31)
    february = date(2017, 2, 28)
    output_dir = str(tmp_path / "out")
    jobs.payment_features_at_cutoffs(
        spark, four_users_dir, output_dir, cutoffs=[january, february]
    )

    single_user_dir = samples.write_csv_files(
        tmp_path / "fewer",
        samples.FOUR_USER_CSVS | {"churn_labels": "msno,is_churn\na,0\n"},
    )
    features_df = jobs.payment_features_at_cutoffs(
        spark, single_user_dir, output_dir, cutoffs=[february]
    )
    assert dict(features_df.groupBy("cutoff").count().collect()) == {
        january: 4,
        february: 1,
    }


def test_windowed_totals_shuffles_logs_once_and_salts_hot_keys(spark, awkward_dir):
    logs_df = load_table(spark, awkward_dir, "user_logs")
    expected = activity.totals_with_windows(activity.daily_totals(logs_df)).collect()
    unsalted_df, salted_df = (
        activity.windowed_totals(logs_df, activity.WINDOW_DAYS, max_rows)
        for max_rows in (1_000_000, 20)
    )
    shuffle_keys = [
        re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", get_physical_plan(df))
        for df in (unsalted_df, salted_df)
    ]
    assert [
        [re.sub(r"#\w+", "", key) for key in plan_keys] for plan_keys in shuffle_keys
    ] == [["msno"], ["msno", "msno, salt"]]
    assert_same_rows(unsalted_df.collect(), expected)
    assert_same_rows(salted_df.collect(), expected)


def test_fill_disabled_keeps_nulls_for_users_without_logs_and_undefined_features(
    spark, four_users_dir
):
    labels_df, logs_df = load_tables(spark, four_users_dir, "churn_labels", "user_logs")
    features_df = features.with_activity_features(
        labels_df.select("msno"), activity.activity_totals(logs_df), fill=False
    )
    a, b, c, d = sorted(features_df.collect())
    assert set(c) == {"c", None} and None not in a and None not in d
    assert (
        b.total_secs_sum,
        b.days_since_last_log,
        b.has_recent_activity,
        b.activity_cv,
    ) == (0, 8, 0, None)
