"""Test that streams and incremental merges match a batch run over all rows, across restarts and failures."""

import itertools
import re
from collections import Counter
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lapsewatch import runtime
from lapsewatch.feature_sets import USAGE_FEATURES
from lapsewatch.operators import features
from lapsewatch.operators.activity import clean_logs
from lapsewatch.plans.features_sql import (
    ACTIVITY_WINDOW_FEATURES,
    LISTENER_USAGE,
    TRANSACTION_AGGREGATES,
    fill_nulls_with_zero,
)
from lapsewatch.plans.training import fit_baseline_on_everyone
from lapsewatch.sources.batch_table import BatchTable
from lapsewatch.sources.daily_keys import DailyKeyStore
from lapsewatch.sources.tables import load_table, load_tables
from lapsewatch.streaming import activity, payments, scoring
from lapsewatch.streaming.deliveries import TrendStore
from lapsewatch.streaming.inbox import Inbox
from tests import samples
from tests.compare import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.test_payment_exports import (
    EXPORTS,
    build_expected_ledger,
    build_expected_lines,
)

EDGE_CASE_TABLES = samples.generate_edge_case_tables()


@pytest.fixture
def feed(tmp_path, monkeypatch):
    """Stream rows through a job as three files, failing after the first write for the third file, then restarting."""

    def run_stream(table: str, rows: list[tuple], start_query) -> str:
        source = Inbox(str(tmp_path / "inbox"), files_per_batch=1)
        out_dir = str(tmp_path / "out")
        for part in (0, 1):
            samples.write_rows(
                Path(source.path, f"{part}.parquet"), rows[part::3], table
            )
        start_query(source, out_dir).awaitTermination()

        samples.write_rows(Path(source.path, "2.parquet"), rows[2::3], table)
        original_write = BatchTable.write

        def write_then_fail(*args):
            original_write(*args)
            raise OSError("made-up outage")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up outage"
        ):
            patch.setattr(BatchTable, "write", write_then_fail)
            start_query(source, out_dir).awaitTermination()
        start_query(source, out_dir).awaitTermination()
        return out_dir

    return run_stream


def test_streamed_listener_features_match_batch_sql(spark, awkward_dir, feed):
    out_dir = feed(
        "user_logs",
        EDGE_CASE_TABLES["user_logs"],
        lambda source, out: activity.track_listeners(spark, source, out),
    )
    expected_sql = f"SELECT msno, row_count, last_log_date, {fill_nulls_with_zero(USAGE_FEATURES)} FROM ({LISTENER_USAGE})"
    assert_matches_sql(
        activity.read_listener_features(spark, out_dir),
        f"{expected_sql} WHERE msno IS NOT NULL",
        awkward_dir,
    )


def test_later_date_in_csv_file_updates_recency_of_absent_users(spark, tmp_path):
    header = "msno,log_date,num_25,num_50,num_75,num_985,num_100,num_unq,total_secs\n"
    source = Inbox(str(tmp_path / "inbox"), format="csv", interval="100 milliseconds")
    out_dir = str(tmp_path / "out")
    samples.write_csv_files(
        Path(source.path), {"first": header + "a,20170301,0,0,0,0,1,1,60\n"}
    )
    query = activity.track_listeners(spark, source, out_dir)

    def process_and_read_recency():
        query.processAllAvailable()
        return (
            activity.read_listener_features(spark, out_dir)
            .select("days_since_last_log", "has_recent_activity")
            .collect()
        )

    try:
        assert process_and_read_recency() == [(0, 1)]
        samples.write_csv_files(
            tmp_path, {"second": header + ",20170309,0,0,0,0,1,1,60\n"}
        )
        (tmp_path / "second.csv").rename(Path(source.path, "second.csv"))
        assert process_and_read_recency() == [(8, 0)]
    finally:
        query.stop()


def test_daily_activity_counts_each_listener_once_per_day(spark, awkward_dir, feed):
    labels_df, logs_df = load_tables(spark, awkward_dir, "churn_labels", "user_logs")
    out_dir = feed(
        "user_logs",
        EDGE_CASE_TABLES["user_logs"],
        lambda source, out: activity.track_daily_activity(
            spark, source, labels_df, out
        ),
    )
    segments = {
        user: "churn" if label else "no_churn"
        for user, label in EDGE_CASE_TABLES["churn_labels"]
    }
    valid_rows = clean_logs(logs_df).dropna(subset=["msno", "log_date"]).collect()

    def get_group_key(row):
        return row.log_date, segments.get(row.msno, "unlabelled")

    expected = []
    for key, group in itertools.groupby(
        sorted(valid_rows, key=get_group_key), get_group_key
    ):
        rows = list(group)
        plays = sum(row.total_songs for row in rows)
        secs = sum(row.total_secs or 0.0 for row in rows)
        expected.append((*key, len(rows), len({row.msno for row in rows}), plays, secs))
    assert_same_rows(activity.daily_activity(spark, out_dir).collect(), expected)


def test_long_running_stream_reads_only_affected_days_from_bounded_directories(
    spark, tmp_path, monkeypatch
):
    source = Inbox(str(tmp_path / "inbox"), files_per_batch=1)
    dir_counts_per_read = []
    original_read = DailyKeyStore.read_before
    for part in range(20):
        days = (20170331, 20170301 + part % 5)
        rows = [(f"user{part % 15}", day, 0, 0, 0, 0, 1, 1, 1.0) for day in days]
        samples.write_rows(Path(source.path, f"{part}.parquet"), rows, "user_logs")

    def spy_read_before(*args):
        if (keys_df := original_read(*args)) is not None:
            dir_counts_per_read.append(
                Counter(
                    data_dir.parent.name
                    for data_dir in {Path(file).parent for file in keys_df.inputFiles()}
                )
            )
        return keys_df

    monkeypatch.setattr(DailyKeyStore, "read_before", spy_read_before)
    labels_df = samples.create_df(spark, [("user0", 1)], "msno STRING, is_churn INT")
    activity.track_daily_activity(
        spark, source, labels_df, str(tmp_path)
    ).awaitTermination()

    assert len(dir_counts_per_read) >= 19 and max(map(len, dir_counts_per_read)) == 2
    assert (
        max(dir_counts["day=2017-03-31"] for dir_counts in dir_counts_per_read)
        == DailyKeyStore.max_pieces
    )
    totals_df = (
        activity.daily_activity(spark, str(tmp_path))
        .groupBy(F.day("log_date"))
        .sum("row_count", "user_count")
    )
    assert_same_rows(
        totals_df.collect(), [(31, 20, 15), *((day, 4, 3) for day in range(1, 6))]
    )


def test_large_batch_is_shuffled_by_user_once_and_hot_key_is_counted_once(
    spark, configure, tmp_path, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    source = Inbox(str(tmp_path / "inbox"), files_per_batch=1)
    plans = []
    for part, listeners in enumerate([["a", "b"], ["b", "c"]]):
        rows = [
            (user, 20170301, 0, 0, 0, 0, 2, 1, 1.5)
            for user in [*listeners, *["hot"] * 30]
        ]
        samples.write_rows(Path(source.path, f"{part}.parquet"), rows, "user_logs")
    monkeypatch.setattr(activity, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(activity, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(
        activity,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or runtime.checkpoint(df),
    )
    labels_df = samples.create_df(
        spark, [("hot", 1), ("b", 0)], "msno STRING, is_churn INT"
    )
    activity.track_daily_activity(
        spark, source, labels_df, str(tmp_path)
    ).awaitTermination()

    daily_rows = (
        activity.daily_activity(spark, str(tmp_path)).drop("log_date").collect()
    )
    assert_same_rows(
        daily_rows,
        [
            ("churn", 60, 1, 120, 90.0),
            ("no_churn", 2, 1, 4, 3.0),
            ("unlabelled", 2, 2, 4, 3.0),
        ],
    )
    # One shuffle each for the hot key's aggregation, the batch with the stored user-day pairs, and the labels.
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [3, 3]


def test_streamed_payment_history_matches_batch_sql(spark, awkward_dir, feed):
    labels_df = load_table(spark, awkward_dir, "churn_labels")
    out_dir = feed(
        "payments",
        EDGE_CASE_TABLES["payments"],
        lambda source, out: payments.track_payment_history(
            spark, source, labels_df, out
        ),
    )
    expected_sql = f"SELECT * REPLACE ({fill_nulls_with_zero(['has_cancelled'])}) FROM ({TRANSACTION_AGGREGATES})"
    assert_matches_sql(
        payments.read_payment_snapshot(spark, out_dir), expected_sql, awkward_dir
    )


def test_reseller_files_are_loaded_exactly_once(spark, feed):
    exports = [*EXPORTS, ("same body, other name", EXPORTS[2][1])]
    out_dir = feed(
        "payment_exports",
        exports,
        lambda source, out: payments.load_exports(spark, source, out),
    )
    assert_same_rows(
        payments.read_export_table(spark, out_dir).collect(),
        build_expected_ledger(exports),
    )
    for table, is_accepted in (("payments", True), ("quarantine", False)):
        line_keys = (
            payments.read_export_table(spark, out_dir, table)
            .select("file_name", "line_no")
            .collect()
        )
        assert_same_rows(
            line_keys,
            [
                line[:2]
                for line in build_expected_lines(exports)
                if (line[3] == "ok") == is_accepted
            ],
        )


def test_streamed_member_scores_match_batch_scores(spark, awkward_dir, tmp_path, feed):
    members_df, payments_df = load_tables(spark, awkward_dir, "members", "payments")
    model = fit_baseline_on_everyone(spark, awkward_dir)
    scorer_path = str(tmp_path / "scorer")
    scoring.publish_scorer(model, payments_df, scorer_path)
    out_dir = feed(
        "members",
        EDGE_CASE_TABLES["members"],
        lambda source, out: scoring.start_scoring_stream(
            spark, source, scorer_path, out
        ),
    )

    streamed_df = scoring.member_scores(spark, out_dir)
    batch_df = model.score(
        features.build_baseline_table(
            members_df.select("msno"), members_df, payments_df
        )
    )
    assert_same_rows(
        streamed_df.collect(), batch_df.select(streamed_df.columns).collect()
    )


def test_merge_filters_store_to_affected_users_before_shuffling(
    spark, four_users_dir, tmp_path
):
    logs_df = load_table(spark, four_users_dir, "user_logs")
    store = TrendStore(spark, str(tmp_path / "store"))
    store.merge("first", logs_df)
    store.merge("second", logs_df)
    with mock.patch.object(BatchTable, "write") as mock_write:
        store.merge("third", logs_df.filter("msno = 'a'"))
    plan_nodes = re.findall(
        r"\bExchange|Window|LeftSemi|FileScan",
        get_physical_plan(mock_write.call_args_list[0].args[0]),
    )
    assert plan_nodes[-2:] == ["LeftSemi", "FileScan"] and "Window" in plan_nodes


def test_merges_are_order_independent_idempotent_and_atomic(
    spark, awkward_dir, tmp_path, monkeypatch
):
    logs_df = load_table(spark, awkward_dir, "user_logs")
    early_df, late_df, rest_df = (
        logs_df.filter(F.pmod(F.xxhash64(*logs_df.columns), F.lit(3)) == part)
        for part in range(3)
    )
    store = TrendStore(spark, str(tmp_path))
    assert store.merge("late", late_df)
    features_before_failure = store.features().collect()

    original_write = BatchTable.write

    def fail_on_ledger_write(table, df, batch_id):
        if table.path.endswith("ledger"):
            raise OSError("made-up outage")
        original_write(table, df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(BatchTable, "write", fail_on_ledger_write)
        store.merge("rest", rest_df)
    assert_same_rows(store.features().collect(), features_before_failure)

    assert [
        store.merge("early", early_df),
        store.merge("late", late_df),
        store.merge("rest", rest_df),
    ] == [True, False, True]
    assert_matches_sql(
        store.features().drop("row_count"), ACTIVITY_WINDOW_FEATURES, awkward_dir
    )
    non_null_key_count = logs_df.dropna(subset="msno").count()
    for result_df in (store.features(), store.deliveries()):
        assert result_df.agg(F.sum("row_count")).first()[0] == non_null_key_count


def test_merge_partition_count_scales_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_TASK_ROWS", 10)
    monkeypatch.setattr(
        "lapsewatch.streaming.deliveries.broadcast_if_small", lambda df: df
    )
    rows = [(f"user{index}", 20170301, 0, 0, 0, 0, 1, 1, 1.0) for index in range(55)]
    logs_df = samples.create_df(spark, rows, "user_logs")
    store = TrendStore(spark, str(tmp_path))
    with mock.patch.object(
        BatchTable, "write", autospec=True, side_effect=BatchTable.write
    ) as mock_write:
        store.merge("first", logs_df)
        store.merge("second", logs_df)
    plans = [get_physical_plan(call.args[1]) for call in mock_write.call_args_list[::2]]
    assert [
        re.search(r"Exchange hashpartitioning\(msno#\d+, (\d+)", plan)[1]
        for plan in plans
    ] == ["6", "11"]
    assert (
        store.features().select("row_count", "secs_first_10d").collect()
        == [(2, 2.0)] * 55
    )
