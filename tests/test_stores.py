"""Test appends, upserts and partition overwrites on stored tables, and storage shared between runs."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from lapsewatch import runtime
from lapsewatch.operators import activity
from lapsewatch.plans.ingestion import store_logs_by_day
from lapsewatch.schema import InputError
from lapsewatch.sources import daily_logs
from lapsewatch.sources.batch_table import BatchTable
from lapsewatch.sources.tables import load_table
from tests.compare import assert_same_rows
from tests.samples import NAN, create_df, write_parquet_tables


def create_key_value_df(spark, **values):
    return create_df(spark, values.items(), "k STRING, v INT")


def test_rewriting_batch_id_overwrites_that_batch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.write(create_key_value_df(spark, a=1), 0)
    table.write(create_key_value_df(spark, lost=9), 1)
    table.write(create_key_value_df(spark, a=1), 1)
    assert table.read().collect() == [("a", 1), ("a", 1)]


def test_upserts_keep_latest_row_per_key_across_full_snapshot(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), key=("k",), max_changes=2)
    for batch_id, rows in enumerate(
        [{"a": 1, "b": 1}, {"a": 2}, {"c": 3, "a": None}, {"c": 4}]
    ):
        table.write(create_key_value_df(spark, **rows), batch_id)
    assert dict(table.read().collect()) == {"a": None, "b": 1, "c": 4}
    assert dict(table.read_before(2).collect()) == {"a": 2, "b": 1}
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "0000000002-full",
        "0000000003-changes",
    }


def test_failed_batch_write_is_not_visible_to_readers(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    with pytest.raises(SparkRuntimeException):
        table.write(
            spark.range(4).withColumn(
                "check", F.assert_true(F.col("id") < 3).cast("int")
            ),
            0,
        )
    assert table.last_batch() is None
    with pytest.raises(InputError, match="nothing has been written"):
        table.read()


def write_user_logs(directory, *days_and_secs):
    return write_parquet_tables(
        directory,
        {
            "user_logs": [
                ("a", day, 1, 1, None, 1, 1, 1, secs) for day, secs in days_and_secs
            ]
        },
    )


def test_reloading_day_overwrites_only_that_partition(spark, tmp_path):
    initial_dir = write_user_logs(
        tmp_path / "a",
        (20170301, 1.0),
        (20170302, 2.0),
        (20170303, 3.0),
        (20170231, NAN),
        (None, 4.0),
    )
    store_logs_by_day(spark, initial_dir, str(tmp_path))
    corrected_dir = write_user_logs(
        tmp_path / "b", (20170301, 100.0), (20170302, 20.0), (20170302, 20.0)
    )
    for day in (date(2017, 3, 2), date(2017, 3, 2), date(2017, 3, 3)):
        summary_df = store_logs_by_day(
            spark, corrected_dir, str(tmp_path), only_day=day
        )
    assert_same_rows(
        summary_df.collect(),
        [("2017-03-01", 1, 4, 1.0), ("2017-03-02", 2, 8, 40.0), ("undated", 2, 8, 4.0)],
    )


def test_reloading_day_uses_predicate_pushdown(spark, tmp_path, monkeypatch, capsys):
    logs_df = load_table(
        spark, write_user_logs(tmp_path / "a", (20170301, 1.0)), "user_logs"
    )
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda writer, path: writer._df.explain("formatted")
    )
    daily_logs.overwrite_day(logs_df, str(tmp_path), date(2017, 3, 2))
    assert (
        "PushedFilters: [IsNotNull(log_date), EqualTo(log_date,20170302)]"
        in capsys.readouterr().out
    )


def test_logs_partitioned_by_day_preserve_totals_and_use_partition_pruning(
    spark, awkward_dir, tmp_path, capsys
):
    logs_df = load_table(spark, awkward_dir, "user_logs")
    daily_logs.write_by_day(logs_df, str(tmp_path))
    stored_df = daily_logs.read_days(spark, str(tmp_path))
    assert_same_rows(
        activity.activity_totals(stored_df).collect(),
        activity.activity_totals(logs_df).collect(),
    )

    week_df = daily_logs.read_days(
        spark, str(tmp_path), between=(date(2017, 3, 1), date(2017, 3, 7))
    )
    assert (
        week_df.count()
        == logs_df.filter(F.col("log_date").between(20170301, 20170307)).count()
    )
    week_df.explain("formatted")
    assert "PartitionFilters: [isnotnull(log_day" in capsys.readouterr().out


def make_session_stub(master: str, **settings):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_path_uses_configured_checkpoint_dir():
    cluster_session = make_session_stub(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert runtime.new_scratch_path(cluster_session, "features").startswith(
        "hdfs:///shared/features-"
    )


def test_only_local_session_falls_back_to_temp_dir():
    local_session = make_session_stub("local[8]")
    assert runtime.get_shared_dir(local_session) == runtime.get_shared_dir(
        local_session
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_session_stub("yarn"))


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert runtime.run_in_parallel(
        spark, spark.range(3).count, spark.range(1).count
    ) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        runtime.run_in_parallel(spark, spark.range(3).count, lambda: 1 / 0)
