"""Tests for the partitioning of gradient boosting training data."""

import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from lapsewatch.models import layout, learners
from lapsewatch.models.model import VECTOR_COLUMN
from lapsewatch.runtime import checkpoint
from tests.samples import create_df


def test_boosting_colocates_similar_users_regardless_of_input_partitioning(
    spark, monkeypatch
):
    plays = [1.02**index for index in range(800)]
    rows = [
        (f"u{index}", index % 2, value, "train") for index, value in enumerate(plays)
    ]
    users_df = create_df(
        spark, rows, "msno STRING, is_churn INT, plays DOUBLE, split STRING"
    )
    partition_layouts = []

    def checkpoint_spy(training_df):
        checkpointed_df = checkpoint(training_df)
        partition_layouts.append(
            checkpointed_df.select(
                F.spark_partition_id(), vector_to_array(VECTOR_COLUMN)[0]
            ).collect()
        )
        return checkpointed_df

    monkeypatch.setattr(learners, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(learners, "_ALIKE_TOGETHER_FROM", len(rows))
    monkeypatch.setattr(learners, "_boosting_tasks_for", lambda rows: 4)
    for input_df in (users_df, users_df.repartition(5)):
        learners.GradientBoostingLearner(rounds=1, rate=0.1, depth=1).fit(
            input_df, ("plays",)
        )

    assert partition_layouts[0] == partition_layouts[1]
    partition_ids, values = zip(*partition_layouts[0], strict=True)
    assert sorted(values) == plays
    log_buckets = [math.floor(math.log1p(value)) for value in values]
    assert log_buckets == sorted(log_buckets)
    assert list(np.bincount(partition_ids)) == pytest.approx([200] * 4, abs=20)


def test_partition_by_magnitude_balances_ties_and_keeps_edge_case_rows(spark):
    rows = [(f"u{index}", 0.0) for index in range(796)] + [
        (None, 0.0),
        ("u1", 0.0),
        ("x", -1e308),
        ("y", math.inf),
    ]
    partitioned_df = layout.partition_by_magnitude(
        create_df(spark, rows, "msno STRING, magnitude DOUBLE"),
        ("magnitude",),
        ["magnitude"],
        4,
    )
    partition_ids, values = zip(
        *partitioned_df.select(F.spark_partition_id(), "magnitude").collect(),
        strict=True,
    )
    assert list(values) == [value for _, value in rows]
    assert list(np.bincount(partition_ids)) == pytest.approx([200] * 4, abs=40)
