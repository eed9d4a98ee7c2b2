"""Tests for size-checked broadcasts, skewed joins and join cardinality validation."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lapsewatch.operators.joins import (
    join_to_population,
    broadcast_if_small,
    join_one_to_one,
    join_group_summary,
    filter_to_population,
)
from lapsewatch.schema import InputError
from tests.compare import assert_same_rows
from tests.samples import create_df

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.mark.parametrize("text_length, is_broadcast", [(10, True), (10_000, False)])
def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, capsys, text_length, is_broadcast
):
    lookup_df = broadcast_if_small(
        create_df(spark, [(1, "x" * text_length)], "id BIGINT, text STRING"),
        max_bytes=1_000,
    )
    joined_df = spark.range(5).join(lookup_df, "id")
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert joined_df.count() == 1


def test_salted_join_spreads_hot_key_across_partitions_without_losing_rows(spark):
    # Half of the rows are identical and have a null join key.
    key = F.when(F.col("id") % 2 == 0, F.col("id") % 1_000)
    skewed_df = spark.range(24_000, numPartitions=24).select(
        key.alias("key"), (key * F.col("id")).alias("v")
    )
    summary_df = skewed_df.groupBy("key").agg(
        F.max("v").alias("top"), F.count("*").alias("rows")
    )

    joined_df = join_group_summary(
        skewed_df, summary_df, ["key"], "rows", max_broadcast_bytes=0, rows_per_salt=100
    )

    window = Window.partitionBy("key")
    expected_df = skewed_df.withColumns(
        {"top": F.max("v").over(window), "rows": F.count("*").over(window)}
    )
    assert_same_rows(joined_df.collect(), expected_df.collect())
    assert (
        max(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 24_000 / 4
    )


def test_filter_to_population_matches_keys_exactly(spark):
    df = create_df(spark, [("a",), ("a",), ("A",), ("a ",), (None,)], "msno STRING")
    assert filter_to_population(
        df, create_df(spark, [("a",), ("a",), (None,)], "msno STRING")
    ).collect() == [("a",), ("a",)]


def test_full_outer_join_keeps_unmatched_users_from_both_sides(spark):
    counts_df = create_df(spark, [("a", 2)], "msno STRING, n INT")
    prices_df = create_df(spark, [("b", 99)], "msno STRING, p INT")
    assert_same_rows(
        join_to_population(counts_df, prices_df, how="full").collect(),
        [("a", 2, None), ("b", None, 99)],
    )


def test_one_to_one_join_reports_side_with_duplicate_keys(spark):
    unique_df = create_df(
        spark, [("a", 1), ("b", 2), (None, 3), (None, 4)], "msno STRING, x INT"
    )
    duplicates_df = create_df(spark, [("z", 1), ("z", 1)], "msno STRING, y INT")
    assert join_one_to_one(unique_df, duplicates_df.distinct()).count() == 4
    with pytest.raises(InputError, match="right side .* 'z'"):
        join_one_to_one(unique_df, duplicates_df)
    with pytest.raises(InputError, match="left side .* 'z'"):
        join_one_to_one(duplicates_df, unique_df)
