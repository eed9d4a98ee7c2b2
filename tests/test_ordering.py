"""Test row numbers, running totals and quantiles against plain Python, with groups spanning many partitions."""

import itertools

import numpy as np
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapsewatch.operators.ordering import (
    with_row_numbers,
    with_running_totals,
    top_n_rows,
)
from lapsewatch.operators.quantiles import BIN_SPLITS, exact_quantiles
from tests.compare import assert_same_rows, get_physical_plan
from tests.samples import create_df

pytestmark = pytest.mark.usefixtures("like_a_cluster")

GROUPED_VALUES = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "cold", "", None]), st.integers(-9, 9)),
    min_size=30,
)
FEW_EXAMPLES_SETTINGS = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


def sort_values_by_group(rows):
    return {
        group: sorted(value for key, value in rows if key == group)
        for group in {key for key, _ in rows}
    }


@FEW_EXAMPLES_SETTINGS
@given(rows=GROUPED_VALUES)
@example(rows=[])
def test_row_numbers_are_consecutive_within_each_group(spark, rows):
    df = create_df(spark, rows, "g STRING, v INT").repartition(5)
    expected = [
        (group, value, row_number, len(values))
        for group, values in sort_values_by_group(rows).items()
        for row_number, value in enumerate(reversed(values), start=1)
    ]
    assert_same_rows(
        with_row_numbers(df, [F.desc("v")], "n", by=["g"], size="size").collect(),
        expected,
    )


@FEW_EXAMPLES_SETTINGS
@given(rows=GROUPED_VALUES)
def test_running_totals_accumulate_across_partitions(spark, rows):
    df = create_df(spark, rows, "g STRING, v INT").repartition(5)
    expected = [
        (group, value, running_total, sum(values))
        for group, values in sort_values_by_group(rows).items()
        for value, running_total in zip(
            values, itertools.accumulate(values), strict=True
        )
    ]
    assert_same_rows(
        with_running_totals(df, ["v"], {"sum": F.col("v")}, by=["g"]).collect(),
        expected,
    )


def test_running_totals_shuffle_and_sort_once_and_distribute_single_group(spark):
    totals_df = with_running_totals(
        spark.range(5_000), [-F.col("id")], {"position": F.lit(1)}
    )
    assert (
        get_physical_plan(totals_df).count("- Exchange")
        == get_physical_plan(totals_df).count("- Sort")
        == 1
    )
    assert totals_df.filter("position != 5000 - id OR position_total != 5000").isEmpty()
    partition_sizes = (
        totals_df.groupBy(F.spark_partition_id())
        .agg(F.count_distinct("position"))
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 2_000


@FEW_EXAMPLES_SETTINGS
@given(rows=GROUPED_VALUES)
@example(rows=[("single", 3), ("pair", 1), ("pair", 2)])
def test_quantile_interpolation_matches_numpy(spark, rows):
    quantiles = {"least": 0, "p25": 0.25, "third": 1 / 3, "p90": 0.9, "greatest": 1}
    df = create_df(
        spark, [*rows, ("hot", None), ("only nulls", None)], "g STRING, v INT"
    )
    expected = [
        (group, *np.quantile(values, list(quantiles.values())).tolist())
        for group, values in sort_values_by_group(rows).items()
    ]
    assert_same_rows(exact_quantiles(df, "v", quantiles, by=["g"]).collect(), expected)


@pytest.mark.parametrize("splits", [8, BIN_SPLITS])
def test_quantiles_are_exact_for_extreme_distributions(spark, splits):
    rng = np.random.default_rng(5)
    groups = {
        "neighbours": 0.5 + rng.integers(0, 50, 1_001) * np.spacing(0.5),
        "crowded": 1e9 + rng.normal(size=1_001),
        "every magnitude": rng.choice([-1, 0, 1], 1_001)
        * 10.0 ** rng.uniform(-323, 307, 1_001),
        "mostly tied": np.where(
            rng.random(1_001) < 0.7, 100.0, 100 + rng.normal(size=1_001) / 100
        ),
        "infinite": np.array([-np.inf] * 200 + [1.0] * 500 + [np.inf] * 301),
    }
    rows = [
        (group, value)
        for group, values in groups.items()
        for value in [*values, np.nan]
    ]
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    actual_df = exact_quantiles(
        create_df(spark, rows, "g STRING, v DOUBLE"),
        "v",
        quantiles,
        by=["g"],
        splits=splits,
    )
    expected = [
        (group, *np.sort(values)[[100, 500, 900]].tolist())
        for group, values in groups.items()
    ]
    assert_same_rows(actual_df.collect(), expected, tolerance=0)


def test_quantile_at_integer_rank_is_not_interpolated(spark):
    # In floating point, 0.07 * 100 is slightly above 7, which would interpolate towards the huge next value.
    df = create_df(
        spark,
        [(index / 10 if index <= 7 else 1e18,) for index in range(101)],
        "v DOUBLE",
    )
    assert exact_quantiles(df, "v", {"p7": 0.07}).first()["p7"] == 0.7


def test_quantiles_of_empty_input_are_null(spark):
    assert exact_quantiles(
        create_df(spark, [], "v DOUBLE"), "v", {"median": 0.5}
    ).collect() == [(None,)]


def test_row_numbering_distributes_duplicate_rows_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    df = spark.range(48_000, numPartitions=16).select(
        F.when(F.col("id") % 4 == 0, F.col("id")).alias("v")
    )
    numbered_df = with_row_numbers(df, ["v"], "n", has_copies=True)
    assert numbered_df.agg(F.min("n"), F.max("n"), F.count_distinct("n")).first() == (
        1,
        48_000,
        48_000,
    )
    assert (
        max(
            count
            for _, count in numbered_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 48_000 / 4
    )


def test_top_n_rows_breaks_ties_by_secondary_sort_keys(spark):
    df = create_df(spark, [(1, 5), (2, 9), (3, 9), (4, 7)], "seq INT, v INT")
    assert top_n_rows(df, 3, F.desc("v"), "seq").collect() == [
        (2, 9, 1),
        (3, 9, 2),
        (4, 7, 3),
    ]
